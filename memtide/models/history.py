"""Shared model utilities: a time-based train/test split and lookback features."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    last,
    least,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from memtide.operators.ordered import (
    RangeAggregate,
    percentile,
    with_range_aggregates,
    with_ranks,
)

GIB = 2**30
LOOKBACK_S = 60
TRAINING_PERCENT = 70

# Hosts may report only every ten seconds, so speed is measured against a reading up to this old.
_SPEED_LOOKBACK_S = 15


def training_cutoffs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's last training second as ``cut``: the ``TRAINING_PERCENT`` percentile of ``sec``."""
    counts = df.groupBy(*keys, "sec").agg(count("*").alias("frequency"))
    cutoff = percentile("sec", TRAINING_PERCENT).alias("cut")
    return with_ranks(counts, keys, "sec").groupBy(*keys).agg(cutoff)


def global_training_cutoff(readings: DataFrame) -> int:
    """Return a single training cutoff for the whole fleet. See ``training_cutoffs``."""
    return training_cutoffs(readings, []).first().cut or 0


def to_gib(col_name: str) -> Column:
    """Convert a column from bytes to GiB."""
    return col(col_name) / GIB


def trust(
    training_df: DataFrame, delta_cols: Iterable[str], tolerance: float
) -> Column:
    """Return a sample weight based on a robust loss, so that an outlier cannot dominate a fit.

    The weight is near 1 until the example's ``delta_cols`` approach ``tolerance`` times their typical
    magnitude in ``training_df``. It then decays fast enough that larger outliers have less influence.
    """
    magnitude = greatest(*map(F.abs, delta_cols))
    scale = (
        training_df.filter(magnitude > 0).agg(expm1(avg(log1p(magnitude)))).first()[0]
        or 1.0
    )
    return (1 + (magnitude / (tolerance * scale)) ** 2) ** -2


def with_lookback_features(
    readings: DataFrame, outcomes: Mapping[str, RangeAggregate]
) -> DataFrame:
    """Add the ``outcomes`` aggregates and per-host lookback features, in GiB, to each reading.

    ``level`` is the current free memory; ``low``, ``high`` and ``usual`` are its min, max and mean over
    the last minute. ``speed`` is the latest change per second and ``earlier_speed`` the previous one.
    ``drift`` is whichever is closer to zero if their signs match, and zero otherwise, so a single
    spike has a speed but no drift.
    """
    last_point = last(struct("sec", "level"))
    aggs = {
        "recent": RangeAggregate(last_point, -_SPEED_LOOKBACK_S, -1),
        "older": RangeAggregate(last_point, -_SPEED_LOOKBACK_S, -3),
        "low": RangeAggregate(F.min("level"), -LOOKBACK_S, 0),
        "high": RangeAggregate(F.max("level"), -LOOKBACK_S, 0),
        "usual": RangeAggregate(avg("level"), -LOOKBACK_S, 0),
    }
    speed = col("speed")
    prev_speed = col("earlier_speed")
    drift = when(
        speed * prev_speed > 0, signum(speed) * least(F.abs(speed), F.abs(prev_speed))
    )
    return (
        with_range_aggregates(
            readings.withColumn("level", to_gib("free_bytes")),
            ["host"],
            {**aggs, **outcomes},
        )
        .withColumn("speed", zeroifnull(_slope(col("recent"), struct("sec", "level"))))
        .withColumn(
            "earlier_speed", coalesce(_slope(col("older"), col("recent")), speed)
        )
        .withColumn("drift", drift.otherwise(0))
        .drop("recent", "older")
    )


def assemble_features(examples: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)


def weighted_sum(
    features: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Build a linear model as a column expression, so Spark can evaluate it in generated code."""
    return sum((weight * features[name] for name, weight in weights.items()), lit(0.0))


def _slope(start: Column, end: Column) -> Column:
    return try_divide(end["level"] - start["level"], end["sec"] - start["sec"])
