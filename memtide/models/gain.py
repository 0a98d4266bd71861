"""Estimate how free memory responds to store usage, and recommend a controller gain per host class.

The ``response`` is the memory freed per byte that the store releases. Near its target the controller
removes ``gain * response`` of the error each second. The standard gain is tuned for a response of 1,
so other classes need the standard gain divided by their response to converge at the same rate.

The store shrinks exactly when free memory is low and falling, so a naive regression would measure
the controller rather than the host. The level and the previous change of free memory are therefore
regressed out first.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from memtide.functions.arithmetic import positive_or
from memtide.functions.records import is_store_metric, is_complete
from memtide.models.history import to_gib, training_cutoffs, trust
from memtide.operators.lookup import join_by_host
from memtide.operators.ordered import RangeAggregate, with_range_aggregates
from memtide.operators.readings import get_controller_readings
from memtide.session import checkpointed, clear_partitioning
from memtide.settings import MAX_GAIN, STANDARD, ControlSettings
from memtide.sources.dataset import read_profiles, read_records, read_table

# A step this many times the typical size is more likely a bad reading than a response to the store.
_TOLERANCE = 30

_CLASS_KEYS = ("total_bytes", "quota_bytes")
_CONTROLS = ("level", "momentum")
_VARIABLES = (*_CONTROLS, "released", "freed")
_CHANGES = ("momentum", "released", "freed")


def recommend_gains(
    records: DataFrame, profiles: DataFrame, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Recommend a gain for each host class, i.e. each (memory size, quota) pair in the inventory.

    The response is fitted on the earlier part of the class's history and validated on the later part.
    ``held_out_error_ratio`` is the held-out squared error with the fitted response, divided by that
    with a zero response. A class keeps the standard gain unless its response is more than three
    standard errors above zero and lowers that error. ``basis`` records which case applies, and flags
    a fitted gain that the controller would reject.
    """
    readings = get_controller_readings(records.filter(is_store_metric())).filter(
        is_complete()
    )
    limits = {
        limit: positive_or(col(limit), getattr(settings, limit))
        for limit in _CLASS_KEYS
    }
    classified = join_by_host(
        _steps(readings), profiles.select("host", *_CLASS_KEYS)
    ).withColumns(limits)
    steps = checkpointed(classified.select(*_CLASS_KEYS, "sec", *_VARIABLES))
    steps = steps.join(
        clear_partitioning(training_cutoffs(steps, _CLASS_KEYS)), list(_CLASS_KEYS)
    )
    steps = steps.withColumn("held_out", col("sec") > col("cut"))
    steps = steps.withColumn(
        "trust", trust(steps.filter("NOT held_out"), _CHANGES, _TOLERANCE)
    )

    response = col("response")
    error_ratio = col("held_out_error_ratio")
    is_significant = (response > 3 * col("response_error")) & (error_ratio < 1)
    fitted_gain = when(is_significant, settings.gain / response)
    basis = (
        when(isnull("response_error") | error_ratio.isNull(), "too little history")
        .when(~is_significant, "no clear response")
        .when(fitted_gain > MAX_GAIN, "beyond the controller's range")
        .otherwise("fitted")
    )
    return (
        _fit_responses(_partial_covariances(steps))
        .withColumn("basis", basis)
        .withColumn("recommended_gain", fitted_gain.otherwise(settings.gain))
    )


def controller_gain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted response and the recommended controller gain for each host class."""
    return recommend_gains(
        read_records(spark, data_dir), read_profiles(spark, data_dir)
    )


def trial_gain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend gains from the closed-loop trial, in which the stores actually applied their orders."""
    return recommend_gains(
        read_table(spark, data_dir, "trial_records"), read_profiles(spark, data_dir)
    )


def _steps(readings: DataFrame) -> DataFrame:
    """Compute the store and free memory deltas for each second that has readings in both adjacent seconds."""
    sizes = readings.select(
        "host",
        "sec",
        to_gib("free_bytes").alias("level"),
        to_gib("df_used_bytes").alias("stored"),
    )
    neighbours = {
        "level_before": RangeAggregate(F.max("level"), -1, -1),
        "level_after": RangeAggregate(F.max("level"), 1, 1),
        "stored_after": RangeAggregate(F.max("stored"), 1, 1),
    }
    deltas = {
        "momentum": col("level") - col("level_before"),
        "released": col("stored") - col("stored_after"),
        "freed": col("level_after") - col("level"),
    }
    return (
        with_range_aggregates(sizes, ["host"], neighbours).dropna().withColumns(deltas)
    )


def _partial_covariances(steps: DataFrame) -> DataFrame:
    """Compute weighted covariances per class and data split, with the control variables regressed out."""

    def partial_out(control: str, a: str, b: str) -> Column:
        explained = try_divide(
            col(f"{control}_{a}") * col(f"{control}_{b}"), f"{control}_{control}"
        )
        return col(f"{a}_{b}") - zeroifnull(explained)

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("trust") * value) / F.sum("trust")

    def covariance(a: str, b: str) -> Column:
        return weighted_mean(col(a) * col(b)) - weighted_mean(col(a)) * weighted_mean(
            col(b)
        )

    pairs = list(combinations_with_replacement(_VARIABLES, 2))
    moments = steps.groupBy(*_CLASS_KEYS, "held_out").agg(
        count("*").alias("samples"),
        *(covariance(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    for control in _CONTROLS:
        pairs = [pair for pair in pairs if control not in pair]
        moments = moments.withColumns(
            {f"{a}_{b}": partial_out(control, a, b) for a, b in pairs}
        )
    return moments


def _fit_responses(covariances: DataFrame) -> DataFrame:
    """Regress freed on released memory per class, returning the slope, standard error and held-out error."""

    def get_moments(held_out: bool) -> list[Column]:
        names = ("samples", "released_released", "released_freed", "freed_freed")
        return [F.max(when(col("held_out") == held_out, col(name))) for name in names]

    def clip_at_zero(value: Column) -> Column:
        return greatest(value, lit(0))

    samples, xx, xy, yy = get_moments(held_out=False)
    held_out_samples, held_out_xx, held_out_xy, held_out_yy = get_moments(held_out=True)
    response = try_divide(xy, xx)
    denominator = clip_at_zero(samples - len(_VARIABLES)) * clip_at_zero(xx)
    held_out_error = (
        held_out_yy - 2 * response * held_out_xy + response * response * held_out_xx
    )
    return covariances.groupBy(*_CLASS_KEYS).agg(
        zeroifnull(samples).alias("samples"),
        response.alias("response"),
        sqrt(try_divide(clip_at_zero(yy - response * xy), denominator)).alias(
            "response_error"
        ),
        zeroifnull(held_out_samples).alias("held_out_samples"),
        try_divide(held_out_error, held_out_yy).alias("held_out_error_ratio"),
    )
