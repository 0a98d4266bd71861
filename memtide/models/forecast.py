"""Forecast free memory a few seconds ahead, so that eviction can start earlier."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, lit

from memtide.models.history import (
    GIB,
    LOOKBACK_S,
    assemble_features,
    with_lookback_features,
    to_gib,
    global_training_cutoff,
    trust,
    weighted_sum,
)
from memtide.operators.ordered import RangeAggregate
from memtide.operators.readings import get_free_memory_readings
from memtide.session import checkpointed
from memtide.sources.dataset import read_records

HORIZON_S = 5

# The ridge penalty is equivalent to a prior of this many zero-change examples.
_PRIOR_EXAMPLES = 20

# Real spikes are useful training signal, so only far more extreme outliers are downweighted.
_TOLERANCE = 1000


@dataclass(frozen=True)
class Forecaster:
    """A linear model of the change in free memory. Predicts no change if ``weights`` is empty."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, readings: DataFrame) -> "Forecaster":
        """Fit ridge regression by the normal equations, using every reading whose target is in ``readings``."""
        features = _features()
        train_df = checkpointed(
            _build_examples(readings)
            .filter(isnotnull("actual_bytes"))
            .withColumns({**features, "label": to_gib("actual_bytes") - col("level")})
            .select(*features, "label")
        )
        n_examples, has_label_variance = train_df.agg(
            count("*"), F.min("label") < F.max("label")
        ).first()
        if not has_label_variance:
            return cls({})
        weighted_df = train_df.withColumn(
            "trust", trust(train_df, train_df.columns, _TOLERANCE)
        )
        ridge = LinearRegression(
            solver="normal",
            fitIntercept=False,
            regParam=_PRIOR_EXAMPLES / n_examples,
            weightCol="trust",
        )
        return cls(
            dict(
                zip(
                    features,
                    ridge.fit(
                        assemble_features(weighted_df, features)
                    ).coefficients.tolist(),
                )
            )
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_bytes`` to each reading, and ``actual_bytes`` where already known."""
        delta_gib = greatest(weighted_sum(_features(), self.weights), -col("level"))
        predicted_bytes = (col("free_bytes") + GIB * delta_gib).alias("predicted_bytes")
        return _build_examples(readings).select(
            "host", "sec", "free_bytes", "actual_bytes", predicted_bytes
        )


def forecast_held_out(readings: DataFrame) -> DataFrame:
    """Train on readings up to the cutoff, and forecast later readings whose actual value is known."""
    readings = checkpointed(readings)
    cutoff = global_training_cutoff(readings)
    sec = col("sec")
    forecasts_df = Forecaster.fit(readings.filter(sec <= cutoff)).predict(
        readings.filter(sec > cutoff - LOOKBACK_S)
    )
    return forecasts_df.filter((sec > cutoff) & isnotnull("actual_bytes"))


def free_memory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-second-ahead forecasts of free memory alongside the actual values."""
    return forecast_held_out(get_free_memory_readings(read_records(spark, data_dir)))


def _build_examples(readings: DataFrame) -> DataFrame:
    return with_lookback_features(
        readings,
        {"actual_bytes": RangeAggregate(F.max("free_bytes"), HORIZON_S, HORIZON_S)},
    )


def _features() -> dict[str, Column]:
    """Return the feature columns. Each estimates the upcoming change in GiB, and the model learns its weight."""
    level = col("level")
    speed = col("speed")
    drift = col("drift")
    zero = lit(0.0)
    projected_drop = least(HORIZON_S * drift, zero)
    return {
        "falls_on": greatest(projected_drop, -level),
        "falls_to_low": greatest(projected_drop, col("low") - level),
        "rises_on": greatest(HORIZON_S * drift, zero),
        "rises_to_high": least(greatest(HORIZON_S * speed, zero), col("high") - level),
        "sudden_drop": least(speed - drift, zero),
        "sudden_gain": greatest(speed - drift, zero),
        "back_to_usual": col("usual") - level,
    }
