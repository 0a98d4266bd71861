"""Estimate the probability that a host with enough memory now is about to come under pressure."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    isnotnull,
    log1p,
    rint,
    when,
    zeroifnull,
)

from memtide.models.history import (
    GIB,
    LOOKBACK_S,
    assemble_features,
    with_lookback_features,
    global_training_cutoff,
    weighted_sum,
)
from memtide.operators.ordered import RangeAggregate
from memtide.operators.readings import get_free_memory_readings
from memtide.session import checkpointed
from memtide.settings import STANDARD
from memtide.sources.dataset import read_records

HORIZON_S = 10


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model that predicts memory pressure within ``HORIZON_S`` seconds."""

    weights: Mapping[str, float]
    intercept: float
    pressure_bytes: int

    @classmethod
    def fit(
        cls, readings: DataFrame, pressure_bytes: int = STANDARD.pressure_bytes
    ) -> "RiskModel":
        """Fit the model on every example whose label can be derived from ``readings``.

        If only one class is present, the model predicts a constant, Laplace-smoothed risk.
        """
        features = _features()
        bin_counts = checkpointed(
            _build_examples(readings, pressure_bytes)
            .filter(isnotnull("pressure_follows"))
            .withColumns({**features, "label": col("pressure_follows").cast("double")})
            .groupBy(*features, "label")
            .agg(count("*").alias("weight"))
        )
        negatives, positives = bin_counts.agg(
            *(
                zeroifnull(F.sum(when(col("label") == label, col("weight"))))
                for label in (0, 1)
            )
        ).first()
        if not negatives or not positives:
            return cls({}, math.log((positives + 1) / (negatives + 1)), pressure_bytes)
        estimator = LogisticRegression(
            weightCol="weight", regParam=1 / (negatives + positives), tol=1e-4
        )
        model = estimator.fit(assemble_features(bin_counts, features))
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(weights, model.intercept, pressure_bytes)

    def predict(self, readings: DataFrame) -> DataFrame:
        """Predict ``risk`` for readings above the pressure threshold, with ``pressure_follows`` if known."""
        logit = weighted_sum(_features(), self.weights) + self.intercept
        risk = (1 / (1 + exp(-logit))).alias("risk")
        return _build_examples(readings, self.pressure_bytes).select(
            "host", "sec", "pressure_follows", risk
        )


def assess_held_out(readings: DataFrame) -> DataFrame:
    """Train on the readings up to the cutoff, and score the later ones whose outcome is known."""
    readings = checkpointed(readings)
    cutoff = global_training_cutoff(readings)
    sec = col("sec")
    predictions = RiskModel.fit(readings.filter(sec <= cutoff)).predict(
        readings.filter(sec > cutoff - LOOKBACK_S)
    )
    return predictions.filter((sec > cutoff) & isnotnull("pressure_follows"))


def pressure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of memory pressure within ten seconds, along with the actual outcome."""
    return assess_held_out(get_free_memory_readings(read_records(spark, data_dir)))


def _build_examples(readings: DataFrame, pressure_bytes: int) -> DataFrame:
    lookahead_aggs = {
        "lowest_ahead": RangeAggregate(F.min("free_bytes"), 1, HORIZON_S),
        "seen_until": RangeAggregate(F.max("sec"), 1, HORIZON_S),
    }
    has_label = col("seen_until") == col("sec") + HORIZON_S
    return (
        with_lookback_features(readings, lookahead_aggs)
        .filter(col("free_bytes") > pressure_bytes)
        .withColumn("headroom", col("level") - pressure_bytes / GIB)
        .withColumn(
            "pressure_follows", when(has_label, col("lowest_ahead") <= pressure_bytes)
        )
    )


def _features() -> dict[str, Column]:
    """Build the binned feature expressions.

    Examples in the same bins are aggregated into counts before fitting, so the number of rows the
    optimizer iterates over stays bounded as the history grows.
    """
    level = col("level")
    headroom = col("headroom")

    def scale_by_headroom(decrease: Column) -> Column:
        """Scale and bin a decrease in free memory to [-1, 1], where 0.5 just exhausts the headroom."""
        return rint(10 * decrease / (F.abs(decrease) + headroom)) / 10

    return {
        "room": rint(4 * log1p(headroom)) / 4,
        "drifts_down": scale_by_headroom(-HORIZON_S * col("drift")),
        "speeds_down": scale_by_headroom(-HORIZON_S * col("speed")),
        "sped_down": scale_by_headroom(-HORIZON_S * col("earlier_speed")),
        "back_to_low": scale_by_headroom(level - col("low")),
        "back_to_usual": scale_by_headroom(level - col("usual")),
        "down_from_high": scale_by_headroom(col("high") - level),
    }
