"""Tests for model accuracy on held-out data and for leakage of future data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from memtide.models.clusters import (
    HOST_TRAITS_SQL,
    HOST_FEATURES,
    cluster_hosts,
    host_clusters,
)
from memtide.models.forecast import forecast_held_out, free_memory_forecast
from memtide.models.gain import controller_gain_fit, recommend_gains, trial_gain_fit
from memtide.models.history import GIB
from memtide.models.risk import assess_held_out, pressure_risk
from memtide.operators.readings import FREE_MEMORY_SQL, get_free_memory_readings
from memtide.settings import MAX_GAIN, STANDARD
from memtide.sources.dataset import read_records
from tests.support import (
    QUOTA,
    assert_same,
    complete_second,
    create_df,
    sort_rows,
    run_sql,
    to_sorted_tuples,
)

READINGS_SCHEMA = "host STRING, sec BIGINT, free_bytes BIGINT"


def load_history(data_dir):
    """Return all readings keyed by (host, sec), and the last second of the training split."""
    readings = {
        (host, sec): free
        for host, sec, free in to_sorted_tuples(run_sql(data_dir, FREE_MEMORY_SQL))
    }
    seconds = sorted(sec for _, sec in readings)
    return readings, seconds[(7 * len(seconds) + 9) // 10 - 1]


def simulate_controlled_host(rng, host, response, seconds=range(1500), extra_gib=0):
    """Yield records for a synthetic closed-loop host that gains ``response`` GiB of free memory per GiB released."""
    free, stored = 7.0, 30.0
    for sec in seconds:
        yield from complete_second(
            host, sec, int((free + extra_gib) * GIB), int(stored * GIB)
        )
        released = 0.3 * (7 - free) + 0.05 * (stored - 30) + rng.gauss(0, 0.2)
        stored -= released
        free += response * released + 0.1 * (7 - free) + rng.gauss(0, 0.1)


def fit_gain_per_host(spark, **records_by_host):
    """Fit gains with each host in its own class, and return the results in argument order."""
    records = create_df(
        spark,
        [row for rows in records_by_host.values() for row in rows],
        "metric_records",
    )
    profiles = [
        (host, "rack", size, QUOTA)
        for size, host in enumerate(records_by_host, start=1)
    ]
    return (
        recommend_gains(records, create_df(spark, profiles, "host_profiles"))
        .orderBy("total_bytes")
        .collect()
    )


def test_forecasts_cover_held_out_readings(spark, awkward_dir):
    readings, cutoff_sec = load_history(awkward_dir)
    forecasts = to_sorted_tuples(free_memory_forecast(spark, awkward_dir))
    assert [row[:4] for row in forecasts] == sort_rows(
        (host, sec, free, readings[host, sec + 5])
        for (host, sec), free in readings.items()
        if sec > cutoff_sec and (host, sec + 5) in readings
    )
    assert forecasts and all(math.isfinite(row[4]) for row in forecasts)


@pytest.mark.parametrize(
    ("dataset", "greatest_ratio"), [("medium_dir", 1.1), ("large_dir", 0.95)]
)
def test_forecast_error_against_persistence_baseline(
    spark, request, dataset, greatest_ratio
):
    pdf = (
        free_memory_forecast(spark, request.getfixturevalue(dataset))
        .toArrow()
        .to_pandas()
    )
    error = np.linalg.norm(pdf.predicted_bytes - pdf.actual_bytes)
    assert error <= greatest_ratio * np.linalg.norm(pdf.free_bytes - pdf.actual_bytes)


def test_risk_scores_cover_held_out_readings_without_pressure(spark, awkward_dir):
    readings, cutoff_sec = load_history(awkward_dir)
    pressure_keys = {
        key for key, free in readings.items() if free <= STANDARD.pressure_bytes
    }
    risks = to_sorted_tuples(pressure_risk(spark, awkward_dir))
    assert [row[:3] for row in risks] == sort_rows(
        (
            host,
            sec,
            any((host, sec + lead_s) in pressure_keys for lead_s in range(1, 11)),
        )
        for host, sec in readings.keys() - pressure_keys
        if sec > cutoff_sec and (host, sec + 10) in readings
    )
    assert risks and all(0 <= row[3] <= 1 for row in risks)


@pytest.mark.parametrize("dataset", ["medium_dir", "large_dir"])
def test_risk_model_meets_auc_and_brier_score_thresholds(spark, request, dataset):
    pdf = pressure_risk(spark, request.getfixturevalue(dataset)).toArrow().to_pandas()
    labels = pdf.pressure_follows
    roc_auc = (pdf.risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.85
    assert np.mean((pdf.risk - labels) ** 2) <= 0.7 * np.var(labels)


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_held_out, "predicted_bytes"), (assess_held_out, "risk")],
)
def test_future_readings_do_not_leak_into_predictions(spark, medium_dir, model, output):
    as_of_sec = load_history(medium_dir)[1] + 20
    readings = get_free_memory_readings(read_records(spark, medium_dir))
    perturbed_free_bytes = when(col("sec") > as_of_sec, 7).otherwise(col("free_bytes"))
    perturbed_readings = readings.withColumn("free_bytes", perturbed_free_bytes)
    baseline_predictions, perturbed_predictions = (
        pd.DataFrame(
            to_sorted_tuples(
                model(df).where(col("sec") <= as_of_sec).select("host", "sec", output)
            )
        )
        for df in (readings, perturbed_readings)
    )
    assert len(baseline_predictions) > 0
    pd.testing.assert_frame_equal(
        baseline_predictions, perturbed_predictions, rtol=1e-9
    )


def test_models_handle_constant_series(spark):
    readings = create_df(
        spark, [("a", sec, 50 * GIB) for sec in range(100)], READINGS_SCHEMA
    )
    assert to_sorted_tuples(
        forecast_held_out(readings).select("predicted_bytes").distinct()
    ) == [(50 * GIB,)]
    ((risk,),) = to_sorted_tuples(assess_held_out(readings).select("risk").distinct())
    assert 0 < risk < 0.05


@pytest.mark.parametrize("dataset", ["medium_dir", "large_dir"])
def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    clustered = host_clusters(spark, data_dir)
    assert_same(clustered.drop("cluster_id"), run_sql(data_dir, HOST_TRAITS_SQL))

    hosts = clustered.toArrow().to_pandas()
    points = hosts[list(HOST_FEATURES)].to_numpy()
    centroids = hosts.groupby("cluster_id")[list(HOST_FEATURES)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(hosts)), hosts.cluster_id]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_identical_hosts_share_a_cluster_with_fewer_hosts_than_clusters(spark):
    schema = ", ".join(
        ["host STRING", *(f"{feature} DOUBLE" for feature in HOST_FEATURES)]
    )
    hosts = create_df(
        spark,
        [("a", 0.9, 0.0, 1.0), ("b", 0.9, 0.0, 1.0), ("c", 0.2, 0.0, 0.0)],
        schema,
    )
    assert to_sorted_tuples(cluster_hosts(hosts).select("host", "cluster_id")) == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_gain_fit_recovers_response_from_closed_loop_data(spark):
    rng = random.Random(0)
    responses = {"full": 1.0, "half": 0.5, "none": 0.0}
    records_by_host = {
        host: simulate_controlled_host(rng, host, response)
        for host, response in responses.items()
    }
    full, half, none = fit_gain_per_host(spark, **records_by_host)
    assert [full.response, half.response, none.response] == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )
    assert [full.recommended_gain, half.recommended_gain] == pytest.approx(
        [0.5, 1], rel=0.1
    )
    assert max(full.held_out_error_ratio, half.held_out_error_ratio) < 0.6
    assert (none.basis, none.recommended_gain) == ("no clear response", STANDARD.gain)


def test_gain_fit_is_shift_invariant_and_robust_to_outlier(spark):
    outlier_records = complete_second("faulty", 9, 2**62, 2**61)
    low, high, faulty = fit_gain_per_host(
        spark,
        low=simulate_controlled_host(random.Random(0), "low", 0.5),
        high=simulate_controlled_host(random.Random(0), "high", 0.5, extra_gib=1024),
        faulty=[
            *simulate_controlled_host(random.Random(0), "faulty", 0.5, range(10, 1510)),
            *outlier_records,
        ],
    )
    assert high.response == pytest.approx(low.response, rel=1e-6)
    assert faulty.response == pytest.approx(low.response, rel=0.01)
    assert {low.basis, high.basis, faulty.basis} == {"fitted"}


def test_gains_are_not_clamped_and_holdout_split_is_per_class(spark):
    rng = random.Random(0)
    weak, very_weak, early = fit_gain_per_host(
        spark,
        weak=simulate_controlled_host(rng, "weak", 0.1, range(6000)),
        faint=simulate_controlled_host(rng, "faint", 0.035, range(20_000)),
        early=simulate_controlled_host(rng, "early", 1.0, range(-100, -40)),
    )
    assert all(
        fit.recommended_gain == STANDARD.gain / fit.response
        for fit in (weak, very_weak, early)
    )
    assert weak.basis == "fitted" and weak.recommended_gain == pytest.approx(
        5, rel=0.25
    )
    assert (
        very_weak.basis == "beyond the controller's range"
        and very_weak.recommended_gain > MAX_GAIN
    )
    assert (early.basis, early.samples, early.held_out_samples) == ("fitted", 41, 17)


def test_gain_fit_detects_response_in_recorded_trial(spark, large_dir):
    largest_class = trial_gain_fit(spark, large_dir).orderBy(desc("samples")).first()
    assert largest_class.basis == "fitted" and largest_class.held_out_error_ratio < 1


def test_forecast_is_robust_to_outlier_on_host_over_one_tebibyte(spark):
    series = {sec: (2000 - sec) * GIB for sec in range(400)} | {100: 2**62}
    forecasts = forecast_held_out(
        create_df(
            spark, [("a", *reading) for reading in series.items()], READINGS_SCHEMA
        )
    )
    assert (
        max(abs(row.predicted_bytes - row.actual_bytes) for row in forecasts.collect())
        < GIB
    )


def test_clustering_iterates_until_convergence(spark, medium_dir, monkeypatch):
    converged = to_sorted_tuples(
        host_clusters(spark, medium_dir).select("host", "cluster_id")
    )
    monkeypatch.setattr("memtide.models.clusters._FIRST_ITERATIONS", 1)
    assert (
        to_sorted_tuples(host_clusters(spark, medium_dir).select("host", "cluster_id"))
        == converged
    )


def test_gain_fit_recommends_valid_gains_for_edge_case_data(spark, awkward_dir):
    gains = to_sorted_tuples(
        controller_gain_fit(spark, awkward_dir).select("recommended_gain")
    )
    assert gains and all(0 < gain <= 2 for (gain,) in gains)
