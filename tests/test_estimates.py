"""Test sketch-based estimates against exact results."""

import math

import pytest

from memtide.plans.memory import SORTED_RACK_READINGS_SQL, free_memory_quantiles
from memtide.plans.series import EXACT_SERIES_COUNTS_SQL, distinct_series_counts
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = to_sorted_tuples(run_sql(data_dir, SORTED_RACK_READINGS_SQL))
    estimated = to_sorted_tuples(free_memory_quantiles(spark, data_dir))
    for (rack, hour, readings), (*key, p05, p50, p95) in zip(
        exact, estimated, strict=True
    ):
        count = len(readings)
        assert key == [rack, hour, count]
        for quantile, estimate in ((0.05, p05), (0.5, p50), (0.95, p95)):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count))
            assert readings[min_rank - 1] <= estimate <= readings[max_rank - 1]


def test_distinct_count_error_is_within_five_percent(spark, data_dir):
    exact = to_sorted_tuples(run_sql(data_dir, EXACT_SERIES_COUNTS_SQL))
    for exact_row, row in zip(
        exact, to_sorted_tuples(distinct_series_counts(spark, data_dir)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        for exact_count, estimate in zip(exact_row[3:], row[3:], strict=True):
            assert estimate >= 1
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
