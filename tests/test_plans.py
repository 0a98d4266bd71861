"""Tests for physical plan structure and for handling data skew from a single high-volume host."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from memtide.functions.control_law import ControlLaw
from memtide.operators.controller import trace_sizes
from memtide.operators.lateness import measure_lateness, filter_on_time
from memtide.operators.lookup import join_by_host
from memtide.operators.ordered import RangeAggregate, with_range_aggregates
from memtide.settings import STANDARD
from tests.support import (
    QUERIES,
    STATEMENTS,
    assert_same,
    complete_second,
    make_pressure_messages,
    record,
    run_sql,
    write_dataset,
)
from tests.task_log import peak_scan_memory, logged_tasks


def final_plan(df):
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "eviction_signals_on_time",
        "eviction_response",
        "control_settings_backtest",
        "watermark_progress",
        "rack_store_capacity",
        "readings_gap_filled",
        "heavy_senders",
    ],
)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, small_dir, name
):
    plan = final_plan(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def test_eviction_signals_use_one_scan_with_column_pruning_and_predicate_pushdown(
    spark, small_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = final_plan(QUERIES["eviction_signals"](spark, small_dir))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "EqualTo(plugin,memory)" in scan
    assert "plugin_instance" not in scan
    assert "partial_max_by" in plan
    assert "ReusedExchange" in plan


def test_messages_are_parsed_once(spark, small_dir):
    plan = final_plan(QUERIES["decode_messages"](spark, small_dir).where("host > 'a'"))
    assert plan.count("from_json") == 1


def test_large_messages_are_deduplicated_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("memtide.session._MOST_TASK_BYTES", 2**18, raising=False)
    name = "decode_batched_messages"
    messages = make_pressure_messages("a" * 2000, *range(500))
    data_dir = write_dataset(
        tmp_path / "data", metric_messages=messages + messages[1:50]
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert_same(QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name]))
    assert peak_scan_memory(tasks) == 0
    assert max(task.rows_received for task in tasks) < 200


def test_records_that_only_advance_event_time_are_not_shuffled(spark, tmp_path):
    def measure_shuffle_bytes(cpu_count):
        rows = []
        for sec in range(200):
            rows += [
                *complete_second("a", sec, 0),
                *(record("a", sec, "cpu/user", 1) for _ in range(cpu_count)),
            ]
        data_dir = write_dataset(tmp_path / f"{cpu_count}-others", metric_records=rows)
        with logged_tasks(spark, tmp_path) as tasks:
            assert_same(
                QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
            )
        assert sum(task.rows_scanned for task in tasks) <= 2 * len(rows)
        return sum(task.bytes_received for task in tasks)

    name = "eviction_signals_on_time"
    assert measure_shuffle_bytes(cpu_count=100) < 1.5 * measure_shuffle_bytes(
        cpu_count=2
    )


def test_top_hosts_limit_is_applied_before_shuffle(spark, small_dir):
    plan = final_plan(QUERIES["top_shrinking_hosts"](spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: trace_sizes(df, ControlLaw.of(STANDARD)).where("next_bytes >= 0"),
        lambda df: with_range_aggregates(
            df, ["host"], {"low": RangeAggregate(F.min("sec"), -5, 5)}
        ).where("low >= 0"),
        lambda df: measure_lateness(df).where("newest_sec >= 0"),
        lambda df: filter_on_time(df, col("free_bytes") > 0, ["host"]),
        lambda df: join_by_host(df, df.groupBy("host").count()).where("count > sec"),
    ],
    ids=["controller", "nearby", "lateness", "on time", "lookup"],
)
def test_skewed_host_and_partition_are_distributed_across_all_tasks(
    spark, configure, operator
):
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(1_000_000, numPartitions=2).selectExpr(
        "IF(id < 0, 'other', 'busy') AS host",
        "int(id < 0) AS msg_partition",
        "id AS msg_offset",
        "id AS sec",
        "id * 1000 AS time_ms",
        "id % 12 * 1000000000 AS free_bytes",
        "id AS df_used_bytes",
    )
    partition_sizes = [
        row["count"]
        for row in operator(skewed_df).groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < sum(partition_sizes) / 4
