"""Test data builders and result comparison helpers."""

import inspect
import itertools
import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from memtide.catalog import dataset_queries
from memtide.settings import STANDARD
from memtide.sources.schemas import TABLE_SCHEMAS

QUOTA = STANDARD.quota_bytes
BLOCK = STANDARD.block_bytes

QUERIES = dataset_queries()

# Reference SQL for each query with an exact result, defined in the query's module.
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_offsets = itertools.count()


def to_timestamp(seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def envelope(sec=0):
    """Return message metadata that sorts after all earlier messages with the same timestamp."""
    return {
        "msg_partition": 0,
        "msg_offset": next(_offsets),
        "msg_time": to_timestamp(sec),
    }


def record(host, sec, kind, value, **overrides):
    """Build a typed metric record of the given ``kind``, such as ``memory/free``."""
    plugin, type_instance = kind.split("/")
    return {
        **envelope(sec),
        "metric_value": value,
        "dstypes": "gauge",
        "dsnames": "value",
        "time_ms": sec * 1000,
        "interval_s": 1.0,
        "host": host,
        "plugin": plugin,
        "plugin_instance": "ramdisk" if plugin == "df" else "",
        "metric_type": "df_complex" if plugin == "df" else plugin,
        "type_instance": type_instance,
        **overrides,
    }


def complete_second(host, sec, free_bytes, df_used_bytes=5_000_000_000):
    return [
        record(host, sec, "memory/free", free_bytes),
        record(host, sec, "df/used", df_used_bytes),
    ]


def json_object(row, **overrides):
    """Build the JSON object that an agent would send for a typed record."""
    return {
        "values": [row["metric_value"]],
        "dstypes": [row["dstypes"]],
        "dsnames": [row["dsnames"]],
        "time": None if row["time_ms"] is None else row["time_ms"] / 1000,
        "interval": row["interval_s"],
        "host": row["host"],
        "plugin": row["plugin"],
        "plugin_instance": row["plugin_instance"],
        "type": row["metric_type"],
        "type_instance": row["type_instance"],
        **overrides,
    }


def message(payload, **overrides):
    value = payload.encode() if isinstance(payload, str) else payload
    return {**envelope(), "msg_key": None, "msg_value": value, **overrides}


def as_messages(records):
    return [
        {
            **row,
            "msg_key": row["host"],
            "msg_value": json.dumps([json_object(row)]).encode(),
        }
        for row in records
    ]


def make_pressure_messages(host, *secs):
    """Build messages reporting no free memory at ``secs``. Each second shrinks the store by six blocks."""
    return as_messages(row for sec in secs for row in complete_second(host, sec, 0))


def arrow_table(rows, schema):
    """Convert dicts or tuples to an Arrow table. ``schema`` is a table name or a DDL string."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    names = [name for name, _ in columns]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def deliver(directory, rows, schema):
    """Add a Parquet file to ``directory`` atomically, so a running stream never reads a partial file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    staging_path = Path(directory, f".{name}")
    pq.write_table(arrow_table(rows, schema), staging_path)
    staging_path.rename(Path(directory, name))


def write_dataset(data_dir, **tables):
    """Write each input table as a directory of two Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            deliver(Path(data_dir, f"{name}.parquet"), part, name)
    return str(data_dir)


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.columns == expected.column_names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def correction(free_bytes, settings=STANDARD):
    """Compute the utilisation and the correction in bytes using NumPy float32 arithmetic."""
    used = np.float32(settings.total_bytes - free_bytes)
    target = np.float32(settings.target_ratio)
    ratio = used / np.float32(settings.total_bytes)
    return ratio, int(np.float32(settings.gain) * used * (ratio - target) / target)


def sequential_sizes(readings, settings=STANDARD, size=None):
    """Yield (sec, previous size, next size, evict_bytes) for one host's sorted (sec, free, df_used) readings."""
    quota = settings.quota_bytes
    block = settings.block_bytes
    size = quota if size is None else size
    for sec, free, df_used in readings:
        if {free, df_used} & {
            None,
            -1,
        } or settings.pressure_bytes < free < settings.relief_bytes:
            continue
        ratio, delta = correction(free, settings)
        prev_size = size
        size = min(quota, max(0, ((size - delta) // block + 1) * block))
        unused = quota - df_used if ratio >= np.float32(settings.target_ratio) else 0
        yield sec, prev_size, size, quota - size + unused


def _values_match(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
