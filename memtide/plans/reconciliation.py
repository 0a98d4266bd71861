"""Cross-table reconciliation of the host inventory and of the two collection paths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from memtide.functions.records import ARRIVAL_COLUMNS, SERIES_COLUMNS
from memtide.operators.decode import MESSAGE_RECORDS_SQL, decode
from memtide.operators.readings import (
    SERIES_RECORDS_SQL,
    TIMED_RECORDS_SQL,
    filter_series_records,
    filter_timed_records,
)
from memtide.sources.dataset import (
    read_messages,
    read_profiles,
    read_records,
    read_table,
)


def reconcile_hosts(
    records: DataFrame, profiles: DataFrame, saved_sizes: DataFrame
) -> DataFrame:
    """Return one row per host name that reports, is listed in the inventory or has a saved size.

    The ``finding`` is ``ok`` for a listed host that reports and ``silent`` for one that does not. A
    name that is not listed is ``retired`` if it only has a saved size, ``misspelt`` if it differs
    from the ``listed_as`` name only in case or surrounding spaces, and otherwise ``unlisted``.
    """
    host_sources = [
        filter_timed_records(records).select("host", "sec"),
        profiles.select("host", lit(True).alias("listed")),
        saved_sizes.select("host", "size_bytes"),
    ]
    normalized_host = lower(trim("host")).alias("spelling")
    hosts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            host_sources,
        )
        .groupBy("host")
        .agg(
            F.max("sec").alias("last_sec"),
            (count("listed") > 0).alias("listed"),
            F.max("size_bytes").alias("saved_bytes"),
        )
        .select("*", normalized_host)
    )
    inventory_names = profiles.groupBy(normalized_host).agg(
        F.min("host").alias("namesake")
    )
    is_listed = col("listed")
    is_reporting = isnotnull("last_sec")
    finding = (
        when(is_listed & is_reporting, "ok")
        .when(is_listed, "silent")
        .when(~is_reporting, "retired")
        .when(isnotnull("namesake"), "misspelt")
        .otherwise("unlisted")
    )
    return hosts.join(inventory_names, "spelling", "left").select(
        "host",
        finding.alias("finding"),
        when(is_listed, col("host")).otherwise(col("namesake")).alias("listed_as"),
        "last_sec",
        "saved_bytes",
    )


def compare_collection_paths(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare the coverage and values of the two collection paths per host and plugin.

    Each path is deduplicated to the latest record by arrival order for each series and second.
    """
    combined_records = records.withColumn("archived", lit(True)).unionByName(
        decode(messages).withColumn("archived", lit(False))
    )
    arrival_order = struct(*ARRIVAL_COLUMNS)
    latest_values = (
        filter_series_records(combined_records)
        .groupBy("sec", *SERIES_COLUMNS)
        .agg(
            max_by("metric_value", when(col("archived"), arrival_order)).alias(
                "recorded"
            ),
            max_by("metric_value", when(~col("archived"), arrival_order)).alias("sent"),
        )
    )
    record_value = col("recorded")
    message_value = col("sent")
    return latest_values.groupBy("host", "plugin").agg(
        count_if(message_value.isNull()).alias("only_in_records"),
        count_if(record_value.isNull()).alias("only_in_messages"),
        count_if(record_value == message_value).alias("agreeing"),
        count_if(record_value != message_value).alias("differing"),
        F.max(F.abs(record_value.cast("decimal(19)") - message_value))
        .cast("double")
        .alias("max_difference"),
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that are missing from the inventory, misspelt, not reporting, or retired with stale state."""
    saved_sizes = read_table(spark, data_dir, "saved_sizes")
    return reconcile_hosts(
        read_records(spark, data_dir), read_profiles(spark, data_dir), saved_sizes
    )


def collection_path_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the consistency of the record archive and the raw topic before they are merged."""
    return compare_collection_paths(
        read_records(spark, data_dir), read_messages(spark, data_dir)
    )


# Equivalent DuckDB reference queries, used by the tests to verify the Spark results.

INVENTORY_RECONCILIATION_SQL = f"""
WITH reporting AS (
    SELECT host, max(sec) AS newest_sec FROM ({TIMED_RECORDS_SQL}) WHERE host IS NOT NULL GROUP BY host
), names AS (
    SELECT host, newest_sec, size_bytes, host IN (SELECT host FROM host_profiles) AS listed
    FROM reporting FULL JOIN host_profiles USING (host) FULL JOIN saved_sizes USING (host)
), matched AS (
    SELECT *, IF(listed, host, (
        SELECT min(p.host) FROM host_profiles p WHERE lower(trim(p.host, ' ')) = lower(trim(n.host, ' '))
    )) AS listed_as
    FROM names n
)
SELECT host,
    CASE WHEN listed THEN IF(newest_sec IS NULL, 'silent', 'ok') WHEN newest_sec IS NULL THEN 'retired'
         WHEN listed_as IS NULL THEN 'unlisted' ELSE 'misspelt' END AS finding,
    listed_as, newest_sec AS last_sec, size_bytes AS saved_bytes
FROM matched
"""

_LAST_VALUES_SQL = f"SELECT {', '.join(SERIES_COLUMNS)}, sec, arg_max(metric_value, arrival)::HUGEINT AS value"

COLLECTION_PATH_AGREEMENT_SQL = f"""
SELECT host, plugin, count(*) FILTER (m.value IS NULL) AS only_in_records,
    count(*) FILTER (r.value IS NULL) AS only_in_messages, count(*) FILTER (r.value = m.value) AS agreeing,
    count(*) FILTER (r.value != m.value) AS differing, max(abs(r.value - m.value))::DOUBLE AS max_difference
FROM ({_LAST_VALUES_SQL} FROM ({SERIES_RECORDS_SQL}) GROUP BY ALL) r
FULL JOIN ({_LAST_VALUES_SQL} FROM ({MESSAGE_RECORDS_SQL}) GROUP BY ALL) m USING ({", ".join(SERIES_COLUMNS)}, sec)
GROUP BY host, plugin
"""
