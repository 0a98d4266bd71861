"""Series-level reports: catalogue, reporting gaps, value conflicts, counter rates and cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from memtide.functions.bitsets import bitmask_agg, bitmask_values, word_index
from memtide.functions.records import (
    ARRIVAL_COLUMNS,
    CONTROLLER_READINGS,
    SERIES_COLUMNS,
    latest_by_arrival,
    supplies,
)
from memtide.functions.times import MINUTE, explode_periods, period_start
from memtide.operators.ordered import (
    Measure,
    chunk_index,
    with_preceding,
    with_previous,
)
from memtide.operators.readings import SERIES_RECORDS_SQL, filter_series_records
from memtide.session import checkpointed
from memtide.sources.dataset import read_records

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Maximum offset range covered by each set used to deduplicate records.
_OFFSETS_PER_SET = 2**18

# Maximum number of 64-bit hashes to broadcast to the executors.
MAX_BROADCAST_SLOTS = 2_000_000


def find_reporting_gaps(records: DataFrame) -> DataFrame:
    """Find consecutive samples of a series that are more than twice its reporting interval apart.

    A first pass over bitmasks of the reported seconds finds all candidate gaps. The records for a
    gap's start second are looked up only if the series changed its interval around that time.
    """
    samples = filter_series_records(records).select(
        *ARRIVAL_COLUMNS,
        *SERIES_COLUMNS,
        "sec",
        greatest("interval_s", lit(1)).alias("interval_s"),
    )
    gaps = checkpointed(_find_candidate_gaps(samples))
    ambiguous_hashes = gaps.filter(col("shortest_s") != col("longest_s")).select(
        _series_second_hash()
    )
    intervals = _distinct_records_for_hashes(samples, ambiguous_hashes).groupBy(
        "sec", *SERIES_COLUMNS
    )
    return (
        gaps.join(
            intervals.agg(latest_by_arrival("interval_s").alias("interval_s")),
            ["sec", *SERIES_COLUMNS],
            "left",
        )
        .withColumn("interval_s", coalesce("interval_s", "shortest_s"))
        .filter(col("gap_s") > 2 * col("interval_s"))
        .select(
            *SERIES_COLUMNS,
            col("sec").alias("from_sec"),
            "to_sec",
            "gap_s",
            "interval_s",
        )
    )


def find_conflicts(records: DataFrame) -> DataFrame:
    """Find seconds in which a series has conflicting values, and report the value that arrived last.

    Conflicts are rare, so a hash-based prefilter finds them all and leaves few rows for the exact pass.
    """
    samples = filter_series_records(records).select(
        *ARRIVAL_COLUMNS, *SERIES_COLUMNS, "sec", "metric_value"
    )
    min_value = F.min("metric_value")
    max_value = F.max("metric_value")
    candidates = (
        samples.groupBy(_series_second_hash())
        .agg((min_value < max_value).alias("differs"))
        .filter("differs")
    )
    return (
        _distinct_records_for_hashes(samples, checkpointed(candidates.select("slot")))
        .groupBy(*SERIES_COLUMNS, "sec")
        .agg(
            count("*").alias("records"),
            count_distinct("metric_value").alias("distinct_values"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            latest_by_arrival("metric_value").alias("kept_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def catalogue_series(records: DataFrame) -> DataFrame:
    """Return one row per series with its counts, time range and latest record.

    About a minute of each series is pre-aggregated into one row before the shuffle, with its seconds
    stored as a bitmask and its offsets as a set.
    """
    offset_chunk = chunk_index(col("msg_offset"), _OFFSETS_PER_SET)
    # This is a sort-based aggregation. A leading hash key avoids most comparisons of the five labels.
    partial_aggs = (
        filter_series_records(records)
        .groupBy(
            xxhash64(*SERIES_COLUMNS),
            word_index("sec").alias("word"),
            "msg_partition",
            offset_chunk,
            *SERIES_COLUMNS,
        )
        .agg(
            size(collect_set("msg_offset")).alias("records"),
            bitmask_agg("sec").alias("mask"),
            F.min("sec").alias("first_sec"),
            F.max(
                struct("sec", *ARRIVAL_COLUMNS, "metric_value", "dstypes", "interval_s")
            ).alias("newest"),
        )
    )
    merge_exprs = [
        F.sum("records").alias("records"),
        F.min("first_sec").alias("first_sec"),
        F.max("newest").alias("newest"),
    ]
    return (
        partial_aggs.groupBy("word", *SERIES_COLUMNS)
        .agg(bit_count(bit_or("mask")).alias("seconds"), *merge_exprs)
        .groupBy(*SERIES_COLUMNS)
        .agg(F.sum("seconds").alias("seconds_seen"), *merge_exprs)
        .select(
            *SERIES_COLUMNS,
            "records",
            "seconds_seen",
            "first_sec",
            col("newest.sec").alias("last_sec"),
            col("newest.metric_value").alias("newest_value"),
            "newest.dstypes",
            "newest.interval_s",
            supplies(*CONTROLLER_READINGS).alias("feeds_controller"),
        )
    )


def derive_rates(records: DataFrame) -> DataFrame:
    """Compute each counter's increase and rate since its previous sample, treating a decrease as a reset."""
    latest_values = (
        filter_series_records(records.filter(col("dstypes").isin("derive", "counter")))
        .groupBy("sec", *SERIES_COLUMNS)
        .agg(latest_by_arrival("metric_value").alias("value"))
    )
    is_reset = col("value") < col("previous.value")
    return (
        with_previous(latest_values, SERIES_COLUMNS, ["value"])
        .filter(isnotnull("previous"))
        .select(
            *SERIES_COLUMNS,
            "sec",
            (col("sec") - col("previous.sec")).alias("elapsed_s"),
            is_reset.alias("is_reset"),
            when(~is_reset, try_subtract("value", "previous.value")).alias("increase"),
        )
        .withColumn("per_second", col("increase") / col("elapsed_s"))
    )


def estimate_active_series(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct hosts and series per UTC minute, hour and day.

    HyperLogLog sketches are built once at minute grain, then merged into hours and days.
    """
    key_hashes = {"hosts": xxhash64("host"), "series": xxhash64(*SERIES_COLUMNS)}
    sketches = [
        hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes
    ]
    return (
        filter_series_records(records)
        .groupBy(period_start("sec", MINUTE).alias("minute_sec"))
        .agg(count("*").alias("records"), *sketches)
        .select("*", explode_periods("minute_sec"))
        .groupBy("grain", "start_sec")
        .agg(F.sum("records").alias("records"), *estimates)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a series missed its reporting interval."""
    return find_reporting_gaps(read_records(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds in which arrival order determines which value of a series the monitor uses."""
    return find_conflicts(read_records(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series in the feed and flag those used by the controller."""
    return catalogue_series(read_records(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cumulative CPU, disk and network counters to per-second rates."""
    return derive_rates(read_records(spark, data_dir))


def distinct_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active hosts and series per minute, hour and day to size the monitor's state."""
    return estimate_active_series(read_records(spark, data_dir))


def _series_second_hash() -> Column:
    return xxhash64("sec", *SERIES_COLUMNS).alias("slot")


def _distinct_records_for_hashes(records: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return distinct records whose (series, second) hash is in ``hashes``. Collisions only add extra rows."""

    def semi_join_on_hash(df: DataFrame, join_keys: DataFrame) -> DataFrame:
        return (
            df.select("*", _series_second_hash())
            .join(join_keys, "slot", "left_semi")
            .drop("slot")
        )

    hash_count = hashes.count()
    if hash_count == 0:
        return records.limit(0)
    if hash_count <= MAX_BROADCAST_SLOTS:
        return semi_join_on_hash(records, broadcast(hashes)).distinct()
    # Deduplicate before the sort-merge join to avoid skew: all copies of a record would go to one task.
    return semi_join_on_hash(records.distinct(), hashes.hint("merge"))


def _find_candidate_gaps(samples: DataFrame) -> DataFrame:
    """Find each ``sec`` of a series followed by a gap of over twice the minimum interval in its bitmask word."""
    bitmask_words = samples.groupBy(
        word_index("sec").alias("word"), *SERIES_COLUMNS
    ).agg(
        bitmask_agg("sec").alias("mask"),
        F.min("sec").alias("first_sec"),
        F.min("interval_s").alias("shortest_s"),
        F.max("interval_s").alias("longest_s"),
    )
    next_word_measures = {"next_word_sec": Measure.min(col("first_sec"))}
    next_secs = concat(F.slice("secs", 2, size("secs")), array("next_word_sec"))
    return (
        with_preceding(
            checkpointed(bitmask_words),
            SERIES_COLUMNS,
            -col("word"),
            next_word_measures,
        )
        .withColumn("secs", bitmask_values("word", "mask"))
        .select("*", inline(arrays_zip("secs", next_secs)).alias("sec", "to_sec"))
        .withColumn("gap_s", col("to_sec") - col("sec"))
        .filter(col("gap_s") > 2 * col("shortest_s"))
        .select(*SERIES_COLUMNS, "sec", "to_sec", "gap_s", "shortest_s", "longest_s")
    )


# Equivalent DuckDB reference queries, used by the tests to verify the Spark results.

_LABELS = ", ".join(SERIES_COLUMNS)

REPORTING_GAPS_SQL = f"""
WITH seconds AS (
    SELECT {_LABELS}, sec, greatest(arg_max(interval_s, arrival), 1) AS interval_s
    FROM ({SERIES_RECORDS_SQL}) GROUP BY ALL
)
SELECT {_LABELS}, sec AS from_sec, lead(sec) OVER (PARTITION BY {_LABELS} ORDER BY sec) AS to_sec,
    to_sec - sec AS gap_s, interval_s
FROM seconds QUALIFY gap_s > 2 * interval_s
"""

CONFLICTING_READINGS_SQL = f"""
SELECT {_LABELS}, sec, count(*) AS records, count(DISTINCT metric_value) AS distinct_values,
    min(metric_value) AS min_value, max(metric_value) AS max_value,
    arg_max(metric_value, arrival) AS kept_value
FROM (SELECT DISTINCT * FROM ({SERIES_RECORDS_SQL})) GROUP BY ALL HAVING distinct_values > 1
"""

SERIES_CATALOG_SQL = f"""
SELECT {_LABELS}, count(*) AS records, count(DISTINCT sec) AS seconds_seen, min(sec) AS first_sec,
    max(sec) AS last_sec, last(metric_value ORDER BY sec, arrival) AS newest_value,
    last(dstypes ORDER BY sec, arrival) AS dstypes,
    last(interval_s ORDER BY sec, arrival) AS interval_s,
    (plugin, type_instance) IN (('memory', 'free'), ('df', 'used')) AS feeds_controller
FROM (SELECT DISTINCT * FROM ({SERIES_RECORDS_SQL})) GROUP BY {_LABELS}
"""

COUNTER_RATES_SQL = f"""
WITH seconds AS (
    SELECT {_LABELS}, sec, arg_max(metric_value, arrival) AS value
    FROM ({SERIES_RECORDS_SQL}) WHERE dstypes IN ('derive', 'counter') GROUP BY ALL
), steps AS (
    SELECT *, sec - lag(sec) OVER w AS elapsed_s, value - lag(value) OVER w AS change
    FROM seconds WINDOW w AS (PARTITION BY {_LABELS} ORDER BY sec)
)
SELECT {_LABELS}, sec, elapsed_s, change < 0 AS is_reset, IF(change < 0, NULL, change) AS increase,
    increase / elapsed_s AS per_second
FROM steps WHERE elapsed_s IS NOT NULL
"""

# Exact counts used to validate the estimates from distinct_series_counts.
EXACT_SERIES_COUNTS_SQL = f"""
SELECT grain, floor(sec / grain_s)::BIGINT * grain_s AS start_sec, count(*) AS records,
    count(DISTINCT host) AS hosts, count(DISTINCT ({_LABELS})) AS series
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS grain_s
    FROM ({SERIES_RECORDS_SQL})
) GROUP BY 1, 2
"""
