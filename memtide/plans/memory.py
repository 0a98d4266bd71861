"""Free memory time series analysis: spikes, trends, rollups, quantiles and gap filling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from memtide.functions.arithmetic import floor_div
from memtide.functions.records import is_usable
from memtide.functions.times import HOUR, MINUTE, explode_periods, period_start
from memtide.operators.lookup import with_rack
from memtide.operators.ordered import RangeAggregate, with_range_aggregates
from memtide.operators.readings import (
    FREE_MEMORY_SQL,
    RECORDED_SECONDS_SQL,
    get_controller_readings,
    get_free_memory_readings,
    filter_timed_records,
)
from memtide.session import new_work_folder
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_profiles, read_records
from memtide.sources.outputs import by_day, get_affected_days
from memtide.sources.tables import Table

_QUANTILES = {"p05_bytes": 0.05, "p50_bytes": 0.5, "p95_bytes": 0.95}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_ROLLUP_SCHEMA = (
    "host STRING, grain STRING, start_sec BIGINT, readings BIGINT, min_free_bytes BIGINT, "
    "max_free_bytes BIGINT, mean_free_bytes DOUBLE, last_free_bytes BIGINT, "
    "pressure_readings BIGINT, period_date DATE"
)


def find_spikes(
    readings: DataFrame, radius_s: int = 2, min_deviation_bytes: int = 2**32
) -> DataFrame:
    """Find outliers from the rolling median over +/- ``radius_s``, requiring at least two neighbours."""
    window_aggs = {
        "around": RangeAggregate(collect_list("free_bytes"), -radius_s, radius_s)
    }
    neighbour_count = size("around") - 1
    median = get(sort_array("around"), floor_div(neighbour_count, 2).cast("int"))
    return (
        with_range_aggregates(readings, ["host"], window_aggs)
        .select(
            "host",
            "sec",
            "free_bytes",
            median.alias("median_bytes"),
            neighbour_count.alias("neighbours"),
        )
        .filter(col("neighbours") >= 2)
        .filter(
            F.abs(_to_decimal("free_bytes") - col("median_bytes"))
            >= min_deviation_bytes
        )
    )


def find_downward_trends(
    readings: DataFrame, min_readings: int = 10, min_decline_per_s: int = 1_000_000
) -> DataFrame:
    """Find minutes with a declining least-squares trend and estimate the seconds until memory runs out.

    The sums are exact, so neither row order nor large epoch values affect the slope's precision.
    """
    x = pmod("sec", MINUTE).cast("smallint")
    y = _to_decimal("free_bytes")
    count = F.count("*")
    rise, run = col("rise"), col("run")
    return (
        readings.groupBy("host", period_start("sec", MINUTE).alias("minute_sec"))
        .agg(
            count.alias("readings"),
            (
                count.cast("tinyint") * F.sum(x * y)
                - F.sum(x).cast("smallint") * F.sum(y)
            ).alias("rise"),
            (count * F.sum(x * x) - F.sum(x) * F.sum(x)).alias("run"),
            max_by("free_bytes", "sec").alias("last_free_bytes"),
        )
        .filter(
            (col("readings") >= min_readings)
            & (rise < 0)
            & (rise <= -min_decline_per_s * run)
        )
        .withColumn("slope", rise.cast("double") / run)
        .select("host", "minute_sec", "readings", "slope", "last_free_bytes")
        .withColumn("seconds_left", greatest("last_free_bytes", lit(0)) / -col("slope"))
    )


def roll_up(readings: DataFrame, settings: ControlSettings = STANDARD) -> DataFrame:
    """Aggregate readings per host and UTC minute, then roll the minutes up into hours and days."""
    minute_stats = readings.groupBy(
        "host", period_start("sec", MINUTE).alias("minute_sec")
    ).agg(
        F.count("*").alias("readings"),
        F.min("free_bytes").alias("lowest"),
        F.max("free_bytes").alias("highest"),
        F.sum(_to_decimal("free_bytes")).alias("total"),
        max_by("free_bytes", "sec").alias("newest"),
        count_if(col("free_bytes") <= settings.pressure_bytes).alias("pressed"),
    )
    return (
        minute_stats.select("*", explode_periods("minute_sec"))
        .groupBy("host", "grain", "start_sec")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("lowest").alias("min_free_bytes"),
            F.max("highest").alias("max_free_bytes"),
            (F.sum("total").cast("double") / F.sum("readings")).alias(
                "mean_free_bytes"
            ),
            max_by("newest", "minute_sec").alias("last_free_bytes"),
            F.sum("pressed").alias("pressure_readings"),
        )
    )


def write_rollup(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the rollup partitions for the days covered by ``records`` and return the table."""
    table = Table(path, _ROLLUP_SCHEMA, ("host", "grain", "start_sec"), ["period_date"])
    summaries = by_day(
        roll_up(get_free_memory_readings(records)), "period_date", "start_sec"
    )
    table.replace(summaries, get_affected_days(table, filter_timed_records(records)))
    return table.read(records.sparkSession).drop("period_date")


def estimate_quantiles(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of free memory per rack and hour using mergeable sketches."""
    estimates = percentile_approx(
        "free_bytes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
    return (
        with_rack(readings, profiles)
        .groupBy("rack", period_start("sec", HOUR).alias("hour_sec"))
        .agg(F.count("*").alias("readings"), *quantiles)
    )


def forward_fill_gaps(records: DataFrame, max_age_s: int = 10) -> DataFrame:
    """Return both controller readings per second, forward-filling each for up to ``max_age_s``."""

    def last_valid_reading(col_name: str) -> RangeAggregate:
        timestamped_value = when(
            is_usable(col_name), struct("sec", col(col_name).alias("value"))
        )
        return RangeAggregate(last(timestamped_value, ignorenulls=True), -max_age_s, 0)

    window_aggs = {
        "free": last_valid_reading("free_bytes"),
        "df_used": last_valid_reading("df_used_bytes"),
        "next_sec": RangeAggregate(F.min("sec"), 1, max_age_s),
    }
    # Each row covers its own second and the missing ones until the next record or until a reading expires.
    fill_end_sec = least(
        col("next_sec") - 1, least("free.sec", "df_used.sec") + max_age_s
    )
    return (
        with_range_aggregates(get_controller_readings(records), ["host"], window_aggs)
        .dropna(subset=["free", "df_used"])
        .withColumn("sec", explode(sequence("sec", fill_end_sec)))
        .select(
            "host",
            "sec",
            col("free.value").alias("free_bytes"),
            col("df_used.value").alias("df_used_bytes"),
            (col("sec") - col("free.sec")).cast("int").alias("free_age_s"),
            (col("sec") - col("df_used.sec")).cast("int").alias("df_used_age_s"),
        )
    )


def free_memory_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated outlier readings that could trigger a spurious controller order."""
    return find_spikes(get_free_memory_readings(read_records(spark, data_dir)))


def memory_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a host's free memory declines steadily and estimate when it would run out."""
    return find_downward_trends(get_free_memory_readings(read_records(spark, data_dir)))


def memory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the minute, hour and day summaries of free memory."""
    return write_rollup(
        read_records(spark, data_dir), new_work_folder(spark, "memory-rollup")
    )


def free_memory_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate free memory quantiles per rack and hour to evaluate the controller's target."""
    readings = get_free_memory_readings(read_records(spark, data_dir))
    return estimate_quantiles(readings, read_profiles(spark, data_dir))


def readings_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-second feed with missing or delayed readings forward-filled from recent values."""
    return forward_fill_gaps(read_records(spark, data_dir))


def _to_decimal(col_name: str) -> Column:
    """Cast a 64-bit integer column to decimal so that sums and differences cannot overflow."""
    return col(col_name).cast("decimal(19)")


# Equivalent DuckDB reference queries, used by the tests to verify the Spark results.

FREE_MEMORY_SPIKES_SQL = f"""
WITH around AS (
    SELECT *, list_sort(list(free_bytes) OVER (
        PARTITION BY host ORDER BY sec RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS sorted
    FROM ({FREE_MEMORY_SQL})
)
SELECT host, sec, free_bytes, sorted[(len(sorted) + 1) // 2] AS median_bytes,
    (len(sorted) - 1)::INT AS neighbours
FROM around WHERE neighbours >= 2 AND abs(free_bytes - median_bytes) >= 4294967296
"""

MEMORY_TRENDS_SQL = f"""
WITH points AS (
    SELECT *, floor(sec / 60)::BIGINT * 60 AS minute_sec, sec - minute_sec AS x,
        free_bytes::HUGEINT AS y
    FROM ({FREE_MEMORY_SQL})
), minutes AS (
    SELECT host, minute_sec, count(*) AS readings,
        (count(*) * sum(x * y) - sum(x) * sum(y))
            / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS slope,
        arg_max(free_bytes, sec) AS last_free_bytes
    FROM points GROUP BY host, minute_sec
)
SELECT *, greatest(last_free_bytes, 0) / -slope AS seconds_left
FROM minutes WHERE readings >= 10 AND slope <= -1000000
"""

MEMORY_ROLLUP_SQL = f"""
SELECT host, grain, floor(sec / grain_s)::BIGINT * grain_s AS start_sec, count(*) AS readings,
    min(free_bytes) AS min_free_bytes, max(free_bytes) AS max_free_bytes,
    sum(free_bytes) / count(*) AS mean_free_bytes, arg_max(free_bytes, sec) AS last_free_bytes,
    count(*) FILTER (free_bytes <= 5686245888) AS pressure_readings
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS grain_s
    FROM ({FREE_MEMORY_SQL})
) GROUP BY 1, 2, 3
"""

# Sorted readings used to validate the estimates from free_memory_quantiles.
SORTED_RACK_READINGS_SQL = f"""
SELECT coalesce(p.rack, 'unknown') AS rack, floor(sec / 3600)::BIGINT * 3600 AS hour_sec,
    list(free_bytes ORDER BY free_bytes) AS sorted
FROM ({FREE_MEMORY_SQL}) LEFT JOIN host_profiles p USING (host) GROUP BY 1, 2
"""

READINGS_GAP_FILLED_SQL = f"""
WITH carried AS (
    SELECT host, sec + age AS at_sec, age, nullif(free_bytes, -1) AS free,
        nullif(df_used_bytes, -1) AS used
    FROM (SELECT *, unnest(range(11))::INT AS age FROM ({RECORDED_SECONDS_SQL}))
)
SELECT host, at_sec AS sec, arg_min(free, age) AS free_bytes, arg_min(used, age) AS df_used_bytes,
    min(age) FILTER (free IS NOT NULL) AS free_age_s,
    min(age) FILTER (used IS NOT NULL) AS df_used_age_s
FROM carried GROUP BY host, at_sec HAVING count(free) > 0 AND count(used) > 0
"""
