"""Detect memory pressure episodes and hosts that are under pressure concurrently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, stack, struct

from memtide.operators.lookup import with_rack
from memtide.operators.ordered import Measure, collapse_runs, with_preceding
from memtide.operators.overlap import group_by_overlap
from memtide.operators.readings import FREE_MEMORY_SQL, get_free_memory_readings
from memtide.session import checkpointed
from memtide.settings import STANDARD, ControlSettings
from memtide.sources.dataset import read_profiles, read_records


def find_episodes(
    readings: DataFrame, max_gap_s: int = 5, settings: ControlSettings = STANDARD
) -> DataFrame:
    """Sessionize each host's consecutive low-memory readings, splitting on gaps over ``max_gap_s``."""
    flagged = readings.withColumn(
        "pressed", col("free_bytes") <= settings.pressure_bytes
    )
    measures = {
        "readings": Measure.count(),
        "deepest": Measure.min(struct("free_bytes", "sec")),
    }
    return (
        collapse_runs(flagged, ["host"], "pressed", measures, max_gap_s)
        .filter("pressed")
        .select(
            "host",
            "start_sec",
            "end_sec",
            "readings",
            col("deepest.free_bytes").alias("min_free_bytes"),
            col("deepest.sec").alias("min_sec"),
        )
    )


def find_rack_peaks(episodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each rack's peak number of concurrent hosts under pressure and its seconds with two or more.

    Uses a sweep line over episode boundaries, so the cost is independent of episode duration.
    """
    rack_episodes = checkpointed(
        with_rack(
            episodes.select("host", "start_sec", "end_sec"), profiles, "start_sec"
        )
    )
    boundaries = stack(lit(2), "start_sec", lit(1), col("end_sec") + 1, lit(-1))
    deltas = (
        rack_episodes.select("rack", boundaries.alias("sec", "change"))
        .groupBy("rack", "sec")
        .agg(F.sum("change").alias("change"))
    )
    previous_host_count = col("before")
    host_count = previous_host_count + col("change")
    # -1 where an overlap starts and +1 where it ends, so sum(sec * sign) is the total overlap duration.
    overlap_sign = (previous_host_count >= 2).cast("int") - (host_count >= 2).cast(
        "int"
    )
    peaks = (
        with_preceding(
            deltas, ["rack"], col("sec"), {"before": Measure.sum(col("change"))}
        )
        .groupBy("rack")
        .agg(
            F.max(host_count).alias("peak_hosts"),
            min_by("sec", struct(-host_count, "sec")).alias("peak_sec"),
            F.sum(col("sec") * overlap_sign).alias("overlap_seconds"),
        )
    )
    counts = rack_episodes.groupBy("rack").agg(
        count("*").alias("episodes"), count_distinct("host").alias("hosts")
    )
    return counts.join(peaks, "rack")


def group_by_onsets(episodes: DataFrame, min_readings: int = 3) -> DataFrame:
    """Group hosts whose episodes of at least ``min_readings`` often start in the same second."""
    onsets = episodes.filter(col("readings") >= min_readings).withColumnRenamed(
        "start_sec", "sec"
    )
    return group_by_overlap(onsets).withColumnRenamed("events", "onsets")


def pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's memory pressure episodes with their time range and minimum free memory."""
    return find_episodes(get_free_memory_readings(read_records(spark, data_dir)))


def rack_pressure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hosts per rack are under pressure, and therefore evicting, at the same time."""
    return find_rack_peaks(
        pressure_episodes(spark, data_dir), read_profiles(spark, data_dir)
    )


def co_pressure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that come under pressure at the same time, such as nodes running the same job."""
    return group_by_onsets(pressure_episodes(spark, data_dir))


# Equivalent DuckDB reference queries, used by the tests to verify the Spark results.

PRESSURE_EPISODES_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(lag(free_bytes) OVER w > 5686245888 OR sec - lag(sec) OVER w > 5, true) AS opens
    FROM ({FREE_MEMORY_SQL}) WINDOW w AS (PARTITION BY host ORDER BY sec)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY sec) AS episode
    FROM flagged WHERE free_bytes <= 5686245888
)
SELECT host, min(sec) AS start_sec, max(sec) AS end_sec, count(*) AS readings,
    min(free_bytes) AS min_free_bytes, first(sec ORDER BY free_bytes, sec) AS min_sec
FROM numbered GROUP BY host, episode
"""

RACK_PRESSURE_PEAKS_SQL = f"""
WITH located AS (
    SELECT coalesce(p.rack, 'unknown') AS rack, host, start_sec, end_sec
    FROM ({PRESSURE_EPISODES_SQL}) LEFT JOIN host_profiles p USING (host)
), seconds AS (
    SELECT rack, sec, count(*) AS pressed
    FROM (SELECT rack, unnest(range(start_sec, end_sec + 1)) AS sec FROM located) GROUP BY ALL
)
SELECT * FROM (
    SELECT rack, count(*) AS episodes, count(DISTINCT host) AS hosts FROM located GROUP BY rack
) JOIN (
    SELECT rack, max(pressed) AS peak_hosts, first(sec ORDER BY pressed DESC, sec) AS peak_sec,
        count(*) FILTER (pressed >= 2) AS overlap_seconds
    FROM seconds GROUP BY rack
) USING (rack)
"""

CO_PRESSURE_GROUPS_SQL = f"""
WITH RECURSIVE starts AS MATERIALIZED (
    SELECT host, start_sec, count(*) OVER (PARTITION BY host) AS onsets
    FROM ({PRESSURE_EPISODES_SQL}) WHERE readings >= 3
), linked AS MATERIALIZED (
    SELECT a.host, b.host AS other
    FROM starts a JOIN starts b ON a.start_sec = b.start_sec AND a.host != b.host
    GROUP BY a.host, b.host
    HAVING count(*) >= 2 AND 3 * count(*) >= max(greatest(a.onsets, b.onsets))
), reached(host, other) AS (
    SELECT host, host FROM starts
    UNION
    SELECT r.host, l.other FROM reached r JOIN linked l ON r.other = l.host
)
SELECT host, onsets, (SELECT count(*) FROM linked l WHERE l.host = s.host) AS links,
    group_host, group_size
FROM (SELECT DISTINCT host, onsets FROM starts) s JOIN (
    SELECT host, min(other) AS group_host, count(*) AS group_size FROM reached GROUP BY host
) USING (host)
"""
