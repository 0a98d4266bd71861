"""Output tables shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, pmod, xxhash64

from memtide.functions.records import POSITION_COLUMNS
from memtide.functions.times import HOUR, arrival_second, period_start, utc_date
from memtide.sources.schemas import MESSAGE_SCHEMA, ORDER
from memtide.sources.tables import Table

# Spark coalesces shards that are too small for a file of their own, and splits those that are too large.
_SHARDS_PER_DAY = 32


class Quarantine:
    """Invalid messages with their original bytes and rejection reason, partitioned by arrival date.

    Pass a different ``schema`` to store other rows from a topic, such as typed records.
    """

    def __init__(self, path: str, schema: str = MESSAGE_SCHEMA):
        self._table = Table(
            path,
            f"{schema}, reason STRING, arrival_date DATE",
            POSITION_COLUMNS,
            ["arrival_date"],
        )

    def add(self, messages: DataFrame) -> None:
        """Insert the ``messages`` that have a ``reason`` and are not already quarantined."""
        self._table.append_new(self._rejected(messages), "msg_time")

    def append(self, messages: DataFrame) -> None:
        """Like ``add``, but defer deduplication to ``read`` so writes do not slow as the partition grows."""
        self._table.append(self._rejected(messages))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined messages, deduplicated."""
        return self._table.read(spark).distinct()

    @staticmethod
    def _rejected(messages: DataFrame) -> DataFrame:
        return messages.filter(isnotnull("reason")).withColumn(
            "arrival_date", utc_date(arrival_second())
        )


def orders_table(path: str) -> Table:
    """Return the eviction orders table, partitioned by UTC date."""
    return Table(path, f"signal_date DATE, {ORDER}", ("host", "sec"), ["signal_date"])


def get_affected_days(table: Table, df: DataFrame) -> list[str]:
    """Return the date partitions of ``table`` that a rerun over ``df`` must overwrite, based on ``sec``."""
    if not table.exists(df.sparkSession):
        return []
    return table.partitions_of(
        df.select(utc_date(col("sec")).alias(*table.partition_by))
    )


def by_day(df: DataFrame, date_column: str, epoch_column: str = "sec") -> DataFrame:
    """Add the UTC date of ``epoch_column`` and rebalance each day's rows into a few evenly sized files."""
    shard = pmod(xxhash64("host", period_start(epoch_column, HOUR)), _SHARDS_PER_DAY)
    rebalance_columns = {date_column: utc_date(col(epoch_column)), "_shard": shard}
    return (
        df.withColumns(rebalance_columns)
        .hint("rebalance", *rebalance_columns)
        .drop("_shard")
    )
