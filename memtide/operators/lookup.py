"""Enrich rows with per-host attributes from the inventory or saved state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from memtide.operators.ordered import CHUNK_SECONDS, chunk_index
from memtide.session import fits_broadcast

# Number of salt buckets per host when the host table is too large to broadcast.
_SALT_BUCKETS = 64


def join_by_host(df: DataFrame, hosts: DataFrame, time_col: str = "sec") -> DataFrame:
    """Left join ``df`` with a lookup table that has one row per host.

    Spark broadcasts the table if it is small enough. Otherwise the join key is salted by the
    epoch seconds in ``time_col``, so that a host with a long history does not skew the join.
    """
    if fits_broadcast(hosts):
        return df.join(hosts, "host", "left")
    salted = df.withColumn(
        "_salt", pmod(chunk_index(col(time_col), CHUNK_SECONDS), _SALT_BUCKETS)
    )
    replicated_hosts = hosts.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_hosts.hint("merge"), ["host", "_salt"], "left").drop(
        "_salt"
    )


def with_rack(df: DataFrame, profiles: DataFrame, time_col: str = "sec") -> DataFrame:
    """Add each host's ``rack``, defaulting to ``unknown`` if it is missing from the inventory."""
    return join_by_host(df, profiles.select("host", "rack"), time_col).fillna(
        "unknown", "rack"
    )
