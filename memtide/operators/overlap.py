"""Group hosts by shared event seconds, using an exact similarity join that avoids comparing all pairs.

Two hosts are linked if they share at least two seconds, and these are at least a third of each
host's seconds. Three optimisations keep the cost roughly proportional to the number of actual links:

* Deduplication: hosts that differ only in which unshared seconds they have are equivalent. Only one
  representative is compared, and links among equivalent hosts are counted rather than enumerated.
* Prefix filtering: a host's most frequent seconds are excluded from candidate generation, as long as
  they are too few to form a link on their own. This keeps fleet-wide seconds from generating candidate
  pairs. See Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning".
* Blocking: hosts are assigned to blocks by their rarest shared second. Each candidate block pair is
  expanded into host pairs only within its task, which emits per-host counts and edges between groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from memtide.operators.components import component_roots
from memtide.operators.lookup import join_by_host
from memtide.session import checkpointed, get_shuffle_partitions, clear_partitioning

HOSTS_PER_BLOCK = 256
_BLOCKS_PER_SLICE = 64


def group_by_overlap(
    events: DataFrame, hosts_per_block: int = HOSTS_PER_BLOCK
) -> DataFrame:
    """Find the connected components of linked hosts, given distinct (``host``, ``sec``) rows.

    Returns:
        One row per host with its number of ``events`` and direct ``links``, the minimum host name in
        its group as ``group_host``, and ``group_size``.
    """
    events = checkpointed(_with_host_counts(checkpointed(events.select("host", "sec"))))
    hosts = checkpointed(_with_representatives(events))
    representatives = hosts.filter(col("host") == col("delegate")).select(
        "host", "events", "alike"
    )
    shared_events = checkpointed(
        join_by_host(events.filter("is_shared"), representatives).dropna()
    )
    members = checkpointed(_assign_blocks(shared_events, hosts_per_block))
    block_pairs = checkpointed(
        _candidate_block_pairs(
            join_by_host(
                _prefix_filter_events(shared_events), members.select("host", "block")
            )
        )
    )

    both_directions = stack(
        lit(2), "a.host", "b.host", "b.alike", "b.host", "a.host", "a.alike"
    )
    external_links = checkpointed(
        _find_linked_pairs(members.withColumn("root", col("host")), block_pairs)
        .select(both_directions.alias("delegate", "other", "others"))
        .groupBy("delegate")
        .agg(
            F.sum("others").alias("outside_links"), F.min("other").alias("least_other")
        )
    )
    # Edges to each host's minimum neighbour connect most of a group. A second pass finds the missing edges.
    roots = component_roots(
        external_links.select(col("delegate").alias("a"), col("least_other").alias("b"))
    )
    with_roots = members.join(roots.withColumnRenamed("node", "host"), "host", "left")
    cross_edges = _find_linked_pairs(
        with_roots.withColumn("root", coalesce("root", "host")), block_pairs
    ).select("a.root", "b.root")
    cross_edges = checkpointed(cross_edges.toDF("a", "b").distinct())
    if not cross_edges.isEmpty():
        roots = component_roots(cross_edges.union(roots))
    roots = roots.withColumnRenamed("node", "delegate")

    grouped = hosts.join(
        external_links.join(roots, "delegate", "left"), "delegate", "left"
    ).select(
        "host",
        "events",
        (col("alike") - 1 + zeroifnull("outside_links")).alias("links"),
        coalesce("root", "delegate").alias("group_host"),
    )
    group_sizes = grouped.groupBy("group_host").agg(count("*").alias("group_size"))
    return grouped.join(group_sizes, "group_host").select(
        *grouped.columns, "group_size"
    )


def _meets_overlap_threshold(shared_count: Column, event_count: Column) -> Column:
    return 3 * shared_count >= greatest(event_count, lit(6))


def _with_host_counts(events: DataFrame) -> DataFrame:
    """Add ``crowd``, the number of hosts with an event in the same second, and an ``is_shared`` flag."""
    host_counts = events.groupBy("sec").agg(count("*").alias("crowd"))
    return events.join(host_counts, "sec").withColumn("is_shared", col("crowd") > 1)


def _with_representatives(events: DataFrame) -> DataFrame:
    """Return each host's ``events`` count, representative (``delegate``) and equivalence class size (``alike``).

    Equivalent hosts have the same event count and the same shared seconds, compared by a 128-bit
    fingerprint, so they are all linked. A host with too few shared seconds for any link is a singleton.
    """
    hashes = (xxhash64(lit(seed), "sec") for seed in ("left", "right"))
    fingerprint = [bit_xor(when(col("is_shared"), sec_hash)) for sec_hash in hashes]
    singleton_key = when(
        ~_meets_overlap_threshold(count_if("is_shared"), count("*")), col("host")
    )
    hosts = events.groupBy("host").agg(
        count("*").alias("events"),
        struct(count("*"), *fingerprint, singleton_key).alias("kind"),
    )
    equivalence_classes = hosts.groupBy("kind").agg(
        F.min("host").alias("delegate"), count("*").alias("alike")
    )
    return hosts.join(equivalence_classes, "kind").drop("kind")


def _assign_blocks(events: DataFrame, hosts_per_block: int) -> DataFrame:
    """Collect each host's shared ``secs`` and assign it a ``block`` based on the rarest one."""
    hosts = events.groupBy("host", "events", "alike").agg(
        collect_list("sec").alias("secs"), F.min(struct("crowd", "sec")).alias("anchor")
    )
    bucket = pmod(xxhash64("host"), ceil(col("anchor.crowd") / hosts_per_block))
    return hosts.withColumn("block", struct("anchor.sec", bucket.alias("part"))).drop(
        "anchor"
    )


def _find_linked_pairs(members: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Find distinct linked pairs (``a``, ``b``) that differ in ``root``, within each block pair's task."""
    host_struct = struct("host", "root", "events", "alike", "secs")
    left, right = (
        members.select(
            col("block").alias(f"{side}_block"), host_struct.alias(side)
        ).join(block_pairs, f"{side}_block")
        for side in "ab"
    )
    shared_count = size(array_intersect("a.secs", "b.secs"))
    # Block pairs are small but expensive to process, so fix the partition count to prevent coalescing by size.
    return (
        left.repartition(
            get_shuffle_partitions(members.sparkSession), "a_block", "b_block"
        )
        .join(right.hint("merge"), ["a_block", "b_block"])
        .filter("a.root != b.root AND (a_block != b_block OR a.host < b.host)")
        .filter(
            _meets_overlap_threshold(shared_count, greatest("a.events", "b.events"))
        )
    )


def _prefix_filter_events(events: DataFrame) -> DataFrame:
    """Keep events whose host has enough seconds of equal or higher frequency to form a link.

    The rarest second shared by two linked hosts passes this filter for both of them.
    """
    # Distinct frequencies sum to at most the n events, so a host's window has fewer than sqrt(2n) rows.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("host").orderBy(desc("crowd"))
    )
    histogram = (
        events.groupBy("host", "events", "crowd")
        .count()
        .withColumn("as_crowded", cumulative_count)
    )
    eligible = histogram.filter(
        _meets_overlap_threshold(col("as_crowded"), col("events"))
    )
    cutoffs = eligible.groupBy("host").agg(F.max("crowd").alias("largest_crowd"))
    return join_by_host(events, cutoffs).filter(col("crowd") <= col("largest_crowd"))


def _candidate_block_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct block pairs (``a_block`` <= ``b_block``) with an event in the same second."""
    block_seconds = checkpointed(events.select("sec", "block").distinct())
    slice_counts = block_seconds.groupBy("sec").agg(
        ceil(count("*") / _BLOCKS_PER_SLICE).alias("slices")
    )
    block_seconds = block_seconds.join(clear_partitioning(slice_counts), "sec")
    salted = block_seconds.withColumn("slice", pmod(xxhash64("block"), col("slices")))
    replicated = block_seconds.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    return (
        salted.withColumnRenamed("block", "a_block")
        .repartition(get_shuffle_partitions(events.sparkSession), "sec", "slice")
        .join(
            replicated.withColumnRenamed("block", "b_block").hint("merge"),
            ["sec", "slice"],
        )
        .filter("a_block <= b_block")
        .select("a_block", "b_block")
        .distinct()
    )
