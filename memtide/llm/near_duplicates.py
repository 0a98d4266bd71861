"""Group near duplicates into classes, using Order MinHash for candidates and banded alignment to verify.

Buckets are never expanded into all pairs:

1. Exact duplicates are merged, so any number of copies share one sketch.
2. Each text is aligned with the pivot (most central text) of each of its buckets. This resolves a
   bucket of mutual near duplicates with a linear number of alignments.
3. A bucket that still spans several classes may contain a missed match. Its texts are regrouped by
   their rarest k-mers (prefix filtering), which keeps every match and prunes texts that only share a
   passage. Each new group is aligned with a growing number of pivots until one class is left in it.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from memtide.llm.batches import annotate_documents, slice_by_bytes, to_utf8_bytes
from memtide.llm.corpus import read_documents
from memtide.llm.order_minhash import OrderMinHash, hash_with_occurrence
from memtide.operators.components import component_roots
from memtide.session import checkpointed, clear_partitioning
from memtide.sources.dataset import ensure_min_parallelism

MAX_BROADCAST_IDS = 2_000_000

_BATCH_BYTES = 2**20
_PIVOT_GROWTH = 16
_MEMBERS_PER_TILE = 256


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of near duplicates.

    Null text is treated as empty, and all texts without words are duplicates. Rows with the same id
    share a class. Rows with a null id are not matched and get a null class. Every input row is
    returned, so empty input gives empty output. An existing ``class_id`` column is replaced.
    """
    nodes = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint").alias("node"), "text"
    )
    sketches = checkpointed(_compute_sketches(nodes, method))
    unique_sketches = checkpointed(
        sketches.groupBy("digest").agg(
            F.min("node").alias("node"), any_value("sketch").alias("sketch")
        )
    )
    exact_matches = sketches.select("digest", col("node").alias("a")).join(
        unique_sketches.select("digest", col("node").alias("b")), "digest"
    )

    members = checkpointed(_bucket_members(unique_sketches))
    candidate_ids = _broadcast_if_small(checkpointed(members.select("node").distinct()))
    texts = checkpointed(nodes.join(candidate_ids, "node", "left_semi").distinct())
    members = checkpointed(_with_bucket_pivots(members))
    edges = _aligned(members.select("pivot", "node"), texts, method)
    roots = component_roots(
        checkpointed(edges.union(exact_matches.select("a", "b").filter("a != b")))
    )

    unresolved = _mixed_bucket_members(_with_roots(members, roots))
    roots = _merge_linked_classes(
        _rarest_kmers(texts.join(unresolved, "node"), method), roots, texts, method
    )

    wrapped = docs.drop("class_id").select(
        struct("*").alias("doc"), col("doc_id").alias("node")
    )
    return _with_roots(wrapped, _broadcast_if_small(roots)).select(
        "doc.*", col("root").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each class, along with documents that have a null id.

    Rows are also deduplicated on ``doc_id`` and ``text``. All columns are preserved.
    """
    classified = near_duplicate_classes(
        docs.select("doc_id", "text", struct("*").alias("doc")), method
    )
    representatives = classified.filter(
        col("doc_id").eqNullSafe(col("class_id"))
    ).select("doc.*")
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        representatives
        if ids_are_unique
        else representatives.dropDuplicates(["doc_id", "text"])
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the representative to keep."""
    classified = near_duplicate_classes(
        ensure_min_parallelism(read_documents(spark, data_dir))
    )
    return classified.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("keep")
    )


def _compute_sketches(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch(texts: list[bytes]):
        sequences = list(method.sequences(texts))
        digests = [
            hashlib.blake2b(kmers, digest_size=16).digest() for kmers in sequences
        ]
        return digests, list(method.sketches(sequences))

    return annotate_documents(
        nodes, lambda: sketch, "digest BINARY, sketch ARRAY<BIGINT>", _BATCH_BYTES
    ).drop("text")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. ``company`` is the total size of a text's buckets."""
    entries = sketches.select("node", explode("sketch").alias("bucket"))
    shared = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return entries.join(clear_partitioning(shared), "bucket").select(
        "bucket", "node", centrality.alias("company")
    )


def _with_bucket_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot``, the member with the highest ``company``, with its other members."""
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("pivot")
    )
    return (
        members.join(clear_partitioning(pivots), "bucket")
        .filter("node != pivot")
        .drop("company")
    )


def _aligned(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the (``pivot``, ``node``) pairs verified as near duplicates, as columns ``a`` and ``b``."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["first"], batch["second"], limit=_BATCH_BYTES
            ):
                sequences = (
                    method.sequences(batch[side][row_slice].to_pylist())
                    for side in ("first", "second")
                )
                yield batch[row_slice].select(["a", "b"]).filter(
                    pa.array(map(method.are_near, *sequences))
                )

    # Join pivot texts last: rows are large by then, so Spark splits the skewed partitions of hot pivots.
    return (
        pairs.distinct()
        .toDF("a", "b")
        .join(
            texts.select(col("node").alias("b"), to_utf8_bytes().alias("second")).hint(
                "merge"
            ),
            "b",
        )
        .join(
            texts.select(col("node").alias("a"), to_utf8_bytes().alias("first")).hint(
                "merge"
            ),
            "a",
        )
        .mapInArrow(verify_pairs, "a BIGINT, b BIGINT")
    )


def _mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for the members of buckets that span multiple classes."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(clear_partitioning(mixed_buckets), "bucket")
        .select("node", "root")
        .distinct()
    )


def _rarest_kmers(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Select enough of each text's rarest k-mers that near duplicates in different classes share one.

    ``reach`` counts a k-mer and the text's more frequent ones. It bounds the overlap of any pair for
    which this is the rarest shared k-mer, so k-mers with a reach below the required overlap are dropped.
    """

    def extract_kmers(batch: list[bytes]):
        sequences = [
            hash_with_occurrence(kmers).view(np.int64)
            for kmers in method.sequences(batch)
        ]
        return sequences, [method.least_overlap(len(kmers)) for kmers in sequences]

    docs = checkpointed(
        annotate_documents(
            texts, lambda: extract_kmers, "kmers ARRAY<BIGINT>, needs INT"
        ).drop("text")
    )
    kmers = docs.select("node", "root", "needs", explode("kmers").alias("kmer"))
    cross_class = (
        kmers.groupBy("kmer")
        .agg(
            count("*").alias("texts"),
            (F.min("root") != F.max("root")).alias("contested"),
        )
        .filter("contested")
    )
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("texts"), "kmer"))
    ranked = kmers.join(clear_partitioning(cross_class), "kmer").select(
        "kmer", "node", "needs", rank.alias("reach")
    )
    return ranked.filter("reach >= needs")


def _merge_linked_classes(
    members: DataFrame, roots: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find all matches between classes that share a k-mer and return the updated component roots.

    Each pass picks pivots from outside a group's largest class, aligns them with the group and removes
    them from it. The pivot count starts small so that duplicates merge before all their pairs are compared.
    """
    draw = pmod(xxhash64("node"), lit(2**40)) / 2**40
    target_pivots = _PIVOT_GROWTH
    while True:
        members = checkpointed(_with_roots(members, roots))
        group_size = F.sum("count")
        groups = (
            members.groupBy("kmer", "root")
            .count()
            .groupBy("kmer")
            .agg(
                F.max(struct("count", "root")).root.alias("largest"),
                (group_size - F.max("count")).alias("outsiders"),
                ceil(group_size / _MEMBERS_PER_TILE).alias("tiles"),
            )
            .filter("outsiders > 0")
        )
        is_pivot = (col("root") != col("largest")) & (
            draw * col("outsiders") < target_pivots
        )
        unresolved = checkpointed(
            members.join(clear_partitioning(groups), "kmer").withColumn(
                "is_pivot", is_pivot
            )
        )
        if unresolved.isEmpty():
            return roots
        edges = checkpointed(_aligned(_pivot_pairs(unresolved), texts, method))
        if not edges.isEmpty():
            roots = component_roots(edges.union(roots))
        members = unresolved.filter("NOT is_pivot").select(
            "kmer", "node", "needs", "reach"
        )
        target_pivots *= _PIVOT_GROWTH


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each pivot with members of other classes that could overlap enough, salting the join by tile."""
    member = struct("node", "root", "needs", "reach", "is_pivot")
    all_tiles = explode(sequence(lit(0).cast("bigint"), col("tiles") - 1))
    pivots = members.filter("is_pivot").select(
        "kmer", all_tiles.alias("tile"), member.alias("pivot")
    )
    candidates = members.select(
        "kmer", pmod(F.hash("node"), "tiles").alias("tile"), member.alias("other")
    )
    return (
        pivots.join(candidates, ["kmer", "tile"])
        .filter(
            "pivot.root != other.root AND (NOT other.is_pivot OR pivot.node < other.node)"
        )
        .filter("least(pivot.reach, other.reach) >= greatest(pivot.needs, other.needs)")
        .select(col("pivot.node").alias("pivot"), "other.node")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a materialized table of ids if it is small, so that joining it does not shuffle text."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")
