"""Approximate nearest-neighbour search by cosine, using inverted lists (IVF) and adaptive dimension scans.

Each query scans its nearest list first. Those results bound the distance to its neighbours, which
lets scans of the remaining lists prune most candidates after a few dimensions. Long lists are split
into cells, and each cell's queries into blocks, to limit the rows and queries per task. A cell is
replicated once per query block and skipped if no query probes it.

Vectors that are null, zero, or contain a null or non-finite component are excluded, as are rows with
a null id and vectors whose dimension differs from the most common one. Duplicate ids resolve to the
lexicographically smallest vector. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from memtide.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    positions_in_segments,
)
from memtide.llm.corpus import read_embeddings
from memtide.llm.dimension_scan import DimensionScan, normalize_rows
from memtide.llm.vector_lists import VectorLists, fit_lists
from memtide.session import checkpointed, clear_partitioning
from memtide.sources.tables import create_empty_df

NEIGHBOURS = 5
SAMPLE_ROWS = 32_768
TARGET_RECALL = 0.98

ROWS_PER_CELL = 8192
QUERIES_PER_BLOCK = 8192
MAX_BROADCAST_CELLS = 2_000_000
_QUERIES_AT_ONCE = 256

_FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class VectorIndex:
    """An index for ``k``-nearest-neighbour search.

    Attributes:
        k: The number of neighbours.
        lists: The fitted rotation and centroids, or None if there are no vectors.
        sizes: The number of rows in each list.
        rows: ``cell``, ``vec_id``, the original ``embedding`` and the ``rotated`` unit vector.
    """

    k: int
    lists: VectorLists | None
    sizes: np.ndarray
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid ``embedding`` by its ``vec_id``.

    The lists are fitted on a hash-based sample of at most ``sample_rows`` rows. Ties go to smaller ids,
    so keeping only the first ``k + 1`` copies of an identical vector does not change any result.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[
        0
    ]
    if dimensions is None:
        return VectorIndex(k, None, np.zeros(0, np.int64), valid_vectors)
    copy_number = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    numbered = _deduplicate_by_id(valid_vectors, dimensions).withColumn(
        "copy", copy_number
    )
    rows = checkpointed(numbered.filter(col("copy") <= k + 1).drop("copy"))

    n_rows = rows.count()
    id_hash = xxhash64(lit(seed), "vec_id")
    downsampled = rows.filter(pmod(id_hash, lit(max(1, n_rows // sample_rows))) == 0)
    sample = downsampled.orderBy(id_hash).limit(sample_rows)
    lists = fit_lists(
        _to_matrix(sample.toArrow()["embedding"], dimensions),
        math.isqrt(n_rows),
        k,
        recall,
        seed,
    )

    @arrow_udf("list BIGINT, rotated ARRAY<FLOAT>")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        rotated = lists.rotate(_to_matrix(embeddings, dimensions))
        nearest = (rotated @ lists.centroids.T).argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(nearest), pa.array(list(rotated))], ["list", "rotated"]
        )

    assigned = checkpointed(rows.select("*", inline(F.array(assign_list("embedding")))))
    list_counts = dict(assigned.groupBy("list").count().collect())
    sizes = np.array(
        [list_counts.get(list_id, 0) for list_id in range(len(lists.centroids))]
    )
    cell_offsets = from_json(
        lit(str(lengths_to_offsets(_cells_per_list(sizes)).tolist())), "ARRAY<BIGINT>"
    )
    start, end = (
        get(cell_offsets, (col("list") + step).cast("int")) for step in (0, 1)
    )
    cell = start + pmod(F.hash("vec_id"), end - start)
    return VectorIndex(
        k,
        lists,
        sizes,
        assigned.select(cell.alias("cell"), "vec_id", "embedding", "rotated"),
    )


def search(
    index: VectorIndex, queries: DataFrame, scan: DimensionScan = DimensionScan()
) -> DataFrame:
    """Find the approximate nearest neighbours of each query, excluding the row with the query's own id.

    Returns:
        ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
        original vectors in double precision. Ties go to the smaller id. A query gets all rows if
        there are fewer than ``k``, so an empty index returns no rows.
    """
    if index.lists is None:
        return _rank_top_k(create_empty_df(queries.sparkSession, _FOUND), index.k)
    valid_queries = checkpointed(
        _deduplicate_by_id(_filter_valid_vectors(queries), index.lists.dimensions).toDF(
            "query_id", "embedding"
        )
    )
    routed = _route_queries(valid_queries, index)
    scan_cell = _make_cell_scanner(index.lists, index.k, scan)
    n_cells = _cells_per_list(index.sizes).sum()

    def probe(bounded_queries: DataFrame, route_col: str) -> DataFrame:
        cell = explode(route_col).alias("cell")
        probes = bounded_queries.select(cell, "query_id", "embedding", "bound")
        query_blocks, cells = _assign_blocks(
            probes, index.rows, _block_counts(routed.select(cell), n_cells)
        )
        cogrouped = query_blocks.groupBy("cell", "block").cogroup(
            cells.groupBy("cell", "block")
        )
        return cogrouped.applyInArrow(scan_cell, _FOUND)

    initial_hits = checkpointed(
        _rank_top_k(probe(routed.withColumn("bound", lit(math.inf)), "home"), index.k)
    )
    squared_distance = 2 - 2 * col("score")
    bounds = initial_hits.filter(col("rank") == index.k).select(
        "query_id", squared_distance.alias("bound")
    )
    remaining_hits = probe(
        routed.join(bounds, "query_id", "left").fillna(math.inf, "bound"), "away"
    )
    return _rank_top_k(initial_hits.drop("rank").unionByName(remaining_hits), index.k)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_embeddings(spark, data_dir)
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    matching_vectors = vectors.filter(size("embedding") == dimensions)
    return matching_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _cells_per_list(sizes: np.ndarray) -> np.ndarray:
    """Return each list's cell count, capping cell size at ``ROWS_PER_CELL`` and twice the mean list size."""
    return -(-sizes // min(ROWS_PER_CELL, math.ceil(2 * sizes.mean())))


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(-1, dimensions)


def _route_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Add the cells of each query's nearest list as ``home``, and those of its other probed lists as ``away``."""
    lists = index.lists
    sizes = index.sizes
    k = index.k
    n_cells = _cells_per_list(sizes)
    cell_offsets = lengths_to_offsets(n_cells)

    def get_cells(list_ids: np.ndarray) -> np.ndarray:
        return np.repeat(
            cell_offsets[list_ids], n_cells[list_ids]
        ) + positions_in_segments(n_cells[list_ids])

    def route_query(similarities: np.ndarray) -> dict[str, np.ndarray]:
        order = np.argsort(-similarities, kind="stable")
        min_probes = np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1
        return {
            "home": get_cells(order[:1]),
            "away": get_cells(order[1 : max(lists.probes, min_probes)]),
        }

    @arrow_udf("home ARRAY<BIGINT>, away ARRAY<BIGINT>")
    def route_batch(embeddings: pa.Array) -> pa.Array:
        rotated = lists.rotate(_to_matrix(embeddings, lists.dimensions))
        return pa.array([route_query(lists.centroids @ query) for query in rotated])

    return queries.select("*", inline(F.array(route_batch("embedding"))))


def _block_counts(probes: DataFrame, n_cells: int) -> DataFrame:
    """Count the query ``blocks`` per probed cell. With few cells, broadcast to avoid shuffling vectors."""
    counts = probes.groupBy("cell").agg(
        ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
    )
    return (
        broadcast(counts)
        if n_cells <= MAX_BROADCAST_CELLS
        else clear_partitioning(counts).hint("merge")
    )


def _assign_blocks(
    probes: DataFrame, rows: DataFrame, block_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell's queries into blocks and replicate its rows for every ``block``."""
    query_block = pmod(xxhash64("query_id"), col("blocks"))
    all_blocks = explode(sequence(lit(0).cast("bigint"), col("blocks") - 1))
    return tuple(
        df.join(block_counts, "cell").withColumn("block", block).drop("blocks")
        for df, block in ((probes, query_block), (rows, all_blocks))
    )


def _make_cell_scanner(lists: VectorLists, k: int, scan: DimensionScan):
    """Return a function that finds the top ``k`` rows of a cell for each query in a block."""
    schema = ddl_to_arrow_schema(_FOUND)

    def iter_top_k(
        queries: pa.Table, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        vec_ids = rows["vec_id"].to_numpy()
        unit_vectors = normalize_rows(_to_matrix(rows["embedding"], lists.dimensions))
        blocks = scan.column_blocks(_to_matrix(rows["rotated"], lists.dimensions))
        for batch in queries.to_batches(_QUERIES_AT_ONCE):
            query_vectors = _to_matrix(batch["embedding"], lists.dimensions)
            query_ids, unit_queries = batch["query_id"].to_numpy(), normalize_rows(
                query_vectors
            )
            rotated = scan.column_blocks(lists.rotate(query_vectors))
            # Fetch k + 1 because the results may include the query's own row.
            query_idx, row_idx = scan.nearest(
                rotated, batch["bound"].to_numpy(), blocks, k + 1
            )
            not_self = query_ids[query_idx] != vec_ids[row_idx]
            query_idx, row_idx = query_idx[not_self], row_idx[not_self]
            scores = sum(
                unit_queries[query_idx, dim] * unit_vectors[row_idx, dim]
                for dim in range(lists.dimensions)
            )
            order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
            top_k = order[positions_in_segments(np.bincount(query_idx)) < k]
            yield query_ids[query_idx[top_k]], vec_ids[row_idx[top_k]], scores[top_k]

    def scan_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not (queries.num_rows and rows.num_rows):
            return schema.empty_table()
        return pa.table(
            list(map(np.concatenate, zip(*iter_top_k(queries, rows)))), schema=schema
        )

    return scan_cell


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
