"""Process text in Python workers using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20

# Maps a batch of texts to its result columns.
Measure = Callable[[list[bytes]], Sequence]


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to bytes, which may not be valid UTF-8. Nulls become empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def slice_by_bytes(*texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split the ``texts`` columns into contiguous row slices of at most ``limit`` bytes plus one row."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def annotate_documents(
    docs: DataFrame,
    make_annotator: Callable[[], Measure],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text``, replacing any columns with the same names.

    ``make_annotator`` is called once per task. Only the text leaves the JVM, and there is no shuffle.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotate = make_annotator()
        for texts in batches:
            for rows in slice_by_bytes(texts, limit=batch_bytes):
                yield pa.record_batch(
                    list(annotate(texts[rows].to_pylist())), schema=arrow_schema
                ).to_struct_array()

    @arrow_udf(StructType.fromDDL(schema))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from annotate_batches(batches)
        # The worker is reused by other tasks, which cannot use memory retained in Arrow's pools.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Filters cannot be pushed down through a generator, so they never cause the UDF to be evaluated twice.
    return docs.drop(*arrow_schema.names).select(
        "*", inline(array(annotate_udf(to_utf8_bytes())))
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)
