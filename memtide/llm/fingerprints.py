"""Document fingerprints: bottom-k sketches of word shingles, using only column expressions.

A sketch holds the ``k`` smallest distinct hashes of a set, in ascending order. They are a uniform
sample of the set, and sketches can be merged to get the sketch of a union. A set of fewer than
``k`` shingles is stored in full, so all estimates for such sets are exact.

See Broder, "On the resemblance and containment of documents", and Beyer et al., "On synopses for
distinct-value estimation under multiset operations".
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from memtide.llm.corpus import split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full text.

    A text shorter than a shingle counts as one shingle. A null, empty or blank text has an empty sketch.
    """

    def hash_shingles(hashes: Column) -> Column:
        starts = F.slice(
            hashes, 1, greatest(size(hashes) - (shingle_words - 1), lit(1))
        )
        offsets = range(1, shingle_words)
        return transform(
            starts,
            lambda first, i: xxhash64(first, *(get(hashes, i + j) for j in offsets)),
        )

    word_hashes = transform(split_words(text), lambda word: xxhash64(word))
    return _bottom_k(_evaluate_once(word_hashes, hash_shingles), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge the sketches of two sets into the sketch of their union."""
    return _bottom_k(concat(left, right), k)


def estimate_distinct_count(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    range_fraction = (get(sketch_col, k - 1).cast("double") + 2.0**63) / 2.0**64
    return when(size(sketch_col) < k, size(sketch_col).cast("double")).otherwise(
        (k - 1) / range_fraction
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sets give 1."""
    return _shared_fraction(array_union(left, right), left, right, k)


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of ``part`` contained in ``whole``. An empty part gives 1.

    The result is null if ``whole`` is so much larger that its sketch covers no hash of ``part``.
    """
    return _shared_fraction(part, part, whole, k)


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(
        transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's ``sketch`` and estimated ``n_shingles``, replacing any columns with those names.

    Keeps all rows, including duplicates, reads only ``text``, and requires no shuffle.
    """
    sketched = docs.withColumn("sketch", sketch(col("text"), k, shingle_words))
    return sketched.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate to one ``sketch`` and ``n_shingles`` per group, such as a book's chapters or a source.

    Null keys form a group, and a null sketch is treated as empty. Hashes are deduplicated before the
    shuffle, and each task then emits at most ``k`` hashes per group, regardless of the group's size.
    """
    hashes = sketches.select(
        struct(*group_cols).alias("group"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    smallest = hashes.withColumn("place", rank).filter(col("place") <= k)
    merged = smallest.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select(
        "group.*",
        "sketch",
        estimate_distinct_count(col("sketch"), k).alias("n_shingles"),
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _shared_fraction(sample: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``sample`` found in both sets, within the hash range both sketches cover."""
    threshold = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    n_in_range = _evaluate_once(
        threshold, lambda limit: size(F.filter(sample, lambda value: value <= limit))
    )
    n_shared = size(array_intersect(left, right))
    return when(size(sample) == 0, 1.0).otherwise(try_divide(n_shared, n_in_range))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it for every element of an array."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]
