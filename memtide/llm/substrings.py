"""Deduplicate passages that already appear in an earlier document, using level-wise window doubling.

A long word window can be a duplicate only if its prefix and suffix windows are. Short windows are
therefore counted first, and only duplicates are extended to twice the length, until no candidates
remain or the full length is reached. Longer duplicates are chains of full-length windows.

Documents are shuffled once, into blocks. At each level, a block queries a ``HashExchange`` for the
candidate hashes that also occur in other blocks. Each block requests a hash only once, and the exchange
merges requests in transit, so even a passage shared by a third of the corpus causes no task skew.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from memtide.llm.batches import BATCH_BYTES, ddl_to_arrow_schema, segment_sums
from memtide.llm.corpus import read_documents, split_words
from memtide.llm.hash_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    HashExchange,
    read_responses,
    read_sender_payload,
    unpack_bits,
)
from memtide.llm.words import Words, extend_windows
from memtide.session import get_shuffle_partitions

WINDOW_WORDS = 13
FIRST_LEVEL_WORDS = 4

_BLOCKS_PER_BUCKET = 4

_REMOVALS_SCHEMA = (
    "n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>, "
    "kept_text BINARY"
)


def remove_duplicate_spans(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int = BATCH_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows are taken from the original input and compared by 64-bit hash. Null or empty text has no
    words. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Every input row is returned, so empty input produces empty output.

    Args:
        docs_df: DataFrame with ``doc_id`` and ``text`` columns.
        window: Number of consecutive words that must match to count as a duplicate.
        first_level: Window length at which doubling starts. Affects performance only.
        block_bytes: Target text size per block. A task needs about 30 times this much memory.
        max_fan_out: Maximum number of rows that a block's hashes are split into. Like
            ``block_bytes``, it affects performance only.

    Returns:
        ``docs_df`` with these columns added or replaced: ``n_words``, ``n_removed``,
        ``removed_spans`` and ``kept_text``, which preserves the remaining words' whitespace.
    """
    if min(window, first_level) < 1:
        raise ValueError("window and first_level must be at least 1")
    lengths = [min(first_level, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs_df.sparkSession)
    n_blocks = max(n_partitions, text_bytes // block_bytes)
    exchange = HashExchange.over(
        max(n_partitions, n_blocks // _BLOCKS_PER_BUCKET), max_fan_out
    )

    removals_schema = ddl_to_arrow_schema(_REMOVALS_SCHEMA)
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    keyed_df = docs_df.drop(*removals_schema.names).select(
        block_id.alias("block"), struct("*").alias("doc")
    )
    blocks = keyed_df.groupBy("block")
    request_fn = partial(_build_requests, window=window, exchange=exchange)

    requests_df = blocks.applyInArrow(
        lambda rows: request_fn(_Block(rows, lengths[0])), REQUEST_SCHEMA
    )
    for length, next_length in zip(lengths, lengths[1:]):
        requests_df = _next_level(
            blocks, exchange.answered(requests_df), length, next_length, request_fn
        )

    deduped_df = blocks.cogroup(
        exchange.answered(requests_df).groupBy("sender")
    ).applyInArrow(
        lambda rows, responses: _remove_repeated_windows(
            rows, responses, window, removals_schema
        ),
        StructType([keyed_df.schema["doc"], *StructType.fromDDL(_REMOVALS_SCHEMA)]),
    )
    return deduped_df.select("doc.*", *removals_schema.names).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of its deduplicated text."""
    deduped_df = remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(array_join(split_words(col("kept_text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


class _Block:
    """A block of documents and its candidate duplicate windows at the current window length."""

    def __init__(self, rows: pa.Table, length: int):
        # Sort so that word positions are identical at every level, regardless of input row order.
        self.docs = docs = rows["doc"].combine_chunks().take(_stable_order(rows["doc"]))
        self.number = rows["block"][0].as_py()
        self.texts = (
            docs.field("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.words = Words(self.texts)
        self.length = length
        self.hashes = extend_windows(self.words.hashes(), 1, length)

        doc_ids = docs.field("doc_id").cast(pa.int64())
        word_counts = self.words.counts
        self.owners = np.repeat(doc_ids.fill_null(0).to_numpy(), word_counts)
        doc_ends = np.where(
            doc_ids.is_valid().to_numpy(zero_copy_only=False), self.words.offsets[1:], 0
        )
        self.words_left = np.repeat(doc_ends, word_counts) - np.arange(len(self.words))
        self.candidates = np.flatnonzero(self.words_left >= length)

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the word positions where a candidate window starts."""
        mask = np.zeros(len(self.words), bool)
        mask[self.candidates] = True
        return mask

    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort the candidates by hash, and return the distinct hashes and their run offsets."""
        hashes = self.hashes[self.candidates]
        order = np.argsort(hashes)
        self.candidates, hashes = self.candidates[order], hashes[order]
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        return hashes[is_first], np.append(np.flatnonzero(is_first), len(hashes))

    def keep_repeated(self, responses: pa.Table, only_later: bool = False) -> None:
        """Keep candidates that also occur in another document, which must be earlier if ``only_later``."""
        if not responses.num_rows:
            self.candidates = self.candidates[:0]
            return
        self.candidates = np.flatnonzero(
            unpack_bits(read_sender_payload(responses), len(self.words))
        )
        _, offsets = self.by_hash()
        has_remote_match = read_responses(responses)

        doc_ids = self.owners[self.candidates]
        counts = np.diff(offsets)
        is_later = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, offsets[:-1]), counts
        )
        has_local_match = (
            is_later
            if only_later
            else np.repeat(np.logical_or.reduceat(is_later, offsets[:-1]), counts)
        )
        self.candidates = self.candidates[
            has_local_match | np.repeat(has_remote_match, counts)
        ]

    def extend(self, length: int) -> None:
        """Advance to windows of ``length`` whose prefix and suffix windows are both candidates."""
        mask, step = self.mask(), length - self.length
        self.candidates = np.flatnonzero(
            mask[:-step] & mask[step:] & (self.words_left[:-step] >= length)
        )
        self.hashes, self.length = (
            extend_windows(self.hashes, self.length, length),
            length,
        )


def _next_level(
    blocks: GroupedData,
    responses_df: DataFrame,
    length: int,
    next_length: int,
    request_fn: Callable[[_Block], pa.Table],
) -> DataFrame:
    def extend_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, length)
        block.keep_repeated(responses)
        block.extend(next_length)
        return request_fn(block)

    return blocks.cogroup(responses_df.groupBy("sender")).applyInArrow(
        extend_block, REQUEST_SCHEMA
    )


def _build_requests(block: _Block, window: int, exchange: HashExchange) -> pa.Table:
    """Build requests to look up candidates in other blocks, requiring a smaller ``doc_id`` at full length.

    A false positive at a shorter length only retains a candidate for one more level. The candidate
    bitmask is sent as the ``note`` payload so that the block can decode the responses later.
    """
    hashes, offsets = block.by_hash()
    is_full_length = block.length == window
    min_doc_ids = (
        np.minimum.reduceat(block.owners[block.candidates], offsets[:-1])
        if is_full_length
        else None
    )
    return exchange.ask(
        block.number, hashes, min_doc_ids, note=np.packbits(block.mask()).tobytes()
    )


def _remove_repeated_windows(
    rows: pa.Table, responses: pa.Table, window: int, schema: pa.Schema
) -> pa.Table:
    """Remove the words covered by duplicate windows from a block's documents."""
    block = _Block(rows, window)
    block.keep_repeated(responses, only_later=True)
    words = block.words
    positions = np.sort(block.candidates)

    doc_idx = np.searchsorted(words.offsets, positions, side="right") - 1
    is_new_span = np.ones(len(positions), bool)
    is_new_span[1:] = (np.diff(positions) > window) | (np.diff(doc_idx) > 0)
    starts = positions[is_new_span]
    ends = positions[np.roll(is_new_span, -1)] + window
    doc_idx = doc_idx[is_new_span]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(words.offsets)))

    texts = list(block.texts)
    word_starts = np.append(words.starts, len(words.data))
    for i in np.unique(doc_idx):
        doc_spans = slice(span_offsets[i], span_offsets[i + 1])
        byte_starts, byte_ends = (
            word_starts[bounds[doc_spans]] - words.text_starts[i]
            for bounds in (starts, ends)
        )
        texts[i] = b"".join(
            texts[i][start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, None])
        )

    relative_starts = starts - words.offsets[doc_idx]
    spans = pa.StructArray.from_arrays(
        [relative_starts, ends - starts], ["first_word", "n_words"]
    )
    columns = [
        words.counts,
        segment_sums(ends - starts, span_offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
    return pa.table([*columns, texts], schema=schema).add_column(0, "doc", block.docs)


def _stable_order(docs: pa.ChunkedArray) -> pa.Array:
    sort_keys = pa.table(
        {name: pc.struct_field(docs, name) for name in ("doc_id", "text")}
    )
    return pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, (passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT removed GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (line)
"""
