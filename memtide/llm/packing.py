"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The packing plan is computed once for the whole corpus from a histogram of piece lengths. Pieces of
each length are then numbered in parallel, and the row number determines a piece's slot in the plan.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from memtide.llm.batches import annotate_documents
from memtide.llm.corpus import add_striped_row_numbers, read_documents, tokenizer_file
from memtide.llm.packing_plan import Placement, plan_packing
from memtide.llm.tokenizing import ID_BYTES, WordTokenizer
from memtide.session import checkpointed, get_shuffle_partitions
from memtide.sources.dataset import ensure_min_parallelism

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"

# Larger batches reduce the fraction of words that the tokenizer has not already seen.
_BATCH_BYTES = 32 * 2**20


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split into pieces of up to ``capacity`` tokens.

    Null or empty text produces one piece containing only the EOS token. Each row is processed
    independently, even if its ``doc_id`` is duplicated or null. Other columns are ignored.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in tokens within the
        document, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    piece_bytes = capacity * ID_BYTES

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    def make_annotator():
        tokenizer = WordTokenizer(tokenizer_json)
        return lambda texts: [
            [split_ids(ids + eos_bytes) for ids in tokenizer.encode(texts)]
        ]

    texts_df = docs_df.select("doc_id", make_valid_utf8("text").alias("text"))
    tokenized_df = annotate_documents(
        texts_df, make_annotator, "pieces ARRAY<BINARY>", _BATCH_BYTES
    )
    return tokenized_df.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing those columns if present.

    Sequences are numbered from 0 and have no gaps. Ties on ``length`` are broken by ``doc_id`` and
    ``piece``, and duplicate rows each get their own slot. Empty input produces empty output.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    stripe = pmod(
        xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(pieces_df.sparkSession))
    )
    unassigned_df = pieces_df.drop("sequence_id", "offset")
    striped_df = checkpointed(
        unassigned_df.select(struct("*").alias("row"), "length", stripe.alias("stripe"))
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(striped_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    placement_udf = _make_placement_lookup(plan_packing(counts, capacity))

    numbered_df = add_striped_row_numbers(
        striped_df, "length", order=["row.doc_id", "row.piece"]
    )
    return numbered_df.select("row.*", inline(array(placement_udf("length", "number"))))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.length.alias("lengths"),
    )


def packing_manifest(
    docs_df: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each document piece's placement, with its token ids replaced by the ``ids_crc32`` checksum."""
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path, capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing manifest for the whole corpus, using 2,048-token sequences."""
    return packing_manifest(
        ensure_min_parallelism(read_documents(spark, data_dir)),
        tokenizer_file(TOKENIZER),
    )


def _make_placement_lookup(plan: list[Placement]):
    """Build a UDF that maps a piece's length and per-length row number to its sequence and offset in ``plan``."""
    columns = (
        np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields)).T.copy()
    )
    lengths, first_seq_ids, seq_counts, pieces_per_seq, offsets = columns
    slot_counts = seq_counts * pieces_per_seq
    first_slots = np.cumsum(slot_counts) - slot_counts

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def lookup_placement(length: pa.Array, row_number: pa.Array) -> pa.Array:
        slot = (
            first_slots[np.searchsorted(lengths, length.to_numpy())]
            + row_number.to_numpy()
        )
        plan_idx = np.searchsorted(first_slots, slot, side="right") - 1
        seq_idx, piece_idx = np.divmod(
            slot - first_slots[plan_idx], pieces_per_seq[plan_idx]
        )
        fields = [
            first_seq_ids[plan_idx] + seq_idx,
            offsets[plan_idx] + piece_idx * lengths[plan_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_placement
