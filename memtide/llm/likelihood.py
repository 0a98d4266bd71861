"""Score texts by their marginal probability under a unigram model of an existing subword vocabulary.

Each text is tokenized into ASCII-lowercased words followed by an end token. Pieces never cross word
boundaries, so a text's lattice factorizes by word and each distinct word is scored once per batch.
A word-level model with add-one smoothing, fitted on the whole corpus, provides a baseline.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
)

from memtide.llm.batches import (
    BATCH_BYTES,
    annotate_documents,
    slice_by_bytes,
    segment_sums,
    to_utf8_bytes,
)
from memtide.llm.corpus import in_fold, read_documents, tokenizer_file
from memtide.llm.lattice import PieceSet
from memtide.llm.vocabularies import WORD_START, read_piece_scores
from memtide.llm.words import Words
from memtide.session import checkpointed
from memtide.sources.dataset import ensure_min_parallelism

VOCABULARY = "piece_bpe_32k.model"

# End-of-text marker. It is whitespace, so it cannot collide with a real word.
END_TOKEN = b"\n"

# Count and byte-length limits for the frequent words sent to every task. Other words are looked up by a join.
COMMON_WORDS = 2**18
_MAX_COMMON_WORD_LENGTH = 32

# Fixed-point step for summing logarithms across tasks, which makes the sum independent of order.
_QUANTUM = 2.0**-32

_MEASURES_SCHEMA = "n_tokens BIGINT, n_common BIGINT, common_logs DOUBLE, log_probability DOUBLE, rare ARRAY<BINARY>"


@dataclass(frozen=True)
class LatticeModel:
    """A fitted unigram model, as returned by ``fit_lattice_model``.

    Attributes:
        pieces: The subword vocabulary.
        weights: The natural logarithm of each piece's probability.
        word_counts: ``word`` and ``count`` for every distinct training token.
        n_tokens: The total number of training tokens.
        n_distinct: The number of distinct training tokens.
    """

    pieces: list[bytes]
    weights: np.ndarray
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def piece_probabilities(scores: Mapping[bytes, float]) -> dict[bytes, float]:
    """Convert vocabulary scores to probabilities over the pieces that can occur within a word.

    Unigram vocabularies store log probabilities. Integer scores are treated as BPE merge ranks and
    converted using Zipf's law. The end token and any single bytes missing from the vocabulary get
    the minimum probability, so that every text can be segmented.
    """
    values = np.array(list(scores.values()), float)
    if (values == np.round(values)).all():
        values = -np.log1p(np.argsort(np.argsort(-values, kind="stable")))
    probs = dict(
        zip(
            scores,
            np.exp(
                np.maximum(values - values.max(), np.log(np.finfo(np.float32).tiny))
            ),
        )
    )
    min_prob = min(probs.values())
    probs = {bytes([byte]): min_prob for byte in range(256)} | probs
    valid_probs = {
        piece: prob for piece, prob in probs.items() if _is_word_piece(piece)
    }
    valid_probs[WORD_START + END_TOKEN] = min_prob
    total = math.fsum(valid_probs.values())
    return {piece: prob / total for piece, prob in valid_probs.items()}


def fit_lattice_model(
    docs: DataFrame, scores: Mapping[bytes, float], passes: int = 1
) -> LatticeModel:
    """Count the tokens in ``docs`` and fit piece probabilities by EM, starting from ``scores``.

    Each pass computes expected piece counts over all segmentations of all words, then adds the
    vocabulary's probabilities as a prior worth one pseudo-count per piece. With zero passes or empty
    input, the prior is used unchanged. The set of pieces is fixed. Null text is treated as empty,
    and duplicate rows are each counted.
    """
    partial_counts = docs.select(to_utf8_bytes().alias("text")).mapInArrow(
        _count_tokens, "word BINARY, count BIGINT"
    )
    word_counts = checkpointed(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), count("*")).first()

    initial_probs = piece_probabilities(scores)
    pieces = list(initial_probs)
    prior = np.array(list(initial_probs.values()))
    piece_set = PieceSet(pieces)
    weights = np.log(prior)
    for _ in range(passes):
        counts = _expected_counts(word_counts, piece_set, weights) + len(pieces) * prior
        weights = np.log(counts / counts.sum())
    return LatticeModel(pieces, weights, word_counts, n_tokens or 0, n_distinct)


def score_documents(
    docs: DataFrame, model: LatticeModel, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Score the full ``text`` of each document. Null or empty text is scored as just the end token.

    Returns one row per input row, including duplicates. Scores depend only on ``text``.

    Returns:
        The ``keep`` columns, followed by ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (log10 probability under the add-one word model) and ``score`` (log10
        probability under the lattice model). These replace any input columns with the same names.
    """
    output_cols = ("n_tokens", "n_known", "base_score", "score")
    piece_set = PieceSet(model.pieces)
    weights = model.weights
    common_words, common_counts = _common_words(model.word_counts)
    common_scores = piece_set.log_probabilities(common_words, weights)

    def score_batch(texts: list[bytes]):
        distinct, token_ids, offsets = _index_tokens(texts)
        common_idx = pc.index_in(distinct, common_words).fill_null(-1).to_numpy()
        is_rare = common_idx < 0
        counts = np.where(is_rare, 0, common_counts[common_idx])
        scores = common_scores[common_idx]
        scores[is_rare] = piece_set.log_probabilities(distinct.filter(is_rare), weights)
        rare_idx = np.flatnonzero(is_rare[token_ids])
        sums = (
            segment_sums(values[token_ids], offsets)
            for values in (counts > 0, np.log10(counts + 1), scores)
        )
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, offsets), distinct.take(token_ids[rare_idx])
        )
        return np.diff(offsets), *sums, rare_words

    wrapped = docs.drop(*output_cols).select(struct(*keep).alias("doc"), "text")
    annotated = annotate_documents(wrapped, lambda: score_batch, _MEASURES_SCHEMA).drop(
        "text"
    )
    indexed_docs = checkpointed(
        annotated.withColumn("line", monotonically_increasing_id())
    )

    quantized_log = rint(log10(col("count") + 1) / _QUANTUM).cast("bigint")
    rare_sums = (
        indexed_docs.select("line", explode("rare").alias("word"))
        .join(model.word_counts.hint("merge"), "word")
        .groupBy("line")
        .agg(
            count("*").alias("n_rare"),
            (F.sum(quantized_log) * _QUANTUM).alias("rare_logs"),
        )
    )
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        indexed_docs.drop("rare")
        .join(rare_sums, "line", "left")
        .fillna(0, ["n_rare", "rare_logs"])
        .select(
            "doc.*",
            "n_tokens",
            (col("n_common") + col("n_rare")).alias("n_known"),
            (
                col("common_logs") + col("rare_logs") - col("n_tokens") * log_normalizer
            ).alias("base_score"),
            (col("log_probability") / math.log(10)).alias("score"),
        )
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).withColumn(
        "held_out", in_fold(2, 7)
    )
    model = fit_lattice_model(
        docs.filter(~col("held_out")), read_piece_scores(tokenizer_file(VOCABULARY))
    )
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model, keep=("doc_id", "held_out"))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _is_word_piece(piece: bytes) -> bool:
    unprefixed = piece.removeprefix(WORD_START)
    return piece == WORD_START or unprefixed.split() == [unprefixed]


def _index_tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode tokens, returning the distinct tokens, each token's index and the text offsets."""
    words = Words([text.lower() for text in texts])
    distinct, word_ids = words.distinct()
    token_ids = np.insert(word_ids, words.offsets[1:], len(distinct))
    return (
        pa.concat_arrays([distinct, pa.array([END_TOKEN])]),
        token_ids,
        words.offsets + np.arange(len(texts) + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], limit=2 * BATCH_BYTES):
            distinct, token_ids, _ = _index_tokens(batch["text"][row_slice].to_pylist())
            yield pa.record_batch({"word": distinct, "count": np.bincount(token_ids)})


def _expected_counts(
    word_counts: DataFrame, piece_set: PieceSet, weights: np.ndarray
) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(piece_set.size)
        for batch in batches:
            counts += piece_set.expected_counts(
                batch["word"], batch["count"].to_numpy(), weights
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "piece BIGINT, count DOUBLE")
    totals = (
        partial_counts.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["count"].to_numpy(), piece_set.size
    )


def _common_words(word_counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent short words and their counts, plus a sentinel so the arrays are never empty."""
    freq_bucket = floor(8 * log2("count"))
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = sorted(short_words.groupBy(freq_bucket).count().collect(), reverse=True)
    running_totals = np.cumsum([n_words for _, n_words in histogram])
    cutoff = min(
        (
            row[0]
            for row, total in zip(histogram, running_totals)
            if total <= COMMON_WORDS
        ),
        default=math.inf,
    )
    common = short_words.filter(freq_bucket >= cutoff).toArrow()
    words = pa.concat_arrays(
        [*common["word"].cast(pa.binary()).chunks, pa.array([b""])]
    )
    return words, np.append(common["count"].to_numpy(), 0)
