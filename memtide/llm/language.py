"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram binds its letters: their vectors are
rotated by their offset from the trigram's end and multiplied. A text's profile bundles (sums) the
vectors of its distinct trigrams, and a language's prototype bundles the profiles of its texts.

See Joshi et al., "Language geometry using random indexing".
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_list,
    exists,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from memtide.llm.batches import annotate_documents, slice_by_bytes, to_utf8_bytes
from memtide.llm.corpus import in_fold, read_documents
from memtide.llm.words import mix_hash64
from memtide.sources.dataset import ensure_min_parallelism

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048

# One or two words share too few trigrams with any prototype to score above chance.
_MIN_RELIABLE_CHARS = 40
# A code point fits in 21 bits, so a trigram fits in one integer.
_LETTER_BITS = 21
# Maximum number of vectors that can be summed without overflowing a one-byte counter per dimension.
_ROWS_PER_SUM = 255


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in ascending order, with one unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The cosine similarity reached by about 1 in 700 texts that share no trigrams with a prototype."""
        return 3 / self.prototypes.shape[1] ** 0.5


def fit_language_model(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit one prototype per language from the full ``text`` of all rows with a ``lang`` label.

    Rows with no label or no letters are ignored, and duplicate rows count each time. Each task emits
    one vector per language, regardless of how skewed the language distribution is.

    Raises:
        ValueError: If the number of languages exceeds ``max_languages``, which bounds the model size.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def compute_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _TrigramEncoder(dimensions)
        sums = defaultdict(int)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                trigrams_by_lang = defaultdict(list)
                for row in batch[rows].to_pylist():
                    trigrams_by_lang[row["lang"]].append(encoder.trigrams(row["text"]))
                for lang, trigrams in trigrams_by_lang.items():
                    sums[lang] += encoder.bundle_counted(
                        *np.unique(np.concatenate(trigrams), return_counts=True)
                    )
        for lang, total in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [total]})

    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), to_utf8_bytes().alias("text")
    )
    vectors = (
        labelled.mapInArrow(
            compute_partial_prototypes, "lang STRING, vector ARRAY<BIGINT>"
        )
        .filter(exists("vector", lambda value: value != 0))
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value"))).value.alias("vector")
        )
    )
    collected = vectors.orderBy("lang").limit(max_languages + 1).toArrow()
    if collected.num_rows > max_languages:
        raise ValueError(f"lang holds more than {max_languages} languages")
    sums = (
        collected["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageModel(
        collected["lang"].to_pylist(),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language nearest to the full ``text`` as ``lang_pred``, and its cosine similarity as ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is
    empty. Ties resolve to the first label, and negative similarities are clipped to 0. All rows are
    kept, no other column is read, and existing columns with these two names are replaced.
    """

    def make_annotator():
        encoder = _TrigramEncoder(model.prototypes.shape[1])

        def predict_language(text: bytes) -> tuple[str, float]:
            profile = encoder.bundle(encoder.trigrams(text)).astype(float)
            if not (model.languages and profile.any()):
                return UNDETERMINED, 0.0
            similarities = model.prototypes @ profile / (profile @ profile) ** 0.5
            best_idx = similarities.argmax()
            return model.languages[best_idx], min(max(similarities[best_idx], 0.0), 1.0)

        return lambda texts: zip(*map(predict_language, texts))

    return annotate_documents(docs, make_annotator, "lang_pred STRING, score DOUBLE")


def is_plausible_language(model: LanguageModel) -> Column:
    """Return whether a row from ``identify_languages`` may be in a known language.

    The score must be above chance, unless the text has letters but is too short to score reliably.
    """
    is_too_short = (char_length("text") < _MIN_RELIABLE_CHARS) & (
        col("lang_pred") != UNDETERMINED
    )
    return is_too_short | (col("score") > model.chance_score)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on three quarters of them."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


class _TrigramEncoder:
    """Extracts trigrams from texts and encodes them as vectors, building its alphabet lazily.

    Vectors are stored as bits (1 for -1), so multiplication is an XOR. A letter's vector is derived
    from its code point, so it is the same in every task. Letter 0 is the word separator.
    """

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._letter_of = np.full(sys.maxunicode + 1, -1, np.int64)
        self._letters = {" ": 0}
        self._rotations = self._rotated_vectors([" "])
        self._is_letter = np.zeros(1, bool)

    def trigrams(self, text: bytes) -> np.ndarray:
        """Return the distinct trigrams of the lowercased text, with one separator between runs of letters."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
        )
        letters = self._letter_of.take(code_points)
        if letters.min() < 0:
            self._meet(np.unique(code_points[letters < 0]))
            letters = self._letter_of.take(code_points)
        if not self._is_letter.take(letters).any():
            return letters[:0]
        letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)]
        trigrams = np.sort(
            (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[2:]
        )
        return trigrams[np.append(True, trigrams[1:] != trigrams[:-1])]

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """Sum the vectors of ``trigrams``."""
        negative_counts = np.zeros(self._dimensions, np.int64)
        for start in range(0, len(trigrams), _ROWS_PER_SUM):
            bits = self._bind(trigrams[start : start + _ROWS_PER_SUM])
            # Each 64-bit addition sums eight dimensions at once.
            negative_counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
        return len(trigrams) - 2 * negative_counts

    def bundle_counted(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the vectors of ``trigrams``, weighted by ``counts``."""
        total = np.zeros(self._dimensions, np.int64)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            total += self.bundle(trigrams[counts >> bit & 1 > 0]) << bit
        return total

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        last, middle, first = (
            vectors.take(trigrams >> _LETTER_BITS * shift & 2**_LETTER_BITS - 1, axis=0)
            for shift, vectors in enumerate(self._rotations)
        )
        return np.unpackbits(first ^ middle ^ last).reshape(-1, self._dimensions)

    def _meet(self, code_points: np.ndarray) -> None:
        n_known = len(self._letters)
        for code_point in code_points.tolist():
            # Treat combining marks as part of a word, since many scripts use them for vowels.
            letter = (
                chr(code_point).lower()[0]
                if unicodedata.category(chr(code_point))[0] in "LM"
                else " "
            )
            self._letter_of[code_point] = self._letters.setdefault(
                letter, len(self._letters)
            )
        new_letters = list(self._letters)[n_known:]
        if new_letters:
            self._rotations = np.concatenate(
                [self._rotations, self._rotated_vectors(new_letters)], axis=1
            )
            self._is_letter = np.append(
                self._is_letter, [letter.isalpha() for letter in new_letters]
            )

    def _rotated_vectors(self, letters: list[str]) -> np.ndarray:
        n_limbs = self._dimensions // 64
        seeds = np.array([ord(letter) for letter in letters])[
            :, None
        ] * n_limbs + np.arange(n_limbs)
        bits = np.unpackbits(mix_hash64(seeds).view(np.uint8), axis=1)
        return np.stack(
            [np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in range(3)]
        )
