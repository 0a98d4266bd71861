"""Encode texts as token ids with a pretrained tokenizer, caching the ids of each distinct word."""

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from memtide.llm.words import Words

ID_BYTES = 4
CACHE_BYTES = 24 * 2**20

_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_TEXTS_PER_SPLIT = 256
_WORDS_PER_CALL = 256

# Splitting off this punctuation greatly reduces the number of distinct words.
_CLAUSE_MARKS = b",.!?;:"
_PROBE_TEXT = "One, two.  THREE!!\n\nit's 4; Née\tfive: six? end".encode()


class WordTokenizer:
    """A ``tokenizers`` wrapper that encodes individual words instead of full texts where possible.

    This requires a tokenizer that marks word endings and ignores whitespace and ASCII case. Any other
    tokenizer returns different ids when a probe text is split, and falls back to full-text encoding.

    Words are cached across batches. When the cache exceeds ``cache_bytes``, all but the latest batch's
    words are evicted, which retains the common ones. The output never depends on the cache contents.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._memory = _WORD_IDS_SCHEMA.empty_table()
        self._memory_bytes = cache_bytes
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._takes_words = bool(suffix) and [
            *self._by_words([_PROBE_TEXT])
        ] == self._whole([_PROBE_TEXT.decode()])

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Encode each valid UTF-8 text as unsigned 32-bit token ids, without adding special tokens."""
        if self._takes_words:
            return self._by_words(texts)
        return (self._whole([text.decode()])[0] for text in texts)

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _by_words(self, texts: list[bytes]) -> Iterator[bytes]:
        distinct_words, indices, offsets_by_batch = _index_words(texts)
        # Arrow would otherwise retain its working memory, which Python cannot reuse for the token ids.
        pa.default_memory_pool().release_unused()
        ids_by_word = self._recall_or_spell(distinct_words)
        for word_offsets in offsets_by_batch:
            _, byte_offsets, ids = ids_by_word.take(
                indices[: word_offsets[-1]].combine_chunks()
            ).buffers()
            text_bounds = np.frombuffer(byte_offsets, np.int64)[word_offsets].tolist()
            yield from (
                ids[start:end].to_pybytes() for start, end in pairwise(text_bounds)
            )
            indices = indices[word_offsets[-1] :]

    def _recall_or_spell(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, calling the tokenizer only for cache misses."""
        normalized = pc.if_else(
            pc.utf8_is_alpha(words), pc.ascii_lower(words), words
        ).dictionary_encode()
        batch_indices = pc.index_in(self._memory["word"], normalized.dictionary)
        cache_hits = batch_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(normalized.dictionary)), cache_hits)

        new_entries = self._spell(normalized.dictionary.take(cache_misses))
        batch_entries = pa.concat_tables(
            [self._memory.filter(batch_indices.is_valid()), new_entries]
        )
        fits_in_cache = self._memory.nbytes + new_entries.nbytes <= self._memory_bytes
        self._memory = (
            pa.concat_tables([self._memory, new_entries])
            if fits_in_cache
            else batch_entries
        )
        row_indices = np.argsort(np.concatenate([cache_hits, cache_misses]))
        return (
            batch_entries["ids"]
            .take(row_indices[normalized.indices.to_numpy()])
            .combine_chunks()
        )

    def _spell(self, words: pa.Array) -> pa.Table:
        """Tokenize ``words`` into a table with ``word`` and ``ids`` columns."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        ids = [
            encoded
            for batch in _iter_word_batches(words.filter(is_alpha))
            for encoded in self._together(batch)
        ]
        ids += [
            encoded
            for batch in _iter_word_batches(words.filter(~is_alpha))
            for encoded in self._whole(batch)
        ]
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.table(
            [words, pa.array(ids, pa.large_binary()).take(indices)],
            schema=_WORD_IDS_SCHEMA,
        )

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one text and split at end-of-word tokens (one per word, rarely more)."""
        (ids,) = self._whole([" ".join(words)])
        ends = ID_BYTES * (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
        )
        if len(ends) != len(words):
            return self._whole(words)
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]


def _index_words(
    texts: list[bytes],
) -> tuple[pa.Array, pa.ChunkedArray, Sequence[np.ndarray]]:
    """Return the distinct words, each word's dictionary index, and the word offsets for each batch of texts."""
    batches = (
        Words(batch, _CLAUSE_MARKS) for batch in batched(texts, _TEXTS_PER_SPLIT)
    )
    word_arrays, offsets_by_batch = zip(
        *((words.spellings(), words.offsets) for words in batches)
    )
    chunks = pa.chunked_array(word_arrays).dictionary_encode().chunks
    distinct_words = chunks[0].dictionary if chunks else pa.array([])
    indices = pa.chunked_array([chunk.indices for chunk in chunks], pa.int32())
    return distinct_words.cast(pa.string()), indices, offsets_by_batch


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()
