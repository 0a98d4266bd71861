"""Count greedy WordPiece tokens in linear time, without materializing them.

Greedy longest-match tokenization normally backtracks whenever a match cannot be extended. Here each
node of the vocabulary trie stores the number of tokens that backtracking would emit and a failure
link to the node where matching resumes, so no byte is read twice.

See Song et al., "Fast WordPiece tokenization".
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from memtide.llm.batches import annotate_documents, segment_sums
from memtide.llm.corpus import read_documents, tokenizer_file
from memtide.llm.vocabularies import ROOT, WORD_START, Trie, read_pieces
from memtide.llm.words import Words
from memtide.sources.dataset import ensure_min_parallelism

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a failure pop count at every node."""

    def __init__(self, vocabulary: Iterable[bytes]):
        trie = Trie(vocabulary)
        self._children = trie.children
        self._failure: list[int | None] = [None] * (len(trie.children) + 1)
        self._popped = [0] * len(self._failure)

        depth = [0]
        for edge in trie.children:
            depth.append(depth[edge >> 8] + 1)
        terminal_nodes = set(trie.ends)
        for edge, node in sorted(
            trie.children.items(), key=lambda item: depth[item[1]]
        ):
            if node in terminal_nodes:
                self._failure[node], self._popped[node] = ROOT, 1
            else:
                self._link(node, *divmod(edge, 256))

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        get_child = self._children.get
        failure_links = self._failure
        pop_counts = self._popped
        node, n_tokens = ROOT, 0
        for byte in WORD_START + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
                if node is None:
                    return 0
            node = child
        while node:
            node, n_tokens = failure_links[node], n_tokens + pop_counts[node]
        return 0 if node is None else n_tokens

    def _link(self, node: int, parent: int, byte: int) -> None:
        """Set the node's failure link by following the parent's links until one has a transition on ``byte``."""
        fallback = self._failure[parent]
        pop_count = self._popped[parent]
        while fallback is not None and (fallback << 8 | byte) not in self._children:
            fallback, pop_count = (
                self._failure[fallback],
                pop_count + self._popped[fallback],
            )
        if fallback is not None:
            self._failure[node], self._popped[node] = (
                self._children[fallback << 8 | byte],
                pop_count,
            )


def count_tokens(docs_df: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text``, without a shuffle.

    Words are delimited by ASCII whitespace and have no length limit. A word that ``vocabulary`` cannot
    tokenize counts as one unknown token. Null or empty text produces zeros. All rows are preserved,
    including duplicates, and existing columns with these three names are replaced.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_batch(texts: list[bytes]):
        words = Words(texts)
        distinct_words, indices = words.distinct()
        token_counts = np.fromiter(
            map(automaton.count, distinct_words.to_pylist()), np.int64
        )[indices]
        n_unknown = segment_sums(token_counts == 0, words.offsets)
        return (
            words.counts,
            segment_sums(token_counts, words.offsets) + n_unknown,
            n_unknown,
        )

    return annotate_documents(
        docs_df,
        lambda: count_batch,
        "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by greedy matching against a multilingual vocabulary."""
    docs_df = ensure_min_parallelism(read_documents(spark, data_dir))
    counts_df = count_tokens(docs_df, read_pieces(tokenizer_file(VOCABULARY)))
    return counts_df.select("doc_id", "source", "n_words", "n_tokens", "n_unknown")
