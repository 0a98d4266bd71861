"""Test the longest-match automaton against greedy matching with backtracking."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from memtide.llm.corpus import tokenizer_file
from memtide.llm.token_counts import (
    VOCABULARY,
    LongestMatchAutomaton,
    count_tokens,
    word_piece_counts,
)
from memtide.llm.vocabularies import read_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    documents,
    make_numbered_documents,
    random_words,
    recorded,
    with_conflicting_columns,
)


def greedy_count(word, pieces, max_length=80):
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(min(len(remaining), max_length), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


def greedy_totals(text, pieces):
    counts = [greedy_count(word, pieces) for word in (text or "").encode().split()]
    return len(counts), sum(count or 1 for count in counts), counts.count(0)


@settings(max_examples=400)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,5}", fullmatch=True), max_size=14),
    st.text("ab", max_size=14),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b"}):
        automaton = LongestMatchAutomaton(vocabulary)
        assert automaton.count(word.encode()) == greedy_count(word.encode(), vocabulary)


def test_word_piece_counts_match_tokenizers_library(tmp_path):
    path = tmp_path / "vocab.txt"
    path.write_text(
        "\n".join(["[UNK]", "a", "b", "abc", "##a", "##b", "##bca", "##ab", "##cc"])
    )
    automaton = LongestMatchAutomaton(read_pieces(path))
    model = WordPiece.from_file(str(path))
    for word in random_words(1, 500, "abc"):
        assert automaton.count(word.encode()) == sum(
            token.value != "[UNK]" for token in model.tokenize(word)
        )


def test_recorded_documents_match_greedy_totals(spark, small_dir):
    pieces = set(read_pieces(tokenizer_file(VOCABULARY)))
    result_by_id = collect_by_id(word_piece_counts(spark, small_dir))
    for row in recorded(small_dir):
        assert result_by_id[row["doc_id"]][2:] == greedy_totals(row["text"], pieces)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "piece_bpe_32k.model"])
def test_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    pieces = set(read_pieces(tokenizer_file(vocabulary)))
    rows = [
        *make_numbered_documents(EDGE_CASE_TEXTS),
        *[document(None, "a 𓀀b", None, None)] * 2,
    ]
    result = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "N_WORDS"), pieces
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.n_words, row.n_tokens, row.n_unknown) == greedy_totals(
            row.text, pieces
        )
    assert count_tokens(documents(spark, []), pieces).collect() == []
