"""Test that multi-shuffle operators return the same rows when shuffle outputs are repeatedly lost."""

import pytest

from memtide.llm.likelihood import lattice_scores
from memtide.llm.near_duplicates import duplicate_classes
from memtide.llm.packing import packed_sequences
from memtide.llm.substrings import repeated_passages
from tests.support import assert_same
from tests.test_executor_loss import losing_executors


@pytest.mark.parametrize(
    "query", [repeated_passages, duplicate_classes, packed_sequences, lattice_scores]
)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, query):
    expected = query(spark, small_dir).toArrow()
    with losing_executors(spark) as injected_failures:
        assert_same(query(spark, small_dir), expected)
    assert injected_failures
