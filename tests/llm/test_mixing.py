"""Test source mixing against hand-computed targets and a pure-Python Pareto sampling reference."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, shiftrightunsigned, xxhash64

from memtide.llm.mixing import (
    cycling_weights,
    table_weights,
    plan_mix,
    explode_copies,
    source_mix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, to_sorted_tuples


def make_sized_documents(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        document(doc_id, "w " * size, source=source)
        for doc_id, (source, size) in enumerate(pairs)
    ]


def make_skewed_sources():
    rng = random.Random(1)
    counts = {"big": 3000, "mid": 900, "small": 700, None: 1500}
    return make_sized_documents(
        {
            name: [rng.randint(1, 80) for _ in range(count)]
            for name, count in counts.items()
        }
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Split 1,500 words by weights 5, 2, 1, 5. B and null are capped immediately, "a" only after redistribution.
    rows = make_sized_documents(
        {"a": [10] * 30, "B": [10] * 5, "é": [10] * 60, None: [10] * 5}
    )
    plan_df = plan_mix(documents(spark, rows), cycling_weights())
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    capped_sources = [(None, 50, 100, 100), ("B", 50, 100, 100), ("a", 300, 600, 600)]
    assert to_sorted_tuples(totals_df) == [*capped_sources, ("é", 600, 700, 700)]


@pytest.mark.parametrize("volume", [0.3, 1.5])
def test_sample_is_prefix_of_pareto_order(spark, volume):
    draw = (shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12) + 0.5) / 2**52
    plan_df = plan_mix(
        documents(spark, make_skewed_sources()), cycling_weights(), volume
    ).withColumn("draw", draw)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        full_copies, remainder = divmod(rows[0].target, rows[0].source_size)
        scale = remainder / sum(row.size * math.log1p(row.size) for row in rows)
        inclusion_probs = {
            row.doc_id: min(scale * math.log1p(row.size), 1) or 1e-300 for row in rows
        }
        for row in sorted(
            rows,
            key=lambda row: row.draw
            / (1 - row.draw)
            * (1 / inclusion_probs[row.doc_id] - 1),
        ):
            assert row.copies == full_copies + (
                remainder > 0 and remainder >= row.size / 2
            )
            remainder -= row.size


def test_preferred_documents_are_sampled_more_often(spark):
    docs_df = documents(spark, make_sized_documents({"only": [1, 3] * 2000}))
    plan_df = plan_mix(
        docs_df, cycling_weights(), volume=0.5, preference=lambda size: size
    )
    sampling_rates = dict(plan_df.groupBy("size").agg(avg("copies")).collect())
    assert sampling_rates == pytest.approx({1: 0.2, 3: 0.6}, abs=0.03)


def test_plan_is_deterministic_across_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs_df = documents(spark, make_skewed_sources())
    baseline = to_sorted_tuples(plan_mix(docs_df, cycling_weights()))
    monkeypatch.setattr("memtide.llm.mixing.MAX_BROADCAST_BYTES", 0)
    assert (
        to_sorted_tuples(plan_mix(docs_df.repartition(5), cycling_weights()))
        == baseline
    )
    assert to_sorted_tuples(plan_mix(docs_df, cycling_weights(), seed=1)) != baseline


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_sample_meets_target_when_cutoff_falls_among_duplicate_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("memtide.llm.mixing.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [document(7, "w " * 10, source="a")] * 100 + [
        document(None, "w " * 10, source=None)
    ] * 100
    rows += [
        document(8, None, source="a"),
        document(9, "", source="mute"),
        *make_sized_documents({"b": [10] * 100}),
    ]
    plan_df = plan_mix(documents(spark, rows), cycling_weights([1]), volume=1.37)
    totals_df = plan_df.groupBy("source").agg(
        F.count("*"), F.sum("taken"), F.max("copies")
    )
    sources_at_target = [(None, 100, 1370, 2), ("a", 101, 1370, 2), ("b", 100, 1370, 2)]
    assert to_sorted_tuples(totals_df) == [*sources_at_target, ("mute", 1, 0, 0)]


def test_table_weights_and_explode_copies(spark):
    weights_by_source = {"a": 1.0, None: 3.0, "c": -1.0, "d": math.nan}
    weights_df = create_df(
        spark, weights_by_source.items(), "source STRING, weight DOUBLE"
    )
    docs_df = documents(
        spark,
        make_sized_documents({name: [10] * 4 for name in ("a", "b", "c", "d", None)}),
    )
    mix_df = explode_copies(plan_mix(docs_df, table_weights(weights_df), volume=0.4))
    copies = Counter((row.source, row.copy) for row in mix_df.collect())
    assert copies == {("a", 0): 2, (None, 0): 4, (None, 1): 2}


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_numbered_documents(EDGE_CASE_TEXTS),
        *[document(None, "a b", None, None)] * 2,
        document(3, None, source="mute"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "copies", "weight", "rank", "doc", "draw", "key"
    )
    result = plan_mix(docs_df, cycling_weights()).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.size == len(words(row.text)) and row.taken == row.copies * row.size
        assert 0 <= row.copies <= 2 * bool(row.size) and row.weight == row.doc == "kept"
    assert plan_mix(documents(spark, []), cycling_weights()).collect() == []


def test_recorded_sources_are_within_half_a_document_of_target_without_python_udfs(
    spark, medium_dir
):
    plan_df = source_mix(spark, medium_dir)
    assert "Python" not in plan_df._jdf.queryExecution().toString()
    sources = (
        plan_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    for _, source_size, target, sampled_size, max_doc_size in sources:
        assert (
            abs(sampled_size - target) <= max_doc_size / 2 and target <= 2 * source_size
        )
