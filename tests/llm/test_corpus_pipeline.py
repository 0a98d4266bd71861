"""End-to-end tests of the corpus pipeline on documents with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from memtide.sources.folders import ManagedFolder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    make_numbered_documents,
    random_words,
    with_conflicting_columns,
    words,
    write_documents,
)


def run_stages(spark, docs, output_dir):
    """Run the stages in order and yield the output rows of each."""
    for name, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "score", "class_id", "copies", "length"
        )
        stage(spark, input_df, "").write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        assert name == "packing" or tuple(docs.columns) == corpus_pipeline.COLUMNS
        yield docs.collect()


def test_each_stage_applies_its_transformation(spark, tmp_path):
    clean = [random_words(seed, 200, "abcdefgh") for seed in range(30)]
    unique_words = random_words("own", 150, "abcdefgh")
    rows = [
        document(doc_id, text, source=f"s{doc_id % 3}")
        for doc_id, text in enumerate(clean)
    ]
    rows += [
        document(30, "1 2 3"),
        document(31, random_words(1, 200, "абвгд"), lang=None),
        rows[5],
    ]
    rows += make_numbered_documents(
        [
            clean[0],
            [*clean[1], "more"],
            [*unique_words, *clean[2][:60]],
            clean[3][:100],
        ],
        32,
    )
    lang_filtered, deduplicated, trimmed, mixed, packed = run_stages(
        spark, documents(spark, rows), tmp_path
    )

    assert sorted(row.doc_id for row in lang_filtered) == sorted(
        [*range(30), 5, *range(32, 36)]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(30), 34, 35]
    assert {row.doc_id: words(row.text) for row in trimmed} == {
        **dict(enumerate(clean)),
        34: unique_words,
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed)
    assert sum(len(words(row.text)) for row in mixed) == pytest.approx(
        1.5 * 6150, abs=300
    )
    assert Counter(row.doc_id for row in packed if not row.piece) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = stage(spark, documents(spark, [*rows, *rows, (None,) * 5]), "").collect()
    nonblank_ids = {3, 4, 5, 6, 7}
    expected = {
        "language_id": nonblank_ids - {3},
        "near_dedup": {None, 0, *nonblank_ids},
        "source_mix": nonblank_ids,
    }
    assert {row.doc_id for row in result} == expected.get(name, {None, *range(8)})


def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path):
    assert corpus_pipeline.run(spark, small_dir).count() > 200
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []
    mark_complete = ManagedFolder.mark_complete

    def make_drop_stage(doc_id):
        def stage(_spark, docs, _data_dir):
            started_stages.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def fail_commit_once(folder):
        if started_stages == [0, 1]:
            raise OSError("the commit broke off")
        mark_complete(folder)

    def resume_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.resume(spark, data_dir, output_dir).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    monkeypatch.setattr(ManagedFolder, "mark_complete", fail_commit_once)
    data_dir = write_documents(tmp_path / "data", make_numbered_documents("abcd"))
    output_dir = str(tmp_path / "results")
    with pytest.raises(OSError, match="broke off"):
        resume_and_collect_ids()
    assert resume_and_collect_ids() == resume_and_collect_ids() == [3]
    assert started_stages == [0, 1, 1, 2]

    write_documents(data_dir, make_numbered_documents("e", first=4))
    assert resume_and_collect_ids() == [3, 4]
