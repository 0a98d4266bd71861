"""Five-stage pipeline that cleans and mixes raw documents and packs them into training sequences.

Each stage takes a session, the previous stage's output, and the dataset directory. All stages except
the last return the columns of the documents table. Extra columns are ignored, and empty input
produces empty output.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from memtide.llm import language, mixing, near_duplicates, packing, substrings
from memtide.llm.corpus import read_documents, tokenizer_file
from memtide.session import new_work_folder
from memtide.sources.dataset import ensure_min_parallelism
from memtide.sources.folders import ManagedFolder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# The stages share executors and Python workers, so they use smaller batches than when run standalone.
_ARROW_BATCH_BYTES = 8 * 2**20
_BLOCK_BYTES = 2 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or are long enough to classify but match no known language.

    The language model is fitted on the documents' own labels. If there are no labels, every document
    containing a letter is kept. Null text is treated as having no letters.
    """
    _limit_arrow_batch_size(spark)
    docs = ensure_min_parallelism(docs.select(*COLUMNS))
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        language.identify_languages(docs, model)
        .filter(language.is_plausible_language(model))
        .select(*COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest id in each cluster."""
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower id, and drop documents this leaves empty."""
    deduped_df = substrings.remove_duplicate_spans(
        docs.select(*COLUMNS), block_bytes=_BLOCK_BYTES
    )
    is_unchanged = col("n_removed") == 0
    updated_columns = {
        "text": when(is_unchanged, col("text")).otherwise(col("kept_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(
            char_length("kept_text")
        ),
    }
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.withColumns(updated_columns).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving document ids.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    mix_plan = mixing.plan_mix(docs.select(*COLUMNS), mixing.cycling_weights())
    return mixing.explode_copies(mix_plan).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a sequence position. Null text counts as empty."""
    _limit_arrow_batch_size(spark)
    return packing.packing_manifest(
        ensure_min_parallelism(docs), tokenizer_file(packing.TOKENIZER)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, writing each output as Parquet to the shared folder."""
    return resume(spark, sf_dir, new_work_folder(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but write outputs to ``folder`` and skip stages already completed there.

    Each stage attempt writes to a new folder, which is only used once it is marked complete. Outputs
    are keyed by a hash of the input file paths, so different or additional files trigger a recompute.
    Files modified in place and code changes are not detected.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        input_hash = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()[:16]
        attempts_dir = f"{folder}/{name}/{input_hash}"
        if not ManagedFolder.completed_in(spark, attempts_dir):
            attempt = ManagedFolder(spark, attempts_dir, "attempt")
            stage(spark, docs, sf_dir).write.parquet(attempt.path)
            attempt.mark_complete()
        docs = spark.read.parquet(
            f"{attempts_dir}/{ManagedFolder.completed_in(spark, attempts_dir)[0]}"
        )
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured. Does not affect results."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _ARROW_BATCH_BYTES)
