"""Corpus table readers, plus expressions and transformations shared by several operators."""

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    replace,
    split,
)

from memtide.sources.dataset import table_path

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's documents table."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the ``$TOKENIZER_DIR`` directory."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    # Splitting on a single literal character avoids the regex engine.
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the checksum of ``doc_id`` assigns a document to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def add_striped_row_numbers(
    df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``number`` per group to a materialized DataFrame, ordered by ``stripe``, then ``order``.

    Each stripe is sorted separately, so a large group is not shuffled into a single partition.
    ``group_col`` and ``stripe`` must be non-null.
    """
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("stripe")) - col(
        "count"
    )
    offsets_df = (
        df.groupBy(group_col, "stripe")
        .count()
        .select(group_col, "stripe", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "stripe").orderBy(*order)
    )
    numbered_df = df.join(offsets_df, [group_col, "stripe"]).withColumn(
        "number", col("before") + row_number - 1
    )
    return numbered_df.drop("before")
