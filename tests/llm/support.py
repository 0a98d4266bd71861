"""Test data builders for the corpus tests. All generated texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from memtide.llm.corpus import DOCUMENT_SCHEMA
from tests.support import arrow_table, deliver

# Null, empty, blank, non-alphabetic, non-ASCII, unusual whitespace, one long word, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !?",
    "Ünï ÇÖDÉ 漢字 🙂 é ΟΔΟΣ",
    "  tab\there no break\x1cand\x00nul \n",
    "x" * 20_000,
    " ".join(f"w{number}" for number in range(30_000)),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a list of random words in which duplicates are rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def document(doc_id, text, lang="en", source="web"):
    text = " ".join(text) if isinstance(text, list) else text
    return doc_id, text, lang, source, None if text is None else len(text)


def make_numbered_documents(texts, first=0):
    return [document(first + index, text) for index, text in enumerate(texts)]


def documents(spark, rows):
    return spark.createDataFrame(arrow_table(rows, DOCUMENT_SCHEMA)).repartition(3)


def write_documents(data_dir, rows):
    """Write the documents as two Parquet files and return the dataset directory."""
    for part in (rows[::2], rows[1::2]):
        deliver(Path(data_dir, "documents.parquet"), part, DOCUMENT_SCHEMA)
    return str(data_dir)


def recorded(data_dir, table="documents"):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_documents_sql(data_dir, sql):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(Path(data_dir, "documents.parquet")))
    return connection.sql(sql).to_arrow_table()


def with_conflicting_columns(df, *names):
    """Add string columns with the given names to ``df``, plus one whose name contains a dot."""
    return df.selectExpr(
        "*", "'kept' AS `odd.name`", *(f"'kept' AS `{name}`" for name in names)
    )


def collect_by_id(df, column="doc_id"):
    return {row[column]: row for row in df.collect()}


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_item in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_item != second_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
