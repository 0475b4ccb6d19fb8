"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jazida.llm.corpus import DOCUMENTS, WORD

EDGE_CASE_STRINGS = [None, "", " \t\n\r\n", "\x00", "é😀 漢字 x", "a\x0bb\x0cc\x1cd"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size draw copies rate target weight line line_no doc_order text_hash digest words hash"
    " start masks spans score kept class_id n_links token_ids fingerprint rejected_by _rank _salt"
).split()


def make_corpus(
    spark: SparkSession, texts: Iterable, clashing: bool = True
) -> DataFrame:
    """Build a corpus from texts or tuples of leading columns; `clashing` adds CONFLICTING_COLUMNS."""
    partial_rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in partial_rows
    ]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), DOCUMENTS)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        if clashing
        else docs
    )


def prose(n_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random lowercase words."""
    rng = random.Random(seed)
    word_ids = (str(100 + rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioumnrst"))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with new, unique words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
    )
