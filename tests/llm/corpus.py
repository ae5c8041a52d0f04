"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Null and blank texts, null and duplicate ids, a duplicate row, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, "a text that has no id"),
    (None, None),
    (9004, "one id with two texts"),
    (9004, "and here is the other text"),
    (9005, "the very same row twice"),
    (9005, "the very same row twice"),
    (-3, "ÉCOLE naïve 日本語 🙂\x00 end"),
]


def documents(rows) -> DataFrame:
    return create_df(rows, "doc_id BIGINT, text STRING")


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add a column with a dot in its name, and columns whose names collide with the operator's."""
    return docs.withColumns(
        {name: F.lit("mine") for name in ("odd.name", "row", *names)}
    )


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "conversations"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()
