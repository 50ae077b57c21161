"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 漢字 \U0001f35e e\u0301",
    "nul\0in\x1c\x85\u00a0ends",
    "x" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "file",
    "row",
    "kept",
    "score",
    "spans",
    "label",
    "host",
    "tokens",
    "size",
    "_metadata",
    "_salt",
)
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, enumerate(texts), DOCS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
