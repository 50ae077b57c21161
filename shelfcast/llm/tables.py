"""Read corpus tables and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the columns declared in ``SCHEMAS`` from ``<directory>/<name>.parquet``."""
    return read_parquet(spark, f"{directory}/{name}.parquet", SCHEMAS[name])


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
