"""Five-stage pipeline from raw documents to packed training sequences, materialized to Parquet between stages.

Each stage takes the session, the previous stage's output and the table directory. In every stage, empty input
yields empty output, texts are processed in full, and extra columns do not affect the result, regardless of their
names or null values. All stages except the last pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.packing import pack
from shelfcast.llm.queries import SCORE_THRESHOLD, WORD_TOKENIZER, quality_model
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.tables import read_corpus_table, tokenizer_file
from shelfcast.llm.tasks import limit_arrow_batch_size
from shelfcast.llm.tokenizing import tokenize_pieces
from shelfcast.sources.workspace import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the quality classifier for ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and null ids have no effect.
    """
    return docs.where(
        quality_model(spark, sf_dir).score(F.col("text")) >= SCORE_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% similarity of five-word shingles and keep the smallest id in each cluster.

    Null texts and texts without words are always kept. Other identical rows collapse to one; null ids sort last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in each document with a placeholder and recompute ``n_chars``.

    Null text stays null and has a null length. Duplicate rows and null ids are preserved.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids``, their checksum and its position in a packed sequence.

    Null or empty text becomes one end-of-text token. Duplicate rows and rows with null ids are packed as usual.
    """
    limit_arrow_batch_size(spark)
    return pack(tokenize_pieces(docs, tokenizer_file(WORD_TOKENIZER))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each result is materialized in the cluster's shared directory and released once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
