"""Queries that apply the corpus operators to a folder of tables. Each takes a SparkSession and the folder path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import secret_scan
from shelfcast.llm.exact_dedup import stream_exact_duplicates
from shelfcast.llm.licence_scan import scan_licences
from shelfcast.llm.near_dedup import SimilaritySettings, near_duplicates
from shelfcast.llm.neighbours import nearest_neighbours
from shelfcast.llm.packing import pack
from shelfcast.llm.quality import QualityModel, fit_quality
from shelfcast.llm.sentence_pieces import encode_pieces
from shelfcast.llm.tables import read_corpus_table, tokenizer_file
from shelfcast.llm.tasks import limit_arrow_batch_size
from shelfcast.llm.tokenizing import tokenize_pieces
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.llm.training import in_fold
from shelfcast.sources.workspace import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Minimum score for a classifier to predict label 1.
SCORE_THRESHOLD = 0.3
# (number of folds by document id, fold held out from training)
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (4, 2), (5, 0)
# Base names of the four most common licences, whose positions are reported separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its exact-duplicate group's retained id, group size and text SHA-256."""
    duplicate_groups = stream_exact_duplicates(
        spark, f"{folder}/documents.parquet", create_scratch_dir(spark)
    )
    return duplicate_groups.withColumnRenamed("digest", "text_sha256")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: a count per pattern, a digest of the patterns' spans and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return secret_scan.scan_secrets(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences and terms, and the positions of matches for the four most common licences."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    scanned = scan_licences(read_corpus_table(spark, folder, "documents")).withColumn(
        "base", base_findings
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked at 85% Jaccard similarity of five-word shingles."""
    limit_arrow_batch_size(spark)
    return near_duplicates(
        read_corpus_table(spark, folder, "documents"),
        SimilaritySettings(threshold=0.85),
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum of its token ids."""
    limit_arrow_batch_size(spark)
    pieces = tokenize_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, their count and whether they decode back to the original text."""
    limit_arrow_batch_size(spark)
    encoded = encode_pieces(
        read_corpus_table(spark, folder, "documents"),
        tokenizer_file(PIECE_MODEL),
        verify=True,
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_pieces"), "round_trip"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    limit_arrow_batch_size(spark)
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold("doc_id", *TOXICITY_HOLDOUT)
    model = fit_toxicity(
        docs, labels.where(~is_held_out).withColumnRenamed("toxic", "label")
    )
    return _build_predictions(docs, is_held_out, model.score(F.col("text")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    score = quality_model(spark, folder).score(F.col("text"))
    return _build_predictions(
        read_corpus_table(spark, folder, "documents"),
        in_fold("doc_id", *QUALITY_HOLDOUT),
        score,
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit on the training folds, with documents labelled high quality as positives and all documents as unlabelled."""
    limit_arrow_batch_size(spark)
    is_training = ~in_fold("doc_id", *QUALITY_HOLDOUT)
    docs, labels = (
        read_corpus_table(spark, folder, name).where(is_training)
        for name in ("documents", "labels")
    )
    return fit_quality(docs, labels.where(F.col("quality") == 1))


def _build_predictions(
    docs: DataFrame, is_held_out: Column, score: Column
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
