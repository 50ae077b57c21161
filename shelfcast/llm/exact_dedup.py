"""Exact deduplication using a stateful streaming aggregation.

Each incoming document is reduced to a digest of its normalised text, its id and its locator. A streaming
aggregation keeps one RocksDB entry per digest, with the id and locator of the canonical row and the
group size. There is no watermark, so duplicates are detected however late they arrive.

A repeated digest (a hit) only marks candidate duplicates. Their texts are fetched by locator and compared
byte for byte, and on a hash collision the group is split by text. Texts with a unique digest are never
shuffled, and map-side aggregation reduces even a very large group to one row per task before each shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.llm.corpus import LOCATOR, Corpus, matches_locator, dedup_sort_key
from shelfcast.llm.joins import attach, attach_salted
from shelfcast.sources.files import exists, is_directory, read_json, write_json
from shelfcast.sources.workspace import materialize, create_scratch_dir

Digest = Callable[[Column], Column]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Defaults for settings the session leaves unset. The memory limit is shared by all stores on an executor.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_SCHEMAS = {
    "arrivals": "digest string, doc_id bigint, run int, file string, row bigint",
    "hits": "digest string, keeper struct<anonymous: boolean, doc_id: bigint, run: int, file: string, row: bigint>,"
    " group_size bigint, last_run int",
    "collisions": "digest string",
}


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def stream_exact_duplicates(
    spark: SparkSession,
    source: str,
    state_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = sha256,
) -> DataFrame:
    """Ingest new Parquet files from ``source`` and find duplicates among all documents seen so far.

    Call it again with the same ``state_dir`` to process new files or resume after an interruption.
    Source files must not be moved, since the state references them.

    Returns:
        The columns of ``exact_duplicates``. A late row with a smaller id becomes its group's canonical row.
    """
    parent, _, name = source.rstrip("/").rpartition("/")
    # A file stream requires a directory or a glob, so a single file is passed as a glob.
    stream_path = source if is_directory(spark, source) else f"{parent}/{{{name}}}"
    source_stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(
        stream_path
    )
    state = _DedupState.open(spark, state_dir, digest)
    writer = state.fingerprints(
        Corpus.of(source_stream, id_column, text_column)
    ).writeStream.format("parquet")
    _run_available_now(
        spark, writer.option("path", state.path("arrivals")), state.path("intake")
    )
    return state.settle(
        Corpus.of(spark.read.parquet(source), id_column, text_column)
    ).drop(*LOCATOR)


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = sha256,
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Null text is treated as empty. Exactly one row per group is kept: the one with the smallest id (nulls
    last), with ties broken by storage order. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    return _find_duplicates_in_batch(
        Corpus.of(docs, id_column, text_column), digest
    ).drop(*LOCATOR)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns unchanged."""
    corpus = Corpus.of(docs, id_column, text_column)
    return corpus.without(
        _find_duplicates_in_batch(corpus, sha256).where(~F.col("kept"))
    )


@dataclass(frozen=True)
class _DedupState:
    """Deduplication state stored in a directory. Its tables are append-only, and reads ignore duplicate rows.

    Attributes:
        run: The current run number. It advances only after a run's hits have been verified, so rows
            from an interrupted run are verified by the next one.
    """

    spark: SparkSession
    folder: str
    digest: Digest
    run: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str, digest: Digest) -> _DedupState:
        run = 0
        while read_json(spark, f"{folder}/checked/{run}.json"):
            run += 1
        return cls(spark, folder, digest, run)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def fingerprints(self, corpus: Corpus) -> DataFrame:
        digest = self.digest(normalise_whitespace(F.col("text")))
        return corpus.texts().select(
            digest.alias("digest"), "doc_id", F.lit(self.run).alias("run"), *LOCATOR
        )

    def settle(self, corpus: Corpus) -> DataFrame:
        """Update the state with new rows, verify the hits and assign every ingested row to its group."""
        self._advance_state()
        latest = F.max(F.struct("group_size", "keeper", "last_run")).alias("latest")
        hits = materialize(
            self._read("hits")
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )
        grouped = materialize(
            attach(self._read("arrivals"), hits, "digest", "group_size", LOCATOR)
        )
        self._check_bytes(corpus, grouped)
        write_json(self.spark, self.path(f"checked/{self.run}.json"), {"checked": True})
        return self._split_collisions(corpus, grouped.drop("run", "last_run")).select(
            *LOCATOR,
            "doc_id",
            F.when(F.isnull("group_size"), F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(matches_locator("keeper"), F.lit(True)).alias("kept"),
            "digest",
        )

    def _read(self, name: str) -> DataFrame:
        paths = [self.path(name)] if exists(self.spark, self.path(name)) else []
        return self.spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _advance_state(self) -> None:
        def append_hits(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.where(F.col("group_size") > 1).write.mode("append").parquet(
                self.path("hits")
            )

        arrivals = self.spark.readStream.schema(_SCHEMAS["arrivals"]).parquet(
            self.path("arrivals")
        )
        state = arrivals.groupBy("digest").agg(
            F.min(dedup_sort_key("run")).alias("keeper"),
            F.count("*").alias("group_size"),
            F.max("run").alias("last_run"),
        )
        _run_available_now(
            self.spark,
            state.writeStream.outputMode("update").foreachBatch(append_hits),
            self.path("state"),
        )

    def _check_bytes(self, corpus: Corpus, grouped: DataFrame) -> None:
        """Record hash collisions: digests for which a new row's text differs from the canonical row's.

        If the canonical row is itself new, the whole group is compared with it.
        """
        needs_check = (
            (F.col("run") == self.run)
            | (F.col("keeper.run") == self.run)
            | matches_locator("keeper")
        )
        candidates = grouped.where((F.col("last_run") == self.run) & needs_check)
        texts = (
            corpus.fetch(candidates)
            .select(normalise_whitespace(F.col("text")).alias("text"))
            .distinct()
        )
        text_counts = texts.groupBy(self.digest(F.col("text")).alias("digest")).count()
        text_counts.where(F.col("count") > 1).select("digest").write.mode(
            "append"
        ).parquet(self.path("collisions"))

    def _split_collisions(self, corpus: Corpus, grouped: DataFrame) -> DataFrame:
        collisions = self._read("collisions")
        if collisions.isEmpty():
            return grouped
        texts = corpus.fetch(grouped.join(collisions, "digest", "left_semi"))
        texts = texts.withColumn("text", normalise_whitespace(F.col("text")))
        groups = texts.groupBy("text").agg(
            F.min(dedup_sort_key()).alias("keeper"), F.count("*").alias("group_size")
        )
        regrouped = attach_salted(
            texts, materialize(groups), "text", "group_size", LOCATOR
        )
        regrouped = regrouped.withColumn("digest", self.digest(F.col("text"))).drop(
            "text"
        )
        return grouped.join(collisions, "digest", "left_anti").unionByName(
            regrouped, allowMissingColumns=True
        )


def _find_duplicates_in_batch(corpus: Corpus, digest: Digest) -> DataFrame:
    spark = corpus.rows.sparkSession
    state = _DedupState.open(spark, create_scratch_dir(spark), digest)
    state.fingerprints(corpus).write.parquet(state.path("arrivals"))
    return state.settle(corpus)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Run a streaming query over all available data. The query copies the session's settings at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()
