"""Documents addressed by a locator: the Parquet file path and row index where each is stored.

A locator uniquely identifies a row even when ids are duplicated or null. It also lets an operator shuffle
only a few bytes per document and fetch the texts it needs afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

LOCATOR = ("file", "row")

# Each 4 KB bitmap covers 32,768 consecutive rows of a file, so this caps the broadcast at 64 MB.
MAX_BROADCAST_BITMAPS = 16_384
_MAX_LISTED_FILES = 1_000


@dataclass(frozen=True)
class Corpus:
    """A document table whose rows are addressable by locator.

    Attributes:
        rows: ``file``, ``row``, ``doc_id``, ``text`` (never null) and the input columns, renamed by
            position to avoid name collisions.
        columns: The original input column names.
    """

    rows: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def of(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> Corpus:
        """Build a corpus from ``docs``, materializing them first unless they are read directly from Parquet."""
        renamed_docs = docs.toDF(*map(_input_column_name, range(len(docs.columns))))
        if not (docs.isStreaming or _reads_parquet_rows(renamed_docs)):
            renamed_docs = materialize(renamed_docs)
        metadata = renamed_docs.metadataColumn("_metadata")
        rows = renamed_docs.select(
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
            F.col(_input_column_name(docs.columns.index(id_column)))
            .cast("bigint")
            .alias("doc_id"),
            F.coalesce(
                F.col(_input_column_name(docs.columns.index(text_column))), F.lit("")
            ).alias("text"),
            *renamed_docs.columns,
        )
        return cls(rows, tuple(docs.columns))

    def texts(self) -> DataFrame:
        """Return ``file``, ``row``, ``doc_id`` and ``text`` for every document."""
        return self.rows.select(*LOCATOR, "doc_id", "text")

    def fetch(self, locators: DataFrame) -> DataFrame:
        """Return ``texts`` filtered to the documents that match ``locators``."""
        bitmaps = _build_bitmaps(locators)
        files = [
            file
            for (file,) in bitmaps.select("file")
            .distinct()
            .limit(_MAX_LISTED_FILES + 1)
            .collect()
        ]
        texts = self.texts()
        if len(files) <= _MAX_LISTED_FILES:
            texts = texts.where(F.col("file").isin(files))
        return _filter_by_locators(texts, locators, bitmaps, keep_marked=True)

    def without(self, locators: DataFrame) -> DataFrame:
        """Return the input with its original columns, excluding the rows that match ``locators``."""
        remaining_rows = _filter_by_locators(
            self.rows, locators, _build_bitmaps(locators), keep_marked=False
        )
        return remaining_rows.select(
            *map(_input_column_name, range(len(self.columns)))
        ).toDF(*self.columns)


def dedup_sort_key(*tie_breakers: str) -> Column:
    """Build a sort key whose minimum is the row to keep in a duplicate group: smallest id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), "doc_id", *tie_breakers, *LOCATOR
    )


def matches_locator(locator_col: str) -> Column:
    """Return true where the row's locator matches the one in the struct column ``locator_col``."""
    return (F.col("file") == F.col(f"{locator_col}.file")) & (
        F.col("row") == F.col(f"{locator_col}.row")
    )


def _input_column_name(position: int) -> str:
    return f"input_{position}"


def _reads_parquet_rows(docs: DataFrame) -> bool:
    """Check whether each row of ``docs`` maps deterministically to a distinct Parquet row."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def _bitmap_number() -> Column:
    return F.bitmap_bucket_number(F.col("row") + 1).alias("bitmap_number")


def _bit_position() -> Column:
    return F.bitmap_bit_position(F.col("row") + 1)


def _build_bitmaps(locators: DataFrame) -> DataFrame:
    bits = F.bitmap_construct_agg(_bit_position()).alias("bits")
    return materialize(locators.groupBy("file", _bitmap_number()).agg(bits))


def _filter_by_locators(
    rows: DataFrame, locators: DataFrame, bitmaps: DataFrame, keep_marked: bool
) -> DataFrame:
    """Filter during the scan using broadcast bitmaps, falling back to a semi or anti join if there are too many."""
    if bitmaps.count() > MAX_BROADCAST_BITMAPS:
        return rows.join(
            locators.select(*LOCATOR),
            list(LOCATOR),
            "left_semi" if keep_marked else "left_anti",
        )
    hex_byte = F.hex(
        F.substring("bits", (F.shiftright(_bit_position(), 3) + 1).cast("int"), 1)
    )
    bit = F.getbit(
        F.conv(hex_byte, 16, 10).cast("int"), (_bit_position() % 8).cast("int")
    )
    rows_with_bitmaps = rows.select("*", _bitmap_number()).join(
        F.broadcast(bitmaps), ["file", "bitmap_number"], "left"
    )
    return rows_with_bitmaps.where(
        F.coalesce(bit, F.lit(0)) == int(keep_marked)
    ).select(*rows.columns)
