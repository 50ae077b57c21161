"""Parse sales CSV files uploaded by stores. Each line is cast to typed columns or rejected with a reason.

Each file has its own header, with the columns in any order, and a malformed line must not affect
adjacent lines. Spark's CSV reader supports neither, so lines are validated with SQL expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.values import all_present, any_of
from shelfcast.sources.files import exists, list_hidden_files

log = logging.getLogger(__name__)

_INTEGER_PATTERN = r"-?[0-9]+"

# Columns that a header must contain, each with its data type and the regex its values must match.
_COLUMN_SPECS = {
    "id": ("bigint", _INTEGER_PATTERN),
    "date": ("date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "store_nbr": ("bigint", _INTEGER_PATTERN),
    "family": ("string", None),
    "sales": ("double", r"-?[0-9]+(\.[0-9]+)?"),
    "onpromotion": ("bigint", _INTEGER_PATTERN),
}
_REQUIRED_COLUMNS = ("id", "date", "store_nbr", "family")

# One RFC 4180 field. Possessive quantifiers keep the match linear on lines of any length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

SALES_COLUMNS = tuple(_COLUMN_SPECS)
REJECTION_REASONS = ("bad_header", "malformed", "missing_key", "bad_value")


def read_upload_files(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read each file under ``upload_dir`` as one row: ``upload_id`` (a hash of the path), ``file_name`` and ``body``.

    Spark cannot read files whose names start with ``_`` or ``.``, so they are skipped with a warning.
    """
    if not exists(spark, upload_dir):
        raise InputError(f"no upload folder lies at {upload_dir}")
    if skipped := list_hidden_files(spark, upload_dir):
        log.warning(
            "skipped %d hidden file(s) in %s; rename them to have them read: %s",
            len(skipped),
            upload_dir,
            skipped,
        )
    files = spark.read.text(upload_dir, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("upload_id"),
        path.alias("file_name"),
        F.col("value").alias("body"),
    )


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per non-empty line, excluding headers.

    Columns: ``upload_id``, ``line_no`` (the header is line 1), ``line``, the typed sales columns,
    and ``reason``: the first of ``REJECTION_REASONS`` that applies, or null for an accepted line.
    Lines are repartitioned before parsing to avoid skew from a single large file.
    """
    lines = (
        _with_header_layout(uploads)
        .select(
            "upload_id",
            "layout",
            F.posexplode(F.split("body", r"\r?\n")).alias("index", "line"),
        )
        .where((F.col("index") > 0) & (F.col("line") != ""))
        .repartition("upload_id", "index")
        .withColumn("fields", _fields(F.col("line")))
    )
    field_count_matches = F.size("fields") == F.col("layout.width")
    raw_df = lines.select(
        "upload_id",
        (F.col("index") + 1).alias("line_no"),
        "line",
        F.col("layout").isNotNull().alias("header_ok"),
        F.coalesce(field_count_matches, F.lit(False)).alias("well_formed"),
        *[
            F.try_element_at("fields", F.col("layout")[name]).alias(f"{name}_text")
            for name in _COLUMN_SPECS
        ],
    ).withColumns(
        {
            f"{name}_text": _unquote_field(F.col(f"{name}_text"))
            for name in _COLUMN_SPECS
        }
    )
    typed_df = raw_df.withColumns(
        {
            name: _cast_field(F.col(f"{name}_text"), *_COLUMN_SPECS[name])
            for name in _COLUMN_SPECS
        }
    )
    has_invalid_value = any_of(
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name in _COLUMN_SPECS
    )
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.col("well_formed"), "malformed")
        .when(~all_present(f"{name}_text" for name in _REQUIRED_COLUMNS), "missing_key")
        .when(has_invalid_value, "bad_value")
    )
    # The generator blocks predicate pushdown, which would copy all parsing expressions into downstream filters.
    parsed_columns = F.inline(F.array(F.struct(*_COLUMN_SPECS, reason.alias("reason"))))
    return typed_df.select("upload_id", "line_no", "line", parsed_columns)


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the upload ID and typed values of each accepted line, without deduplicating."""
    return lines.where(F.col("reason").isNull()).select("upload_id", *SALES_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the upload ID, line number, raw text and reason of each rejected line."""
    return lines.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "line", "reason"
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's header validity, accepted line count and rejected line counts by reason."""
    reason = F.col("reason")
    count_exprs = {
        "n_lines": F.count("*"),
        **{f"n_{name}": F.count_if(reason == name) for name in REJECTION_REASONS},
        "n_accepted": F.count_if(reason.isNull()),
    }
    counts = (
        parse_lines(uploads)
        .groupBy("upload_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    headers = _with_header_layout(uploads).select(
        "upload_id", "file_name", F.col("layout").isNotNull().alias("header_ok")
    )
    return headers.join(counts, "upload_id", "left").fillna(0, list(count_exprs))


def _with_header_layout(uploads: DataFrame) -> DataFrame:
    """Add ``layout``: the header's field count and each column's position, or null for an invalid header."""
    first_line = F.get(F.split("body", r"\r?\n", limit=2), 0)
    names = F.col("names")
    is_valid_header = F.sort_array(
        F.filter(names, lambda name: name.isin(*_COLUMN_SPECS))
    ) == F.lit(sorted(_COLUMN_SPECS))
    positions = [
        F.array_position(names, name).cast("int").alias(name) for name in _COLUMN_SPECS
    ]
    return (
        uploads.withColumn("header", first_line)
        .withColumn("names", F.transform(_fields(F.col("header")), _unquote_field))
        .withColumn(
            "layout",
            F.when(is_valid_header, F.struct(F.size(names).alias("width"), *positions)),
        )
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Return null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: str, pattern: str | None) -> Column:
    return (
        text
        if pattern is None
        else F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    )
