"""Read raw tables from Parquet or CSV with a header row, and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from shelfcast.errors import InputError
from shelfcast.sources.files import exists, is_directory
from shelfcast.sources.schemas import (
    EXPORT_FILE_NAMES,
    FREE_TEXT_TABLES,
    SCHEMAS,
    SOURCE_ORDER_COLUMN,
)

# Source types that are implicitly cast to each declared type.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}

# Tokens that other tools write to CSV for a null number, date or boolean.
_NULL_TOKENS = ("", "n/a", "na", "nan", "nat", "none", "null")


def resolve_table_path(spark: SparkSession, raw_dir: str, name: str) -> str:
    """Return the path of raw table ``name``, preferring ``<name>.parquet`` and falling back to CSV.

    Raises:
        InputError: The table is missing.
    """
    candidates = [
        f"{name}.parquet",
        f"{name}.csv",
        *([EXPORT_FILE_NAMES[name]] if name in EXPORT_FILE_NAMES else []),
    ]
    for file_name in candidates:
        if exists(spark, f"{raw_dir}/{file_name}"):
            return f"{raw_dir}/{file_name}"
    raise InputError(
        f"table {name} is missing: {raw_dir} holds none of {', '.join(candidates)}"
    )


def read_table(
    spark: SparkSession, raw_dir: str, name: str, extra_columns: bool = False
) -> DataFrame:
    """Read the declared columns of raw table ``name``, plus undeclared numeric ones if ``extra_columns`` is set.

    Raises:
        InputError: The table or one of its columns is missing, or a column has the wrong type.
    """
    path = resolve_table_path(spark, raw_dir, name)
    schema = SCHEMAS[name]
    is_parquet = path.endswith(".parquet")
    if extra_columns:
        schema = ", ".join(
            [
                schema,
                *_infer_extra_numeric_columns(
                    spark, path, is_parquet, StructType.fromDDL(schema)
                ),
            ]
        )
    if is_parquet:
        return read_parquet(spark, path, schema)
    return read_csv(spark, path, schema, line_breaks=name in FREE_TEXT_TABLES)


def get_undeclared_columns(df: DataFrame, name: str) -> list[str]:
    """Return the columns of ``df`` that are not in the schema of raw table ``name``."""
    declared_columns = StructType.fromDDL(SCHEMAS[name]).names
    return [column for column in df.columns if column not in declared_columns]


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in the DDL string ``schema`` from a Parquet file or directory."""
    df = spark.read.parquet(path)
    expected_schema = StructType.fromDDL(schema)
    _check_types(df, expected_schema, path)
    return _cast_to_schema(df, expected_schema, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    line_breaks: bool = False,
    empty_text: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` from CSV, matching them by header name rather than by position.

    The read fails if a value cannot be cast to its type or if headers differ between files. For untrusted
    files, use ``sources.uploads``, which rejects individual bad lines. Empty fields are read as null.

    Args:
        line_breaks: Allow line breaks inside quoted fields. Each file is then read by a single task.
        empty_text: Read a quoted empty field as an empty string, matching the output of ``write_csv``.
    """
    expected_schema = StructType.fromDDL(schema)
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path, multiLine=line_breaks, nullValue="\0" if empty_text else "")
    casts = {
        field.name: _parse_string_column(field, path)
        for field in expected_schema
        if field.name in df.columns
    }
    if (
        SOURCE_ORDER_COLUMN in expected_schema.names
        and SOURCE_ORDER_COLUMN not in df.columns
    ):
        df = _add_source_order(df)
    return _cast_to_schema(df.withColumns(casts), expected_schema, path)


def stream_table(
    spark: SparkSession, raw_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read raw table ``name`` as a stream of the Parquet files that arrive under ``<name>.parquet``."""
    path = f"{raw_dir}/{name}.parquet"
    if not exists(spark, path):
        raise InputError(f"table {name} is missing: nothing lies at {path}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so a single file is passed as a glob.
    return reader.parquet(
        path if is_directory(spark, path) else f"{raw_dir}/{{{name}.parquet}}"
    )


def _infer_extra_numeric_columns(
    spark: SparkSession, path: str, is_parquet: bool, schema: StructType
) -> list[str]:
    """Return DDL for the numeric columns that are not in ``schema``. CSV input is scanned once to infer types."""
    df = (
        spark.read.parquet(path)
        if is_parquet
        else spark.read.csv(path, header=True, escape='"', inferSchema=True)
    )
    return [
        f"`{field.name}` {(field.dataType if is_parquet else DoubleType()).simpleString()}"
        for field in df.schema
        if field.name not in schema.names and isinstance(field.dataType, NumericType)
    ]


def _check_types(df: DataFrame, schema: StructType, path: str) -> None:
    dtypes = dict(df.dtypes)
    for field in schema:
        expected_type = field.dataType.simpleString()
        if dtypes.get(field.name, expected_type) not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            raise InputError(
                f"column {field.name} of {path} has type {dtypes[field.name]}, expected {expected_type}"
            )


def _parse_string_column(field: StructField, path: str) -> Column:
    text = F.col(field.name)
    expected_type = field.dataType.simpleString()
    if expected_type == "string":
        return text
    error_msg = F.concat(
        F.lit(
            f"column {field.name} of {path} holds a value that is not a {expected_type}: "
        ),
        text,
    )
    return F.coalesce(
        text.try_cast(expected_type),
        # Tools without nullable integers write such columns as floats, e.g. 3.0.
        F.regexp_replace(text, r"\.0+$", "").try_cast(expected_type),
        F.when(~F.lower(text).isin(*_NULL_TOKENS), F.raise_error(error_msg)),
    )


def _cast_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def _add_source_order(df: DataFrame) -> DataFrame:
    """Assign increasing IDs in file order. Rows are sorted first because Spark reads file splits in any order."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    sorted_df = df.withColumn("_position", position).orderBy("_position")
    return sorted_df.withColumn(SOURCE_ORDER_COLUMN, F.monotonically_increasing_id())
