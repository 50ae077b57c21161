"""Ordinal encoding for string columns. Fit and transform are separate, so new rows never change existing codes.

The mapping is stored as a table and applied with joins. The cardinality of columns such as city grows
with the data, so the categories are never collected to a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.scaling import lookup
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.workspace import materialize

UNKNOWN_CODE = -1.0
CODES_SCHEMA = "column_name STRING, category STRING, code DOUBLE"


def fit_ordinal_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``code`` (index in code point order) and ``n_rows`` per ``column_name`` and non-null ``category``.

    Categories are ranked within range partitions, then offset by the cumulative size of the preceding partitions.
    """
    counts_df = (
        df.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "category")
        .where(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(F.sum("count").alias("n_rows"))
    )
    # Range partition boundaries are sampled, so materialize the result before using it twice.
    partitioned_df = materialize(
        counts_df.repartitionByRange("column_name", "category").withColumn(
            "range", F.spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy("range")
    )
    offsets_df = (
        partitioned_df.groupBy("column_name", "range")
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("column_name", "range").orderBy("category")
        )
        - 1
    )
    return partitioned_df.join(offsets_df, ["column_name", "range"]).select(
        "column_name",
        "category",
        (F.col("offset") + local_index).cast("double").alias("code"),
        "n_rows",
    )


def save_codes(codes: DataFrame, path: str) -> DataFrame:
    """Write the codes to Parquet, partitioned by ``column_name``, and return them as read back."""
    return write_parquet(codes, path, "column_name")


def add_codes(
    df: DataFrame,
    codes: DataFrame,
    columns: Sequence[str],
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add ``<column>_code`` for each of ``columns``. Null and unseen values get ``UNKNOWN_CODE``.

    Args:
        join_fn: ``lookup``, or an equivalent that preserves the partitioning of ``df``.
    """
    encoded_df = df
    cardinalities = dict(codes.groupBy("column_name").count().collect())
    for name in columns:
        encoded_df = join_fn(
            encoded_df,
            _get_column_codes(codes, name),
            [name],
            cardinalities.get(name, 0),
        )
    return encoded_df.select(
        *df.columns,
        *[
            F.coalesce(f"{name}_code", F.lit(UNKNOWN_CODE)).alias(f"{name}_code")
            for name in columns
        ],
    )


def replace_with_codes(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with the code column that ``add_codes`` added for it."""
    replaced_df = encoded_df.withColumns(
        {name: F.col(f"{name}_code") for name in columns}
    )
    return replaced_df.drop(*[f"{name}_code" for name in columns])


def decode(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Map the codes in ``column`` back to their original categories."""
    renamed_df = df.withColumnRenamed(column, f"{column}_code")
    column_codes = _get_column_codes(codes, column)
    return lookup(
        renamed_df, column_codes, [f"{column}_code"], column_codes.count()
    ).select(*df.columns)


def _get_column_codes(codes: DataFrame, name: str) -> DataFrame:
    column_codes = codes.where(F.col("column_name") == name)
    return column_codes.select(
        F.col("category").alias(name), F.col("code").alias(f"{name}_code")
    )
