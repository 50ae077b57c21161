"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import SCHEMAS

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# A Monday.
DAY_ZERO = dt.date(2024, 1, 1)


def day(day_index: int) -> dt.date:
    return DAY_ZERO + dt.timedelta(int(day_index))


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_panel(
    spark: SparkSession, sales_by_family: Mapping[str, Iterable[float | None]]
) -> DataFrame:
    """Create a sales panel for store 1 with one series per family, each starting on day 0."""
    rows = [
        (day(day_index), 1, family, None if value is None else float(value))
        for family, values in sales_by_family.items()
        for day_index, value in enumerate(values)
    ]
    return make_df(
        spark, rows, "date DATE, store_nbr BIGINT, family STRING, sales DOUBLE"
    )


def collect_by_family(
    df: DataFrame, column: str, order_by: str = "date"
) -> dict[str, list]:
    values: dict[str, list] = {}
    for row in sorted(
        df.select("family", order_by, column).collect(), key=lambda row: row[1]
    ):
        values.setdefault(row[0], []).append(row[2])
    return values


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every raw table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order and floating-point rounding."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    sort_columns = sorted(
        schemas[0], key=lambda column: pa.types.is_floating(column[1])
    )
    left, right = (
        table.sort_by([(name, "ascending") for name, _ in sort_columns])
        for table in tables
    )
    pd.testing.assert_frame_equal(
        left.to_pandas(integer_object_nulls=True),
        right.to_pandas(integer_object_nulls=True),
        rtol=1e-11,
        atol=1e-7,
    )
    assert [column.null_count for column in left.columns] == [
        column.null_count for column in right.columns
    ]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block and assert that none uses an unscalable operator."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@contextmanager
def written_shuffles() -> Iterator[list[set[str]]]:
    """Capture the ``get_shuffled_columns`` results for every Parquet write in the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield shuffles
