"""Tests for tables bucketed by series key."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast import SALES, InputError
from shelfcast.plans.prepare import load_panel
from shelfcast.sources.series_table import SeriesTable
from tests.support import (
    assert_same_rows,
    collect_by_family,
    day,
    make_df,
    make_panel,
    get_physical_plan,
)

SERIES = {"A": [1, 2, 3], "B": [4, None], 'a, "b" ': [5]}


def is_shuffled(df):
    """Return whether the base table of ``df`` (the left side of each join) passes through a shuffle exchange."""
    node = df._jdf.queryExecution().executedPlan()
    node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
    while node.nodeName() != "Exchange" and node.children().nonEmpty():
        node = node.children().head()
    return node.nodeName() == "Exchange"


def test_table_is_plain_parquet_and_supports_windows_without_shuffle_or_sort(
    spark, tmp_path
):
    path = str(tmp_path / "it's a 100% odd name")
    df = make_panel(spark, SERIES)
    SeriesTable.write(df.union(df), path, n_buckets=2)
    table = SeriesTable.write(df.orderBy(F.desc("date")), path, n_buckets=5)
    assert_same_rows(spark.read.parquet(path), df)
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("shelfcast")
    ]

    lagged_df = table.rows.withColumn("before", F.lag("sales").over(SALES.timeline()))
    assert not is_shuffled(lagged_df) and "Sort" not in get_physical_plan(lagged_df)
    assert collect_by_family(lagged_df, "before") == {
        name: [None, *values[:-1]] for name, values in SERIES.items()
    }


def test_attach_left_joins_without_shuffling_bucketed_table(spark, tmp_path):
    table = SeriesTable.write(make_panel(spark, SERIES), str(tmp_path), n_buckets=3)
    notes = [
        (day(0), 1, "A", "first"),
        (day(2), 1, "A", "last"),
        (day(7), 1, "B", "no row"),
        (day(0), 2, "B", "other"),
    ]
    notes = make_df(
        spark, notes, "date DATE, store_nbr BIGINT, family STRING, note STRING"
    )
    joined_df = table.attach(table.rows, notes, ["date"])
    assert not is_shuffled(joined_df) and is_shuffled(
        table.rows.join(notes.hint("merge"), SALES.row_key, "left")
    )
    assert_same_rows(joined_df, table.rows.join(notes, SALES.row_key, "left"))


def test_empty_table_preserves_schema_and_incomplete_write_is_rejected(spark, tmp_path):
    empty_df = make_panel(spark, {})
    assert_same_rows(
        SeriesTable.write(empty_df, str(tmp_path), n_buckets=3).rows, empty_df
    )
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(InputError, match="run prepare_panel first"):
        load_panel(spark, str(tmp_path))
