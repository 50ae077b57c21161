"""Tests for panel construction: logic on small, hand-checked inputs and the resulting physical plans."""

import pytest
from pyspark.sql import functions as F

from shelfcast import PanelSpec
from shelfcast.operators import scaling
from shelfcast.operators.enrich import daily_calendar, build_enriched_panel
from shelfcast.operators.panel import SalesHistory, DateRange, slice_series
from shelfcast.operators.quality import count_invalid_keys
from shelfcast.plans.prepare import load_reference_tables, load_history
from shelfcast.queries import features, forecasts, forecasts_sql, panel_sql
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_family,
    day,
    make_df,
    get_physical_plan,
    run_sql,
)

SALES = [
    (1, day(0), 1, "A", 0.0, 0),
    (2, day(1), 1, "A", 5.0, 0),
    (3, day(3), 1, "A", 3.0, 0),
    (4, day(2), 2, "B", 2.0, 0),
]


def test_panel_trims_leading_zeros_unless_series_has_no_sales(spark):
    history = SalesHistory(make_df(spark, SALES, "daily_sales"))
    assert history.grid().count() == 16
    assert collect_by_family(
        slice_series(history.panel(), {"store_nbr": 1}), "sales"
    ) == {"A": [5, 0, 3], "B": [0] * 4}
    assert collect_by_family(
        slice_series(history.panel(), {"store_nbr": 2}), "sales"
    ) == {"A": [0] * 4, "B": [2, 0]}


def test_slice_series_date_bounds_are_inclusive(spark):
    grid = SalesHistory(make_df(spark, SALES, "daily_sales")).grid()
    sliced_df = slice_series(
        grid, {"store_nbr": 1, "family": "A"}, DateRange(day(1), day(2))
    )
    assert collect_by_family(sliced_df, "sales") == {"A": [5, 0]}


def test_panel_supports_custom_column_names_and_single_key(spark):
    rows = [("x", day(0), 1, 4), ("x", day(0), 2, 7), ("y", day(2), 3, 1)]
    spec = PanelSpec(keys=("sku",), time="day", target="units")
    history = SalesHistory(
        make_df(spark, rows, "sku STRING, day DATE, load INT, units INT"),
        spec,
        version=["load"],
    )
    assert sorted(history.panel().collect()) == [
        (day(0), "x", 7),
        (day(1), "x", 0),
        (day(2), "x", 0),
        (day(2), "y", 1),
    ]


def test_calendar_ignores_quotes_before_range_and_uses_first_non_null_event_values(
    spark,
):
    oil = make_df(
        spark,
        [(day(-1), 40.0), (day(0), None), (day(1), 50.0), (day(3), 52.0)],
        "oil_quotes",
    )
    events = [
        (1, day(0), "Holiday", "Local", False),
        (2, day(0), "Event", "National", False),
        (3, day(1), "Holiday", "National", True),
        (4, day(2), None, "National", False),
        (5, day(2), "Event", "Local", False),
    ]
    calendar = daily_calendar(
        DateRange(day(0), day(3)), oil, make_df(spark, events, "holiday_events")
    ).orderBy("date")
    assert [tuple(row) for row in calendar.drop("date", "oil_quoted").collect()] == [
        (50, 2, "Holiday", "Local", 1, 0),
        (50, 0, "None", "None", 0, 0),
        (50, 2, "Event", "National", 1, 1),
        (52, 0, "None", "None", 0, 0),
    ]


def test_enriched_panel_includes_extra_store_columns(spark):
    stores = make_df(spark, [(1, "Oakby", "North", "corner", 1)], "stores").withColumn(
        "floor_area", F.lit(80)
    )
    history = SalesHistory(make_df(spark, SALES, "daily_sales"))
    panel = build_enriched_panel(
        history,
        stores,
        make_df(spark, [], "oil_quotes"),
        make_df(spark, [], "holiday_events"),
    )
    assert set(panel.select("store_nbr", "floor_area", "oil_price").collect()) == {
        (1, 80, None),
        (2, None, None),
    }


def test_invalid_key_counts_match_full_validation(spark, messy_folder):
    expected = dict(
        zip(*run_sql(panel_sql.VALIDATE_INPUTS, messy_folder).to_pydict().values())
    )
    invalid_key_counts = count_invalid_keys(
        read_table(spark, messy_folder, "daily_sales")
    )
    assert invalid_key_counts == (expected["null_key"], expected["repeated_key"])


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    unskewed_df = make_df(spark, SALES, "daily_sales")
    restatements = spark.range(10, 30_010).select(
        "id", F.lit(day(1)), F.lit(1), F.lit("A"), F.col("id").cast("double"), F.lit(0)
    )
    skewed_panel = SalesHistory(unskewed_df.union(restatements)).panel()
    assert "partial_max_by" in get_physical_plan(skewed_panel)
    assert "partial_max_by" not in get_physical_plan(SalesHistory(unskewed_df).panel())
    assert collect_by_family(skewed_panel.where("store_nbr = 1"), "sales") == {
        "A": [30_009, 0, 3],
        "B": [0] * 4,
    }


def test_features_shuffle_sales_once_with_column_pruning_and_filter_pushdown(
    spark, sample_folder
):
    plan = get_physical_plan(features.rolling_stats(spark, sample_folder))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len([line for line in exchanges if "family" in line]) == 1
    assert len(exchanges) == 2 and "SinglePartition" not in plan
    assert "onpromotion" not in plan and "IsNotNull(date)" in plan


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(scaling, "MAX_LISTED_MEMBERS", 2)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 2)


@pytest.mark.usefixtures("nothing_is_small")
def test_panel_matches_sql_when_families_and_calendar_are_too_large_to_broadcast(
    spark, messy_folder
):
    history = load_history(spark, messy_folder)
    assert history.families.listed is None
    panel = build_enriched_panel(history, *load_reference_tables(spark, messy_folder))
    assert "_salt" in get_physical_plan(panel)
    assert_same_rows(panel, run_sql(panel_sql.PREPARE_PANEL, messy_folder))


@pytest.mark.usefixtures("nothing_is_small")
def test_aligned_forecasts_match_sql_when_model_count_exceeds_collect_limit(
    spark, messy_folder
):
    aligned_df = forecasts.align_forecasts(spark, messy_folder)
    assert_same_rows(aligned_df, run_sql(forecasts_sql.ALIGN_FORECASTS, messy_folder))
