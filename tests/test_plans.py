"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from shelfcast.operators import scaling
from shelfcast.operators.panel import SalesHistory
from shelfcast.plans.prepare import prepare_panel
from shelfcast.queries import diagnostics, features, features_sql, forecasts
from tests.support import assert_same_rows, day, make_df, get_physical_plan, run_sql


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("query", "n_fits"), [(forecasts.forecast_mstl, 1), (forecasts.forecast_panel, 3)]
)
def test_each_model_is_fitted_once(spark, messy_folder, query, n_fits):
    assert get_physical_plan(query(spark, messy_folder)).count("fit_batch(") == n_fits


def test_per_store_fitting_uses_default_parallelism(spark, messy_folder):
    comparison_df = diagnostics.store_outlier_comparison(spark, messy_folder)
    assert comparison_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_task_count_for_sparse_input_is_based_on_dense_grid_size(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 100_000)
    rows = [
        (store, day(store % 2 * 999), store, f"family {store % 10}", 1.0, 0)
        for store in range(20_000)
    ]
    history = SalesHistory(make_df(spark, rows, "daily_sales"))
    assert history._extent.n_tasks == pytest.approx(
        20_000 * 10 * 1000 / 100_000, rel=0.4
    )


def test_lookup_joins_are_broadcast_or_salted_with_auto_broadcast_disabled(
    spark, messy_folder, no_automatic_broadcast, monkeypatch
):
    assert "SortMergeJoin" not in get_physical_plan(
        features.encode_planned_days(spark, messy_folder)
    )
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    salted_df = features.encode_planned_days(spark, messy_folder)
    joins = re.findall(r"\w+Join .*", get_physical_plan(salted_df))
    assert len(joins) == 8 and all("_salt" in join for join in joins)
    assert_same_rows(salted_df, run_sql(features_sql.ENCODE_PLANNED_DAYS, messy_folder))
