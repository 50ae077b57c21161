"""Test global and per-series isolation forests."""

import numpy as np
import pytest

from shelfcast import SALES
from shelfcast.operators.anomaly import (
    AnomalyModel,
    compare_outliers,
    fit_anomaly_model,
)
from shelfcast.queries import diagnostics, features
from shelfcast.queries.features_sql import ROLLING, SERIES_WINDOW
from shelfcast.queries.panel_sql import PANEL
from tests.support import assert_same_rows, day, make_df, make_panel, run_sql

POINTS_SCHEMA = "id BIGINT, x DOUBLE, y DOUBLE"


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a tight cluster whose first 300 points are distant outliers, with more rows than the trees sample."""
    rng = np.random.default_rng(1)
    points = rng.normal(0, 1, (30_000, 2))
    points[:300] = rng.uniform(8, 30, (300, 2)) * rng.choice([-1, 1], (300, 2))
    return make_df(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
        POINTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(cloud):
    return fit_anomaly_model(cloud, ["x", "y"], ["id"])


def test_outliers_are_flagged_in_top_two_percent(cloud, model):
    scored_pdf = model.transform(cloud, "flag").toPandas().sort_values("id")
    assert scored_pdf["flag"][:300].all() and 590 <= scored_pdf["flag"].sum() <= 600
    assert scored_pdf["score"].between(0, 1).all()
    assert model.threshold == pytest.approx(
        np.quantile(scored_pdf["score"], 0.98), abs=1e-15
    )


def test_lookup_table_scores_match_tree_traversal(cloud, model):
    scored_pdf = model.transform(cloud, "flag").toPandas()
    np.testing.assert_array_equal(
        scored_pdf["score"], model.forest.score(scored_pdf[["x", "y"]].to_numpy())
    )
    split_points = np.column_stack([model.forest.cuts[0]] * 2)
    np.testing.assert_array_equal(
        model.forest.bulk_scorer(2)(split_points), model.forest.score(split_points)
    )


def test_model_is_unchanged_by_row_order_and_save_load(spark, cloud, model, tmp_path):
    reordered_df = cloud.repartition(3).sortWithinPartitions("y")
    fit_anomaly_model(reordered_df, ["x", "y"], ["id"]).save(
        spark, f"{tmp_path}/forest"
    )
    loaded_model = AnomalyModel.load(spark, f"{tmp_path}/forest")
    assert loaded_model.threshold == model.threshold
    assert_same_rows(
        loaded_model.transform(cloud, "flag"), model.transform(cloud, "flag")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 2.0, 3.0)], [(1, None, 0.0), (2, np.nan, np.inf), (3, 0.0, 0.0)]]
)
def test_degenerate_inputs_are_not_flagged(spark, rows):
    points_df = make_df(spark, rows, POINTS_SCHEMA)
    scored_rows = (
        fit_anomaly_model(points_df, ["x", "y"], ["id"])
        .transform(points_df, "flag")
        .collect()
    )
    assert [row.flag for row in scored_rows] == [0] * len(rows)


def test_flagged_rows_have_higher_sales_volatility_and_promotions(spark, larger_folder):
    flags_df = features.anomaly_flags(spark, larger_folder)
    features_sql = f"""
        WITH {PANEL}
        SELECT date, store_nbr, family, coalesce(sales_roll_mean_7, 0) AS sales_roll_mean_7,
               sales_roll_std_7, onpromotion
        FROM (SELECT *, {ROLLING} FROM panel {SERIES_WINDOW})"""
    assert_same_rows(
        flags_df.drop("score", "is_anomaly_profile"),
        run_sql(features_sql, larger_folder),
    )
    flags_pdf = flags_df.toPandas()
    feature_columns = ["sales_roll_mean_7", "sales_roll_std_7", "onpromotion"]
    assert (
        flags_pdf["is_anomaly_profile"]
        == (flags_pdf["score"] > np.quantile(flags_pdf["score"], 0.98))
    ).all()
    assert 0.01 <= flags_pdf["is_anomaly_profile"].mean() <= 0.0201
    assert (flags_pdf.groupby(feature_columns)["score"].nunique() == 1).all()
    means = flags_pdf.groupby("is_anomaly_profile")[feature_columns].mean()
    assert (means.loc[1] > means.loc[0]).all()


def test_iqr_and_isolation_forest_detect_spike(spark):
    sales = 100 + np.random.default_rng(2).normal(0, 2, 300)
    sales[123] = 400
    panel_df = make_panel(spark, {"spiky": sales, "one day": [1], "flat": [2] * 30})
    rows = compare_outliers(panel_df, SALES, also=()).collect()
    outlier_flags = {
        (row.family, row.date): (row.outlier_residual_iqr, row.outlier_iso_forest)
        for row in rows
    }
    assert outlier_flags["spiky", day(123)] == (True, True)
    assert {
        flags for (family, _), flags in outlier_flags.items() if family != "spiky"
    } == {(False, False)}


def test_outlier_detection_is_per_store_and_deterministic(spark, messy_folder):
    comparison_df = diagnostics.store_outlier_comparison(spark, messy_folder)
    totals_sql = f"""
        WITH {PANEL}
        SELECT store_nbr, date, sum(sales) AS sales, sum(onpromotion)::BIGINT AS onpromotion FROM panel GROUP BY ALL"""
    assert_same_rows(
        comparison_df.select(comparison_df.columns[:4]),
        run_sql(totals_sql, messy_folder),
    )
    assert_same_rows(
        comparison_df, diagnostics.store_outlier_comparison(spark, messy_folder)
    )
    for _, store_pdf in comparison_df.toPandas().groupby("store_nbr"):
        assert (
            1 <= store_pdf["outlier_iso_forest"].sum() <= np.ceil(0.02 * len(store_pdf))
        )
        q1, q3 = store_pdf["stl_residual"].quantile([0.25, 0.75])
        margin = 1.5 * (q3 - q1) + 1e-9
        assert (
            store_pdf["outlier_residual_iqr"]
            == ~store_pdf["stl_residual"].between(q1 - margin, q3 + margin)
        ).all()
