"""Tests for STL decomposition, residual outliers and the augmented Dickey-Fuller (ADF) unit-root test."""

import numpy as np
import pytest

from shelfcast import PanelSpec
from shelfcast.operators.decomposition import decompose, residual_outliers
from shelfcast.queries import diagnostics, diagnostics_sql
from tests import textbook
from tests.support import collect_by_family, day, make_panel, get_physical_plan, run_sql

WEEKLY_EFFECTS = np.array([-6, -4, -2, 0, 1, 5, 6])


def generate_weekly_series(n, seed=0, noise_std=1.0):
    return (
        50
        + 0.2 * np.arange(n)
        + np.resize(WEEKLY_EFFECTS, n)
        + np.random.default_rng(seed).normal(0, noise_std, n)
    )


def test_robust_stl_matches_reference_implementation(spark):
    anomalous_series = generate_weekly_series(150, seed=2)
    anomalous_series[60:85] = 0
    anomalous_series[[0, 7, 14, 21, 28, 35, 120]] += [
        900,
        -700,
        800,
        -900,
        700,
        -800,
        500,
    ]
    series = {
        "plain": generate_weekly_series(101, seed=1),
        "closed and spiky": anomalous_series,
    }
    result = decompose(make_panel(spark, series)).toPandas().sort_values("date")
    for family, y in series.items():
        components = result[result["family"] == family]
        trend, seasonal = textbook.weekly_stl(
            y, seasonal_span=7, trend_span=15, inner=2, outer=15
        )
        np.testing.assert_allclose(components["trend"], trend, atol=1e-5)
        np.testing.assert_allclose(components["seasonal"], seasonal, atol=1e-5)
        np.testing.assert_allclose(
            components["residual"], y - trend - seasonal, atol=1e-5
        )


def test_stl_supports_even_period(spark):
    pattern = np.resize([3.0, -1, -4, 2], 60)
    result = decompose(
        make_panel(spark, {"a": 10 + np.arange(60) + pattern}), PanelSpec(season=4)
    )
    np.testing.assert_allclose(
        collect_by_family(result, "seasonal")["a"], pattern, atol=1e-6
    )


def test_decompose_handles_degenerate_series(spark):
    series = {
        "short": range(13),
        "flat": [7.1] * 30,
        "one sale": [5] + [0] * 40,
        "huge": [1.7e308, -1.7e308] * 15,
    }
    result = decompose(make_panel(spark, series)).toPandas().set_index("family")
    assert len(result) == sum(map(len, series.values()))
    assert result.loc["short", ["trend", "seasonal", "residual"]].isna().all().all()
    assert (
        (result.loc["flat", ["trend", "seasonal", "residual"]] == [7.1, 0, 0])
        .all()
        .all()
    )
    components = result.loc["one sale"]
    np.testing.assert_allclose(
        components["trend"] + components["seasonal"] + components["residual"],
        components["sales"],
        atol=1e-9,
    )


def test_stl_decomposes_all_series_meeting_minimum_length(spark, messy_folder):
    pdf = diagnostics.stl_decompose(spark, messy_folder).toPandas()
    has_min_length = (
        pdf.groupby(["store_nbr", "family"])["date"].transform("size") >= 14
    )
    assert (pdf["trend"].notna() == has_min_length).all() and not has_min_length.all()
    pdf = pdf[has_min_length]
    np.testing.assert_allclose(
        pdf["trend"] + pdf["seasonal"] + pdf["residual"], pdf["sales"], atol=1e-7
    )


def test_residual_outliers_flags_spike_and_fits_once(spark):
    series_with_spike = generate_weekly_series(140)
    series_with_spike[70] += 60
    result = residual_outliers(
        make_panel(
            spark, {"spiky": series_with_spike, "flat": [3] * 30, "short": [1, 9]}
        )
    )
    assert get_physical_plan(result.where("is_outlier")).count("ArrowEvalPython") == 1
    pdf = result.toPandas().set_index(["family", "date"]).sort_index()
    assert pdf.loc[("spiky", day(70)), "stl_residual"] == pytest.approx(60, abs=4)
    q1, q3 = pdf.loc["spiky", "stl_residual"].quantile([0.25, 0.75])
    is_inlier = pdf.loc["spiky", "stl_residual"].between(
        q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    )
    assert (pdf.loc["spiky", "is_outlier"] == ~is_inlier).all() and not is_inlier[
        day(70)
    ]
    assert not pdf.loc[["flat", "short"], "is_outlier"].any()
    assert pdf.loc["short", "lower_fence"].isna().all()


def test_stationarity_report_covers_raw_and_log_daily_totals(spark, messy_folder):
    totals = run_sql(f"{diagnostics_sql.DAILY_TOTALS} ORDER BY date", messy_folder)
    rows = diagnostics.stationarity_report(spark, messy_folder).collect()
    assert sorted(row.measure for row in rows) == ["sales", "sales_log1p"]
    for row in rows:
        assert (row.used_lag, row.adf_stat) == pytest.approx(
            textbook.dickey_fuller(totals[row.measure].to_numpy())
        )
        assert row.stationary == (row.p_value <= 0.05) == (row.adf_stat < row.crit_5)


def test_series_adf_returns_one_row_per_series(spark, messy_folder):
    rows = diagnostics.series_adf(spark, messy_folder).collect()
    assert len({(row.store_nbr, row.family) for row in rows}) == len(rows) == 20
    assert {row.adf_stat is None for row in rows} == {True, False}
