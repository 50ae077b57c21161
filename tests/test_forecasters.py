"""Tests for per-series forecasters, validation splits and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import PanelSpec, TooFewDates
from shelfcast.operators.forecasters import (
    AUTO_ETS,
    MSTL,
    NAIVE,
    SIMPLE_MODELS,
    THETA,
    backtest,
    forecast,
)
from shelfcast.operators.history_features import add_history_features
from shelfcast.operators.panel import SalesHistory, DateRange
from shelfcast.operators.scoring import score_models
from shelfcast.operators.smoothing import ets_report
from shelfcast.operators.validation import ValidationSplits
from shelfcast.queries import forecasts
from shelfcast.queries.forecasts_sql import RMSLE, SIMPLE_FORECASTS
from shelfcast.queries.panel_sql import PANEL
from tests import textbook
from tests.support import (
    assert_same_rows,
    collect_by_family,
    day,
    make_df,
    make_panel,
    run_sql,
    write_tables,
)

COLUMNS = ["naive", "seasonal_naive", "theta", "auto_ets", "mstl"]
WEEKLY_FACTORS = np.array([0.7, 0.8, 0.9, 1.0, 1.0, 1.2, 1.4])


def to_indexed_pandas(df):
    return df.toPandas().set_index(["family", "step"]).sort_index()


def test_simple_models_match_hand_computed_values(spark):
    result = forecast(
        make_panel(spark, {"a": range(1, 15), "short": [4, -2]}),
        SIMPLE_MODELS,
        PanelSpec(horizon=9),
    )
    assert collect_by_family(result, "naive") == {"a": [14] * 9, "short": [-2] * 9}
    assert collect_by_family(result, "seasonal_naive") == {
        "a": [8, 9, 10, 11, 12, 13, 14, 8, 9],
        "short": [None] * 9,
    }
    assert collect_by_family(result, "date", "step")["short"] == [
        day(offset) for offset in range(2, 11)
    ]


def test_mstl_matches_reference_implementation(spark):
    rng = np.random.default_rng(1)
    series = {
        f"{n} days": 40 * np.resize(WEEKLY_FACTORS, n) + rng.normal(0, 5, n)
        for n in (14, 15, 20, 45, 76, 130)
    }
    actual = collect_by_family(forecast(make_panel(spark, series), [MSTL]), "mstl")
    for family, y in series.items():
        _, seasonal = textbook.weekly_stl(
            y, seasonal_span=11, trend_span=13, inner=5, outer=0
        )
        np.testing.assert_allclose(
            actual[family],
            y[-1] - seasonal[-1] + np.resize(seasonal[-7:], 16),
            atol=1e-8,
        )


def test_theta_is_close_to_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    y = (
        100
        + 0.01 * np.arange(200)
        + np.convolve(rng.normal(0, 3, 202), [1, 0.7, 0.5], "valid")
    )
    _, alpha, level = textbook.fit_simple_exponential_smoothing(y)
    slope = np.polyfit(np.arange(200), y, 1)[0]
    expected = level + slope / 2 * (np.arange(16) + (1 - (1 - alpha) ** 200) / alpha)
    actual = collect_by_family(forecast(make_panel(spark, {"a": y}), [THETA]), "theta")
    np.testing.assert_allclose(actual["a"], expected, atol=0.05)


def test_theta_recovers_additive_and_multiplicative_weekly_seasonality(spark):
    series = {
        "multiplicative": 50 * np.resize(WEEKLY_FACTORS, 116),
        "additive": 50 * np.resize(WEEKLY_FACTORS, 116) - 50,
    }
    actual = collect_by_family(
        forecast(
            make_panel(spark, {name: y[:100] for name, y in series.items()}), [THETA]
        ),
        "theta",
    )
    for name, y in series.items():
        np.testing.assert_allclose(actual[name], y[100:], atol=1e-6)


def test_fitted_models_capture_synthetic_trend_and_seasonality(spark):
    signal = (200 + 0.5 * np.arange(316)) * np.resize(WEEKLY_FACTORS, 316)
    noisy = signal + np.random.default_rng(3).normal(0, 3, 316)
    result = to_indexed_pandas(
        forecast(
            make_panel(spark, {"positive": noisy[:300], "shifted": noisy[:300] - 200})
        )
    )
    for family, shift in {"positive": 0, "shifted": 200}.items():
        mae = result.loc[family, COLUMNS].sub(signal[300:] - shift, axis=0).abs().mean()
        assert mae["auto_ets"] < 5
        assert max(mae["theta"], mae["mstl"]) < mae["naive"] / 3


def test_degenerate_series_do_not_fail_job_or_other_models(spark):
    series = {
        "zero": [0] * 40,
        "flat": [12.3] * 14,
        "short": range(13),
        "rare": [3] + [0] * 30 + [1] + [0] * 9,
        "negative": -np.arange(20.0),
        "huge": [1.7e308, -1.7e308] * 10,
    }
    result = to_indexed_pandas(forecast(make_panel(spark, series)))[COLUMNS]
    assert len(result) == 16 * len(series) and not np.isinf(result).any().any()
    assert (result.loc["zero"] == 0).all().all() and (
        result.loc["flat"] == 12.3
    ).all().all()
    assert list(result.loc["short"].notna().all()) == [True, True, False, False, False]
    assert result.loc[["rare", "negative"]].notna().all().all()
    assert result.loc["huge", ["naive", "seasonal_naive"]].notna().all().all()


def test_forecast_is_independent_of_other_series_in_batch(spark):
    rng = np.random.default_rng(4)
    series = {
        f"series {n}": rng.gamma(4, 10, n) * np.resize(WEEKLY_FACTORS, n) - n % 2 * 9
        for n in (20, 57, 90, 91, 160)
    }
    batch_result = to_indexed_pandas(forecast(make_panel(spark, series).coalesce(1)))
    for name in ("series 57", "series 90"):
        single_result = to_indexed_pandas(
            forecast(make_panel(spark, {name: series[name]}))
        )
        np.testing.assert_array_equal(
            single_result[COLUMNS], batch_result.loc[[name], COLUMNS]
        )


def test_ets_recovers_model_form_and_smoothing_parameter(spark):
    rng, n = np.random.default_rng(5), 700
    shocks = rng.normal(0, 1, n)
    series = {
        "level": 0.3 * (shocks.cumsum() - shocks) + shocks,
        "additive": 0.1 * np.arange(n)
        + 20 * np.resize(WEEKLY_FACTORS, n)
        - 30
        + rng.normal(0, 1, n),
        "multiplicative": (50 + np.arange(n))
        * np.resize(WEEKLY_FACTORS, n)
        * rng.normal(1, 0.03, n),
        "flat": [2] * 20,
        "short": [1, 2, 3],
    }
    report = {
        row.family: row for row in ets_report(make_panel(spark, series)).collect()
    }
    assert {family: (row.status, row.form) for family, row in report.items()} == {
        "level": ("fitted", "ETS(A,N,N)"),
        "additive": ("fitted", "ETS(A,A,A)"),
        "multiplicative": ("fitted", "ETS(M,A,M)"),
        "flat": ("constant", "ETS(A,N,N)"),
        "short": ("too_short", None),
    }
    sse, alpha, _ = textbook.fit_simple_exponential_smoothing(series["level"])
    assert report["level"].alpha == pytest.approx(alpha, abs=0.01)
    assert report["level"].aicc == pytest.approx(
        n * (np.log(2 * np.pi * sse / n) + 1) + 6 * n / (n - 4), abs=1
    )
    assert (report["level"].beta, report["level"].gamma, report["level"].phi) == (
        None,
        None,
        None,
    )


def test_backtest_does_not_leak_fold_values_and_joins_on_date(spark):
    train_values = list(np.random.default_rng(6).gamma(4, 10, 60))
    panel = make_panel(
        spark, {"a": train_values + [1] * 16, "b": train_values + [1e6] * 16}
    )
    result = to_indexed_pandas(backtest(panel, [DateRange(day(60), day(75))]))
    np.testing.assert_array_equal(result.loc["a", COLUMNS], result.loc["b", COLUMNS])

    result_with_gap = backtest(
        panel.where(~DateRange(day(58), day(59)).holds()),
        [DateRange(day(60), day(75))],
        [NAIVE],
    )
    assert (
        collect_by_family(result_with_gap, "naive")["a"]
        == [train_values[57]] * 14 + [None] * 2
    )


def test_features_and_forecasts_support_custom_panel_spec(spark):
    spec = PanelSpec(
        keys=("warehouse", "sku"), time="day", target="units", horizon=5, season=4
    )
    rows = [
        ("north", 7, day(offset), 1, [10, 20, 30, 60][offset % 4])
        for offset in range(40)
    ]
    shipments = make_df(
        spark, rows, "warehouse STRING, sku INT, day DATE, loaded_at INT, units INT"
    )
    history = SalesHistory(shipments, spec, version=["loaded_at"])

    latest_row = (
        add_history_features(history.panel(), history.span, spec)
        .where(F.col("day") == day(39))
        .first()
    )
    assert (latest_row.units_lag_5, latest_row.units_roll_mean_28) == (
        30,
        pytest.approx(30),
    )
    predictions = forecast(history.panel(), spec=spec).toPandas().sort_values("day")
    for column in COLUMNS[1:]:
        np.testing.assert_allclose(predictions[column], [10, 20, 30, 60, 10], atol=1e-6)


def test_missing_and_negative_forecasts_are_scored_as_zero(spark):
    df = make_df(
        spark,
        [(0.0, -2.0), (np.e - 1, None), (0.0, np.nan), (-1.0, 5.0)],
        "sales DOUBLE, guess DOUBLE",
    )
    (score,) = score_models(df, {"Guess": "guess"}).collect()
    assert score == (
        "Guess",
        3,
        pytest.approx(0.577350, abs=1e-6),
        pytest.approx((np.e - 1) / 3),
    )


def test_validation_splits_use_distinct_dates(spark):
    splits = ValidationSplits.of_span(DateRange(day(1), day(100)))
    assert splits.holdout == DateRange(day(85), day(100))
    assert splits.folds == (
        DateRange(day(37), day(52)),
        DateRange(day(53), day(68)),
        DateRange(day(69), day(84)),
    )
    dates = make_df(
        spark, [(day(offset),) for offset in (0, 2, 2, 4, 9, 11, 30, 31)], "date DATE"
    )
    sparse_splits = ValidationSplits.of_rows(
        dates, n_folds=1, fold_days=3, spec=PanelSpec(horizon=2)
    )
    assert sparse_splits == ValidationSplits(
        (DateRange(day(4), day(11)),), DateRange(day(30), day(31))
    )


@pytest.mark.parametrize(
    ("query", "n_days"),
    [
        (forecasts.holdout_split, 16),
        (forecasts.expanding_folds, 64),
        (forecasts.statistical_backtest, 64),
    ],
)
def test_too_few_dates_raises_descriptive_error(spark, tmp_path, query, n_days):
    sales = [
        (1, day(-9), 1, "A", 0.0, 0),
        (2, day(1), 1, "A", 1.0, 0),
        (3, day(n_days), 1, "A", 1.0, 0),
    ]
    with pytest.raises(
        TooFewDates,
        match=f"at least {n_days + 1} distinct dates, but the data has {n_days}",
    ):
        query(spark, write_tables(tmp_path, daily_sales=sales))


@pytest.mark.parametrize(
    "query",
    [forecasts.forecast_theta, forecasts.forecast_auto_ets, forecasts.forecast_mstl],
)
def test_models_beat_naive_baseline_on_most_high_volume_series(
    spark, larger_folder, query
):
    keys = ["store_nbr", "family"]
    panel = run_sql(
        f"WITH {PANEL} SELECT * FROM panel ORDER BY date", larger_folder
    ).to_pandas()
    pdf = query(spark, larger_folder).toPandas().merge(panel, on=[*keys, "date"])
    train_stats = (
        panel[panel["date"] < pdf["date"].min()]
        .groupby(keys)["sales"]
        .agg(["mean", "last"])
    )
    assert len(pdf) == 16 * len(train_stats)
    pdf = pdf.join(train_stats[train_stats["mean"] > 100], on=keys, how="inner")
    pdf["gain"] = (pdf["last"] - pdf["sales"]).abs() - (
        pdf["yhat"] - pdf["sales"]
    ).abs()
    assert (pdf.groupby(keys)["gain"].mean() > 0).mean() > 0.5


def test_forecast_panel_accepts_models_and_horizon(spark, messy_folder):
    result = forecasts.forecast_panel(
        spark, messy_folder, models=[NAIVE, AUTO_ETS], horizon=3
    )
    assert result.columns == [
        "store_nbr",
        "family",
        "ds",
        "unique_id",
        "naive",
        "auto_ets",
    ]
    rows = result.collect()
    assert (
        len(rows) == 3 * forecasts.ets_model_report(spark, messy_folder).count() == 60
    )
    assert all(row.unique_id == f"{row.store_nbr}_{row.family}" for row in rows)


def test_statistical_backtest_matches_sql_for_simple_models(spark, messy_folder):
    scores = forecasts.statistical_backtest(spark, messy_folder)
    expected_sql = f"""
        WITH {SIMPLE_FORECASTS}
        SELECT *, avg(rmsle) OVER (PARTITION BY model) AS mean_rmsle
        FROM (SELECT model, fold, count(*) AS n, {RMSLE} FROM scored WHERE fold < 4 GROUP BY ALL)"""
    assert_same_rows(
        scores.where("model LIKE '%Naive'"), run_sql(expected_sql, messy_folder)
    )
    pdf = scores.toPandas()
    assert (
        len(pdf) == 15
        and (pdf["rmsle"] > 0).all()
        and (pdf.groupby("fold")["n"].nunique() == 1).all()
    )


def test_best_model_has_lowest_rmsle_with_ties_broken_by_model_order(
    spark, messy_folder
):
    best_models = forecasts.best_model_per_series(spark, messy_folder)
    expected_sql = f"""
        WITH {SIMPLE_FORECASTS}
        SELECT store_nbr, family, count(*) AS n, {RMSLE} FROM scored WHERE fold = 4 AND model = 'Naive' GROUP BY ALL"""
    naive_scores = best_models.selectExpr(
        "store_nbr", "family", "n", "rmsle_naive AS rmsle"
    )
    assert_same_rows(naive_scores, run_sql(expected_sql, messy_folder))
    for row in best_models.collect():
        scores = np.array([row[f"rmsle_{column}"] for column in COLUMNS])
        best_index = np.flatnonzero(scores <= scores.min() + 1e-9)[0]
        assert (
            row.best_model
            == ["Naive", "SeasonalNaive", "Theta", "AutoETS", "MSTL"][best_index]
        )
