"""Tests for lag features, rolling statistics and exponentially weighted moving averages."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast import PanelSpec
from shelfcast.functions.dates import coerce_date, fourier_terms
from shelfcast.operators.encoding import (
    add_codes,
    decode,
    fit_ordinal_codes,
    replace_with_codes,
)
from shelfcast.operators.history_features import (
    add_history_features,
    add_rolling_stats,
    history_columns,
    lag_features,
    latest_history_features,
    oil_lag_feature,
    ewma_columns,
)
from shelfcast.operators.panel import DateRange
from tests.support import assert_same_rows, collect_by_family, day, make_df, make_panel


def test_history_features_on_linear_series(spark):
    features = add_history_features(
        make_panel(spark, {"ramp": range(1, 401)}), DateRange(day(0), day(399))
    ).dropna()
    assert features.count() == 35
    row = features.where("sales = 366").select(history_columns()).first()
    expected = [
        350,
        343,
        336,
        327,
        320,
        1,
        347,
        2.160247,
        343.5,
        4.183300,
        336.5,
        8.225975,
        347,
        336.5,
    ]
    assert list(row) == pytest.approx(expected, abs=1e-6)


def test_rejects_lag_shorter_than_horizon():
    with pytest.raises(ValueError, match="shorter than the 16-day horizon"):
        lag_features(days=[15])


def test_features_do_not_leak_from_horizon_or_other_series(spark):
    values = np.random.default_rng(1).gamma(2, 50, 120)
    panel = make_panel(
        spark, {"plain": values, "altered": [*values[:-16], *[1e9] * 16]}
    )
    features = (
        add_history_features(panel, DateRange(day(0), day(119)))
        .toPandas()
        .set_index(["family", "date"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        features.loc["plain", history_columns()],
        features.loc["altered", history_columns()],
    )


def test_ewma_matches_pandas_on_long_series_with_nulls(spark):
    rng = np.random.default_rng(2)
    values = pd.Series(rng.normal(100, 400, 4800)).mask(rng.random(4800) < 0.05)
    panel = make_panel(
        spark, {"long": [None if np.isnan(value) else value for value in values]}
    )
    ewma_pdf = (
        panel.withColumns(ewma_columns(DateRange(day(0), day(4799)), spans=[2, 7, 28]))
        .toPandas()
        .sort_values("date")
    )
    for span in (2, 7, 28):
        np.testing.assert_allclose(
            ewma_pdf[f"sales_ewma_{span}"],
            values.shift(16).ewm(span=span).mean(),
            atol=1e-8,
        )


@pytest.mark.parametrize("n_wanted", [0, 1, 16, 340, 2_200])
def test_latest_features_match_full_history_computation(spark, n_wanted):
    rng = np.random.default_rng(4)
    dates = DateRange(day(0), day(2_599))
    lengths = [2_600, 400, 372, 200, 61, 59, 20, 3]
    values = {
        str(n): np.where(rng.random(2_600) < 0.05, None, rng.normal(100, 400, 2_600))
        for n in lengths
    }
    values |= {"900": [1e18] * 1_900 + [0] * 700, "300": [5] * 2_400 + [None] * 200}
    trimmed_df = make_panel(spark, values).where(
        F.datediff(F.lit(dates.last), "date") < F.col("family").cast("int")
    )
    panel = trimmed_df.withColumn("oil_price", F.unix_date("date") / 8)
    output_range = dates.tail(n_wanted)
    expected = add_history_features(panel.withColumns(oil_lag_feature()), dates).where(
        output_range.holds()
    )
    assert_same_rows(latest_history_features(panel, output_range), expected)


@pytest.mark.parametrize("windows", [(7, 14, 28), (2, 3), (5,)])
def test_rolling_stats_match_numpy(spark, windows):
    values = 1e7 + np.random.default_rng(3).normal(0, 1, 70)
    stats = add_rolling_stats(
        make_panel(spark, {"high": values}), PanelSpec(horizon=3), windows
    ).toPandas()
    stats = stats.sort_values("date")
    for days in windows:
        window_frames = [
            values[max(t - 2 - days, 0) : max(t - 2, 0)] for t in range(len(values))
        ]
        means = [frame.mean() if len(frame) else np.nan for frame in window_frames]
        stddevs = [
            frame.std(ddof=1) if len(frame) > 1 else 0 for frame in window_frames
        ]
        np.testing.assert_allclose(
            stats[f"sales_roll_mean_{days}"], means, rtol=0, atol=1e-7
        )
        np.testing.assert_allclose(
            stats[f"sales_roll_std_{days}"], stddevs, rtol=0, atol=1e-7
        )


def test_rolling_stddev_of_constant_series_is_exactly_zero(spark):
    stats = add_rolling_stats(make_panel(spark, {"flat": [12345.678] * 60}))
    assert set(collect_by_family(stats, "sales_roll_std_28")["flat"]) == {0.0}


def test_fourier_terms_accept_period_and_order(spark):
    terms = (
        make_df(spark, [(day(1),)], "date DATE")
        .withColumns(fourier_terms("date", period=8, order=1))
        .first()
    )
    assert terms.asDict() == {
        "date": day(1),
        "sin_8_1": pytest.approx(1),
        "cos_8_1": pytest.approx(0),
    }


def test_strings_are_coerced_to_dates(spark):
    df = make_df(
        spark,
        [("2024-01-01",), ("2024-01-02 13:00:00",), ("2023-02-29",)],
        "text STRING",
    )
    assert [date for (date,) in df.select(coerce_date("text")).collect()] == [
        day(0),
        day(1),
        None,
    ]


def test_ordinal_codes_follow_sort_order_across_range_partitions(spark):
    names = [f"city {i}" for i in range(500)]
    train_df = make_df(
        spark, [(name,) for name in [*names, *names[:9], None]], "city STRING"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        codes = fit_ordinal_codes(train_df, ["city"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [
        (row.code, row.category) for row in codes.orderBy("code").collect()
    ] == list(enumerate(sorted(names)))

    inference_df = make_df(spark, [("city 0",), ("City 0",), (None,)], "city STRING")
    encoded_df = replace_with_codes(add_codes(inference_df, codes, ["city"]), ["city"])
    assert sorted(row.city for row in encoded_df.collect()) == [-1, -1, 0]
    assert decode(encoded_df.where("city = 0"), codes, "city").collect() == [
        ("city 0",)
    ]
