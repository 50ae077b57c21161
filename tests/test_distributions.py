"""Test stable sums, quantiles, outlier fences and sketches."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.values import stable_sum
from shelfcast.operators.outliers import box_stats, daily_box_stats, iqr_outliers
from shelfcast.operators.summaries import estimate_active_series
from shelfcast.queries import diagnostics
from shelfcast.queries.panel_sql import FACTS, KEYS_NOT_NULL, PANEL
from tests.support import assert_same_rows, day, make_df, make_panel, run_sql


def assert_within_rank_error(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [math.floor((quantile - 0.001) * n), math.ceil((quantile + 0.001) * n) + 1],
        1,
        n,
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_stable_sum_is_independent_of_summation_order(spark):
    values = np.random.default_rng(3).gamma(0.5, 900, 3000).round(3)
    panel_df = make_panel(
        spark, {"ordinary": values, "huge": [1.5e308, 1.0], "missing": [None]}
    )
    for n_partitions in (1, 7):
        totals_df = (
            panel_df.repartition(n_partitions, "date")
            .groupBy("family")
            .agg(stable_sum("sales"))
        )
        assert dict(totals_df.collect()) == {
            "ordinary": math.fsum(values),
            "huge": 1.5e308,
            "missing": None,
        }


@pytest.mark.parametrize("summarise", [box_stats, daily_box_stats])
def test_box_stats_match_known_values(spark, summarise):
    stats_df = summarise(
        make_panel(spark, {"a": [1, 2, 3, 4, 5, 100, None]}), ["family"], "sales"
    )
    assert stats_df.collect() == [("a", 6, 2.25, 3.5, 4.75, 1, 5, 1)]


def test_iqr_outliers_match_known_values(spark):
    outliers_df = iqr_outliers(
        make_panel(
            spark, {"a": [1, 2, 3, 4, 5, 100], "flat": [2] * 9, "rare": [0] * 8 + [1]}
        )
    )
    assert sorted(outliers_df.drop("store_nbr").collect()) == [
        (day(5), "a", 100, -1.5, 8.5),
        (day(8), "rare", 1, 0, 0),
    ]


def test_approx_sales_quantiles_are_within_rank_error(spark, larger_folder):
    panel_pdf = run_sql(
        f"WITH {PANEL} SELECT family, month(date) AS month, sales FROM panel",
        larger_folder,
    ).to_pandas()
    groups = dict(iter(panel_pdf.groupby(["family", "month"])["sales"]))
    rows = diagnostics.approx_sales_quantiles(spark, larger_folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n == len(groups[row.family, row.month])
        for name, quantile in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p98": 0.98,
        }.items():
            assert_within_rank_error(row[name], groups[row.family, row.month], quantile)


def test_outlier_counts_are_exact_for_approx_fences(spark, messy_folder):
    facts_pdf = run_sql(
        f"WITH {FACTS} SELECT family, sales FROM facts WHERE sales IS NOT NULL",
        messy_folder,
    ).to_pandas()
    rows = diagnostics.approx_outlier_fences(spark, messy_folder).collect()
    assert sorted(row.family for row in rows) == sorted(set(facts_pdf["family"]))
    for row in rows:
        sales = facts_pdf["sales"][facts_pdf["family"] == row.family]
        assert_within_rank_error(row.q1, sales, 0.25)
        assert_within_rank_error(row.q3, sales, 0.75)
        lower = row.q1 - 1.5 * (row.q3 - row.q1)
        upper = row.q3 + 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (lower, upper)
        assert (row.n, row.n_low, row.n_high) == (
            len(sales),
            sum(sales < lower),
            sum(sales > upper),
        )


def test_active_series_estimate_is_exact_at_low_cardinality(spark, messy_folder):
    exact_sql = f"""
        SELECT coalesce(month, 'all') AS period, count(*) AS n_rows, count(DISTINCT store_nbr) AS n_stores,
               count(DISTINCT (store_nbr, family)) AS n_series
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM daily_sales)
        WHERE {KEYS_NOT_NULL} AND isfinite(sales) AND sales > 0
        GROUP BY ROLLUP (month)"""
    assert_same_rows(
        diagnostics.approx_active_series(spark, messy_folder),
        run_sql(exact_sql, messy_folder),
    )
    assert estimate_active_series(make_df(spark, [], "daily_sales")).collect() == [
        ("all", 0, 0, 0)
    ]


def test_active_series_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    sales_df = spark.range(300_000).select(
        F.date_add(F.lit(day(0)), (F.col("id") % 45).cast("int")).alias("date"),
        F.expr("id DIV 3").alias("store_nbr"),
        (F.col("id") % 3).cast("string").alias("family"),
        F.lit(1.0).alias("sales"),
    )
    estimates_df = estimate_active_series(sales_df).drop("n_rows")
    overall = estimates_df.where("period = 'all'").first()
    assert (overall.n_stores, overall.n_series) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )
    assert_same_rows(
        estimate_active_series(sales_df.union(sales_df).repartition(5)).drop("n_rows"),
        estimates_df,
    )
