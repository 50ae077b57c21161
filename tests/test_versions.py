"""Deduplicating to the latest row per key keeps partition sizes bounded as the export grows."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import scaling
from shelfcast.operators.versions import current_facts
from shelfcast.queries.diagnostics import approx_outlier_fences
from shelfcast.queries.panel import validate_inputs
from shelfcast.queries.steps import parquet_sink
from tests.support import day, make_df, get_physical_plan, write_tables, written_plans

EXPORT_ROWS = [(i, day(i % 50), i // 50, "A", float(i % 7), 0) for i in range(3_000)]
REPARTITION_BY_KEY_PATTERN = re.compile(
    r"hashpartitioning\(date#\d+, store_nbr#\d+L, family#\d+, \d+\), REPARTITION_BY_NUM"
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 200)


@pytest.mark.parametrize("n_restated", [1, 2_000])
def test_current_facts_deduplicates_with_bounded_partition_size(spark, n_restated):
    updates = [(5_000 + i, day(0), 0, "A", None, i) for i in range(n_restated)]
    sales_df = make_df(
        spark, [*EXPORT_ROWS, *updates, (9_000, None, 0, "A", 1.0, 0)], "daily_sales"
    )
    facts_pdf = (
        current_facts(sales_df, F.count("*").alias("n"))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(facts_pdf["id"]) == [*range(1, 3_000), updates[-1][0]]
    assert (
        facts_pdf["n"].sum() == len(EXPORT_ROWS) + n_restated
        and facts_pdf["sales"].isna().sum() == 1
    )
    assert facts_pdf["task"].value_counts().max() < 1.5 * scaling.ROWS_PER_TASK


def test_parquet_sink_limits_rows_per_file(spark, tmp_path):
    output_df = parquet_sink(spark, write_tables(tmp_path, daily_sales=EXPORT_ROWS * 2))
    rows_per_file = [
        n
        for _, n in output_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_file) == len(EXPORT_ROWS)
        and max(rows_per_file) <= scaling.ROWS_PER_TASK
    )


def test_input_validation_repartitions_facts_by_key(spark, tmp_path):
    violations_df = validate_inputs(
        spark, write_tables(tmp_path, daily_sales=EXPORT_ROWS + EXPORT_ROWS[:1] * 2_000)
    )
    assert REPARTITION_BY_KEY_PATTERN.search(get_physical_plan(violations_df))
    assert {("repeated_key", 2_000), ("unlisted_store", 3_000)} <= set(
        map(tuple, violations_df.collect())
    )


def test_outlier_fence_estimation_repartitions_facts_by_key(spark, tmp_path):
    with written_plans() as plans:
        fences_df = approx_outlier_fences(
            spark, write_tables(tmp_path, daily_sales=EXPORT_ROWS * 2)
        )
    assert REPARTITION_BY_KEY_PATTERN.search(plans[0])
    assert fences_df.select("n", "q1", "q3").collect() == [(3_000, 1, 5)]
