"""Test the CLI commands outside the five pipeline stages."""

import pytest

from shelfcast.cli import main
from shelfcast.queries import panel_sql, streams_sql, updates_sql
from shelfcast.sources.sinks import read_saved_result
from tests.support import assert_same_rows, run_sql


def run(*args, raw, output):
    assert main([*args, "--raw", raw, "--output", str(output)]) == 0


def test_query_prints_result_and_writes_parquet_and_csv(
    spark, messy_folder, tmp_path, capsys
):
    run("query", "panel_extent", "--csv", raw=messy_folder, output=tmp_path)
    assert "n_families" in capsys.readouterr().out
    assert list((tmp_path / "panel_extent.csv").glob("*.csv"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/panel_extent"),
        run_sql(panel_sql.PANEL_EXTENT, messy_folder),
    )


def test_refresh_bootstraps_from_export_and_is_idempotent(
    spark, messy_folder, tmp_path
):
    for _ in range(2):
        run("refresh", "facts", raw=messy_folder, output=tmp_path)
    expected = run_sql(updates_sql.MERGE_SALES_FEED, messy_folder).drop_columns(
        "outcome"
    )
    assert_same_rows(
        read_saved_result(spark, f"{tmp_path}/current_facts", "refresh").select(
            expected.column_names
        ),
        expected,
    )


@pytest.mark.parametrize("table", ["panel", "features"])
def test_refresh_reports_changes(messy_folder, tmp_path, capsys, table):
    run("refresh", table, raw=messy_folder, output=tmp_path)
    assert "delete" in capsys.readouterr().out


def test_stream_writes_daily_totals(spark, messy_folder, tmp_path):
    run("stream", "current_totals", raw=messy_folder, output=tmp_path)
    totals_df = read_saved_result(
        spark, f"{tmp_path}/current_totals/daily_totals", "stream"
    )
    assert_same_rows(totals_df, run_sql(streams_sql.STREAM_DAILY_TOTALS, messy_folder))
