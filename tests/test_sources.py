"""Tests for reading raw tables and uploads, and for writing results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from shelfcast import InputError
from shelfcast.operators.summaries import daily_totals
from shelfcast.operators.versions import nullify_non_finite
from shelfcast.plans.ingest import ingest_folder
from shelfcast.plans.prepare import prepare_panel
from shelfcast.queries.steps import csv_sink
from shelfcast.sources.sinks import read_saved_result
from shelfcast.sources.tables import read_table
from shelfcast.sources.uploads import parse_lines, read_upload_files
from shelfcast.sources.workspace import create_scratch_dir, ensure_checkpoint_dir
from tests.messy_tables import CSV_HEADER
from tests.support import make_arrow_table, day, make_df, write_tables


def test_read_table_rejects_missing_table(spark, tmp_path):
    with pytest.raises(InputError, match="table stores is missing"):
        read_table(spark, str(tmp_path), "stores")


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("date DATE", "lacks the column.* dcoilwtico"),
        ("date DATE, dcoilwtico STRING", "type string, expected double"),
    ],
)
def test_read_table_rejects_schema_mismatch(spark, tmp_path, schema, message):
    pq.write_table(make_arrow_table([], schema), tmp_path / "oil_quotes.parquet")
    with pytest.raises(InputError, match=message):
        read_table(spark, str(tmp_path), "oil_quotes")


def test_read_table_casts_timestamps_and_widens_numeric_types(spark, tmp_path):
    spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-01-01 23:59:59' AS date, 50 AS dcoilwtico"
    ).write.parquet(str(tmp_path / "oil_quotes.parquet"))
    oil = read_table(spark, str(tmp_path), "oil_quotes")
    assert (oil.dtypes, oil.collect()) == (
        [("date", "date"), ("dcoilwtico", "double")],
        [(day(0), 50.0)],
    )


def test_csv_columns_are_matched_by_header_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    (tmp_path / "holidays_events.csv").write_text(
        "transferred,description,locale,type,date\n"
        'False,"two\nlines",Local,First,2024-01-02\n'
        "True,,,Second,2024-01-01\n"
    )
    events = (
        read_table(spark, str(tmp_path), "holiday_events")
        .orderBy("src_order")
        .drop("src_order")
    )
    assert events.collect() == [
        (day(1), "First", "Local", False),
        (day(0), "Second", None, True),
    ]


def test_csv_accepts_alternate_value_formats_and_reports_invalid_value(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text(
        f"{CSV_HEADER}\n1,2024-01-01 00:00:00,1,NA,nan,3.0\n2,2024-01-02,1,A,-inf,NA\n"
    )
    sales = nullify_non_finite(read_table(spark, str(tmp_path), "daily_sales"))
    assert sales.collect() == [
        (1, day(0), 1, "NA", None, 3),
        (2, day(1), 1, "A", None, None),
    ]

    path.write_text(f"{CSV_HEADER}\n1,2024-01-01,1,A,1,2.5\n")
    with pytest.raises(
        SparkRuntimeException, match="column onpromotion of .* not a bigint: 2.5"
    ):
        read_table(spark, str(tmp_path), "daily_sales").collect()


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    families = ["", " ", "a\nb", '\\"', "#", "null"]
    sales = [
        (row_id, day(0), 1, family, None, 1) for row_id, family in enumerate(families)
    ]
    assert (
        sorted(csv_sink(spark, write_tables(tmp_path, daily_sales=sales)).collect())
        == sales
    )


def test_read_saved_result_rejects_incomplete_write(spark, tmp_path):
    pq.write_table(make_arrow_table([(1,)], "id INT"), tmp_path / "part-0.parquet")
    with pytest.raises(InputError, match="run prepare_panel first"):
        read_saved_result(spark, str(tmp_path), made_by="prepare_panel")


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dirs = {create_scratch_dir(spark), create_scratch_dir(spark)}
    assert len(scratch_dirs) == 2
    assert {str(Path(scratch_dir).parent) for scratch_dir in scratch_dirs} == {
        spark.conf.get("spark.checkpoint.dir")
    }


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)


def test_parse_lines_assigns_first_matching_rejection_reason(spark):
    # The invalid lines are synthetic test data.
    expected = {
        '1,2024-01-01,1,"A, ""B""",,': None,
        f'2,2024-01-01,1,"{'x""' * 50_000}",1,0': None,
        '3,2024-01-01,1,A"B,1,0': "malformed",
        "4,2024-01-01,1,A,1,5,0": "malformed",
        "5,,1,A,many,0": "missing_key",
        "6,2023-02-29,1,A,1,0": "bad_value",
        "7,2024-01-01,1,A, 1,0": "bad_value",
        CSV_HEADER: "bad_value",
    }
    lines = parse_lines(
        make_df(
            spark, [(1, "a.csv", "\r\n".join([CSV_HEADER, *expected]))], "sales_uploads"
        )
    ).collect()
    assert {line.line: line.reason for line in lines} == expected
    (first_row,) = [line for line in lines if line.line_no == 2]
    assert (
        first_row.id,
        first_row.date,
        first_row.family,
        first_row.sales,
        first_row.onpromotion,
    ) == (1, day(0), 'A, "B"', None, None)


def test_ingest_folder_is_idempotent(spark, tmp_path):
    (tmp_path / "in" / "shop1").mkdir(parents=True)
    (tmp_path / "in" / "shop1" / "monday.csv").write_text(
        f"{CSV_HEADER}\n1,2024-01-01,1,A,2.5,0\n2,yesterday,1,A,1,0\n"
    )
    (tmp_path / "in" / "headless.csv").write_text(
        "1,2024-01-01,1,A,2.5,0\n2,2024-01-02,1,A,2.5,0\n"
    )
    for _ in range(2):
        result = ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert result.accepted.drop("upload_id").collect() == [(1, day(0), 1, "A", 2.5, 0)]
    assert sorted(
        (line.line_no, line.reason) for line in result.quarantine.collect()
    ) == [
        (2, "bad_header"),
        (3, "bad_value"),
    ]


def test_hidden_upload_files_are_skipped_and_logged(spark, tmp_path, caplog):
    (tmp_path / "store").mkdir()
    for name in ("seen.csv", "_draft.csv", "store/.old.csv"):
        (tmp_path / name).write_text(CSV_HEADER)
    assert read_upload_files(spark, str(tmp_path)).count() == 1
    assert all(
        fragment in caplog.text
        for fragment in ("skipped 2 hidden", "/_draft.csv", "/store/.old.csv")
    )
