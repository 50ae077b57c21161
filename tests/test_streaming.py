"""Streams produce the same final table regardless of batching, arrival order, redelivery and restarts."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.queries import streams_sql
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.tables import read_table
from shelfcast.sources.uploads import parse_lines, get_rejected_lines
from shelfcast.streaming.catalog import STREAMS, open_stream
from tests.messy_tables import CSV_HEADER, generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    run_sql,
    write_tables,
    written_plans,
)

EXPECTED_SQL = {
    "current_sales": streams_sql.STREAM_SALES_UPSERT,
    "current_totals": streams_sql.STREAM_DAILY_TOTALS,
    "enriched_feed": streams_sql.STREAM_ENRICH_FEED,
    "forecast_errors": streams_sql.STREAM_FORECAST_ERRORS,
    "monthly_intake": streams_sql.STREAM_CSV_INTAKE,
    "outlier_alerts": streams_sql.STREAM_OUTLIER_ALERTS,
    "series_state": streams_sql.STREAM_SERIES_STATE,
}


def write_stream_input(
    base_dir: Path, table: str, file_name: str, rows: list[tuple]
) -> None:
    (base_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table]),
        base_dir / f"{table}.parquet" / f"{file_name}.parquet",
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_restarted_after_failure_matches_batch_result(
    spark, messy_folder, tmp_path, name
):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "output")
    tables = generate_messy_tables()
    _, streaming_table, static_tables = STREAMS[name]
    for table in static_tables:
        write_stream_input(raw_dir, table, "all", tables[table])
    # Adjacent rows in this order often update the same key, so corrections arrive both in and out of order.
    rows = sorted(tables[streaming_table], key=lambda row: row[0])
    first_batch, second_batch = (
        [row for row in rows if row[0] % 2 == parity] for parity in (1, 0)
    )

    write_stream_input(raw_dir, streaming_table, "first", first_batch)
    stream = open_stream(spark, name, str(raw_dir), output_dir, files_per_batch=1)
    stream.catch_up()

    def apply_then_fail(batch):
        stream.apply(batch)
        raise RuntimeError("stopped before the batch was recorded as done")

    write_stream_input(
        raw_dir, streaming_table, "second", second_batch + first_batch[::3]
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        replace(stream, apply=apply_then_fail).catch_up()

    assert_same_rows(
        open_stream(spark, name, str(raw_dir), output_dir).catch_up(),
        run_sql(EXPECTED_SQL[name], messy_folder),
    )
    if name == "current_sales":
        null_key_ids = {row[0] for row in rows if None in row[2:5]}
        assert sorted(
            row.msg_id for row in spark.read.parquet(f"{output_dir}/unkeyed").collect()
        ) == sorted(null_key_ids)
    if name == "monthly_intake":
        rejected_df = get_rejected_lines(
            parse_lines(read_table(spark, messy_folder, streaming_table))
        )
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/quarantine").drop("period"), rejected_df
        )


def test_running_stream_picks_up_new_files(spark, messy_folder, tmp_path):
    messages = generate_messy_tables()["sales_feed"]
    write_stream_input(tmp_path, "sales_feed", "first", messages[:30])
    stream = open_stream(
        spark, "current_totals", str(tmp_path), str(tmp_path / "output")
    )
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
        make_df(spark, messages[30:], "sales_feed").write.parquet(
            str(tmp_path / "sales_feed.parquet"), mode="append"
        )
        # The first call may return based on a directory listing that started before the new files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        stream.table.read(), run_sql(EXPECTED_SQL["current_totals"], messy_folder)
    )


def test_series_state_updates_incrementally_and_handles_changed_first_sale_date(
    spark, tmp_path
):
    sales = [(i, day(i), 1, "A", float(i % 5), 0) for i in range(40)]
    updates = [(40, 3.0), (43, 9.0), (1, 0.0)]
    feed = [
        (i, dt.datetime(2024, 3, 1 + i), day(offset), 1, "A", units, 0)
        for i, (offset, units) in enumerate(updates)
    ]
    write_stream_input(tmp_path, "daily_sales", "all", sales)
    for batch_index, message in enumerate(feed):
        write_stream_input(tmp_path, "sales_feed", f"night{batch_index}", [message])
        with written_plans() as plans:
            state_df = open_stream(
                spark, "series_state", str(tmp_path), str(tmp_path / "output")
            ).catch_up()
        assert any("daily_sales" in plan for plan in plans) == (batch_index == 0)
        assert any("output/export" in plan for plan in plans) == (batch_index != 1)
        snapshot_dir = write_tables(
            tmp_path / f"whole{batch_index}",
            daily_sales=sales,
            sales_feed=feed[: batch_index + 1],
        )
        assert_same_rows(state_df, run_sql(EXPECTED_SQL["series_state"], snapshot_dir))


def test_sum_overflow_does_not_fail_intake_stream(spark, tmp_path):
    lines = [f"{row_id},2024-01-01,1,A,2.5,{2**63 - 1}" for row_id in (1, 2)]
    raw_dir = write_tables(
        tmp_path / "raw",
        sales_uploads=[(1, "huge.csv", "\n".join([CSV_HEADER, *lines]))],
    )
    (totals,) = (
        open_stream(spark, "monthly_intake", raw_dir, str(tmp_path / "output"))
        .catch_up()
        .collect()
    )
    assert (totals.n_lines, totals.sales, totals.onpromotion) == (2, 5, None)
