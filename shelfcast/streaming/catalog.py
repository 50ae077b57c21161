"""Registry of named streams and the raw tables that they read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming import feed
from shelfcast.streaming.table_stream import TableStream
from shelfcast.streaming.uploads import monthly_intake

# Stream name -> (builder function, streaming source table, static tables).
STREAMS: dict[str, tuple[Callable[..., TableStream], str, tuple[str, ...]]] = {
    "current_sales": (feed.current_sales, "sales_feed", ()),
    "current_totals": (feed.current_totals, "sales_feed", ()),
    "enriched_feed": (
        feed.enriched_feed,
        "sales_feed",
        ("stores", "oil_quotes", "holiday_events"),
    ),
    "forecast_errors": (feed.forecast_errors, "sales_feed", ("planner_forecasts",)),
    "monthly_intake": (monthly_intake, "sales_uploads", ()),
    "outlier_alerts": (feed.outlier_alerts, "sales_feed", ("daily_sales",)),
    "series_state": (feed.series_state, "sales_feed", ("daily_sales",)),
}


def open_stream(
    spark: SparkSession,
    name: str,
    raw_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> TableStream:
    """Build stream ``name``, which reads from ``raw_dir`` and writes its tables and checkpoint to ``output_dir``."""
    build_stream, source_table, static_tables = STREAMS[name]
    source = stream_table(spark, raw_dir, source_table, files_per_batch)
    return build_stream(
        source,
        *[read_table(spark, raw_dir, table) for table in static_tables],
        output_dir,
    )
