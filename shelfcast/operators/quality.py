"""Data quality checks on the raw inputs, run before building a panel."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import all_present, alias_columns
from shelfcast.operators.enrich import daily_calendar
from shelfcast.operators.panel import DateRange
from shelfcast.operators.versions import current_facts
from shelfcast.sources.workspace import materialize
from shelfcast.spec import SALES


class InvalidKeyCounts(NamedTuple):
    """Counts of dropped export rows: those with a null key, and duplicates beyond one row per key."""

    null_key: int
    repeated_key: int


def count_invalid_keys(sales: DataFrame) -> InvalidKeyCounts:
    """Return exact counts of null-key and duplicate rows in a sales export.

    Each series' dates are aggregated into 64-day bitmaps, so far fewer rows are shuffled than read.
    """
    epoch_day = F.unix_date("date")
    has_key = all_present([*SALES.keys, "word"])
    bitmaps = sales.groupBy(*SALES.keys, F.shiftright(epoch_day, 6).alias("word")).agg(
        F.count("*").alias("n"),
        F.bit_or(F.expr("shiftleft(1L, unix_date(date) & 63)")).alias("days"),
    )
    n_duplicates = F.col("n") - F.bit_count("days")
    totals = bitmaps.agg(
        F.sum(F.when(~has_key, F.col("n"))), F.sum(F.when(has_key, n_duplicates))
    ).first()
    return InvalidKeyCounts(*[total or 0 for total in totals])


def run_quality_checks(
    sales: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per ``check_name`` with ``n``, the number of rows or days that fail the check."""
    # Rows with a null in any key column are counted under a null date.
    per_date = materialize(
        sales.groupBy(
            F.when(all_present(SALES.row_key), F.col("date")).alias("date")
        ).count()
    )
    calendar = daily_calendar(DateRange.of(per_date), oil, events).join(
        per_date, "date", "left"
    )
    checks = [
        _count_check_failures(
            per_date.where(F.isnull("date")), null_key=F.sum("count")
        ),
        _run_fact_checks(sales, stores),
        _count_check_failures(
            stores, incomplete_store=F.count_if(~all_present(stores.columns))
        ),
        _count_check_failures(
            calendar,
            day_without_facts=F.count_if(F.isnull("count")),
            day_without_oil=F.count_if(~F.col("oil_quoted")),
            day_with_many_holidays=F.count_if(F.col("n_events") > 1),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _run_fact_checks(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Run the fact-level checks, pre-aggregating so that the join with ``stores`` has one row per store."""
    failure_counts = {
        "repeated_key": F.sum(F.col("n_versions") - 1),
        "missing_sales": F.count_if(F.isnull("sales")),
        "negative_sales": F.count_if(F.col("sales") < 0),
        "missing_promotion": F.count_if(F.isnull("onpromotion")),
    }
    facts = current_facts(sales, F.count("*").alias("n_versions"))
    per_store = facts.groupBy("store_nbr").agg(
        F.count("*").alias("n_facts"), *alias_columns(failure_counts)
    )
    known_stores = stores.select("store_nbr", F.lit(True).alias("listed"))
    return _count_check_failures(
        per_store.join(known_stores, "store_nbr", "left"),
        **{name: F.sum(name) for name in failure_counts},
        unlisted_store=F.sum(F.when(F.isnull("listed"), F.col("n_facts"))),
    )


def _count_check_failures(rows: DataFrame, **counts: Column) -> DataFrame:
    totals = rows.agg(
        *[F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()]
    )
    return totals.unpivot([], list(counts), "check_name", "n")
