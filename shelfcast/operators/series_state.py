"""Per-series state as of each series' last date, in a form that supports incremental updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import alias_columns
from shelfcast.operators.history_features import EWMA_SPANS, decay_factor
from shelfcast.operators.series import DAYS_COLUMN, pack_series, packed
from shelfcast.spec import SALES

STATE_SCHEMA = (
    "store_nbr BIGINT, family STRING, last_date DATE, n_days BIGINT, last_sales DOUBLE, mean_7 DOUBLE, std_7 DOUBLE,"
    " ewma_7 DOUBLE, ewma_28 DOUBLE, has_sold BOOLEAN, week ARRAY<DOUBLE>"
)
# Columns needed only for incremental updates. ``week`` holds daily sales, most recent first.
INTERNAL_STATE_COLUMNS = ("has_sold", "week")


def update_states(states: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the state of each series in ``facts``: latest sales, 7-day mean and standard deviation, and EWMAs.

    A series starts at its first positive sale, or its first fact if it has none. Missing sales count as 0.

    Args:
        states: Previous states of series that have a positive sale and whose ``facts`` are all dated after
            the state's ``last_date``. For any other series, ``facts`` must contain its full history.
    """
    prior_states = states.select(*SALES.keys, F.struct("*").alias("prior"))
    series = pack_series(facts.fillna(0, ["sales"])).join(
        prior_states, list(SALES.keys), "left"
    )
    last_date = F.col("last_date")

    def days_since(date: Column) -> Column:
        return F.datediff(last_date, date)

    first_sale_date = F.get(F.filter(DAYS_COLUMN, lambda day: day["sales"] > 0), 0)[
        "date"
    ]
    elapsed_days = days_since(F.col("prior.last_date"))
    n_days = F.coalesce(
        F.col("prior.n_days") + elapsed_days,
        days_since(F.coalesce(first_sale_date, packed("date")[0])) + 1,
    )
    series = series.withColumn("last_date", F.array_max(packed("date"))).withColumns(
        {
            "n_days": n_days,
            "has_sold": F.isnotnull("prior") | first_sale_date.isNotNull(),
        }
    )
    active_days = F.filter(
        DAYS_COLUMN, lambda day: days_since(day["date"]) < F.col("n_days")
    )

    def get_sales_at_lag(lag: Column) -> Column:
        reported_sales = F.get(
            F.filter(DAYS_COLUMN, lambda day: days_since(day["date"]) == lag), 0
        )["sales"]
        return F.coalesce(
            reported_sales, F.get("prior.week", lag - elapsed_days), F.lit(0.0)
        )

    def compute_ewma(span: int) -> Column:
        decay = F.lit(decay_factor(span))
        prior_sum = (
            F.col(f"prior.ewma_{span}")
            * (1 - decay ** F.col("prior.n_days"))
            * decay**elapsed_days
        )
        new_sum = _array_sum(
            F.transform(
                active_days,
                lambda day: day["sales"]
                * (1 - decay)
                * decay ** days_since(day["date"]),
            )
        )
        return (F.coalesce(prior_sum, F.lit(0.0)) + new_sum) / (
            1 - decay ** F.col("n_days")
        )

    week = F.transform(
        F.sequence(F.lit(0), F.least("n_days", F.lit(SALES.season)).cast("int") - 1),
        get_sales_at_lag,
    )
    series = series.withColumn("week", week).withColumn(
        "mean_7", _array_sum(F.col("week")) / F.size("week")
    )
    sum_squared_deviations = _array_sum(
        F.transform("week", lambda value: (value - F.col("mean_7")) ** 2)
    )
    return series.select(
        *SALES.keys,
        last_date,
        "n_days",
        F.col("week")[0].alias("last_sales"),
        "mean_7",
        F.sqrt(sum_squared_deviations / F.greatest(F.size("week") - 1, F.lit(1))).alias(
            "std_7"
        ),
        *alias_columns({f"ewma_{span}": compute_ewma(span) for span in EWMA_SPANS}),
        *INTERNAL_STATE_COLUMNS,
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
