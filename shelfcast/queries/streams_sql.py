"""DuckDB SQL equivalents of ``queries.streams``."""

from shelfcast.queries.diagnostics_sql import OUTSIDE_FENCES, SERIES_FENCES
from shelfcast.queries.forecasts_sql import MAE, RMSLE, SUBMISSIONS
from shelfcast.queries.panel_sql import FACTS, HOLIDAY_COLUMNS, HOLIDAYS, PANEL
from shelfcast.queries.updates_sql import LATEST_REPORTS, UPLOAD_LINES

STREAM_SALES_UPSERT = f"""
WITH {LATEST_REPORTS} SELECT date, store_nbr, family, msg_id, sent_at, sales, onpromotion, n_messages FROM reports
"""

STREAM_CSV_INTAKE = f"""
WITH {UPLOAD_LINES}
SELECT store_nbr, date_trunc('month', date)::DATE AS month_start, count(*) AS n_lines,
       count(*) - count(once.sales) AS n_missing_sales, coalesce(sum(once.sales), 0) AS sales,
       coalesce(sum(once.onpromotion), 0)::BIGINT AS onpromotion
FROM (SELECT DISTINCT * EXCLUDE (upload_id) FROM lines WHERE verdict = 'accepted') once
GROUP BY store_nbr, month_start
"""

STREAM_ENRICH_FEED = f"""
WITH {LATEST_REPORTS}, {HOLIDAYS},
filled AS (
    SELECT msg_id, date, store_nbr, family, coalesce(sales, 0) AS sales, coalesce(onpromotion, 0) AS onpromotion
    FROM messages
)
SELECT filled.*, city, state, type AS store_type, cluster, dcoilwtico AS oil_price, {HOLIDAY_COLUMNS},
       CASE WHEN sales > -1 THEN ln(1 + sales) END AS sales_log1p
FROM filled ASOF LEFT JOIN (FROM oil_quotes WHERE isfinite(dcoilwtico)) quotes ON filled.date >= quotes.date
LEFT JOIN stores USING (store_nbr) LEFT JOIN holidays ON holidays.date = filled.date
"""

STREAM_DAILY_TOTALS = f"""
WITH {LATEST_REPORTS}
SELECT date, count(*) AS n_series, coalesce(sum(reports.sales), 0) AS sales,
       coalesce(sum(reports.onpromotion), 0)::BIGINT AS onpromotion,
       sum(CASE WHEN reports.sales > -1 THEN ln(1 + reports.sales) ELSE 0 END) AS sales_log1p
FROM reports
GROUP BY date
"""

STREAM_SERIES_STATE = f"""
WITH {FACTS}, {LATEST_REPORTS},
merged AS (
    SELECT date, store_nbr, family, sales FROM reports
    UNION ALL
    SELECT date, store_nbr, family, sales
    FROM facts SEMI JOIN messages USING (store_nbr, family) ANTI JOIN reports USING (date, store_nbr, family)
),
bounds AS (
    SELECT store_nbr, family, coalesce(min(date) FILTER (sales > 0), min(date)) AS start, max(date) AS last_date
    FROM merged GROUP BY ALL
),
days AS (
    SELECT store_nbr, family, last_date, last_date - date AS age, coalesce(sales, 0) AS y
    FROM (SELECT *, unnest(generate_series(start, last_date, INTERVAL 1 DAY))::DATE AS date FROM bounds)
    LEFT JOIN merged USING (date, store_nbr, family)
)
SELECT store_nbr, family, last_date, count(*) AS n_days, max(y) FILTER (age = 0) AS last_sales,
       avg(y) FILTER (age < 7) AS mean_7, coalesce(stddev_samp(y) FILTER (age < 7), 0) AS std_7,
       sum(y * pow(0.75, age)) / sum(pow(0.75, age)) AS ewma_7,
       sum(y * pow(27 / 29, age)) / sum(pow(27 / 29, age)) AS ewma_28
FROM days
GROUP BY ALL
"""

STREAM_FORECAST_ERRORS = f"""
WITH {LATEST_REPORTS}, {SUBMISSIONS},
paired AS (
    SELECT model, date, sales, greatest(coalesce(submitted, 0), 0) AS yhat
    FROM reports JOIN submissions USING (date, store_nbr, family) WHERE sales > -1
)
SELECT model, date, count(*) AS n, {RMSLE}, {MAE} FROM paired GROUP BY model, date
"""

STREAM_OUTLIER_ALERTS = f"""
WITH {PANEL}, {SERIES_FENCES}, {LATEST_REPORTS}
SELECT msg_id, date, store_nbr, family, sales, lower_fence, upper_fence
FROM messages JOIN fences USING (store_nbr, family)
WHERE {OUTSIDE_FENCES}
"""
