"""DuckDB SQL equivalents of the queries in ``queries.diagnostics``."""

from shelfcast.queries.panel_sql import PANEL

_TOTALS = f"""
{PANEL},
totals AS (
    SELECT date, count(*) AS n_series, sum(panel.sales) AS sales, sum(onpromotion)::BIGINT AS onpromotion,
           sum(CASE WHEN panel.sales > -1 THEN ln(1 + panel.sales) ELSE 0 END) AS sales_log1p,
           (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month
    FROM panel GROUP BY date
)"""

SERIES_FENCES = """
fences AS (
    SELECT store_nbr, family, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT store_nbr, family, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3
        FROM panel GROUP BY ALL
    )
)"""

OUTSIDE_FENCES = "(sales < lower_fence - 1e-9 OR sales > upper_fence + 1e-9)"

_BOX_STATS = """
quartiles AS (
    SELECT {keys}, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
           quantile_cont(sales, 0.75) AS q3
    FROM grouped GROUP BY ALL
),
judged AS (
    SELECT *, sales BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM grouped JOIN quartiles USING ({keys})
)
SELECT {keys}, count(*) AS n, q1, median, q3, min(sales) FILTER (inside) AS whisker_low,
       max(sales) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL"""

_AUTOCORRELATION = """
centred AS (
    SELECT {keys}, date, count(*) OVER series AS n,
           CASE WHEN min(sales) OVER series < max(sales) OVER series THEN sales - avg(sales) OVER series END AS d
    FROM grouped WINDOW series AS (PARTITION BY {keys})
),
shifted AS (
    SELECT {keys}, date + k::INT AS date, k::INT AS lag_days, d AS earlier FROM centred, range(36) r(k)
),
correlations AS (
    SELECT {keys}, lag_days, n,
           sum(d * earlier) / first(sum(d * earlier)) OVER (PARTITION BY {keys} ORDER BY lag_days) AS acf
    FROM centred JOIN shifted USING ({keys}, date)
    GROUP BY {keys}, lag_days, n
),
banded AS (
    SELECT {keys}, lag_days, acf,
           CASE WHEN lag_days = 0 THEN 0 * acf
                ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER shorter - 1) / n) END AS band
    FROM correlations
    WINDOW shorter AS (PARTITION BY {keys} ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

DAILY_TOTALS = f"WITH {_TOTALS} SELECT * FROM totals"

TARGET_TRANSFORM_PROFILE = f"""
WITH {PANEL},
scales AS (
    SELECT family, 'sales' AS measure, sales AS value FROM panel WHERE sales > -1
    UNION ALL SELECT family, 'sales_log1p', ln(1 + sales) FROM panel WHERE sales > -1
),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY family, measure) AS d FROM scales)
SELECT family, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN min(value) < max(value) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew
FROM centred
GROUP BY family, measure
"""

SEASONAL_BOX_STATS = f"""
WITH {_TOTALS},
grouped AS (SELECT season, bucket, sales FROM totals UNPIVOT (bucket FOR season IN (day_of_week, month))),
{_BOX_STATS.format(keys="season, bucket")}
"""

FAMILY_BOX_STATS = f"""
WITH {PANEL},
grouped AS (SELECT family, (isodow(date) - 1)::INT AS day_of_week, sales FROM panel),
{_BOX_STATS.format(keys="family, day_of_week")}
"""

TOTAL_ACF = f"""
WITH {_TOTALS}, grouped AS (SELECT 'chain' AS scope, date, sales FROM totals),
{_AUTOCORRELATION.format(keys="scope")}
SELECT lag_days, acf, band FROM banded
"""

SERIES_ACF = f"""
WITH {PANEL}, grouped AS (FROM panel), {_AUTOCORRELATION.format(keys="store_nbr, family")}
SELECT * FROM banded
"""

IQR_OUTLIERS = f"""
WITH {PANEL}, {SERIES_FENCES}
SELECT date, store_nbr, family, sales, lower_fence, upper_fence
FROM panel JOIN fences USING (store_nbr, family)
WHERE {OUTSIDE_FENCES}
"""
