"""DuckDB SQL equivalents of the queries in ``queries.features``."""

from shelfcast.queries.panel_sql import ENRICHED, HOLIDAY_COLUMNS, KEYS_NOT_NULL, PANEL

SERIES_WINDOW = "WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)"

CALENDAR_PARTS = """
(isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month, year(date)::INT AS year,
day(date)::INT AS day_of_month, dayofyear(date)::INT AS day_of_year, (isodow(date) > 5)::INT AS is_weekend"""

TIME_IDX = "(date - (SELECT min(date) FROM panel))::INT AS time_idx"

FOURIER_TERMS = ", ".join(
    f"{trig_fn}(2 * pi() * {k} * dayofyear(date) / 365.25) AS {trig_fn}_365_25_{k}"
    for k in (1, 2, 3)
    for trig_fn in ("sin", "cos")
)

LAGS = ", ".join(
    f"lag(sales, {n}) OVER series AS sales_lag_{n}" for n in (16, 23, 30, 39, 46, 365)
)

OIL_LAG = "lag(oil_price, 16) OVER series AS oil_lag_16"

ROLLING = ", ".join(
    f"""avg(sales) OVER (series ROWS BETWEEN {15 + k} PRECEDING AND 16 PRECEDING) AS sales_roll_mean_{k},
    coalesce(stddev_samp(sales) OVER (series ROWS BETWEEN {15 + k} PRECEDING AND 16 PRECEDING), 0)
        AS sales_roll_std_{k}"""
    for k in (7, 14, 28)
)

# Weights are relative to the export's last date, which avoids overflow and underflow within six years of it.
_EWMA_WEIGHT = "pow(1 - 2 / ({span} + 1), (SELECT max(date) FROM facts) - date)"
_EWMA_WINDOW = "OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 16 PRECEDING)"
EWMA_COLUMNS = ", ".join(
    f"sum(sales * {_EWMA_WEIGHT}) {_EWMA_WINDOW} / sum({_EWMA_WEIGHT}) {_EWMA_WINDOW} AS sales_ewma_{span}".format(
        span=span
    )
    for span in (7, 28)
)

_CATEGORIES = ("family", "city", "state", "store_type", "holiday_type", "locale")

COMPLETE = """
aged AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS day_no FROM enriched),
complete AS (SELECT * EXCLUDE (day_no) FROM aged WHERE day_no > 365 AND COLUMNS(*) IS NOT NULL)"""

CODES = f"""
{COMPLETE},
codes AS (
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::DOUBLE AS code,
           count(*) AS n_rows
    FROM complete UNPIVOT (category FOR column_name IN ({", ".join(_CATEGORIES)}))
    GROUP BY column_name, category
)"""

_CODE = "coalesce((SELECT code FROM codes WHERE column_name = '{name}' AND category = {name}), -1)"
ENCODED_COLUMNS = ", ".join(
    f"{_CODE} AS {name}".format(name=name) for name in _CATEGORIES
)

_PLANS = f"""
plans AS (
    SELECT * FROM planned_days WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) = 1
)"""

CALENDAR_FEATURES = f"""
WITH {PANEL} SELECT date, store_nbr, family, {CALENDAR_PARTS}, {TIME_IDX}, {FOURIER_TERMS} FROM panel
"""

HORIZON_LAGS = f"WITH {ENRICHED} SELECT date, store_nbr, family, {LAGS}, {OIL_LAG} FROM enriched {SERIES_WINDOW}"

ROLLING_STATS = (
    f"WITH {PANEL} SELECT date, store_nbr, family, {ROLLING} FROM panel {SERIES_WINDOW}"
)

EWMA_FEATURES = f"WITH {PANEL} SELECT date, store_nbr, family, {EWMA_COLUMNS} FROM panel {SERIES_WINDOW}"

# Covers every feature table column except the anomaly flag, which comes from a fitted model.
FEATURES_WITHOUT_ANOMALY_FLAG = f"""
WITH {ENRICHED}, {CODES},
featured AS (
    SELECT *, {CALENDAR_PARTS}, {TIME_IDX}, {FOURIER_TERMS}, {LAGS}, {ROLLING}, {EWMA_COLUMNS}, {OIL_LAG}
    FROM enriched {SERIES_WINDOW}
)
SELECT * REPLACE ({ENCODED_COLUMNS}) FROM (FROM featured WHERE COLUMNS(*) IS NOT NULL)
"""

FEATURE_ATTRITION = f"""
WITH {ENRICHED}, {COMPLETE},
reasons AS (
    SELECT store_nbr, family,
           CASE WHEN day_no <= 365 THEN 'warmup'
                WHEN city IS NULL OR state IS NULL OR store_type IS NULL OR cluster IS NULL THEN 'store'
                WHEN oil_price IS NULL THEN 'oil'
                WHEN sales <= -1 THEN 'target'
                ELSE 'kept' END AS reason
    FROM aged
)
SELECT store_nbr, family, count(*) AS n_rows, count(*) FILTER (reason = 'warmup') AS n_warmup,
       count(*) FILTER (reason = 'store') AS n_no_store, count(*) FILTER (reason = 'oil') AS n_no_oil,
       count(*) FILTER (reason = 'target') AS n_no_target, count(*) FILTER (reason = 'kept') AS n_kept
FROM reasons
GROUP BY store_nbr, family
"""

CATEGORY_CODES = f"WITH {ENRICHED}, {CODES} SELECT * FROM codes"

ENCODE_PLANNED_DAYS = f"""
WITH {ENRICHED}, {CODES}, {_PLANS},
described AS (
    SELECT date, store_nbr, family, city, state, type AS store_type, {HOLIDAY_COLUMNS}
    FROM plans LEFT JOIN stores USING (store_nbr) LEFT JOIN holidays USING (date)
)
SELECT date, store_nbr, family, {", ".join(f"{_CODE} AS {name}_code".format(name=name) for name in _CATEGORIES)}
FROM described
"""

PLANNED_DAY_FEATURES = f"""
WITH {PANEL}, {_PLANS},
ahead AS (SELECT (SELECT max(date) FROM panel) + step::INT AS date, step::INT AS step FROM range(1, 17) r(step)),
continued AS (
    SELECT date, store_nbr, family, sales FROM panel
    UNION ALL SELECT date, store_nbr, family, NULL FROM ahead, (SELECT DISTINCT store_nbr, family FROM plans)
),
featured AS (SELECT date, store_nbr, family, {LAGS}, {ROLLING}, {EWMA_COLUMNS} FROM continued {SERIES_WINDOW})
SELECT date, store_nbr, family, step, coalesce(onpromotion, 0) AS onpromotion, COLUMNS('^sales_')
FROM plans JOIN ahead USING (date) JOIN featured USING (date, store_nbr, family)
"""

_AFTER_ORIGIN = "date > (SELECT max(date) - 16 FROM enriched)"
_KNOWN_CODE = "coalesce((SELECT code FROM known_codes WHERE column_name = '{name}' AND category = {name}), -1)"
_UNPIVOT_FEATURES = """(
    SELECT date, series, COLUMNS(* EXCLUDE (date, series, sales, sales_log1p))::DOUBLE FROM {rows}
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (date, series))))"""

# Covers every leakage audit row except the one for the anomaly flag, which comes from a fitted model.
LEAKAGE_WITHOUT_ANOMALY_FLAG = f"""
WITH {ENRICHED}, {CODES},
known_codes AS (
    SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (FROM complete WHERE NOT {_AFTER_ORIGIN}) UNPIVOT (category FOR column_name IN ({", ".join(_CATEGORIES)}))
    GROUP BY column_name, category
),
frozen AS (
    SELECT * REPLACE (
        if({_AFTER_ORIGIN}, NULL, sales) AS sales,
        if({_AFTER_ORIGIN}, (SELECT arg_max(oil_price, date) FROM enriched WHERE NOT {_AFTER_ORIGIN}), oil_price)
            AS oil_price
    )
    FROM enriched
),
featured AS (
    SELECT *, (store_nbr, family) AS series,
           {CALENDAR_PARTS}, {TIME_IDX}, {FOURIER_TERMS}, {LAGS}, {ROLLING}, {EWMA_COLUMNS}, {OIL_LAG}
    FROM (SELECT *, true AS is_built FROM enriched UNION ALL SELECT *, false FROM frozen)
    WINDOW series AS (PARTITION BY is_built, store_nbr, family ORDER BY date) QUALIFY {_AFTER_ORIGIN}
),
built AS (
    SELECT * EXCLUDE (is_built) REPLACE ({ENCODED_COLUMNS})
    FROM (FROM featured WHERE COLUMNS(*) IS NOT NULL) WHERE is_built
),
known AS (
    SELECT * EXCLUDE (is_built)
           REPLACE ({", ".join(f"{_KNOWN_CODE} AS {name}".format(name=name) for name in _CATEGORIES)})
    FROM featured WHERE NOT is_built
)
SELECT feature, count(*) AS n, count(*) FILTER (abs(b.value - k.value) > 1e-6 * greatest(1, abs(b.value))) AS n_changed,
       avg(b.value) AS mean_built, avg(k.value) AS mean_known
FROM (FROM {_UNPIVOT_FEATURES.format(rows="built")}) b
JOIN (FROM {_UNPIVOT_FEATURES.format(rows="known")}) k USING (date, series, feature)
GROUP BY feature
"""
