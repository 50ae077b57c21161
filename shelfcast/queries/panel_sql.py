"""DuckDB SQL equivalents of the queries in ``queries.panel``, and CTEs shared with the other SQL modules."""

KEYS_NOT_NULL = "date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL"

FACTS = f"""
facts AS (
    SELECT date, store_nbr, family, CASE WHEN isfinite(sales) THEN sales END AS sales, onpromotion
    FROM daily_sales
    WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) = 1
)"""

HOLIDAYS = """
holidays AS (
    SELECT date, count(*) AS n_events,
           first(type ORDER BY src_order) FILTER (type IS NOT NULL) AS kind,
           first(locale ORDER BY src_order) FILTER (locale IS NOT NULL) AS reach
    FROM holiday_events
    WHERE transferred = false
    GROUP BY date
)"""

HOLIDAY_COLUMNS = """
coalesce(kind, 'None') AS holiday_type, coalesce(reach, 'None') AS locale,
(holidays.n_events IS NOT NULL)::INT AS is_holiday, coalesce(reach = 'National', false)::INT AS is_national"""

# ``{p}`` prefixes every CTE name, so that a second panel can be built from a different fact table.
PANEL_TEMPLATE = """
{p}days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM {p}facts
),
{p}grid AS (
    SELECT date, store_nbr, family, coalesce(sales, 0) AS sales, coalesce(onpromotion, 0) AS onpromotion,
           f.date IS NOT NULL AS reported
    FROM (
        FROM {p}days, (SELECT DISTINCT store_nbr FROM {p}facts), (SELECT DISTINCT family FROM {p}facts)
    ) LEFT JOIN {p}facts f USING (date, store_nbr, family)
),
{p}panel AS (
    SELECT * EXCLUDE (reported)
    FROM {p}grid
    QUALIFY date >= coalesce(min(date) FILTER (sales > 0) OVER (PARTITION BY store_nbr, family), date)
)"""

ENRICHED_TEMPLATE = f"""
{{p}}quotes AS (
    SELECT date, dcoilwtico AS price FROM oil_quotes SEMI JOIN {{p}}days USING (date) WHERE isfinite(dcoilwtico)
),
{{p}}calendar AS (
    SELECT d.date, coalesce(q.price, (SELECT arg_min(price, date) FROM {{p}}quotes)) AS oil_price,
           coalesce(q.date = d.date, false) AS oil_quoted, coalesce(holidays.n_events, 0) AS n_events,
           {HOLIDAY_COLUMNS}
    FROM {{p}}days d ASOF LEFT JOIN {{p}}quotes q ON d.date >= q.date
    LEFT JOIN holidays ON holidays.date = d.date
),
{{p}}enriched AS (
    SELECT {{p}}panel.*, city, state, type AS store_type, cluster, oil_price, holiday_type, locale, is_holiday,
           is_national, CASE WHEN sales > -1 THEN ln(1 + sales) END AS sales_log1p
    FROM {{p}}panel LEFT JOIN stores USING (store_nbr) JOIN {{p}}calendar USING (date)
)"""

PANEL = f"{FACTS}, {PANEL_TEMPLATE.format(p='')}"
ENRICHED = f"{PANEL}, {HOLIDAYS}, {ENRICHED_TEMPLATE.format(p='')}"

PREPARE_PANEL = f"WITH {ENRICHED} SELECT * FROM enriched"

DENSIFY_SALES = f"WITH {PANEL} SELECT * FROM grid"

DAILY_CALENDAR = f"WITH {ENRICHED} SELECT * FROM calendar"

VALIDATE_INPUTS = f"""
WITH {ENRICHED}
SELECT 'null_key' AS check_name, count(*) AS n FROM daily_sales WHERE NOT ({KEYS_NOT_NULL})
UNION ALL SELECT 'repeated_key', count(*) - (SELECT count(*) FROM facts) FROM daily_sales WHERE {KEYS_NOT_NULL}
UNION ALL SELECT 'missing_sales', count(*) FROM facts WHERE sales IS NULL
UNION ALL SELECT 'negative_sales', count(*) FROM facts WHERE sales < 0
UNION ALL SELECT 'missing_promotion', count(*) FROM facts WHERE onpromotion IS NULL
UNION ALL SELECT 'unlisted_store', count(*) FROM facts ANTI JOIN stores USING (store_nbr)
UNION ALL SELECT 'incomplete_store', count(*) FROM stores
          WHERE city IS NULL OR state IS NULL OR type IS NULL OR cluster IS NULL
UNION ALL SELECT 'day_without_facts', count(*) FROM days ANTI JOIN facts USING (date)
UNION ALL SELECT 'day_without_oil', count(*) FROM days ANTI JOIN quotes USING (date)
UNION ALL SELECT 'day_with_many_holidays', count(*) FROM days JOIN holidays USING (date) WHERE n_events > 1
"""

SERIES_ACTIVITY = f"""
WITH {PANEL}
SELECT store_nbr, family,
       min(date) FILTER (sales > 0) AS first_sale_date, max(date) FILTER (sales > 0) AS last_sale_date,
       min(date) - (SELECT min(date) FROM facts) AS n_trimmed, count(*) AS n_days,
       count(*) FILTER (sales = 0) AS n_zero_days, sum(sales) AS total_sales
FROM panel
GROUP BY store_nbr, family
"""

_EXTENT = """
min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
count(DISTINCT store_nbr) AS n_stores, count(DISTINCT family) AS n_families,
count(DISTINCT (store_nbr, family)) AS n_series, count(*) AS n_rows"""

PANEL_EXTENT = f"""
WITH {PANEL}
SELECT 'facts' AS stage, {_EXTENT} FROM facts
UNION ALL SELECT 'grid', {_EXTENT} FROM grid
UNION ALL SELECT 'panel', {_EXTENT} FROM panel
"""
