"""DuckDB SQL equivalents of ``queries.updates``."""

from shelfcast.queries.features_sql import LAGS, ROLLING, SERIES_WINDOW, EWMA_COLUMNS
from shelfcast.queries.panel_sql import (
    ENRICHED,
    ENRICHED_TEMPLATE,
    FACTS,
    KEYS_NOT_NULL,
    PANEL,
    PANEL_TEMPLATE,
)

LATEST_REPORTS = f"""
messages AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(sales) THEN sales END AS sales) FROM sales_feed WHERE {KEYS_NOT_NULL}
),
reports AS (
    SELECT *, count(*) OVER (PARTITION BY date, store_nbr, family) AS n_messages
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY sent_at DESC, msg_id DESC) = 1
)"""

_MERGED_FACTS = f"""
{LATEST_REPORTS},
new_facts AS (
    SELECT date, store_nbr, family, reports.sales, reports.onpromotion,
           CASE WHEN facts.date IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM reports LEFT JOIN facts USING (date, store_nbr, family)
    UNION ALL SELECT *, 'kept' FROM facts ANTI JOIN reports USING (date, store_nbr, family)
)"""

_COLUMN_NAMES = ("id", "date", "store_nbr", "family", "sales", "onpromotion")
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_INTEGER_CAST_TEMPLATE = "CASE WHEN regexp_full_match({0}_text, '-?[0-9]+') THEN TRY_CAST({0}_text AS BIGINT) END AS {0}"

UPLOAD_LINES = rf"""
split_lines AS (
    SELECT upload_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT upload_id, regexp_split_to_array(body, '\r?\n') AS parts FROM sales_uploads)
),
records AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)+') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) END AS fields
    FROM split_lines
),
headers AS (
    SELECT upload_id, fields AS names FROM records
    WHERE line_no = 1 AND {" AND ".join(f"len(list_filter(fields, lambda f: f = '{name}')) = 1" for name in _COLUMN_NAMES)}
),
texts AS (
    SELECT *, {", ".join(f"fields[list_position(names, '{name}')] AS {name}_text" for name in _COLUMN_NAMES)}
    FROM records LEFT JOIN headers USING (upload_id)
    WHERE line_no > 1 AND line <> ''
),
typed AS (
    SELECT *, {_INTEGER_CAST_TEMPLATE.format("id")}, {_INTEGER_CAST_TEMPLATE.format("store_nbr")}, {_INTEGER_CAST_TEMPLATE.format("onpromotion")},
           family_text AS family,
           CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001'
                THEN TRY_CAST(date_text AS DATE) END AS date,
           CASE WHEN regexp_full_match(sales_text, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(sales_text AS DOUBLE) END AS sales
    FROM texts
),
lines AS (
    SELECT upload_id, {", ".join(_COLUMN_NAMES)},
           CASE WHEN names IS NULL THEN 'bad_header'
                WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
                WHEN {" OR ".join(f"{name}_text IS NULL" for name in _COLUMN_NAMES[:4])} THEN 'missing_key'
                WHEN {" OR ".join(f"({name}_text IS NULL) <> ({name} IS NULL)" for name in _COLUMN_NAMES)} THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM typed
)"""

INGEST_SALES_CSV = f"WITH {UPLOAD_LINES} SELECT * EXCLUDE (verdict) FROM lines WHERE verdict = 'accepted'"

AUDIT_SALES_CSV = f"""
WITH {UPLOAD_LINES}
SELECT upload_id, file_name, names IS NOT NULL AS header_ok, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'bad_header') AS n_bad_header,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'missing_key') AS n_missing_key,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM sales_uploads LEFT JOIN headers USING (upload_id) LEFT JOIN lines USING (upload_id)
GROUP BY ALL
"""

MERGE_SALES_FEED = f"WITH {FACTS}, {_MERGED_FACTS} SELECT * FROM new_facts"

REFRESH_PANEL = f"""
WITH {ENRICHED}, {_MERGED_FACTS}, {PANEL_TEMPLATE.format(p="new_")}, {ENRICHED_TEMPLATE.format(p="new_")}
SELECT date, store_nbr, family, CASE WHEN enriched.date IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       changed.sales, changed.onpromotion, changed.oil_price
FROM (FROM new_enriched EXCEPT FROM enriched) changed LEFT JOIN enriched USING (date, store_nbr, family)
UNION ALL
SELECT date, store_nbr, family, 'delete', NULL, NULL, NULL
FROM enriched ANTI JOIN new_enriched USING (date, store_nbr, family)
"""

REFRESH_FEATURES = f"""
WITH {PANEL}, {_MERGED_FACTS}, {PANEL_TEMPLATE.format(p="new_")},
changes AS (
    SELECT store_nbr, family, min(date) AS first_change
    FROM panel FULL JOIN new_panel USING (date, store_nbr, family)
    WHERE panel.sales IS DISTINCT FROM new_panel.sales
    GROUP BY store_nbr, family
),
featured AS (SELECT date, store_nbr, family, sales, {LAGS}, {ROLLING}, {EWMA_COLUMNS} FROM new_panel {SERIES_WINDOW})
SELECT featured.* FROM featured JOIN changes USING (store_nbr, family) WHERE date >= first_change
"""
