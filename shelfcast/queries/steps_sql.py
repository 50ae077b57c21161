"""DuckDB SQL equivalents of ``queries.steps``."""

from shelfcast.queries.features_sql import CODES, ENCODED_COLUMNS, COMPLETE
from shelfcast.queries.forecasts_sql import SUBMISSIONS
from shelfcast.queries.gaps_sql import IN_MASK_WINDOW
from shelfcast.queries.panel_sql import ENRICHED, KEYS_NOT_NULL, PANEL

PARQUET_SCAN = "SELECT * REPLACE (CASE WHEN isfinite(sales) THEN sales END AS sales) FROM daily_sales"

CSV_SINK = f"""
{PARQUET_SCAN} WHERE {KEYS_NOT_NULL} QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) = 1
"""

PARQUET_SINK = (
    f"SELECT date, store_nbr, family, id, sales, onpromotion FROM ({CSV_SINK})"
)

COERCE_DATE = """
SELECT DISTINCT msg_id, date, sent_at::DATE AS sent_on, (sent_at::DATE - date)::INT AS days_late FROM sales_feed
"""

DATE_SPINE = f"WITH {PANEL} SELECT * FROM days"

TRIM_INACTIVE = f"""
WITH {PANEL} SELECT *, (row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) - 1)::INT AS age FROM panel
"""

JOIN_DIMENSION = f"""
WITH {ENRICHED} SELECT store_nbr, family, date, sales, onpromotion, city, state, store_type, cluster FROM enriched
"""

JOIN_EXOGENOUS = f"WITH {ENRICHED} SELECT date, store_nbr, family, sales, onpromotion, oil_price FROM enriched"

JOIN_EVENTS = f"""
WITH {ENRICHED}
SELECT date, store_nbr, family, sales, onpromotion, holiday_type, locale, is_holiday, is_national FROM enriched
"""

LOG_TARGET = f"""
WITH {ENRICHED} SELECT date, store_nbr, family, sales, sales_log1p, greatest(sales, 0) AS restored FROM enriched
"""

MASK_WINDOW = f"""
WITH {PANEL} SELECT date, store_nbr, family, sales, CASE WHEN NOT {IN_MASK_WINDOW} THEN sales END AS visible FROM panel
"""

DROP_INCOMPLETE = f"WITH {ENRICHED}, {COMPLETE} SELECT * FROM complete"

ORDINAL_ENCODE = (
    f"WITH {ENRICHED}, {CODES} SELECT * REPLACE ({ENCODED_COLUMNS}) FROM complete"
)

CLIP_PREDICTIONS = f"""
WITH {SUBMISSIONS}
SELECT date, store_nbr, family, model, submitted AS yhat, greatest(coalesce(submitted, 0), 0) AS scored_as
FROM submissions
"""
