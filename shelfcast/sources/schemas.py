"""Schemas of the raw tables."""

_SALES_COLUMNS_DDL = (
    "date DATE, store_nbr BIGINT, family STRING, sales DOUBLE, onpromotion BIGINT"
)

SCHEMAS = {
    "daily_sales": f"id BIGINT, {_SALES_COLUMNS_DDL}",
    "stores": "store_nbr BIGINT, city STRING, state STRING, type STRING, cluster INT",
    "oil_quotes": "date DATE, dcoilwtico DOUBLE",
    "holiday_events": "src_order BIGINT, date DATE, type STRING, locale STRING, transferred BOOLEAN",
    "planned_days": "id BIGINT, date DATE, store_nbr BIGINT, family STRING, onpromotion BIGINT",
    "sales_feed": f"msg_id BIGINT, sent_at TIMESTAMP_NTZ, {_SALES_COLUMNS_DDL}",
    "sales_uploads": "upload_id BIGINT, file_name STRING, body STRING",
    "planner_forecasts": (
        "forecast_id BIGINT, store_nbr BIGINT, family STRING, ds DATE, model STRING, yhat DOUBLE"
    ),
}

# Conventional file names for the CSV exports of these tables.
EXPORT_FILE_NAMES = {
    "daily_sales": "train.csv",
    "oil_quotes": "oil.csv",
    "holiday_events": "holidays_events.csv",
    "planned_days": "test.csv",
}

# Tables that may contain multiline fields.
FREE_TEXT_TABLES = ("holiday_events", "sales_uploads")

# Position of a row in its source file. Generated on read if a CSV file lacks the column.
SOURCE_ORDER_COLUMN = "src_order"
