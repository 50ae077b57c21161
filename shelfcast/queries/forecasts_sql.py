"""DuckDB SQL equivalents of the queries in ``queries.forecasts``."""

from shelfcast.queries.panel_sql import PANEL

RMSLE = "sqrt(avg(pow(ln(1 + yhat) - ln(1 + sales), 2))) AS rmsle"
MAE = "avg(abs(yhat - sales)) AS mae"

SUBMISSIONS = """
submissions AS (
    SELECT ds AS date, store_nbr, family, model, CASE WHEN isfinite(yhat) THEN yhat END AS submitted
    FROM planner_forecasts
    WHERE ds IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ds, store_nbr, family, model ORDER BY forecast_id DESC) = 1
)"""

# Folds 1 to 3 are the validation folds and fold 4 is the holdout. ``origin`` is the last training day.
_BLOCKS = f"""
{PANEL},
blocks AS (
    SELECT fold::INT AS fold, (SELECT max(date) FROM panel) - (16 * (5 - fold))::INT AS origin
    FROM range(1, 5) r(fold)
),
split AS (
    SELECT panel.*, CASE WHEN date <= origin THEN 'train' ELSE 'holdout' END AS segment
    FROM panel, blocks WHERE fold = 4
)"""

SIMPLE_FORECASTS = f"""
{_BLOCKS},
steps AS (
    SELECT model, fold, origin, step::INT AS step, origin + step::INT AS date,
           CASE model WHEN 'Naive' THEN origin ELSE origin - 6 + ((step - 1) % 7)::INT END AS copied_from
    FROM blocks, range(1, 17) r(step), (VALUES ('Naive'), ('SeasonalNaive')) m(model)
),
starts AS (SELECT store_nbr, family, min(date) AS start FROM panel GROUP BY ALL),
forecasts AS (
    SELECT model, fold, trained.store_nbr, trained.family, step, steps.date,
           CASE WHEN model = 'Naive' OR start <= origin - 6 THEN copied.sales END AS forecast
    FROM steps JOIN starts trained ON start <= origin
    LEFT JOIN panel copied
        ON copied.date = copied_from AND copied.store_nbr = trained.store_nbr AND copied.family = trained.family
),
scored AS (
    SELECT model, fold, step, store_nbr, family, sales, greatest(coalesce(forecast, 0), 0) AS yhat
    FROM steps JOIN panel USING (date) LEFT JOIN forecasts USING (model, fold, step, store_nbr, family)
    WHERE sales > -1
)"""

_HOLDOUT_FORECAST = f"""
WITH {SIMPLE_FORECASTS} SELECT store_nbr, family, step, date, forecast AS yhat FROM forecasts WHERE fold = 4"""

_ALIGNED = f"""
{_BLOCKS}, {SUBMISSIONS},
models AS (SELECT DISTINCT model FROM submissions),
aligned AS (
    SELECT date, store_nbr, family, model, sales, greatest(coalesce(submitted, 0), 0) AS yhat,
           submitted IS NOT NULL AS has_forecast
    FROM (FROM split, models WHERE segment = 'holdout')
    LEFT JOIN submissions USING (date, store_nbr, family, model)
),
scored AS (FROM aligned WHERE sales > -1)"""

HOLDOUT_SPLIT = f"""
WITH {_BLOCKS}
SELECT segment, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       count(DISTINCT (store_nbr, family)) AS n_series, count(*) AS n_rows, sum(sales) AS total_sales
FROM split
GROUP BY segment
"""

EXPANDING_FOLDS = f"""
WITH {_BLOCKS}
SELECT fold, min(date) AS train_start, origin AS train_end, origin + 1 AS val_start, origin + 16 AS val_end,
       count(*) FILTER (date <= origin) AS train_rows, count(*) FILTER (date > origin) AS val_rows
FROM panel, blocks
WHERE fold < 4 AND date <= origin + 16
GROUP BY fold, origin
"""

SERIES_LONG_FORMAT = f"""
WITH {_BLOCKS}
SELECT store_nbr || '_' || family AS unique_id, date AS ds, sales AS y FROM split WHERE segment = 'train'
"""

FORECAST_NAIVE = f"{_HOLDOUT_FORECAST} AND model = 'Naive'"

FORECAST_SEASONAL_NAIVE = f"{_HOLDOUT_FORECAST} AND model = 'SeasonalNaive'"

NAIVE_LEADERBOARD = f"""
WITH {SIMPLE_FORECASTS},
scores AS (
    SELECT model, count(sales) AS n, {RMSLE}
    FROM (SELECT DISTINCT model, fold FROM steps WHERE fold = 4) LEFT JOIN scored USING (model, fold)
    GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY rmsle - CASE model WHEN 'Naive' THEN 1e-9 ELSE 0 END, model))::INT AS place
FROM scores
"""

NAIVE_BACKTEST = f"""
WITH {SIMPLE_FORECASTS}
SELECT model, fold, step, count(*) AS n, {RMSLE}, {MAE} FROM scored WHERE fold < 4 GROUP BY ALL
"""

ALIGN_FORECASTS = f"WITH {_ALIGNED} SELECT * FROM aligned"

SCORE_FORECASTS = f"""
WITH {_ALIGNED},
scores AS (
    SELECT model, count(sales) AS n, count(*) FILTER (NOT has_forecast) AS n_missing, {RMSLE}, {MAE}
    FROM models LEFT JOIN scored USING (model)
    GROUP BY model
)
SELECT *, (SELECT 1 + count(*) FROM scores other WHERE other.rmsle < scores.rmsle - 1e-9)::INT AS place FROM scores
"""

ERROR_BREAKDOWN = f"""
WITH {_ALIGNED},
members AS (
    SELECT model, sales, yhat, family, coalesce(type, 'None') AS store_type, strftime(date, '%Y-%m-%d') AS date
    FROM scored LEFT JOIN stores USING (store_nbr)
)
SELECT model, dimension, member, count(*) AS n, {RMSLE}, {MAE}, avg(yhat - sales) AS bias
FROM members UNPIVOT (member FOR dimension IN (family, store_type, date))
GROUP BY model, dimension, member
"""
