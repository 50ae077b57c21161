"""DuckDB SQL equivalents of the queries in ``queries.gaps``."""

from shelfcast.queries.panel_sql import FACTS, PANEL

# Applies every imputation method to the ``value`` column of the ``gappy`` CTE.
_FILLS = """
profiled AS (
    SELECT *, avg(value) OVER (PARTITION BY store_nbr, family, isodow(date)) AS weekday_mean FROM gappy
),
known AS (SELECT *, value - weekday_mean AS rest FROM profiled WHERE value IS NOT NULL),
fills AS (
    SELECT p.*, coalesce(b.value, a.value) AS carried,
           coalesce(p.value, earlier.value, later.value) AS from_next_week,
           (p.date - b.date) / nullif(a.date - b.date, 0) AS share,
           coalesce(b.value + (a.value - b.value) * share, b.value) AS interpolated,
           coalesce(p.value, p.weekday_mean + coalesce(b.rest + (a.rest - b.rest) * share, b.rest)) AS seasonal
    FROM profiled p
    ASOF LEFT JOIN known b ON p.store_nbr = b.store_nbr AND p.family = b.family AND p.date >= b.date
    ASOF LEFT JOIN known a ON p.store_nbr = a.store_nbr AND p.family = a.family AND p.date <= a.date
    LEFT JOIN gappy earlier
        ON p.store_nbr = earlier.store_nbr AND p.family = earlier.family AND p.date - 7 = earlier.date
    LEFT JOIN gappy later
        ON p.store_nbr = later.store_nbr AND p.family = later.family AND p.date + 7 = later.date
)"""

_REPORTED_DAYS = f"""
{FACTS},
gappy AS (
    SELECT date, store_nbr, family, sales, sales AS value
    FROM (
        SELECT store_nbr, family, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM facts GROUP BY store_nbr, family
    ) LEFT JOIN facts USING (date, store_nbr, family)
)"""

_FILLED = f"WITH {_REPORTED_DAYS}, {_FILLS} SELECT date, store_nbr, family, sales"

IN_MASK_WINDOW = "date BETWEEN DATE '2016-02-01' AND DATE '2016-02-14'"

_BENCHMARK_CTES = f"""
{PANEL},
gappy AS (SELECT *, CASE WHEN NOT {IN_MASK_WINDOW} THEN sales END AS value FROM panel),
{_FILLS},
reconstruction AS (
    SELECT date, store_nbr, family, sales,
           from_next_week AS impute_naive, weekday_mean AS impute_profile, seasonal AS impute_seasonal
    FROM fills WHERE {IN_MASK_WINDOW}
),
scores AS (
    SELECT store_nbr, family, replace(name, 'impute_', '') AS method, count(*) AS n_hidden,
           count(*) - count(guess) AS n_unfilled, avg(abs(guess - sales)) AS mae
    FROM reconstruction UNPIVOT INCLUDE NULLS (guess FOR name IN (impute_naive, impute_profile, impute_seasonal))
    GROUP BY ALL
)"""

REPORTING_GAPS = f"""
WITH {_REPORTED_DAYS},
runs AS (
    SELECT *, count(sales) OVER series AS run, lag(sales) OVER series AS before, lead(sales) OVER series AS after
    FROM gappy WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
)
SELECT store_nbr, family, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days,
       max(before) AS sales_before, max(after) AS sales_after
FROM runs
WHERE sales IS NULL
GROUP BY store_nbr, family, run
"""

FILL_FORWARD_BACKWARD = f"{_FILLED}, carried AS filled FROM fills"

IMPUTE_SEASONAL_NAIVE = f"{_FILLED}, from_next_week AS filled FROM fills"

IMPUTE_WEEKDAY_PROFILE = (
    f"{_FILLED}, coalesce(sales, weekday_mean) AS filled FROM fills"
)

IMPUTE_SEASONAL_INTERP = f"{_FILLED}, weekday_mean, seasonal AS filled FROM fills"

INTERPOLATE_TIME = f"""
WITH {FACTS}, gappy AS (SELECT *, sales AS value FROM facts), {_FILLS}
SELECT date, store_nbr, family, sales, interpolated AS filled FROM fills
"""

WEEKDAY_PROFILE = f"""
WITH {_REPORTED_DAYS}
SELECT store_nbr, family, (isodow(date) - 1)::INT AS day_of_week, count(sales) AS n_observed,
       count(*) - count(sales) AS n_missing, avg(sales) AS mean_sales
FROM gappy
GROUP BY ALL
"""

IMPUTATION_RECONSTRUCTION = f"WITH {_BENCHMARK_CTES} SELECT * FROM reconstruction"

IMPUTATION_BENCHMARK = f"WITH {_BENCHMARK_CTES} SELECT * FROM scores"

IMPUTATION_LEADERBOARD = f"""
WITH {_BENCHMARK_CTES},
comparable AS (
    SELECT store_nbr, family, min(mae) AS least FROM scores GROUP BY ALL HAVING sum(n_unfilled) = 0
),
pooled AS (
    SELECT family, method, count(*) AS n_series, sum(n_hidden)::BIGINT AS n_days,
           sum(scores.mae * n_hidden) / sum(n_hidden) AS mae, count(*) FILTER (scores.mae - least <= 1e-6) AS n_wins
    FROM scores JOIN comparable USING (store_nbr, family)
    GROUP BY family, method
)
SELECT *, (SELECT 1 + count(*) FROM pooled o WHERE o.family = p.family AND o.mae < p.mae - 1e-6)::INT AS place
FROM pooled p
"""

# Break ties in favour of the most complex method, which also sorts last alphabetically.
REPAIR_PANEL_GAPS = f"""
WITH winners AS (SELECT family, max(method) AS winner FROM ({IMPUTATION_LEADERBOARD}) WHERE place = 1 GROUP BY family),
{PANEL},
store_days AS (SELECT DISTINCT store_nbr, date FROM facts),
store_lives AS (SELECT store_nbr, min(date) AS opened, max(date) AS closed FROM facts GROUP BY store_nbr),
marked AS (
    SELECT date, store_nbr, family, p.sales,
           (f.date IS NOT NULL AND f.sales IS NULL)
           OR (d.date IS NULL AND date BETWEEN opened AND closed AND date IN (SELECT date FROM facts)) AS is_gap
    FROM panel p JOIN store_lives USING (store_nbr)
    LEFT JOIN facts f USING (date, store_nbr, family) LEFT JOIN store_days d USING (date, store_nbr)
),
gappy AS (SELECT *, CASE WHEN NOT is_gap THEN sales END AS value FROM marked),
{_FILLS},
tried AS (
    SELECT *, coalesce(winner, 'seasonal') AS chosen,
           CASE chosen WHEN 'naive' THEN from_next_week WHEN 'profile' THEN weekday_mean ELSE seasonal END AS own,
           CASE WHEN is_gap THEN coalesce(own, weekday_mean) END AS fill,
           CASE WHEN fill IS NULL THEN sales ELSE greatest(fill, 0) END AS repaired
    FROM fills LEFT JOIN winners USING (family)
)
SELECT date, store_nbr, family, is_gap,
       CASE WHEN fill IS NULL THEN NULL WHEN own IS NULL THEN 'profile' ELSE chosen END AS method,
       repaired AS sales, CASE WHEN repaired > -1 THEN ln(1 + repaired) END AS sales_log1p
FROM tried
"""
