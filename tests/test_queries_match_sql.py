"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries.catalog import all_queries
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_same_rows,
    day,
    get_physical_plan,
    run_sql,
    write_tables,
)


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            statements[name] = sql
    return statements


SQL_BY_QUERY = _collect_sql_statements()

QUERIES_BY_TABLES = {
    "messy": SQL_BY_QUERY,
    "realistic": SQL_BY_QUERY,
    "empty": [
        "prepare_panel",
        "validate_inputs",
        "panel_extent",
        "naive_leaderboard",
        "stream_sales_upsert",
    ],
    "late start": [
        "calendar_features",
        "panel_extent",
        "series_activity",
        "naive_leaderboard",
    ],
}
# A single series whose first sale is restated to 0, so the panel starts after the earliest sales record.
LATE_START_ROWS = [
    (1, day(0), 1, "A", 9.0, 0),
    (2, day(0), 1, "A", 0.0, 0),
    (3, day(4), 1, "A", 2.0, 0),
    (4, day(6), 1, "A", 3.0, 1),
]


@pytest.fixture(scope="module")
def folders(messy_folder, sample_folder, tmp_path_factory):
    return {
        "messy": messy_folder,
        "realistic": sample_folder,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
        "late start": write_tables(
            tmp_path_factory.mktemp("late"), daily_sales=LATE_START_ROWS
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future holding its physical plan and result rows.

    Queries run concurrently because planning dominates their runtime on small inputs.
    """

    def run_query(tables, name):
        result = all_queries()[name](spark, folders[tables])
        return get_physical_plan(result), result.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in QUERIES_BY_TABLES.items() for name in names],
)
def test_query(results, folders, tables, name):
    plan, actual = results[tables, name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_rows(actual, run_sql(SQL_BY_QUERY[name], folders[tables]))
