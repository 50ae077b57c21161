"""Test that per-day annotations are attached to rows by a lookup keyed directly on the date column."""

import re

from shelfcast.sources.series_table import SeriesTable
from tests.support import collect_by_family, day, make_df, make_panel, get_physical_plan


def test_attach_looks_up_notes_by_scalar_date_key(spark, tmp_path):
    table = SeriesTable.write(
        make_panel(spark, {"A": [1, 2, 3], "B": [4]}), str(tmp_path / "panel"), 2
    )
    notes_df = make_df(
        spark,
        [(day(1), 1, "A", 7), (None, 1, "A", 8)],
        "date DATE, store_nbr BIGINT, family STRING, n INT",
    )
    annotated_df = table.attach(table.rows, notes_df, ["date"])
    assert collect_by_family(annotated_df, "n") == {"A": [None, 7, None], "B": [None]}
    assert re.search(r"element_at\(_notes#\d+, date#", get_physical_plan(annotated_df))
