"""Test batch and streaming exact deduplication."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import exact_dedup, queries, queries_sql
from shelfcast.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    stream_exact_duplicates,
)
from tests.llm.support import DOCS_SCHEMA, run_sql, with_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows, make_df

LONG_TEXT = "long text " * 50_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\nb"),
    (None, "a\x0bb"),
    (4, " a b"),
    (6, "a\u00a0b"),
    (7, None),
    (8, ""),
    (9, "twice"),
    (9, "twice"),
    (None, "nameless"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    *[(doc_id, "crowd") for doc_id in range(100, 700)],
]


def by_length(text):
    """Return the text length as a deliberately weak digest to force hash collisions."""
    return F.length(text).cast("string")


def count_dedup_results(df):
    return Counter(tuple(row)[:4] for row in df.collect())


def test_query_matches_sql(spark, larger_folder):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, larger_folder)
    assert_same_rows(queries.exact_duplicate_groups(spark, larger_folder), expected)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, by_length])
def test_edge_case_rows_are_grouped_by_bytes_regardless_of_digest(spark, digest):
    assert count_dedup_results(
        exact_duplicates(
            with_conflicting_columns(make_df(spark, ROWS, DOCS_SCHEMA)), digest=digest
        )
    ) == Counter(
        [
            *[(doc_id, 3, 3, doc_id == 3) for doc_id in (3, 5, None)],
            *[(doc_id, doc_id, 1, True) for doc_id in (4, 6, None, 10, 11)],
            *[(doc_id, 7, 2, doc_id == 7) for doc_id in (7, 8)],
            *[(9, 9, 2, is_kept) for is_kept in (True, False)],
            *[(doc_id, 100, 600, doc_id == 100) for doc_id in range(100, 700)],
        ]
    )


def test_dedup_preserves_schema_without_broadcast(spark, too_large_to_broadcast):
    docs = with_conflicting_columns(make_df(spark, ROWS, DOCS_SCHEMA))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 4, 6, 7, 9, None, 10, 11, 100]
    )


def test_handles_empty_input(spark):
    assert exact_duplicates(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_streaming_state_persists_across_restarts_and_interruption(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "incoming docs"
    state_dir = str(tmp_path / "state")
    source_dir.mkdir()

    def ingest_batch(name, rows):
        pq.write_table(
            make_arrow_table(rows, DOCS_SCHEMA), source_dir / f"{name}.parquet"
        )
        return count_dedup_results(
            stream_exact_duplicates(spark, str(source_dir), state_dir, digest=by_length)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert ingest_batch("first", [(5, "red"), (6, "blue")]) == Counter(
        [(5, 5, 1, True), (6, 6, 1, True)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exact_dedup._DedupState, "_check_bytes", raise_interrupted)
        ingest_batch("second", [(7, "grey")])
    final_results = ingest_batch("third", [(1, "red")])
    assert final_results == Counter(
        [(1, 1, 2, True), (5, 1, 2, False), (6, 6, 1, True), (7, 7, 1, True)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state" / "state" / "offsets" / "0").read_text()
    )
    assert all(
        spark.conf.get(name, None) is None for name in exact_dedup.STATE_SETTINGS
    )
