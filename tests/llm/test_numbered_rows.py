"""Test that attaching results to materialized rows matches a regular join."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import numbered_rows
from shelfcast.llm.numbered_rows import NumberedRows
from shelfcast.sources.workspace import materialize
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("n_rows", "shelf_bits"), [(500, 3), (70_000, numbered_rows.SHELF_BITS)]
)
def test_attach_matches_join_and_shuffles_only_results(
    spark, monkeypatch, n_rows, shelf_bits
):
    monkeypatch.setattr(numbered_rows, "SHELF_BITS", shelf_bits)
    numbered = NumberedRows.save(
        spark.range(n_rows, numPartitions=3).toDF("payload").where("payload % 7 > 0")
    )
    results = numbered.rows.select(
        "id", (-F.col("payload")).alias("minus"), F.nullif("id", F.lit(2)).alias("own")
    )
    results = materialize(results.repartition(5))
    attached = numbered.attach(results)
    assert get_physical_plan(attached).count(
        "Exchange"
    ) == 1 and "Broadcast" not in get_physical_plan(attached)
    expected = numbered.rows.join(results, "id").select(attached.columns).collect()
    assert sorted(attached.collect()) == sorted(expected)
    assert sorted(row.payload for row in expected) == [
        i for i in range(n_rows) if i % 7
    ]
