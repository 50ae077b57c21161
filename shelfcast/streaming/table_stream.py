"""A stream together with the table that it keeps current."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.workspace import scratch_scope


def open_keyed_table(
    source: DataFrame,
    path: str,
    schema: str,
    key: list[str],
    dated_by: str | None,
    n_buckets: int = 1,
) -> KeyedTable:
    """The table at ``path`` with the columns of the DDL string ``schema``, in the session of ``source``."""
    return KeyedTable(
        source.sparkSession, path, StructType.fromDDL(schema), key, dated_by, n_buckets
    )


@dataclass(frozen=True)
class TableStream:
    """Feeds the micro-batches of ``source`` to ``apply``, which changes ``table``.

    Progress is recorded in ``<folder>/checkpoint``, so a new start goes on where the last one ended.
    The ``internal`` columns of the table serve only the next batch and are no part of the result.
    """

    source: DataFrame
    folder: str
    table: KeyedTable
    apply: Callable[[DataFrame], None]
    internal: Sequence[str] = ()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Look for new input at an interval such as ``"5 minutes"``, or else take what is there and stop."""
        writer = self.source.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(lambda batch, _: self._take_in(batch)).start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived and return the ``result``."""
        self.start().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """The table as it stands."""
        return self.table.read().drop(*self.internal)

    def _take_in(self, batch: DataFrame) -> None:
        with scratch_scope(self.source.sparkSession):
            self.apply(batch)
