"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous rounds.

A gap is the remaining capacity of a sequence. Each round range-partitions the pending pieces and the gaps
together by descending size. In that order, gaps are pushed onto a stack and each piece pops the top one: the
smallest gap that fits it and has not been assigned to an earlier piece. The stack is never materialized.
Its depth is a prefix sum computed per range, and a piece's gap is the previous entry at the same depth.
Each gap then shrinks by the total length of its assigned pieces, and the next round begins.

New sequences are opened only when a lower bound shows they are needed for pending pieces longer than half
the longest one, so the result stays close to sequential best-fit-decreasing. A gap that fits the longest
pending piece several times is pushed that many times, which limits packing to about ten rounds regardless of
the number of pieces. Only lengths and positions are shuffled; the payloads stay in their original partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.expressions import integer_array_literal
from shelfcast.llm.numbered_rows import NumberedRows
from shelfcast.operators.scaling import choose_partition_count
from shelfcast.sources.workspace import materialize

# Entry kinds. Gaps sort before pieces of the same size.
_GAP, _WAITING, _PLACED = 0, 1, 2
_RANGES_PER_TASK, _MAX_RANGES = 64, 500_000


def pack(
    pieces: DataFrame, capacity: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Existing columns with those names are replaced. Duplicate rows are treated as separate pieces, ties in
    length are broken by storage order, and empty input produces empty output.

    Raises:
        InputError: A length is null, below 1 or above ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = NumberedRows.save(
        pieces.select(
            F.col(length_column).cast("int").alias("size"), F.struct("*").alias("piece")
        )
    )
    entries = numbered.rows.select("id", "size", F.lit(_WAITING).alias("kind"))
    null_bigint = F.lit(None).cast("bigint")
    placements = [
        entries.select(
            "id", null_bigint.alias("sequence_id"), null_bigint.alias("offset")
        ).limit(0)
    ]
    n_sequences = 0
    while (histogram := _SizeHistogram.of(entries, capacity)).waiting.any():
        n_new = histogram.sequences_needed()
        new_sequences = pieces.sparkSession.range(n_sequences, n_sequences + n_new)
        n_sequences += n_new
        entries = entries.unionByName(
            new_sequences.withColumns({"size": F.lit(capacity), "kind": F.lit(_GAP)})
        )
        round_result = materialize(
            _run_packing_round(entries, histogram.with_empty_sequences(n_new))
        )
        placements.append(
            round_result.where(F.col("kind") == _PLACED).select(
                "id", "sequence_id", "offset"
            )
        )
        entries = round_result.where(F.col("kind") != _PLACED).select(
            "id", "size", "kind"
        )
    return numbered.attach(reduce(DataFrame.unionByName, placements)).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of gaps and pending pieces for each size from 0 to the capacity."""

    gaps: np.ndarray
    waiting: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, capacity: int) -> _SizeHistogram:
        size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in entries.groupBy("kind", size).count().collect():
            counts[kind, size] = count
        if counts[_WAITING, 0]:
            raise InputError(
                f"{counts[_WAITING, 0]} pieces do not have a length from 1 to {capacity}"
            )
        return cls(counts[_GAP], counts[_WAITING])

    @property
    def capacity(self) -> int:
        return len(self.gaps) - 1

    @property
    def lengths(self) -> list[int]:
        return np.flatnonzero(self.waiting).tolist()

    @property
    def n_entries(self) -> int:
        return int(self.gaps.sum() + self.waiting.sum())

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences, from the total size and count of pieces at or above each length."""
        sizes = np.arange(self.capacity + 1)
        pieces, gaps, excess = map(
            _reverse_cumsum,
            (self.waiting, self.gaps, (self.waiting - self.gaps) * sizes),
        )
        lower_bound, max_length = 0, self.lengths[-1]
        for length in (length for length in self.lengths if 2 * length > max_length):
            count_bound = (pieces[length] - gaps[length::length].sum()) / (
                self.capacity // length
            )
            lower_bound = max(
                lower_bound,
                math.ceil(excess[length] / self.capacity),
                math.ceil(count_bound),
            )
        return lower_bound

    def with_empty_sequences(self, count: int) -> _SizeHistogram:
        return _SizeHistogram(
            np.append(self.gaps[:-1], self.gaps[-1] + count), self.waiting
        )

    def slots(self) -> Column:
        """Return a gap's piece limit for one round: the number guaranteed to fit, capped by demand and at least 1."""
        max_length = self.lengths[-1]
        max_slots = math.ceil(self.waiting.sum() / self.gaps[max_length:].sum())
        return F.greatest(
            F.least(F.floor(F.col("size") / max_length), F.lit(max_slots)), F.lit(1)
        )

    def sort_range(self, n_ranges: int) -> Column:
        """Assign each entry to one of ``n_ranges`` equal sort ranges, salting skewed sizes across several."""
        counts = np.column_stack([self.gaps, self.waiting])[::-1].ravel()
        offset, n_ties = (
            integer_array_literal(table)[F.col("rank")]
            for table in (np.cumsum(counts) - counts, counts)
        )
        return F.floor(
            (offset + F.pmod(F.xxhash64("id"), n_ties)) * (n_ranges / self.n_entries)
        )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _run_packing_round(entries: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    n_tasks = choose_partition_count(entries.sparkSession, histogram.n_entries)
    return _fill_gaps(
        _match_pieces_to_gaps(_add_stack_depths(entries, histogram, n_tasks), n_tasks),
        histogram,
        n_tasks,
    )


def _add_stack_depths(
    entries: DataFrame, histogram: _SizeHistogram, n_tasks: int
) -> DataFrame:
    """Add ``rank`` (sort order by size and kind), ``push`` (change in stack depth) and the running ``depth``."""
    bucketed = entries.withColumn(
        "rank", 2 * (histogram.capacity - F.col("size")) + F.col("kind")
    ).withColumns(
        {
            "range": histogram.sort_range(min(n_tasks * _RANGES_PER_TASK, _MAX_RANGES)),
            "push": F.when(F.col("kind") == _GAP, histogram.slots()).otherwise(-1),
        }
    )
    totals = bucketed.groupBy("range").agg(F.sum("push").alias("net"))
    offsets = totals.select(
        "range",
        (F.sum("net").over(Window.orderBy("range")) - F.col("net")).alias("carry"),
    )
    depth = F.col("carry") + F.sum("push").over(
        Window.partitionBy("range").orderBy("rank", "id")
    )
    return (
        bucketed.repartition(n_tasks, "range")
        .join(F.broadcast(offsets), "range", "left")
        .withColumn("depth", depth)
    )


def _match_pieces_to_gaps(entries: DataFrame, n_tasks: int) -> DataFrame:
    """Add the ``gap`` assigned to each piece, if any. Each stack level has at most one entry per size and kind."""
    is_gap = F.col("kind") == _GAP
    depth = F.col("depth")
    levels = F.when(is_gap, F.sequence(depth - F.col("push") + 1, depth)).otherwise(
        F.array(depth + 1)
    )
    previous = F.lag(F.struct("id", "size")).over(
        Window.partitionBy("level").orderBy("rank")
    )
    matched = entries.withColumn("level", F.explode(levels)).repartition(
        n_tasks, "level"
    )
    matched = matched.withColumn(
        "gap", F.when(is_gap, F.struct("id", "size")).otherwise(previous)
    )
    return matched.where(~is_gap | (F.col("level") == depth)).select(
        "id", "size", "kind", "gap"
    )


def _fill_gaps(
    matched: DataFrame, histogram: _SizeHistogram, n_tasks: int
) -> DataFrame:
    """Assign contiguous offsets to each gap's pieces and shrink the gap. Drop gaps too small for any piece."""
    is_gap = F.col("kind") == _GAP
    size = F.col("size")
    # Give unmatched pieces unique keys to avoid partition skew.
    keyed = matched.withColumn("sequence_id", F.coalesce("gap.id", -1 - F.col("id")))
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("kind"), F.desc("size"), "id"
    )
    used = F.sum(F.when(is_gap, 0).otherwise(size)).over(sequence_window)
    result = (
        keyed.repartition(n_tasks, "sequence_id")
        .withColumn("used", used)
        .select(
            "id",
            F.when(is_gap, size - F.col("used"))
            .otherwise(size)
            .cast("int")
            .alias("size"),
            F.when(~is_gap & F.isnotnull("gap"), _PLACED)
            .otherwise(F.col("kind"))
            .alias("kind"),
            "sequence_id",
            (histogram.capacity - F.col("gap.size") + F.col("used") - size).alias(
                "offset"
            ),
        )
    )
    return result.where(size >= histogram.lengths[0])
