"""Detect and collapse periodic runs: consecutively repeated passages, typical of text generators stuck in a loop.

The search uses internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń 2015). A run of three or
more periods ``q`` contains an aligned block of ``2 ** k <= q < 2 ** (k + 1)`` words that recurs ``q`` words later.
For each aligned block, the suffix index is queried for occurrences that start within the next block. These
form an arithmetic progression, which yields at most two candidate periods, and each candidate is extended in both
directions. Words are compared exactly, never by hash, and a text of ``n`` words takes about ``n log n`` steps.

Texts are indexed in small batches within each partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.suffix_index import SuffixIndex
from shelfcast.llm.tasks import iter_text_blocks, to_utf8_bytes
from shelfcast.llm.words import group_by_text, split_words

# Small enough for a block's suffix index to fit in the CPU cache.
_BLOCK_BYTES = 1 << 17
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


@dataclass(frozen=True)
class RepetitionSettings:
    """Detection thresholds: a run needs at least ``min_repeats`` full periods and ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must have at least 3 periods")


def periodic_runs(
    docs: DataFrame,
    settings: RepetitionSettings = RepetitionSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all periodic runs in each document's full text and collapse the repeats.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of words,
    reported with its smallest period. Runs may overlap or be nested. A null or empty text has no words, no runs
    and an empty ``collapsed``. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input produces empty output. Each task needs a few hundred bytes of memory per word of its longest text.

    Returns:
        One row per input row: ``doc_id``; ``n_words``; ``runs``, each with a zero-based ``start``, ``length`` and
        ``period`` in words, sorted by start and then period; ``collapsed``, the words that remain after removing
        everything past the first period of each run, joined by single spaces.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], **_search_block(texts, settings)}
            )

    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        to_utf8_bytes(F.col(text_column)).alias("text"),
    )
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    return texts.mapInArrow(search_partition, schema).withColumn(
        "collapsed", F.col("collapsed").cast("string")
    )


def find_runs(symbols: np.ndarray, settings: RepetitionSettings) -> np.ndarray:
    """Return the starts, ends and periods of all runs. The first and last symbols must be unique sentinels."""
    index = SuffixIndex(symbols)
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for level in range(index.n_levels):
        positions, periods = _candidate_periods(index, level)
        starts, ends = index.stretch(positions, periods)
        is_run = ends - starts >= np.maximum(
            settings.min_repeats * periods, settings.min_words
        )
        runs_by_level.append(np.stack([starts, ends, periods])[:, is_run])
    runs = np.hstack(runs_by_level)
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    # A run is found from each of its blocks and at multiples of its period. Deduplicate, keeping the smallest period.
    return runs[
        :, np.sort(np.unique(runs[0] * index.size + runs[1], return_index=True)[1])
    ]


def _candidate_periods(index: SuffixIndex, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return block start positions at ``level`` and their candidate periods (distances to a later occurrence)."""
    length = 1 << level
    blocks, ranges = index.repeated_blocks(level)
    first = index.next_occurrence(ranges, blocks + length)
    window_ends = np.minimum(blocks + 2 * length, index.size)
    has_match = first < window_ends
    blocks = blocks[has_match]
    first = first[has_match]
    second = index.next_occurrence(ranges[:, has_match], first + 1)
    has_multiple = second < window_ends[has_match]

    # A block with multiple occurrences has their spacing as its period. A run with a longer period must break that
    # periodicity, so it aligns the start or end of the block's periodic span with that of the occurrences' span.
    steps = (second - first)[has_multiple]
    block_span = index.stretch(blocks[has_multiple], steps)
    match_span = index.stretch(first[has_multiple], steps)
    positions = np.concatenate(
        [blocks[~has_multiple], blocks[has_multiple], blocks[has_multiple]]
    )
    periods = np.concatenate(
        [
            (first - blocks)[~has_multiple],
            match_span[0] - block_span[0],
            match_span[1] - block_span[1],
        ]
    )
    in_window = (
        (length <= periods)
        & (periods < 2 * length)
        & (positions + periods < index.size)
    )
    return positions[in_window], periods[in_window]


def _search_block(
    texts: pa.LargeBinaryArray, settings: RepetitionSettings
) -> dict[str, pa.Array]:
    """Search a batch of texts as one sequence, giving each a disjoint symbol range and unique sentinels around it."""
    words, text_indices = split_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    positions = np.arange(len(words)) + text_indices + 1
    symbols = -1 - np.arange(len(words) + len(texts) + 1)
    symbols[positions] = (
        text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    starts, ends, periods = find_runs(symbols, settings)

    first_words = positions.searchsorted(starts)
    text_starts = (np.cumsum(n_words) - n_words)[text_indices[first_words]]
    fields = {
        "start": first_words - text_starts,
        "length": ends - starts,
        "period": periods,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(symbols))
        for bounds in (starts + periods, ends)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[positions] == 0
    collapsed = pc.binary_join(
        group_by_text(
            words.filter(keep_mask).cast(pa.binary()),
            text_indices[keep_mask],
            len(texts),
        ),
        b" ",
    )
    return {
        "n_words": n_words,
        "runs": group_by_text(runs, text_indices[first_words], len(texts)),
        "collapsed": collapsed,
    }
