"""Near-duplicate detection: SuperMinHash, LSH banding, verification on full shingle sets and union-find.

Documents with identical shingle sets are first collapsed into one node. Nodes that share an LSH bucket are
candidates, and only their texts are re-read and shingled, once. Candidate pairs are never materialized. Instead,
sets are grouped into bounded tiles, where a task verifies pairs not yet connected and emits one edge per union:

1. Each candidate is assigned an anchor, the most central node in its buckets. Candidates with the same anchor
   are split into blocks, and each block forms a tile with that anchor. This resolves most buckets, even for a
   very large near-duplicate cluster, with one shuffle of each set.
2. A bucket that still spans multiple blocks and multiple components is unresolved. In large unresolved buckets,
   nodes with too many unique shingles to reach the threshold with any other member are pruned. This takes one
   shingle frequency count and removes pages that only share a template or a passage.
3. The remaining candidates are verified exactly, with one tile per pair of blocks in a bucket whose components
   differ. Each bucket group is split into a few blocks, which may hold thousands of sets because parity bitmaps
   filter out most pairs (Sandes, Teodoro and Melo 2020). The block count, and therefore the replication of each
   set, only grows further when tens of thousands of texts fall just below the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import LOCATOR, Corpus, matches_locator, dedup_sort_key
from shelfcast.llm.joins import attach
from shelfcast.llm.superminhash import shingle_set, compute_sketches
from shelfcast.llm.tasks import iter_releasing_memory, iter_text_slices, to_utf8_bytes
from shelfcast.operators.scaling import choose_partition_count
from shelfcast.sources.workspace import materialize

# Shingles per unit of block capacity. Every document uses at least one unit.
_SHINGLES_PER_PLACE = 300
# Unresolved blocks are compared pairwise. Once a bucket group has this many, they grow by up to this factor instead.
_OPEN_BLOCKS, _OPEN_BLOCK_FACTOR = 6, 16
# Parity bitmap bits per shingle, based on the tile's mean set size.
_BITS_PER_SHINGLE = 4
# Verifying one text costs about as much as shuffling this many ordinary rows.
_ROWS_PER_TEXT = 50
# Minimum bucket size at which counting shingles is cheaper than the comparisons it may avoid.
_CROWDED_BUCKET = 8
_THRESHOLD_SCALE = 1_000_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching and verification.

    Attributes:
        threshold: Minimum Jaccard similarity of two shingle sets, compared using integer arithmetic.
        shingle_words: Words per shingle.
        block_size: Documents per block. Bounds task memory without affecting recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_size: int = 256

    def reached_by(self, overlap: Any, size_sum: Any) -> Any:
        """Check the Jaccard threshold given two sets' overlap and summed sizes. Supports arrays and columns."""
        return overlap * _THRESHOLD_SCALE >= (size_sum - overlap) * round(
            self.threshold * _THRESHOLD_SCALE
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Texts that are null or have no words never match. Exactly one row per group is kept: the one with
    the smallest id (nulls last), with ties broken by storage order. Other columns are ignored, and
    empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the kept row's id) and ``kept``.
    """
    return _assign_duplicate_groups(
        Corpus.of(docs, id_column, text_column), similarity
    ).drop(*LOCATOR)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns unchanged."""
    corpus = Corpus.of(docs, id_column, text_column)
    return corpus.without(
        _assign_duplicate_groups(corpus, similarity).where(~F.col("kept"))
    )


def _assign_duplicate_groups(
    corpus: Corpus, similarity: SimilaritySettings
) -> DataFrame:
    sketches = materialize(
        compute_sketches(corpus.texts(), similarity.threshold, similarity.shingle_words)
    )
    has_words = F.col("n_shingles") > 0
    nodes = _group_by_fingerprint(sketches.where(has_words))
    candidates = _find_lsh_candidates(nodes)
    sets = materialize(_compute_shingle_sets(corpus.fetch(candidates), similarity))
    blocks, components = _verify_anchor_blocks(candidates, sets, similarity)
    representatives = _select_representatives(
        nodes, _verify_unresolved_buckets(blocks, components, sets, similarity)
    )
    grouped = attach(
        sketches.where(has_words), representatives, "fingerprint", "copies", LOCATOR
    )
    return grouped.unionByName(
        sketches.where(~has_words), allowMissingColumns=True
    ).select(
        *LOCATOR,
        "doc_id",
        "n_shingles",
        F.when(F.isnull("copies"), F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("component_id"),
        F.coalesce(matches_locator("keeper"), F.lit(True)).alias("kept"),
    )


def _group_by_fingerprint(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per fingerprint, with its document count (``copies``) and ``first`` document."""
    first_sketch = F.min(
        F.struct(dedup_sort_key().alias("first"), "n_shingles", "bands")
    ).alias("least")
    grouped = sketches.groupBy("fingerprint").agg(
        first_sketch, F.count("*").alias("copies")
    )
    return materialize(
        grouped.select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "copies",
            "least.*",
        )
    )


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their shared ``buckets``, ``centrality`` and ``anchor``.

    Centrality is the sum of a node's bucket sizes, so it is highest for the text that a cluster derives from.
    """
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    members = attach(entries, shared_buckets, "bucket", "count", ["node"], "inner")
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = materialize(members.select("node", "bucket", centrality))
    most_central = F.max(F.struct("centrality", "node")).alias("pivot")
    pivots = members.groupBy("bucket").agg(most_central, F.count("*").alias("size"))
    candidates = attach(
        members, materialize(pivots), "bucket", "size", ["node"]
    ).groupBy("node", "centrality")
    candidates = candidates.agg(
        F.max("pivot")["node"].alias("anchor"),
        F.collect_list("bucket").alias("buckets"),
    )
    return materialize(
        candidates.join(
            nodes.select("node", "n_shingles", "first.file", "first.row"), "node"
        )
    )


def _compute_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each text's locator and sorted ``shingles``, packed as binary."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            packed = [
                shingle_set(text, similarity.shingle_words).tobytes()
                for text in batch_texts
            ]
            yield batch.append_column("shingles", pa.array(packed, pa.binary()))

    encoded_texts = texts.select(*LOCATOR, to_utf8_bytes(F.col("text")).alias("text"))
    return encoded_texts.mapInArrow(
        shingle_batches, "file string, row bigint, shingles binary"
    )


def _unpack_shingles(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()]


def _assign_blocks(
    members: DataFrame, similarity: SimilaritySettings, max_growth: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each ``family`` and return ``members`` with their ``block``, plus ``n_blocks`` per family.

    Args:
        max_growth: Factor by which blocks may exceed ``block_size`` before a family gets more than ``_OPEN_BLOCKS``.
    """
    weighted_size = (
        F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_PLACE)))
        / _SHINGLES_PER_PLACE
    )
    blocks_needed = weighted_size / similarity.block_size
    n_blocks = F.ceil(
        F.greatest(
            F.least(blocks_needed, F.lit(_OPEN_BLOCKS)), blocks_needed / max_growth
        )
    ).alias("n_blocks")
    block_counts = materialize(
        members.groupBy("family").agg(n_blocks, F.count("*").alias("size"))
    )
    with_counts = attach(members, block_counts, "family", "size", ["node"])
    block = _block_key(F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    return (
        materialize(
            with_counts.withColumn("block", block).drop("family", "n_blocks", "size")
        ),
        block_counts,
    )


def _block_key(block_index: Column) -> Column:
    return F.xxhash64("family", block_index.cast("bigint"))


def _verify_anchor_blocks(
    candidates: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Verify each block with its anchor. Return the candidates with their ``block``, and the resulting components."""
    blocks, block_counts = _assign_blocks(
        candidates.withColumn("family", F.col("anchor")), similarity
    )
    anchors = blocks.join(block_counts, F.col("node") == F.col("family"))
    replicas = anchors.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    replicas = replicas.withColumn("tile", _block_key(F.col("number"))).where(
        F.col("tile") != F.col("block")
    )
    assignments = blocks.withColumn("tile", F.col("block")).unionByName(
        replicas, allowMissingColumns=True
    )
    assignments = assignments.selectExpr(
        *LOCATOR, "tile", "node AS side", "node AS component"
    )
    return blocks, connected_components(
        _verify(assignments, blocks.count(), sets, similarity)
    )


def _verify_unresolved_buckets(
    blocks: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Verify candidate pairs that did not share a block and return the updated components."""
    labelled = blocks.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    entries = _filter_unresolved_buckets(
        labelled.withColumn("bucket", F.explode("buckets")).drop("buckets", "anchor")
    )
    max_bucket_size = entries.agg(F.max("size")).first()[0]
    if not max_bucket_size:
        return components
    if max_bucket_size >= _CROWDED_BUCKET:
        entries = _filter_unresolved_buckets(
            _prune_candidates(entries, sets, similarity)
        )

    # Put nodes outside the main component in separate blocks to avoid pairing the many nodes inside it.
    main_component = F.max(F.struct("size", "main"))["main"]
    pending = (
        _add_bucket_group(entries)
        .groupBy("node", "component", "n_shingles", *LOCATOR)
        .agg(
            F.xxhash64(
                F.max("crowd")["main"], main_component == F.col("component")
            ).alias("family"),
            F.collect_list(F.struct("bucket", "main")).alias("buckets"),
        )
    )
    reblocked, _ = _assign_blocks(materialize(pending), similarity, _OPEN_BLOCK_FACTOR)
    assignments = materialize(
        _assign_cross_block_tiles(reblocked.select("*", F.inline("buckets")))
    )
    edges = _verify(assignments, assignments.count(), sets, similarity)
    return connected_components(
        edges.unionByName(components.selectExpr("node AS a", "component AS b"))
    )


def _add_bucket_group(entries: DataFrame) -> DataFrame:
    """Add each bucket's group (``crowd``): the largest bucket containing any of its nodes. A group shares blocks."""
    largest_bucket = F.max(F.struct("size", "main")).over(Window.partitionBy("node"))
    buckets = entries.select("bucket", largest_bucket.alias("largest")).groupBy(
        "bucket"
    )
    bucket_groups = materialize(
        buckets.agg(F.max("largest").alias("crowd"), F.count("*").alias("n_nodes"))
    )
    return attach(entries, bucket_groups, "bucket", "n_nodes", ["node"])


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in unresolved buckets, adding the bucket's ``size``, ``smallest`` set size and ``main`` component."""
    bucket_stats = entries.groupBy("bucket").agg(
        (_has_multiple_values("block") & _has_multiple_values("component")).alias(
            "open"
        ),
        F.count("*").alias("size"),
        F.min("n_shingles").alias("smallest"),
        F.max(F.struct("centrality", "component"))["component"].alias("main"),
    )
    unresolved_buckets = materialize(bucket_stats.where("open").drop("open"))
    without_stats = entries.drop("size", "smallest", "main")
    return materialize(
        attach(without_stats, unresolved_buckets, "bucket", "size", ["node"], "inner")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _prune_candidates(
    entries: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop nodes from large buckets if even matching all their non-unique shingles would not reach the threshold."""
    is_large_bucket = F.col("size") >= _CROWDED_BUCKET

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            batch_sets = _unpack_shingles(batch)
            shingles, first_idx, freqs = np.unique(
                np.concatenate(batch_sets), return_index=True, return_counts=True
            )
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in batch_sets]
            )[first_idx]
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "node": nodes, "holders": freqs}
            )

    members = (
        entries.where(is_large_bucket)
        .select("node", *LOCATOR)
        .distinct()
        .join(sets, list(LOCATOR))
        .drop(*LOCATOR)
    )
    partial_counts = members.mapInArrow(
        count_shingles, "shingle bigint, node bigint, holders bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        totals.where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    may_match = similarity.reached_by(
        max_overlap, F.col("n_shingles") + F.greatest("smallest", max_overlap)
    )
    return materialize(
        entries.join(unique_counts, "node", "left")
        .where(may_match | ~is_large_bucket)
        .drop("private")
    )


def _assign_cross_block_tiles(entries: DataFrame) -> DataFrame:
    """Assign each node to one tile per block, including its own, that has a different component in a shared bucket."""
    sole_component = F.when(
        ~_has_multiple_values("component"), F.min("component")
    ).alias("sole")
    bucket_blocks = entries.groupBy("bucket", "main", "block").agg(sole_component)
    non_main = bucket_blocks.where("NOT sole <=> main").selectExpr(
        "bucket", "block AS other", "sole AS others_sole"
    )
    block_pairs = bucket_blocks.join(non_main, "bucket").where(
        "coalesce(sole <> others_sole, true)"
    )
    symmetric_pairs = block_pairs.selectExpr(
        "bucket", "stack(2, block, other, other, block) AS (block, other)"
    )
    paired_blocks = symmetric_pairs.groupBy("bucket", "block").agg(
        F.collect_set("other").alias("others")
    )
    # Most of a node's buckets reference the same blocks, so deduplicate them before exploding.
    nodes = entries.join(paired_blocks, ["bucket", "block"]).groupBy(
        "node", "block", "component", *LOCATOR
    )
    assignments = nodes.agg(
        F.explode(F.array_distinct(F.flatten(F.collect_set("others")))).alias("other")
    )
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), F.col("node")).otherwise(
        F.col("block")
    )
    return assignments.select(
        *LOCATOR, tile.alias("tile"), side.alias("side"), "component"
    )


def _verify(
    seats: DataFrame, n_seats: int, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges (``a``, ``b``) between components of similar sets with the same ``tile`` and a different ``side``."""

    def iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_releasing_memory(batches):
            yield from zip(
                *(column.to_numpy().tolist() for column in batch.columns[:-1]),
                _unpack_shingles(batch),
            )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, tile_rows in groupby(iter_tile_rows(batches), itemgetter(0)):
            _, sides, components, tile_sets = zip(*tile_rows)
            edges.extend(
                _find_spanning_edges(
                    tile_sets, np.array(sides), np.array(components), similarity
                )
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    tiles = seats.join(sets, list(LOCATOR)).select(
        "tile", "side", "component", "shingles"
    )
    tiles = tiles.repartition(
        choose_partition_count(seats.sparkSession, n_seats * _ROWS_PER_TEXT), "tile"
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        verify_tiles, "a bigint, b bigint"
    )


def _find_spanning_edges(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    roots: np.ndarray,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int]]:
    """Union the ``roots`` of similar sets in place, yielding one edge per union."""
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _parity_bitmaps(sets, math.ceil(sizes.mean() * _BITS_PER_SHINGLE / 64))
    for i in range(1, len(sets)):
        candidates = np.flatnonzero((roots[:i] != roots[i]) & (sides[:i] != sides[i]))
        # The Hamming distance between bitmaps is a lower bound on the size of the sets' symmetric difference.
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[i]
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[i]),
        )
        may_match = similarity.reached_by(max_overlap, size_sums)
        # Check the likeliest matches first, since one match lets us skip the rest of that component.
        for j in candidates[may_match][
            np.argsort(hamming_distances[may_match])
        ].tolist():
            if roots[j] == roots[i]:
                continue
            overlap = np.count_nonzero(
                sets[i].take(sets[i].searchsorted(sets[j]), mode="clip") == sets[j]
            )
            if similarity.reached_by(overlap, sizes[j] + sizes[i]):
                yield int(roots[i]), int(roots[j])
                roots[roots == roots[i]] = roots[j]


def _parity_bitmaps(sets: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words per set. A bit is 1 if an odd number of shingles hash to it."""
    counts = (
        np.bincount((shingles % (64 * n_words)).view(np.int64), minlength=64 * n_words)
        for shingles in sets
    )
    return np.array([np.packbits(bin_counts % 2) for bin_counts in counts]).view(
        np.uint64
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the representative (``keeper``) for each fingerprint with multiple ``copies`` or a near duplicate."""
    duplicates = nodes.join(components, "node", "left").where(
        (F.col("copies") > 1) | F.isnotnull("component")
    )
    duplicates = duplicates.select(
        "fingerprint",
        "copies",
        "first",
        F.coalesce("component", "node").alias("component"),
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("keeper"), F.count("*").alias("size")
    )
    representatives = attach(
        duplicates, materialize(groups), "component", "size", ["fingerprint"]
    )
    return materialize(representatives.select("fingerprint", "copies", "keeper"))
