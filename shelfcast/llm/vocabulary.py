"""Text features based on the document frequency of words and character trigrams in a trusted corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.tasks import iter_text_blocks, to_utf8_bytes
from shelfcast.llm.words import (
    TokenizedTexts,
    group_by_text,
    count_between,
    distinct_pairs,
    flatten_bytes,
)

# Inclusive upper edges of the frequency bands, as fractions of the trusted documents. Band 0 holds unseen n-grams.
BAND_EDGES = (0, 1 / 256, 1 / 64, 1 / 16, 1 / 4)
N_BANDS = len(BAND_EDGES) + 1
N_BAND_FEATURES = 2 * N_BANDS
# Small enough for a block's counts to fit in the CPU cache.
BLOCK_BYTES = 1 << 17

_HASH_BITS = 18
# Axes: document fold, n-gram type (word or trigram), hash bucket.
_TABLE_SHAPE = (2, 2, 1 << _HASH_BITS)
# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)


class Ngrams(NamedTuple):
    """Flattened n-gram hash ``buckets`` for a block of texts, with per-text offsets in ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its n-grams."""
        return np.repeat(values, np.diff(self.bounds))


@dataclass(frozen=True)
class Vocabulary:
    """Document frequency ``bands`` of hashed n-grams, computed separately for two folds of the trusted corpus.

    Each text is assigned to a fold by hash and always looked up in the other fold. This prevents leakage:
    a trusted document's n-grams appear no more frequent than those of any other good document.
    """

    bands: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame) -> Vocabulary:
        """Build a fixed-size vocabulary from the n-grams in the ``text`` column."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            doc_counts = np.zeros(np.prod(_TABLE_SHAPE), np.int32)
            n_texts = np.zeros(2, np.int32)
            for _, texts in iter_text_blocks(batches, BLOCK_BYTES):
                folds, ngrams_by_type = hashed_ngrams(TokenizedTexts.of(texts))
                np.add.at(n_texts, folds, 1)
                for ngram_type, ngrams in enumerate(ngrams_by_type):
                    text_indices, buckets = distinct_pairs(
                        ngrams.spread(np.arange(len(folds))),
                        ngrams.buckets,
                        _TABLE_SHAPE[-1],
                    )
                    np.add.at(
                        doc_counts,
                        _table_offsets(folds, ngram_type)[text_indices] + buckets,
                        np.int32(1),
                    )
            counts = np.append(doc_counts, n_texts)
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(counts).astype(np.int32),
                    "n": counts[counts > 0],
                }
            )

        partial_counts_df = texts_df.select(
            to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
        ).mapInArrow(count_ngrams, "cell int, n int")
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("n").cast("int").alias("n"))
            .toArrow()
        )
        counts = np.zeros(np.prod(_TABLE_SHAPE) + 2, np.int32)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        doc_frequencies = (
            counts[:-2].reshape(_TABLE_SHAPE)
            / np.maximum(counts[-2:], 1)[:, None, None]
        )
        return cls(np.searchsorted(BAND_EDGES, doc_frequencies).astype(np.uint8))

    def shares(self, block: TokenizedTexts) -> np.ndarray:
        """Return the fraction of each text's words in each band, followed by the same fractions for its trigrams."""
        folds, ngrams_by_type = hashed_ngrams(block)
        band_fractions = []
        for ngram_type, ngrams in enumerate(ngrams_by_type):
            bands = self.bands.take(
                ngrams.spread(_table_offsets(1 - folds, ngram_type)) + ngrams.buckets
            )
            counts = [
                count_between(np.flatnonzero(bands == band), ngrams.bounds)
                for band in range(N_BANDS)
            ]
            band_fractions.append(counts / np.maximum(np.diff(ngrams.bounds), 1))
        return np.vstack(band_fractions).T


def hashed_ngrams(block: TokenizedTexts) -> tuple[np.ndarray, tuple[Ngrams, Ngrams]]:
    """Return each text's fold and its hashed words and byte trigrams, after normalizing case and whitespace."""
    lowercase_vocab = pc.utf8_lower(block.words.dictionary).cast(pa.binary())
    word_ids = block.words.indices.to_numpy()
    word_buckets = (hash_values(lowercase_vocab) >> (64 - _HASH_BITS)).astype(
        np.uint32
    )[word_ids]
    words = group_by_text(
        lowercase_vocab.take(word_ids), block.owners, len(block.texts)
    )
    normalized_texts = pc.binary_join(words, b" ").cast(pa.large_binary())
    return (hash_values(normalized_texts) % 2).astype(int), (
        Ngrams(word_buckets, words.offsets.to_numpy()),
        _trigrams(normalized_texts),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def _trigrams(texts: pa.LargeBinaryArray) -> Ngrams:
    offsets, data = flatten_bytes(texts)
    hashes = data[:-2].astype(np.uint32)
    for next_bytes in (data[1:-1], data[2:]):
        hashes <<= 8
        hashes |= next_bytes
    hashes *= _HASH_MULTIPLIER
    hashes >>= 32 - _HASH_BITS
    cross_boundary_starts = np.concatenate([offsets - 1, offsets - 2])
    buckets = np.delete(
        hashes,
        cross_boundary_starts[
            (cross_boundary_starts >= 0) & (cross_boundary_starts < len(hashes))
        ],
    )
    return Ngrams(buckets, np.cumsum(np.maximum(np.diff(offsets, prepend=0) - 2, 0)))


def _table_offsets(folds: np.ndarray, ngram_type: int) -> np.ndarray:
    return np.ravel_multi_index((folds, ngram_type, 0), _TABLE_SHAPE).astype(np.uint32)
