"""Word shingling, SuperMinHash signatures (Ertl 2017) and LSH banding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfcast.llm.tasks import iter_text_slices, to_utf8_bytes

SIGNATURE_SIZE = 256
# Maximum probability that two sets exactly at the threshold share no band. It is far lower for more similar sets.
MAX_FALSE_NEGATIVE_RATE = 5e-5

# Constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_FRACTION_BITS = 48
_SLICE_BYTES = 1 << 18


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_size`` words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_size`` words
    produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for shift in range(1, min(shingle_size, len(words))):
        shingles *= _STEP
        shingles += hashes[shift : shift + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signatures(
    sets: Sequence[np.ndarray], size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute one SuperMinHash signature per set. A slot's collision probability equals the Jaccard similarity.

    Each element seeds a random permutation of the slots and gives its j-th slot the hash value j plus a
    random fraction. An element thus uses each rank only once, which gives lower variance than MinHash.
    All sets are processed one rank at a time, and a set stops early once all its slots are filled,
    since later ranks cannot produce a smaller value.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), size), unset)
    counts = np.array([len(elements) for elements in sets])
    active = np.flatnonzero(counts)
    seeds, signature_starts = np.concatenate(sets), np.repeat(
        active * size, counts[active]
    )

    def draw(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw a Fisher-Yates swap index in ``[rank, size)`` and a hash value for each element."""
        bits = _mix_bits(seeds + (rank + 1) * _STEP % 2**64)
        swap_indices = rank + (((bits & 0xFFFFFFFF) * (size - rank)) >> 32).view(
            np.int64
        )
        return swap_indices, (rank << _FRACTION_BITS) | (bits >> (64 - _FRACTION_BITS))

    # At rank 0 the swap index is the slot itself. Large sets finish there, so they never allocate permutations.
    slots, hash_values = draw(0)
    permutations = permutation_starts = None
    for rank in range(1, size + 1):
        np.minimum.at(signatures.reshape(-1), signature_starts + slots, hash_values)
        unfinished = signatures[active].max(axis=1) == unset
        if not unfinished.any():
            break
        remaining = (
            slice(None) if unfinished.all() else np.repeat(unfinished, counts[active])
        )
        active, seeds, signature_starts = (
            active[unfinished],
            seeds[remaining],
            signature_starts[remaining],
        )
        if permutations is None:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(seeds)
            )
            permutation_starts = np.arange(len(seeds)) * size
            permutations[permutation_starts + slots[remaining]] = 0
        else:
            permutation_starts = permutation_starts[remaining]
        swap_indices, hash_values = draw(rank)
        swap_indices += permutation_starts
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[permutation_starts + rank]
    return signatures


def slots_per_band(threshold: float, size: int = SIGNATURE_SIZE) -> int:
    """Return the largest band width that meets ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``.

    Wider bands produce fewer false positive candidates.
    """
    valid_widths = [
        width
        for width in range(1, size + 1)
        if (1 - threshold**width) ** (size // width) <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` slots to a 64-bit key, salted by position so that different bands' keys differ."""
    n_slots = signatures.shape[1] // width * width
    slot_hashes = _mix_bits(
        signatures[:, :n_slots] + np.arange(n_slots, dtype=np.uint64) * _STEP
    )
    return slot_hashes.reshape(len(signatures), -1, width).sum(axis=2).view(np.int64)


def compute_sketches(docs: DataFrame, threshold: float, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set and the LSH ``bands``."""
    width = slots_per_band(threshold)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw_texts in iter_text_slices(batches, _SLICE_BYTES):
            sets = [shingle_set(text, shingle_size) for text in raw_texts]
            keys = band_keys(compute_signatures(sets), width)
            bands = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
                pa.list_(pa.int64())
            )
            batch = batch.append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield batch.append_column(
                "fingerprint", pa.array(map(xxh3_128_digest, sets))
            ).append_column("bands", bands)

    sketch_fields = StructType.fromDDL(
        "n_shingles bigint, fingerprint binary, bands array<bigint>"
    )
    schema = StructType([*docs.drop("text").schema, *sketch_fields]).toNullable()
    return docs.withColumn("text", to_utf8_bytes(F.col("text"))).mapInArrow(
        sketch_batches, schema
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)
