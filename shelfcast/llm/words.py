"""Word-level encoding of text batches that creates Python objects only for distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Encode = Callable[[pa.LargeBinaryArray], Iterable[bytes]]

# Arrow overhead per cache entry: one 64-bit offset for the word and one for its code.
_OFFSET_BYTES = 16


def encode_by_word(
    texts: pa.LargeBinaryArray,
    mark_starts: Callable[[np.ndarray], np.ndarray],
    encode_sorted: Encode,
) -> pa.LargeBinaryArray:
    """Encode each text as the concatenation of its word codes.

    Args:
        mark_starts: Maps the bytes of all texts to a mask of word starts. The start of a text always counts as one.
        encode_sorted: Maps the distinct words, sorted in byte order, to their codes.
    """
    text_offsets, data = flatten_bytes(texts)
    is_start = np.append(mark_starts(data), True)
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = split_bytes(data, word_offsets).dictionary_encode()
    sort_order = pc.sort_indices(words.dictionary)
    codes = pa.array(
        encode_sorted(words.dictionary.take(sort_order)), pa.large_binary()
    )
    code_offsets, encoded = flatten_bytes(
        codes.take(pc.sort_indices(sort_order)).take(words.indices)
    )
    return split_bytes(encoded, code_offsets[word_offsets.searchsorted(text_offsets)])


class CachedEncoder:
    """An LRU cache around an ``encode_sorted`` function, limited to ``max_bytes`` of memory."""

    def __init__(self, encode_sorted: Encode, max_bytes: int = 32 << 20) -> None:
        self._encode = encode_sorted
        self._max_bytes = max_bytes
        self._words = self._codes = pa.array([], pa.large_binary())

    def __call__(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        batch_indices = pc.index_in(self._words, words)
        is_hit = batch_indices.is_valid()
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        code_chunks = [
            self._codes.filter(is_hit),
            pa.array(self._encode(words.take(miss_indices)), pa.large_binary()),
        ]
        codes = pa.concat_arrays(code_chunks).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

        # Move this batch to the front of the cache and evict the least recently used words.
        all_words = pa.concat_arrays([words, self._words.filter(pc.invert(is_hit))])
        all_codes = pa.concat_arrays([codes, self._codes.filter(pc.invert(is_hit))])
        cumulative_bytes = (
            flatten_bytes(all_words)[0]
            + flatten_bytes(all_codes)[0]
            + _OFFSET_BYTES * np.arange(len(all_words) + 1)
        )
        n_cached = cumulative_bytes[1:].searchsorted(self._max_bytes)
        self._words, self._codes = all_words[:n_cached], all_codes[:n_cached]
        return codes


class TokenizedTexts(NamedTuple):
    """A batch of ``texts``, their flattened ``words``, and each word's text index in ``owners``."""

    texts: pa.LargeStringArray
    words: pa.DictionaryArray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. The texts must be valid UTF-8."""
        words, text_indices = split_words(texts)
        return cls(
            texts.view(pa.large_string()),
            words.view(pa.large_string()).dictionary_encode(),
            text_indices,
        )

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries per text, or sum their ``weights`` if given."""
        return np.bincount(text_indices, weights, len(self.texts))

    def tally(
        self, text_indices: np.ndarray, labels: np.ndarray, n_labels: int
    ) -> np.ndarray:
        """Return a count matrix with one row per text and one column per label."""
        return np.bincount(
            text_indices * n_labels + labels, minlength=len(self.texts) * n_labels
        ).reshape(-1, n_labels)


def split_words(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    words = word_lists.flatten().view(pa.large_binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def group_by_text(
    values: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group ``values`` into one list per text. ``text_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(n_texts + 1)).astype(np.int32), values
    )


def distinct_pairs(
    left_ids: np.ndarray, right_ids: np.ndarray, n_right_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ID pairs in ascending order. All ``right_ids`` must be less than ``n_right_ids``."""
    keys = np.sort(left_ids * n_right_ids + right_ids, axis=None)
    return np.divmod(keys[np.diff(keys, prepend=-1) > 0], n_right_ids)


def count_between(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the sorted ``positions`` in each half-open interval between consecutive ``bounds``."""
    return np.diff(positions.searchsorted(bounds))


def flatten_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets, including the final end offset, and a zero-copy view of the data buffer."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
