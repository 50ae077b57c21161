"""Vectorised extraction of word stem features from sliding windows over a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import (
    group_by_text,
    split_bytes,
    distinct_pairs,
    flatten_bytes,
    split_words,
)

# A word's stems are its prefixes of these lengths, plus the whole word with a trailing space.
STEM_LENGTHS = range(3, 9)
# A stem yields one feature per distinct word that has it in a window, capped at this count.
LEVELS = 3

_ASCII_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]"


class WindowFeatures(NamedTuple):
    """A sparse window-by-feature matrix in COO format: window ``windows[i]`` has feature ``features[i]``.

    Attributes:
        owners: The text index of each window. Every text has at least one window.
        features: Feature ids, computed as ``stem_id * LEVELS + level`` and sorted within each window.
    """

    owners: np.ndarray
    windows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.LargeBinaryArray, stems: pa.Array, window_size: int
    ) -> WindowFeatures:
        """Split the texts into windows of ``window_size`` words with 50% overlap and match ``stems`` in each."""
        words, text_ids = _words(texts)
        n_words = np.bincount(text_ids, minlength=len(texts))
        stride = window_size // 2
        n_windows = np.maximum(-(-n_words // stride) - 1, 1)
        all_stems, stem_word_ids = _extract_stems(words.dictionary)
        stem_ids = pc.index_in(all_stems, stems)
        stems_by_word = group_by_text(
            stem_ids.drop_null(),
            stem_word_ids[np.asarray(stem_ids.is_valid())],
            len(words.dictionary),
        )

        word_ids = words.indices.to_numpy()
        match_positions = np.flatnonzero(np.diff(stems_by_word.offsets)[word_ids])
        match_text_ids = text_ids[match_positions]
        stride_index = (
            match_positions - (np.cumsum(n_words) - n_words)[match_text_ids]
        ) // stride
        windows = (np.cumsum(n_windows) - n_windows)[match_text_ids] + np.clip(
            [stride_index - 1, stride_index], 0, n_windows[match_text_ids] - 1
        )
        windows, window_stem_ids = _stems_by_group(
            windows, word_ids[match_positions], stems_by_word
        )
        keys = np.sort(windows * len(stems) + window_stem_ids)
        levels = np.arange(len(keys)) - keys.searchsorted(keys)
        windows, features = np.divmod(
            (keys * LEVELS + levels)[levels < LEVELS], len(stems) * LEVELS
        )
        return cls(np.repeat(np.arange(len(texts)), n_windows), windows, features)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature ``weights`` of each window."""
        return np.bincount(self.windows, weights[self.features], len(self.owners))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, taking the first on ties."""
        return np.lexsort((-scores, self.owners))[
            np.flatnonzero(np.diff(self.owners, prepend=-1))
        ]

    def features_of(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return the feature ids for each of the given ``windows``."""
        return [
            self.features[start:end]
            for start, end in self.windows.searchsorted([windows, windows + 1]).T
        ]


def stems_by_text(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the stem vocabulary and the distinct (text index, stem id) pairs as two parallel arrays."""
    words, text_ids = _words(texts)
    all_stems, stem_word_ids = _extract_stems(words.dictionary)
    stems = all_stems.dictionary_encode()
    stems_by_word = group_by_text(stems.indices, stem_word_ids, len(words.dictionary))
    text_ids, stem_ids = _stems_by_group(
        text_ids, words.indices.to_numpy(), stems_by_word
    )
    return stems.dictionary, *distinct_pairs(text_ids, stem_ids, len(stems.dictionary))


def _words(texts: pa.LargeBinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts into lowercase alphanumeric words and return them with each word's text index."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts.view(pa.large_string())), _OTHER_SEPARATORS, " "
    )
    offsets, content = flatten_bytes(normalised)
    words, text_ids = split_words(split_bytes(_ASCII_TO_SPACE[content], offsets))
    return words.view(pa.large_string()).dictionary_encode(), text_ids


def _extract_stems(words: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Return all stems of the words and each stem's word index, sorted by word index."""
    lengths = pc.utf8_length(words).to_numpy()
    word_ids = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    prefixes = [
        pc.utf8_slice_codeunits(words.take(ids), 0, length)
        for ids, length in zip(word_ids, STEM_LENGTHS)
    ]
    whole_words = pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    word_ids = np.concatenate([*word_ids, np.arange(len(words))])
    order = np.argsort(word_ids, kind="stable")
    return pa.concat_arrays([*prefixes, whole_words]).take(order), word_ids[order]


def _stems_by_group(
    group_ids: np.ndarray, word_ids: np.ndarray, stems_by_word: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the (group, word) pairs, then explode them into (group, stem) pairs using ``stems_by_word``."""
    group_ids, word_ids = distinct_pairs(group_ids, word_ids, len(stems_by_word))
    stems = stems_by_word.take(word_ids)
    return (
        group_ids[pc.list_parent_indices(stems).to_numpy()],
        stems.flatten().to_numpy(),
    )
