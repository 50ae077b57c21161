"""Language-independent surface statistics, vectorized over a block of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import (
    TokenizedTexts,
    count_between,
    distinct_pairs,
    flatten_bytes,
)

# Character classes to count: each punctuation mark, digits, uppercase letters, and a final catch-all.
_CHAR_CLASSES = (*string.punctuation, string.digits, string.ascii_uppercase)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        [chr(byte) in char_class for char_class in _CHAR_CLASSES] + [True]
        for byte in range(256)
    ]
).argmax(axis=1)
_N_PUNCTUATION_MARKS = len(string.punctuation)
_IS_SYMBOL = np.array([char not in ".," for char in string.punctuation])
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_MAX_WORD_LENGTH_BIN = 16
N_STATISTICS = _N_PUNCTUATION_MARKS + _MAX_WORD_LENGTH_BIN + 11


def text_statistics(block: TokenizedTexts) -> np.ndarray:
    """Compute ``N_STATISTICS`` features per text, covering symbols, word lengths, case, repetition and lines.

    Values range from 0 to about 1, and are all 0 for a text with no words.
    """
    class_counts, n_lower = _byte_counts(block)
    punctuation_counts, (n_digits, n_upper, _) = (
        class_counts[:, :_N_PUNCTUATION_MARKS],
        class_counts[:, _N_PUNCTUATION_MARKS:].T,
    )
    n_symbols = punctuation_counts @ _IS_SYMBOL
    n_chars = pc.utf8_length(block.texts).to_numpy()

    word_ids = block.words.indices.to_numpy()
    text_indices = block.owners
    n_words = block.total(text_indices)
    vocab_size = len(block.words.dictionary)
    word_lengths = np.minimum(
        pc.utf8_length(block.words.dictionary).to_numpy(), _MAX_WORD_LENGTH_BIN
    )
    n_adjacent_repeats = block.total(
        text_indices[1:][
            (word_ids[1:] == word_ids[:-1]) & (text_indices[1:] == text_indices[:-1])
        ]
    )
    n_distinct = block.total(distinct_pairs(text_indices, word_ids, vocab_size)[0])
    summary_features = [
        _clipped_ratio(n_upper, n_upper + n_lower),
        _clipped_ratio(n_digits, n_chars),
        _clipped_ratio(n_symbols, n_chars),
        _clipped_ratio(n_symbols, n_words),
        _clipped_ratio(n_adjacent_repeats, n_words),
        # Heaps' law exponent. Unlike the type-token ratio, it barely decreases with text length.
        np.log1p(n_distinct) / np.log1p(np.maximum(n_words, 1)),
        *_line_statistics(block, n_words),
        np.log(np.maximum(n_words, 1)) / 10,
    ]
    length_histogram = block.tally(
        text_indices, word_lengths[word_ids] - 1, _MAX_WORD_LENGTH_BIN
    )
    return np.column_stack(
        [
            _clipped_ratio(punctuation_counts, n_words[:, None]),
            _clipped_ratio(length_histogram, n_words[:, None]),
            *summary_features,
        ]
    )


def _byte_counts(block: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text byte counts by class, plus a separate count of a-z, which are too common to classify one by one."""
    offsets, data = flatten_bytes(block.texts)
    non_lower_positions = np.flatnonzero((data < ord("a")) | (data > ord("z")))
    n_non_lower = count_between(non_lower_positions, offsets)
    text_indices = np.repeat(np.arange(len(block.texts)), n_non_lower)
    return (
        block.tally(
            text_indices,
            _CHAR_CLASS_BY_BYTE.take(data.take(non_lower_positions)),
            len(_CHAR_CLASSES) + 1,
        ),
        np.diff(offsets) - n_non_lower,
    )


def _line_statistics(block: TokenizedTexts, n_words: np.ndarray) -> list[np.ndarray]:
    """Compute ratios over non-blank lines: duplicates by count and by length, sentence endings, and lines per word."""
    raw_lines = pc.split_pattern(block.texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    is_non_blank = pc.not_equal(trimmed, pa.scalar("", trimmed.type))
    lines = trimmed.filter(is_non_blank).dictionary_encode()
    text_indices = pc.list_parent_indices(raw_lines).filter(is_non_blank).to_numpy()
    line_ids = lines.indices.to_numpy()
    line_lengths = pc.utf8_length(lines.dictionary).to_numpy()
    offsets, data = flatten_bytes(lines.dictionary)
    ends_sentence = np.isin(data[offsets[1:] - 1], _SENTENCE_ENDS)
    distinct_text_indices, distinct_line_ids = distinct_pairs(
        text_indices, line_ids, len(lines.dictionary)
    )
    n_lines = block.total(text_indices)
    n_chars = block.total(text_indices, line_lengths[line_ids])
    return [
        _clipped_ratio(n_lines - block.total(distinct_text_indices), n_lines),
        _clipped_ratio(
            n_chars
            - block.total(distinct_text_indices, line_lengths[distinct_line_ids]),
            n_chars,
        ),
        _clipped_ratio(block.total(text_indices, ends_sentence[line_ids]), n_lines),
        _clipped_ratio(n_lines, n_words),
    ]


def _clipped_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.minimum(numerator / np.maximum(denominator, 1), 1)
