"""Tokenize documents and split the token ids into pieces for sequence packing."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.tasks import (
    broadcast_model,
    iter_releasing_memory,
    iter_text_blocks,
    to_utf8_bytes,
)
from shelfcast.llm.words import (
    CachedEncoder,
    split_bytes,
    encode_by_word,
    flatten_bytes,
)

ID_BYTES = 4

_BLOCK_BYTES = 2 << 20
_REMEMBERED_BYTES = 16 << 20
_IS_SPACE, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, string.ascii_letters)
)
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = " It's  a\tprobe,\r\nof Éléphant-sized words... 12.5% (ßo) é camelCase 漢字 x y ".encode()


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split sequences longer than ``max_length``.

    A null or empty text produces one piece containing only ``eos_token_id``. Duplicate rows each produce their
    own pieces, other columns are ignored, and an empty input returns an empty DataFrame.

    Args:
        tokenizer_path: Path to a Hugging Face ``tokenizers`` file, read on the driver.

    Returns:
        A DataFrame with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    """
    get_encoder = broadcast_model(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_releasing_memory(
            iter_text_blocks(batches, _BLOCK_BYTES)
        ):
            offsets, packed_ids = flatten_bytes(get_encoder().encode(texts))
            token_ids = np.insert(
                packed_ids.view("<u4"), offsets[1:] // ID_BYTES, eos_token_id
            )
            doc_lengths = np.diff(offsets) // ID_BYTES + 1
            n_pieces = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
            )
            piece_starts = (np.cumsum(doc_lengths) - doc_lengths)[
                doc_indices
            ] + piece_indices * max_length
            pieces = split_bytes(
                token_ids, np.append(piece_starts, len(token_ids)) * ID_BYTES
            ).cast(pa.binary())
            yield batch.take(doc_indices).append_column(
                "piece", pa.array(piece_indices, pa.int32())
            ).append_column("ids", pieces)

    texts_df = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        to_utf8_bytes(F.col(text_column)).alias("text"),
    )
    return texts_df.mapInArrow(
        tokenize_partition, "doc_id bigint, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_length).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


class TextEncoder:
    """Tokenizer wrapper that caches the encoding of each distinct word.

    Word-level caching is only correct for tokenizers that drop whitespace and split punctuation from letters.
    If it changes the ids of a probe text, the encoder falls back to whole texts, which is several times slower.

    Attributes:
        by_word: Whether the tokenizer passed the probe check, enabling word-level encoding.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._spell_letters()
        self._tokenize = self._tokenizer.model.tokenize
        self.by_word = bool(self._spellings)
        if self.by_word:
            self._plain_word = re.compile(
                rf"\s*+([{''.join(map(chr, self._spellings))}]+)", re.ASCII
            ).fullmatch
            self._words = CachedEncoder(self._encode_words, _REMEMBERED_BYTES)
            self.by_word = self.encode(pa.array([_PROBE_TEXT], pa.large_binary()))[
                0
            ].as_py() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode UTF-8 texts as packed token ids."""
        if self.by_word:
            return encode_by_word(texts, _word_starts, self._words)
        return pa.array(map(self._encode_whole, texts.to_pylist()), pa.large_binary())

    def _encode_whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> Iterator[bytes]:
        """Encode each word. Alphabetic words go directly to the model, which is 3x faster than the full pipeline."""
        for word in words.to_numpy(zero_copy_only=False):
            if match := self._plain_word(word.decode(errors="replace")):
                yield _pack_ids(
                    [
                        token.id
                        for token in self._tokenize(match[1].translate(self._spellings))
                    ]
                )
            else:
                yield self._encode_whole(word)

    def _spell_letters(self) -> dict[int, str]:
        """Build a translation table from each Latin letter to its normalized, pre-tokenized form within a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        pre_tokenized = [
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
            for letter in _LATIN_LETTERS
        ]
        return {
            ord(letter): parts[0][0][1:-1]
            for letter, parts in zip(_LATIN_LETTERS, pre_tokenized)
            if len(parts) == 1
        }


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: the first byte of a whitespace run, or punctuation or a digit after a letter."""
    is_space = _IS_SPACE[content]
    is_punct_or_digit = (content >= ord("!")) & (content <= ord("@"))
    return (is_space & ~np.roll(is_space, 1)) | (
        is_punct_or_digit & np.roll(_IS_LETTER[content], 1)
    )


def _pack_ids(token_ids: list[int]) -> bytes:
    return array("I", token_ids).tobytes()
