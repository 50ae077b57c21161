"""SentencePiece encoding and decoding, using a Viterbi pass shared across words with a common prefix.

Each task sorts the distinct normalised words in each block of texts. Sorted order is a depth-first traversal
of their trie, so the forward scores of a common prefix are computed once and each additional character costs
one step. No shuffle is required.

For a unigram model the forward score is the maximum sum of piece scores. BPE scores are merge ranks, so
maximising their sum does not give the BPE encoding. Instead, the lattice only allows a transition between two
pieces if running BPE on their concatenation reproduces the pair. Exactly one path remains, which is the BPE
encoding (Berglund and van der Merwe 2023).
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.errors import InputError
from shelfcast.llm.tasks import (
    BoundedCache,
    broadcast_model,
    iter_text_blocks,
    to_utf8_bytes,
)
from shelfcast.llm.words import encode_by_word, flatten_bytes

SPACE_MARKER = "▁"

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY, _UNKNOWN_SURFACE = 10.0, " ⁇ "

# Larger blocks allow more reuse of words and prefixes within a trie.
_BLOCK_BYTES = 8 << 20
_MAX_CACHED_STEPS = 300_000

# Viterbi state at a trie node: the best path's forward score and last piece.
_Node = tuple[float, str]
# Intermediate BPE merge state: first symbol, last symbol and score of the next merge.
_Stage = tuple[str, str, float]
_NO_MERGE = -math.inf


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Encode the full text of each document, returning ``doc_id`` and the piece ``ids``.

    Null or empty text has no ids. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output. Ties between unigram paths are broken in favour of the longer last piece.

    Args:
        model_path: Path to a unigram or BPE model file, read on the driver.
        verify: Also decode the ids and add a ``round_trip`` column indicating whether the result matches the
            input. It is false if normalisation changes the text or the text contains ``SPACE_MARKER`` itself.
    """
    get_model = broadcast_model(
        docs.sparkSession, PieceModel, _read_validated_model(model_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw_texts in iter_text_blocks(batches, _BLOCK_BYTES):
            texts = [text.as_py().decode(errors="replace") for text in raw_texts]
            encoded = get_model().encode(texts)
            batch = batch.append_column("ids", pa.array(encoded, pa.list_(pa.int32())))
            if verify:
                round_trip_flags = [
                    get_model().decode(ids) == text for ids, text in zip(encoded, texts)
                ]
                batch = batch.append_column("round_trip", pa.array(round_trip_flags))
            yield batch

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        to_utf8_bytes(F.col(text_column)).alias("text"),
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode the piece ids of each row, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null or out-of-vocabulary ids map to the unknown piece, control
    pieces are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_model = broadcast_model(
        encoded.sparkSession, PieceModel, _read_validated_model(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())
            id_arrays = np.split(batch["ids"].flatten().fill_null(-1).to_numpy(), ends)[
                :-1
            ]
            yield batch.drop_columns("ids").append_column(
                "text", pa.array(map(get_model().decode, id_arrays), pa.string())
            )

    ids_df = encoded.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(ids_column).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceModel:
    """A SentencePiece encoder and decoder. Only text normalisation is delegated to the ``sentencepiece`` library.

    Raises:
        InputError: The model is neither unigram nor BPE, or has user-defined pieces or pieces that span words.
    """

    def __init__(self, content: bytes) -> None:
        pieces = [dict(_fields(piece)) for piece in _messages(content, _PIECES)]
        texts = [piece[_TEXT].decode() for piece in pieces]
        types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
        normal_ids = [
            piece_id for piece_id, kind in enumerate(types) if kind == _NORMAL
        ]
        self._scores = {
            texts[i]: struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
            for i in normal_ids
        }
        model_type = _read_setting(content, _TRAINER, _MODEL_TYPE, _UNIGRAM)
        spans_words = re.compile(
            f"[^{SPACE_MARKER}]{SPACE_MARKER}|.\n|\n.", re.DOTALL
        ).search
        if model_type not in (_UNIGRAM, _BPE) or set(types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise InputError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(map(spans_words, self._scores)):
            raise InputError("the model has pieces that span words")

        self._normalise = SentencePieceProcessor(model_proto=content).normalize
        self._extend = (
            self._extend_by_merges if model_type == _BPE else self._extend_by_scores
        )
        self._unknown_id, self._unknown_score = (
            types.index(_UNKNOWN),
            min(self._scores.values()) - _UNKNOWN_PENALTY,
        )
        self._ids = {texts[piece_id]: _pack_uint32(piece_id) for piece_id in normal_ids}
        self._byte_ids = {
            int(texts[i][1:-1], 16): _pack_uint32(i)
            for i, kind in enumerate(types)
            if kind == _BYTE
        }
        prefixes = {
            piece[:length] for piece in self._scores for length in range(len(piece))
        }
        # Intern the strings so that lookups match by identity instead of comparing characters.
        self._prefixes = {text: text for text in (*prefixes, *self._scores)}
        self._endings = BoundedCache(self._pieces_ending, _MAX_CACHED_STEPS)
        self._transitions = BoundedCache(self._survives_merging, _MAX_CACHED_STEPS)
        self._stages = BoundedCache(self._merging_stages, _MAX_CACHED_STEPS)

        self._surfaces = np.array(list(map(_surface_form, texts, types)), object)
        has_dummy_prefix = _read_setting(content, _NORMALIZER, _ADD_DUMMY_PREFIX, 1)
        self._marked_ids = {
            i
            for i in normal_ids
            if has_dummy_prefix and texts[i].startswith(SPACE_MARKER)
        }

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as an array of piece ids."""
        normalised = pa.array(map(self._normalise, texts), pa.large_binary())
        offsets, packed = flatten_bytes(
            encode_by_word(normalised, _word_starts, self._walk_trie)
        )
        encoded = [
            packed[start:stop].view("<i4") for start, stop in zip(offsets, offsets[1:])
        ]
        return encoded if self._byte_ids else list(map(self._fuse_unknowns, encoded))

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ``ids`` into text."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        text_bytes = b"".join(self._surfaces[ids].tolist())
        if (
            next((piece_id for piece_id in ids if self._surfaces[piece_id]), None)
            in self._marked_ids
        ):
            text_bytes = text_bytes[1:]
        return text_bytes.decode(errors="replace")

    def _walk_trie(self, sorted_words: pa.LargeBinaryArray) -> Iterator[bytes]:
        """Yield the packed ids of each word. The stacks hold the current prefix's state at each depth."""
        words = sorted_words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        suffix_cache = self._endings
        extend = self._extend
        ids = self._ids
        path, contexts = [(0.0, "")], [""]
        for word, depth in zip(words, _common_prefix_lengths(words)):
            del path[depth + 1 :], contexts[depth + 1 :]
            context = contexts[-1]
            for character in word[depth:]:
                context, pieces = suffix_cache[context + character]
                contexts.append(context)
                path.append(extend(path, pieces))
            packed_ids, depth = [], len(word)
            while depth:
                piece = path[depth][1]
                packed_ids.append(ids.get(piece) or self._spell_unknown(piece))
                depth -= len(piece)
            packed_ids.reverse()
            yield b"".join(packed_ids)

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and all suffix pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        matches = [
            self._prefixes[suffix] for suffix in suffixes if suffix in self._prefixes
        ]
        return matches[0], [
            suffix for suffix in matches if len(suffix) > 1 and suffix in self._scores
        ] + [text[-1]]

    def _extend_by_scores(self, path: list[_Node], pieces: list[str]) -> _Node:
        candidates = [
            (path[-len(piece)][0] + self._scores.get(piece, self._unknown_score), piece)
            for piece in pieces
        ]
        return max(candidates, key=lambda candidate: candidate[0])

    def _extend_by_merges(self, path: list[_Node], pieces: list[str]) -> _Node:
        """Select the valid BPE transition. One always exists, so the last, single-character piece needs no check."""
        for piece in pieces:
            if len(piece) == 1 or self._transitions[path[-len(piece)][1], piece]:
                break
        return 0.0, piece

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether running BPE on the concatenated pair reproduces the pair.

        The first piece is empty at the start of a word. Both sides merge independently until a merge across
        their boundary has the highest score, with ties going to the leftmost merge.
        """
        left = self._stages[pair[0]]
        right = self._stages[pair[1]]
        if right[-1][0] != pair[1]:
            return False
        left_index = right_index = 0
        while pair[0]:
            (_, last, left_score), (first, _, right_score) = (
                left[left_index],
                right[right_index],
            )
            boundary_score = self._scores.get(last + first, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                break
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1
        return True

    def _merging_stages(self, text: str) -> list[_Stage]:
        symbols, stages = list(text) or [""], []
        while True:
            scores = [
                self._scores.get(merged, _NO_MERGE)
                for merged in map(str.__add__, symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NO_MERGE)
            stages.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _spell_unknown(self, character: str) -> bytes:
        if not self._byte_ids:
            return _pack_uint32(self._unknown_id)
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _fuse_unknowns(self, ids: np.ndarray) -> np.ndarray:
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. Each run of space markers starts a word, and each newline is a separate word."""
    lead, middle, tail = SPACE_MARKER.encode()
    is_marker = np.zeros(len(content), bool)
    is_marker[:-2] = (
        (content[:-2] == lead) & (content[1:-1] == middle) & (content[2:] == tail)
    )
    is_marker[3:] &= ~is_marker[:-3]
    is_newline = content == ord("\n")
    return is_marker | is_newline | np.roll(is_newline, 1)


def _common_prefix_lengths(words: Sequence[str]) -> list[int]:
    """Return each word's common prefix length with the previous word. ``words`` must be sorted and distinct."""
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    starts = np.cumsum(lengths, dtype=np.int32) - lengths
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    prev_indices = np.arange(len(code_points), dtype=np.int32) - np.repeat(
        np.diff(starts, prepend=starts[:1]), lengths
    )
    mismatches = np.flatnonzero(
        (code_points != code_points[prev_indices])
        | (prev_indices >= np.repeat(starts, lengths))
    )
    return (mismatches[mismatches.searchsorted(starts)] - starts).tolist()


def _read_validated_model(model_path: str) -> bytes:
    """Read the model file and validate it before it is sent to the executors."""
    content = Path(model_path).read_bytes()
    PieceModel(content)
    return content


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _surface_form(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}
        .get(kind, text.replace(SPACE_MARKER, " "))
        .encode()
    )


def _messages(content: bytes, field_number: int) -> list[bytes]:
    return [value for field, value in _fields(content) if field == field_number]


def _read_setting(content: bytes, section: int, field_number: int, default: int) -> int:
    return dict(_fields(b"".join(_messages(content, section)))).get(
        field_number, default
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's field numbers and raw values, as the library does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
