"""Test tokenization against the reference tokenizer, and packing against sequential best-fit-decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast import InputError
from shelfcast.llm import queries
from shelfcast.llm.packing import assemble_sequences, pack
from shelfcast.llm.tables import tokenizer_file
from shelfcast.llm.tokenizing import TextEncoder, tokenize_pieces
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import make_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "Word",
        "é",
        "İ",
        "ß",
        "ΟΣ",
        "'s",
        "'LL",
        ".",
        "=",
        "\u0338",
        "\u0301",
        "7",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.WORD_TOKENIZER)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        pos = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(pos) if pos < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([row.length for row in rows], capacity) + 1
    )


def test_query_packs_every_piece(spark, larger_folder, path):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc in table(larger_folder, "documents"):
        ids = np.array([*encode_token_ids(tokenizer, doc["text"]), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    rows = queries.packing_plan(spark, larger_folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_well_packed(rows, 2048)


def test_packs_skewed_and_short_lengths(spark):
    rng = random.Random(2)
    lengths = (
        [1] * 3000 + [33] * 500 + [64] * 20 + [rng.randint(1, 64) for _ in range(500)]
    )
    pieces = with_conflicting_columns(
        make_df(
            spark, [(length, "old") for length in lengths], "length INT, offset STRING"
        )
    )
    rows = pack(pieces, capacity=64).collect()
    assert sorted(row.length for row in rows) == sorted(lengths) and {
        row.size for row in rows
    } == {"extra"}
    assert_well_packed(rows, 64)


def test_sequences_preserve_token_ids_of_edge_case_texts(spark, path):
    texts = [*EDGE_CASE_TEXTS, "one", "a " * 7, "a " * 8]
    tokenizer = Tokenizer.from_file(path)
    packed = pack(
        tokenize_pieces(documents(spark, texts), path, max_length=8), capacity=8
    )
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    token_ids_by_doc = defaultdict(list)
    for row in sorted(packed.collect()):
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert token_ids_by_doc == {
        doc_id: [*encode_token_ids(tokenizer, text), 0]
        for doc_id, text in enumerate(texts)
    }


def test_handles_empty_input(spark, path):
    assert pack(tokenize_pieces(make_df(spark, [], DOCS_SCHEMA), path)).collect() == []


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack(make_df(spark, [(None,), (0,), (5,), (9,)], "length INT"), capacity=8)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer.to_str().encode())
    assert encoder.by_word == by_word

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join))
    def assert_matches_tokenizer(sample):
        texts = [sample, "", sample[::-1]]
        encoded = encoder.encode(pa.array(texts, pa.large_binary())).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            encode_token_ids(tokenizer, text) for text in texts
        ]

    assert_matches_tokenizer()
