"""Test text batching and cached encoding of deduplicated words."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.tasks import iter_text_blocks
from shelfcast.llm.words import CachedEncoder, encode_by_word

TEXTS = st.lists(st.sampled_from([b" ", b"a", b"b", b"\xff", b"\0"])).map(b"".join)


def binary(values):
    return pa.array(values, pa.large_binary())


def bracketed(words):
    word_list = words.to_pylist()
    assert word_list == sorted(set(word_list))
    return [b"(%s)" % word for word in word_list]


@pytest.mark.parametrize("memory", [0, 100, 1 << 20])
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(TEXTS, max_size=5), max_size=4))
def test_encoding_is_independent_of_cache_state(memory, batches):
    encoder = CachedEncoder(bracketed, memory)
    for texts in batches:
        encoded = encode_by_word(
            binary([b"cut off", *texts])[1:],
            lambda content: content == ord(" "),
            encoder,
        )
        assert encoded.to_pylist() == [
            re.sub(rb" [^ ]*|[^ ]+", rb"(\g<0>)", text) for text in texts
        ]


def test_cache_evicts_least_recently_used_word():
    cache_misses = []
    encoder = CachedEncoder(
        lambda words: cache_misses.extend(words.to_pylist()) or bracketed(words),
        max_bytes=50,
    )
    for word in b"a b a c a b".split():
        encoder(binary([word]))
    assert cache_misses == b"a b c b".split()


def test_text_blocks_preserve_row_boundaries_and_order():
    texts = [b"x" * size for size in (0, 10, 5_000, *[300] * 40, 0)]
    batches = pa.table({"id": range(len(texts)), "text": texts}).to_batches(
        max_chunksize=2
    )
    blocks = [
        list(zip(rows["id"].to_pylist(), block.to_pylist()))
        for rows, block in iter_text_blocks(batches, 1_000)
    ]
    assert sum(blocks, []) == list(enumerate(texts))
    assert max(map(len, blocks)) in (4, 5)
    assert list(iter_text_blocks([], 1_000)) == []
