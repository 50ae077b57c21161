"""Test batched text features against per-text reference implementations. All texts are synthetic."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from shelfcast.llm.text_statistics import N_STATISTICS, text_statistics
from shelfcast.llm.vocabulary import BAND_EDGES, N_BANDS, Vocabulary
from shelfcast.llm.words import TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, documents, words

PARTS = st.sampled_from(
    ["so", "So", " ", " ", "\n", "\r\n", "end.", '"', "|", "42", "ß漢", "long" * 5]
)
TEXTS = st.lists(PARTS | st.text(max_size=2)).map("".join)


def make_split_texts(texts):
    return TokenizedTexts.of(
        pa.array([(text or "").encode() for text in texts], pa.large_binary())
    )


def plain_statistics(text):
    tokens = [word.decode() for word in text.encode().split()]
    if not tokens:
        return [0] * N_STATISTICS
    lines = [
        line.strip().decode() for line in text.encode().split(b"\n") if line.strip()
    ]
    n_upper, n_lower, n_digits, n_symbols = (
        sum(map(text.count, chars))
        for chars in (
            string.ascii_uppercase,
            string.ascii_lowercase,
            string.digits,
            set(string.punctuation) - set(".,"),
        )
    )
    return [
        *(min(text.count(char) / len(tokens), 1) for char in string.punctuation),
        *(
            np.mean([min(len(token), 16) == length for token in tokens])
            for length in range(1, 17)
        ),
        n_upper / max(n_upper + n_lower, 1),
        n_digits / len(text),
        n_symbols / len(text),
        min(n_symbols / len(tokens), 1),
        sum(token == next_token for token, next_token in zip(tokens, tokens[1:]))
        / len(tokens),
        math.log1p(len(set(tokens))) / math.log1p(len(tokens)),
        1 - len(set(lines)) / len(lines),
        1 - len("".join(set(lines))) / len("".join(lines)),
        np.mean([line[-1] in '.!?"' for line in lines]),
        len(lines) / len(tokens),
        math.log(len(tokens)) / 10,
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_statistics_match_per_text_reference(texts):
    assert text_statistics(make_split_texts(texts)) == pytest.approx(
        np.array(list(map(plain_statistics, texts)))
    )


def test_vocabulary_shares_match_out_of_fold_document_frequencies(spark):
    rng = random.Random(4)
    vocab = [*words(rng, 300), "ÉTÉ", "été"]
    texts = [
        "\n ".join(rng.choices(vocab, range(1, 303), k=rng.randint(1, 40)))
        for _ in range(400)
    ] + EDGE_CASE_TEXTS

    def get_fold_and_hashes(text):
        tokens = (text or "").lower().encode().split()
        line = b" ".join(tokens)
        trigrams = [
            int.from_bytes(line[i : i + 3]) * 2654435761 % 2**32 >> 14
            for i in range(len(line) - 2)
        ]
        return xxh3_64_intdigest(line) % 2, (
            [xxh3_64_intdigest(token) >> 46 for token in tokens],
            trigrams,
        )

    docs = list(map(get_fold_and_hashes, texts))
    fold_sizes = Counter(fold for fold, _ in docs)
    doc_freq = Counter(
        (fold, kind, h)
        for fold, features in docs
        for kind, hashes in enumerate(features)
        for h in set(hashes)
    )

    def get_band_shares(fold, kind, hashes):
        bands = Counter(
            sum(
                doc_freq[fold, kind, h] / fold_sizes[fold] > edge for edge in BAND_EDGES
            )
            for h in hashes
        )
        return [bands[band] / max(len(hashes), 1) for band in range(N_BANDS)]

    expected = [
        get_band_shares(1 - fold, 0, tokens) + get_band_shares(1 - fold, 1, trigrams)
        for fold, (tokens, trigrams) in docs
    ]
    assert Vocabulary.of(documents(spark, texts)).shares(
        make_split_texts(texts)
    ) == pytest.approx(np.array(expected))
