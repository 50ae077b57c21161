"""Test periodic run detection against a brute-force search over all periods."""

import hashlib
import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from shelfcast.llm.periodic_runs import RepetitionSettings, periodic_runs
from shelfcast.llm.reports import run_report
from shelfcast.llm.suffix_index import WaveletTree
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support import make_df, get_physical_plan


def find_periodic_runs(words, min_repeats=4, min_words=6):
    """Return the start, length and smallest period of each run."""
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        for start, end in bounds.reshape(-1, 2).tolist():
            if end + period - start >= max(min_repeats * period, min_words):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report(text):
    words = (text or "").encode().split()
    runs = find_periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    most_repeated = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *(
            (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
            if most_repeated
            else [None] * 4
        ),
        hashlib.sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            )
        ).hexdigest(),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("ab", k=rng.randint(1, 2))
    unit = generate_nested_repeats(rng, depth - 1)
    repeated = (unit * 9)[rng.randrange(len(unit)) :][
        : rng.randint(len(unit), 7 * len(unit))
    ]
    return (
        rng.choices("abc", k=rng.randint(0, 2))
        + repeated
        + rng.choices("abc", k=rng.randint(0, 2))
    )


@pytest.mark.parametrize("least", [(4, 6), (3, 3)])
def test_finds_all_runs(spark, least):
    rng, fibonacci = random.Random(5), ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *product("ab", repeat=12),
        fibonacci[-1],
        *(generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(700)),
    ]
    actual = periodic_runs(
        documents(spark, map(" ".join, texts)), RepetitionSettings(*least)
    )
    assert "Exchange" not in get_physical_plan(actual)
    assert [row[:3] for row in sorted(actual.collect())] == [
        (doc_id, len(words), find_periodic_runs(words, *least))
        for doc_id, words in enumerate(texts)
    ]


def test_report_handles_edge_case_texts_and_ties(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 6 + "c " * 6,
        " é\té\né\x0bé\x0cé\ré ",
        "a A " * 3,
        "x " * 9,
        "y\x1c" * 9,
    ]
    texts += [" ".join(generate_nested_repeats(rng, 3)) for _ in range(40)] * 2
    rows = sorted(run_report(documents(spark, texts)).collect())
    assert [row[1:] for row in rows] == [expected_report(text) for text in texts]


def test_handles_very_long_texts(spark):
    passage = " ".join(map(str, range(50_001)))
    rows = sorted(
        periodic_runs(
            documents(spark, ["ha " * 300_000, f"so {' '.join([passage] * 4)} 0 end"])
        ).collect()
    )
    assert [row.runs for row in rows] == [[(0, 300_000, 1)], [(1, 200_005, 50_001)]]
    assert [row.collapsed for row in rows] == ["ha", f"so {passage} end"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_df(
        spark, [(None, "a a a"), (1, "a a a"), (1, "a a a")], DOCS_SCHEMA
    ).coalesce(1)
    assert periodic_runs(docs).collect() == [
        (doc_id, 3, [], "a a a") for doc_id in (None, 1, 1)
    ]
    assert run_report(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="3 periods"):
        RepetitionSettings(min_repeats=2)


@pytest.mark.parametrize("size", [1, 64, 101])
def test_range_successor(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    lower_bounds = rng.integers(0, size + 9, 500)
    ranges = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0).astype(np.int32)
    expected = [
        min((v for v in values[a:b] if v >= bound), default=size)
        for a, b, bound in zip(*ranges, lower_bounds)
    ]
    assert WaveletTree(values).successor(ranges, lower_bounds).tolist() == expected
