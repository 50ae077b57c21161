"""Test licence scanning against SQL, a brute-force phrase search and Python's ``eval``. All notices are synthetic."""

import random
import re

import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.licence_expressions import (
    LICENCE_CATEGORIES,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from shelfcast.llm.licence_scan import NOTICES, filter_by_licence, scan_licences
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, run_sql
from tests.support import assert_same_rows, make_df, get_physical_plan

TAG = "SPDX-License-Identifier:"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def test_query_matches_sql_without_a_shuffle(spark, larger_folder):
    summary = queries.licence_summary(spark, larger_folder)
    assert (
        "Exchange" not in get_physical_plan(summary)
        and get_physical_plan(summary).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        summary.drop("labels", "score", "terms"),
        run_sql(queries_sql.BASE_LICENCE_POSITIONS, larger_folder),
    )
    for row in summary.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score < 1 and (row.score > 0) == bool(row.labels) == (
            row.terms != "unstated"
        )


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    phrases = [
        phrase for notice_phrases in NOTICES.values() for phrase in notice_phrases
    ]
    parts = [
        *phrases,
        "CC",
        "BY",
        "MIT",
        "submit",
        "licenses",
        "License",
        "émit",
        "İ",
        "K",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "\n * ", "_", "\0", " ", ""])
            for _ in range(30)
        )
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "filler " * 100_000 + "MIT-License"]
    words_by_phrase = {phrase: tokenize_words(phrase) for phrase in phrases}
    for row in scan_licences(documents(spark, texts)).collect():
        words = tokenize_words(texts[row.doc_id])
        expected = [
            (pos, phrase)
            for phrase, phrase_words in words_by_phrase.items()
            for pos, word in enumerate(words)
            if word == phrase_words[0]
            and words[pos : pos + len(phrase_words)] == phrase_words
        ]
        assert (row.n_words, [finding[:2] for finding in row.findings]) == (
            len(words),
            sorted(expected),
        )


def test_spdx_tags_and_notices_determine_licence_terms(spark):
    cases = {
        f"/* é {TAG} (GPL-2.0+ OR MIT) */ see the GNU General Public License": (
            "permissive",
            "gpl,mit",
        ),
        f"{TAG} MIT\nOR GPL-2.0 applies to the part under the GNU GPL": (
            "copyleft",
            "gpl,mit",
        ),
        f"<!-- {TAG} GPL-2.0-only WITH Classpath-exception-2.0-->": (
            "weak-copyleft",
            "gpl",
        ),
        f"{TAG} 0BSD {TAG} LGPL-2.1 AND Apache-2.0.": (
            "weak-copyleft",
            "0bsd,apache,lgpl",
        ),
        f"{TAG} LicenseRef-house AND MIT": ("unknown", "mit,unknown"),
        f"{TAG} (MIT OR": ("unknown", "unknown"),
        f"{TAG} {'(' * 5000}MIT{')' * 5000}": ("permissive", "mit"),
        "Under CC BY-NC-SA 4.0": ("restricted", "cc-by,cc-by-nc"),
        "All rights reserved. BSD license.": ("permissive", "all-rights-reserved,bsd"),
        "All rights reserved.": ("reserved", "all-rights-reserved"),
        None: ("unstated", ""),
    }
    docs = documents(spark, cases)
    assert [
        (row.terms, ",".join(row.labels))
        for row in sorted(scan_licences(docs).collect())
    ] == [*cases.values()]
    filtered = filter_by_licence(docs)
    assert filtered.dtypes == docs.dtypes and sorted(
        row.doc_id for row in filtered.collect()
    ) == [0, 6, 8, 10]


def test_expression_evaluation_matches_boolean_logic():
    rng = random.Random(2)
    licence_ranks = {
        "CC0-1.0": 0,
        "MIT": 1,
        "GPL-3.0 WITH GCC-exception-3.1": 2,
        "GPL-3.0 WITH other": 3,
        "SSPL-1.0": 4,
    }

    def generate_expression(depth):
        if depth == 0 or rng.random() < 0.2:
            return [rng.choice(list(licence_ranks))]
        joined = [
            *generate_expression(depth - 1),
            rng.choice(["and", "or"]),
            *generate_expression(depth - 1),
        ]
        return ["(", *joined, ")"] if rng.random() < 0.4 else joined

    for _ in range(300):
        tokens = generate_expression(4)
        allowed = [
            eval(
                " ".join(
                    (
                        str(licence_ranks[token] <= max_rank)
                        if token in licence_ranks
                        else token
                    )
                    for token in tokens
                )
            )
            for max_rank in range(5)
        ]
        assert (
            evaluate(to_postfix(" ".join(tokens)))[0]
            == LICENCE_CATEGORIES[allowed.index(True)]
        )


@pytest.mark.parametrize(
    "line",
    ["", "AND MIT", "MIT OR", "(MIT", "()", "(MIT OR ISC) WITH x", "MIT WITH x WITH y"],
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(MalformedExpression):
        evaluate(to_postfix(line))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_df(
        spark,
        [(None, "house rules"), (1, "House, rules!"), (1, "House, rules!")],
        DOCS_SCHEMA,
    )
    actual = (
        scan_licences(docs, {"house": ["house rules"]})
        .select("doc_id", "labels", "terms")
        .collect()
    )
    assert actual == [(doc_id, ["house"], "unknown") for doc_id in (None, 1, 1)]
    assert (
        scan_licences(docs.limit(0)).collect()
        == filter_by_licence(docs.limit(0)).collect()
        == []
    )
