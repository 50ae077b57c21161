"""Test secret scanning against a Python regex baseline. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.randomness import (
    infer_encoding,
    randomness_p_value,
    randomness_tests,
)
from shelfcast.llm.secret_scan import (
    PLACEHOLDER,
    THRESHOLDS,
    redact_secrets,
    estimate_fdr_thresholds,
    scan_secrets,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    PYTHON_OPERATORS,
    documents,
    table,
)
from tests.support import make_df, get_physical_plan

BASELINE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_TEXTS = [
    "internationalisations",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/documentation/index",
    "the_quick_brown_fox_jumps_over_it",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "2024-01-01-2024-12-31",
    "31415926535897932384626433",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 40,
]


def find_baseline_spans(text, values_only=False):
    matches = [
        (match.start(group if values_only else 0), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def keys(count):
    rng = random.Random(9)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    return [
        rng.choice(encoders)(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(count)
    ]


def test_query_matches_regex_baseline(spark, larger_folder):
    report = queries.secret_report(spark, larger_folder)
    assert not [name for name in PYTHON_OPERATORS if name in get_physical_plan(report)]
    rows = {row.doc_id: row for row in report.collect()}
    for doc in table(larger_folder, "documents"):
        spans, row = find_baseline_spans(doc["text"]), rows[doc["doc_id"]]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in BASELINE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans


def test_edge_case_texts_are_scanned_and_redacted(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f35e é API_KEY' : \"{'ab12' * 8}\" and AKIA{'Z9' * 6} but not AKIA{'Z' * 11}",
        "token=secret: hidden-by-the-short-match, ſecret=not-ascii-s, passwd=token=12345678",
        "password=short " + "f" * 31,
        "filler é " * 3000 + "\n".join(f"{i:032x}" for i in range(3000)) + " end",
        f"key {keys(1)[0]}.",
    ] * 2
    docs = documents(spark, texts)
    spans_by_doc = dict(scan_secrets(docs).collect())
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    for row in redacted.collect():
        text, spans = texts[row.doc_id], spans_by_doc[row.doc_id]
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_baseline_spans(text)
        chars = list(text or "")
        for _, start, end in find_baseline_spans(text, values_only=True) + [
            span for span in spans if span.kind == "random"
        ]:
            chars[start:end] = "\1" * (end - start)
        assert row.text == (text and re.sub("\1+", PLACEHOLDER, "".join(chars)))
    assert scan_secrets(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_reports_full_assignment_but_redacts_only_the_value(spark):
    docs = documents(spark, ['set Password = "made-up-1" here'])
    assert scan_secrets(docs).first().spans == [("assign", 4, 25)]
    assert redact_secrets(docs).first().text == f'set Password = "{PLACEHOLDER}" here'


def test_detects_keys_and_ignores_non_secrets(spark):
    tokens = NON_SECRET_TEXTS + keys(30)
    spans_by_doc = dict(
        scan_secrets(
            documents(spark, [f"see {token} here" for token in tokens])
        ).collect()
    )
    assert [spans_by_doc[doc_id] for doc_id in range(len(NON_SECRET_TEXTS))] == [
        []
    ] * len(NON_SECRET_TEXTS)
    detected = [
        spans_by_doc[doc_id] == [("random", 4, 4 + len(token))]
        for doc_id, token in enumerate(tokens)
    ]
    assert sum(detected) >= 29


def test_ignores_code_identifiers_and_detects_embedded_keys(spark):
    rng = random.Random(3)
    base62 = string.ascii_letters + string.digits
    parts = "Get Set User Config Cache Item Load Query Index Build Value List Map Buffer Async Json Http Key".split()

    def generate_identifier():
        return "".join(rng.sample(parts, 6))[: rng.randint(20, 26)] + rng.choice(
            ["", "V2", "64"]
        )

    def generate_key(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    generators = {
        "": generate_identifier,
        "it is ": lambda: generate_key(base62, 32),
        "https://files.example.test/share/download/": lambda: generate_key(base62, 24),
        "https://hooks.example.test/services/incoming/": lambda: generate_key(
            base62 + "-_", 28
        ),
        "key-": lambda: generate_key("0123456789ABCDEF", 32),
    }
    cases = [
        (prefix, generate())
        for prefix, generate in generators.items()
        for _ in range(200)
    ]
    spans_by_doc = dict(
        scan_secrets(
            documents(spark, [f"{prefix}{token} ends" for prefix, token in cases])
        ).collect()
    )
    detected = [
        any(
            span.start <= len(prefix) and span.end == len(prefix + token)
            for span in spans_by_doc[doc_id]
        )
        for doc_id, (prefix, token) in enumerate(cases)
    ]
    false_positive_rate, *recalls = np.reshape(detected, (len(generators), -1)).mean(
        axis=1
    )
    assert false_positive_rate <= 0.05 and min(recalls) >= 0.95


def test_fdr_thresholds_match_reference_per_length_bucket_and_ignore_duplicates(spark):
    rng = random.Random(4)
    # Bias these short strings towards lowercase just enough that many still pass the lowest threshold.
    biased_tokens = [
        "".join(rng.choices(string.printable[:62] + string.ascii_lowercase * 2, k=24))
        for _ in range(900)
    ]
    tokens = [token for token in biased_tokens if not token.isalpha()] + list(
        filter(str.isalnum, keys(900))
    )
    p_values = np.ravel(
        make_df(spark, zip(tokens), "token STRING")
        .select(randomness_p_value(F.col("token")))
        .collect()
    )
    length_buckets = np.searchsorted([30, 45, 67.5], list(map(len, tokens)), "right")

    def find_min_threshold(bucket_p_values):
        for threshold in THRESHOLDS:
            reported = (bucket_p_values > threshold).sum()
            expected = 2 * (bucket_p_values > 0.5).sum() * (1 - threshold)
            if (
                reported - expected
                <= 0.05 * reported + 3 * (reported * (1 - 2 * threshold)) ** 0.5
            ):
                return threshold

    duplicates = [
        token
        for token, p_value in zip(tokens, p_values)
        if len(token) > 30 and 0.01 < p_value < 0.1
    ][:3]
    thresholds = estimate_fdr_thresholds(
        documents(spark, tokens + duplicates * 500), "text", 0.05
    )
    assert thresholds == {
        bucket: find_min_threshold(p_values[length_buckets == bucket])
        for bucket in set(length_buckets)
    }
    assert thresholds[0] >= 0.1 and thresholds[1] == thresholds[2] == 0.01


def test_each_randomness_test_is_calibrated_and_detects_its_target_pattern(spark):
    non_random_samples = {
        "classes": string.ascii_lowercase + "A0",
        "symbols": "0aa00a0aaa0a00a0a0aa0a00",
        "runs": "0f1e2d3c4b5a69780f1e2d3c",
        "serial": "0123456789abcdeffedcba9876543210",
    }
    texts = [*non_random_samples.values(), "no such!", *keys(1500)]
    tokens = make_df(spark, [(text.rstrip("="),) for text in texts], "token STRING")
    rows = tokens.select(
        randomness_tests(F.col("token")), infer_encoding(F.col("token"))
    ).collect()
    assert [encoding for _, encoding in rows[:5]] == [
        "base62",
        "hex",
        "hex",
        "hex",
        None,
    ]
    for (sample_p_values, _), name in zip(rows, non_random_samples):
        assert sample_p_values[name] < 0.001
        assert np.mean(
            [p_values[name] < 0.1 for p_values, _ in rows[5:]]
        ) == pytest.approx(0.1, abs=0.04)
