"""Detect licence statements in text and filter documents by licence category.

One Aho-Corasick automaton finds all notice phrases and SPDX tags in a single pass over a text's words,
ignoring punctuation, case and line breaks. The expression after each tag is then evaluated.
Each text is scanned within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import Any

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.licence_expressions import (
    PERMISSIVE,
    PUBLIC_DOMAIN,
    RESERVED,
    UNKNOWN,
    MalformedExpression,
    evaluate,
    strictest_category,
    get_licence_category,
    to_postfix,
)
from shelfcast.llm.tasks import map_texts

# Maps each licence label to the names and boilerplate phrases that identify its notices.
NOTICES = {
    "agpl": ("gnu affero general public license", "gnu agpl", "agplv3"),
    "all-rights-reserved": (
        "all rights reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
    ),
    "apache": (
        "apache license",
        "apache licence",
        "apache software license",
        "apache.org/licenses",
    ),
    "bsd": (
        "bsd license",
        "bsd licence",
        "redistribution and use in source and binary forms",
    ),
    "cc-by": (
        "cc by",
        "creative commons attribution",
        "creativecommons.org/licenses/by",
    ),
    "cc-by-nc": (
        "cc by-nc",
        "attribution-noncommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "cc-by-nd": (
        "cc by-nd",
        "attribution-noderivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "cc-by-sa": (
        "cc by-sa",
        "attribution-sharealike",
        "creativecommons.org/licenses/by-sa",
    ),
    "cc0": (
        "cc0 1.0",
        "creative commons zero",
        "creativecommons.org/publicdomain/zero",
    ),
    "epl": ("eclipse public license",),
    "gfdl": ("gnu free documentation license",),
    "gpl": (
        "gnu general public license",
        "gnu general public licence",
        "gnu gpl",
        "gplv2",
        "gplv3",
    ),
    "isc": (
        "isc license",
        "permission to use, copy, modify, and/or distribute this software",
    ),
    "lgpl": (
        "gnu lesser general public license",
        "gnu library general public license",
        "gnu lgpl",
    ),
    "mit": (
        "mit license",
        "mit licence",
        "permission is hereby granted, free of charge, to any person",
    ),
    "mpl": ("mozilla public license",),
    "public-domain": (
        "dedicated to the public domain",
        "released into the public domain",
    ),
    "unlicense": ("this is free and unencumbered software",),
}
SPDX_TAG = "spdx-license-identifier"
UNSTATED = "unstated"

# False positive probability of a match: per word of a phrase, and for a well-formed tag.
_DOUBT_PER_WORD, _DOUBT_OF_TAG = 0.5, 0.01
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(rb"""[a-zA-Z]+["']?[ \t]*[:=]?[ \t]*["']?([^\r\n]*)""")
_REPORT_SCHEMA = """struct<
    n_words: bigint,
    findings: array<struct<word: bigint, phrase: string, labels: array<string>, terms: string>>,
    labels: array<string>, terms: string, score: double>"""


def licence_report(
    text: Column, notices: Mapping[str, Sequence[str]] = NOTICES
) -> Column:
    """Scan the full text for licence statements and report the findings.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Returns:
        A struct of ``n_words``; the ordered ``findings``, including overlaps, each with its zero-based ``word``
        offset, the ``phrase`` as given in ``notices`` or ``SPDX_TAG``, its ``labels`` and its ``terms``; the text's
        sorted ``labels``; ``terms``, its effective licence category; and ``score``, the confidence from 0 to 1
        that it contains a licence statement. A malformed tag is classified as ``UNKNOWN``. A text without
        findings, such as a null or empty one, is ``UNSTATED`` and scores 0.
    """
    return map_texts(lambda: _LicenceScanner(notices).report, _REPORT_SCHEMA, text)


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``licence_report`` for each row of ``docs``.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    report = licence_report(F.col(text_column), notices).alias("report")
    return docs.select(F.col(id_column).alias("doc_id"), report).select(
        "doc_id", "report.*"
    )


def filter_by_licence(
    docs: DataFrame,
    accepted: Collection[str] = (UNSTATED, PUBLIC_DOMAIN, PERMISSIVE),
    text_column: str = "text",
) -> DataFrame:
    """Return rows whose licence category is in ``accepted``, with all columns unchanged. Null text is ``UNSTATED``."""
    return docs.where(licence_report(F.col(text_column))["terms"].isin(*accepted))


class _LicenceScanner:
    """Per-task Aho-Corasick scanner. Its keys are padded with spaces so that they match whole words only."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self._automaton = ahocorasick.Automaton()
        for label, phrases in [(None, [SPDX_TAG]), *notices.items()]:
            for phrase in phrases:
                words = phrase.encode().translate(_NORMALISATION_TABLE).split()
                entries = self._automaton.get(_join_and_pad(words), [])
                self._automaton.add_word(
                    _join_and_pad(words), [*entries, (len(words), phrase, label)]
                )
        self._automaton.make_automaton()

    def report(self, text: str) -> dict[str, Any]:
        content = text.encode()
        words = content.translate(_NORMALISATION_TABLE).split()
        notices = []
        tag_spans = []
        false_positive_probs = {}
        for word_index, n_words, phrase, label in self._matches(words):
            false_positive_probs[phrase] = _DOUBT_PER_WORD**n_words
            if label is None:
                tag_spans.append((word_index, word_index + n_words - 1))
            else:
                notices.append(
                    {
                        "word": word_index,
                        "phrase": phrase,
                        "labels": [label],
                        "terms": get_licence_category(label),
                    }
                )
        tags = list(_parse_spdx_tags(content, tag_spans)) if tag_spans else []
        if any(tag["labels"] != [UNKNOWN] for tag in tags):
            false_positive_probs[SPDX_TAG] = _DOUBT_OF_TAG
        return {
            "n_words": len(words),
            "findings": sorted(
                notices + tags, key=lambda finding: (finding["word"], finding["phrase"])
            ),
            "labels": sorted(
                {label for finding in notices + tags for label in finding["labels"]}
            ),
            "terms": _resolve_licence_category(notices, tags),
            "score": 1.0 - math.prod(false_positive_probs.values()),
        }

    def _matches(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, str, str | None]]:
        """Yield the first word index, word count, phrase and label of each match."""
        padded_text, prev_end, words_seen = _join_and_pad(words), 0, 0
        for end, entries in self._automaton.iter(padded_text):
            words_seen += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield from (
                (words_seen - n_words, n_words, phrase, label)
                for n_words, phrase, label in entries
            )


def _join_and_pad(words: Sequence[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _parse_spdx_tags(
    content: bytes, spans: Sequence[tuple[int, int]]
) -> Iterator[dict[str, Any]]:
    """Evaluate each tag's expression up to the line end or next tag. ``spans`` holds first and last word indices."""
    in_word = np.frombuffer(
        b" " + content.translate(_NORMALISATION_TABLE), np.uint8
    ) != ord(" ")
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    end_offsets = [*(word_starts[first] for first, _ in spans[1:]), len(content)]
    for (first, last), end in zip(spans, end_offsets):
        try:
            category, labels = evaluate(
                to_postfix(
                    _TAG_VALUE_PATTERN.match(content, word_starts[last], end)[
                        1
                    ].decode()
                )
            )
        except MalformedExpression:
            category, labels = UNKNOWN, {UNKNOWN}
        yield {
            "word": first,
            "phrase": SPDX_TAG,
            "labels": sorted(labels),
            "terms": category,
        }


def _resolve_licence_category(notices: Sequence[dict], tags: Sequence[dict]) -> str:
    """Return the strictest category. Tags override notices of the same licence; any licence overrides ``RESERVED``."""
    tag_labels = {label for tag in tags for label in tag["labels"]}
    categories = {tag["terms"] for tag in tags} | {
        notice["terms"] for notice in notices if tag_labels.isdisjoint(notice["labels"])
    }
    return (
        strictest_category(categories - {RESERVED} or categories)
        if categories
        else UNSTATED
    )
