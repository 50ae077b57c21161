"""Detect and redact secrets using known patterns and randomness tests on long strings.

Each long run of key characters goes through the test suite in ``randomness``. If the whole run does not test
as random, its path segments are tested, then their dash- or underscore-separated parts, each in its own encoding.

A string is reported when its p-value exceeds a threshold that bounds the false discovery rate (FDR).
Thresholds are estimated from the whole corpus, one per length bucket, because the tests have far more
statistical power on long strings than on short ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, prefix_scan
from shelfcast.llm.randomness import randomness_p_value


@dataclass(frozen=True)
class SecretPattern:
    """A regex detection rule for one kind of secret.

    The secret value is capture ``group``, which must end the match and have at least ``min_length`` characters.
    Matching is leftmost and non-overlapping, and happens before the length filter is applied.
    """

    kind: str
    regex: str | Column
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
KINDS = (*[pattern.kind for pattern in PATTERNS], RANDOM_KIND)
PLACEHOLDER = "[REDACTED]"

# Below this length the randomness tests cannot distinguish a key from a word.
MIN_RANDOM_LENGTH = 20
# Character classes for a whole run, a path segment and a part of a segment.
_ALPHABETS = ("A-Za-z0-9+/_-", "A-Za-z0-9_-", "A-Za-z0-9")
_CANDIDATE_PATTERNS = [
    rf"(?<![{chars}])[{chars}]{{{MIN_RANDOM_LENGTH},}}+={{0,6}}" for chars in _ALPHABETS
]
_LENGTH_CLASS_RATIO = 1.5
# Candidate p-value thresholds. Non-random strings are assumed never to exceed the highest.
THRESHOLDS = (0.01, 0.02, 0.03, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)
# Raise a threshold only if false discoveries exceed their bound by this many standard deviations.
_STANDARD_DEVIATIONS = 3
_CHUNK_SIZE = 1024


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return ``id_column`` and the ``spans`` detected by ``secret_spans`` for each row of ``docs``.

    Null or empty text has no spans. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.

    Args:
        false_discovery_rate: The tolerated fraction of false positives among strings reported as random.
    """
    thresholds = estimate_fdr_thresholds(docs, text_column, false_discovery_rate)
    return docs.select(
        id_column, secret_spans(F.col(text_column), thresholds).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, text_column: str = "text", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` detects in ``docs`` with ``PLACEHOLDER``.

    For assignments only the value is redacted, preserving the ``name = value`` structure. Null text,
    text without secrets and all other columns are unchanged.
    """
    text = F.col(text_column)
    spans = secret_spans(
        text,
        estimate_fdr_thresholds(docs, text_column, false_discovery_rate),
        values_only=True,
    )
    return docs.withColumn(text_column, redact(text, spans))


def estimate_fdr_thresholds(
    docs: DataFrame, text_column: str, false_discovery_rate: float
) -> dict[int, float]:
    """Return the lowest of ``THRESHOLDS`` that meets the target FDR for each length bucket.

    Random strings have uniform p-values, so their count above any threshold can be estimated from the count
    above the highest one (Storey 2002). Any excess is counted as false discoveries. Candidates are
    deduplicated across the corpus before counting.
    """
    # explode_outer stops Spark from evaluating the regex a second time to filter for non-empty results.
    runs = docs.select(
        F.explode_outer(
            F.regexp_extract_all(text_column, F.lit(_CANDIDATE_PATTERNS[0]), 0)
        ).alias("run")
    )
    candidates = F.explode_outer(
        F.concat(
            *[
                F.regexp_extract_all("run", F.lit(regex), 0)
                for regex in _CANDIDATE_PATTERNS
            ]
        )
    )
    token = F.col("token")
    tokens = (
        runs.select(candidates.alias("token"))
        .where(_is_key_candidate(token))
        .distinct()
    )
    exceeded = let(
        _p_value(token),
        lambda p_value: F.filter(
            F.lit(list(THRESHOLDS)), lambda cutoff: p_value > cutoff
        ),
    )
    exceedances = tokens.select(
        _length_class(token).alias("lengths"),
        F.explode_outer(exceeded).alias("threshold"),
    )
    n_above = Counter(
        {
            (bucket, cutoff): n
            for bucket, cutoff, n in exceedances.groupBy("lengths", "threshold")
            .count()
            .collect()
        }
    )

    def meets_fdr(bucket: int, threshold: float) -> bool:
        n_reported = n_above[bucket, threshold]
        ratio = (1 - threshold) / (1 - THRESHOLDS[-1])
        n_false = n_reported - ratio * n_above[bucket, THRESHOLDS[-1]]
        return (
            n_false
            <= false_discovery_rate * n_reported
            + _STANDARD_DEVIATIONS * math.sqrt(n_reported * (ratio - 1))
        )

    return {
        bucket: min(cutoff for cutoff in THRESHOLDS if meets_fdr(bucket, cutoff))
        for bucket, _ in n_above
    }


def secret_spans(
    text: Column, thresholds: Mapping[int, float], values_only: bool = False
) -> Column:
    """Return the secrets in ``text`` as ``(kind, start, end)`` structs, sorted by start, then ``KINDS`` order.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap, but a
    random string is dropped if a pattern matched exactly the same span. A pattern's span covers its whole
    match, such as ``name = value``, or only the value if ``values_only`` is set.
    """
    text = F.coalesce(text, F.lit(""))

    def get_start(span: Column) -> Column:
        return span["end"] - F.length(span["value"]) if values_only else span["start"]

    def with_rank(spans: Column, kind: str) -> Column:
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(
            spans,
            lambda span: F.struct(
                get_start(span).alias("start"), rank, span["end"].alias("end")
            ),
        )

    def deduplicate_and_label(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            duplicate_flags = [
                _has_same_bounds(span, F.get(spans, index - lag))
                for lag in range(1, len(KINDS))
            ]
            return (span["rank"] < len(PATTERNS)) | ~F.array_contains(
                F.array(*duplicate_flags), True
            )

        return F.transform(F.filter(spans, should_keep), _with_kind_name)

    pattern_spans = [
        with_rank(_matches(text, pattern), pattern.kind) for pattern in PATTERNS
    ]
    random_spans = with_rank(_find_random_strings(text, thresholds), RANDOM_KIND)
    return let(
        F.sort_array(F.concat(*pattern_spans, random_spans)), deduplicate_and_label
    )


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace ``spans`` in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    ``spans`` must be sorted by start.
    """

    def apply_redactions(sorted_spans: Column) -> Column:
        # Slicing fixed-size chunks keeps the cost of a substring independent of its offset in the text.
        lookup_struct = F.struct(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0).alias(
                "chunks"
            ),
            prefix_scan(sorted_spans["end"], F.greatest).alias("covered"),
        )
        return F.when(F.size(sorted_spans) == 0, text).otherwise(
            let(lookup_struct, lambda lookup: splice(sorted_spans, lookup))
        )

    def splice(sorted_spans: Column, lookup: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(lookup["covered"], index - 1), F.lit(0))
            is_new_range = (index == 0) | (span["start"] > prev_end)
            return F.when(
                is_new_range,
                F.concat(
                    _substring_from_chunks(lookup["chunks"], prev_end, span["start"]),
                    F.lit(placeholder),
                ),
            )

        tail = _substring_from_chunks(
            lookup["chunks"], F.element_at(lookup["covered"], -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    return let(spans, apply_redactions)


def _find_random_strings(text: Column, thresholds: Mapping[int, float]) -> Column:
    """Return the spans of the widest candidates that test as random, with the fields of ``_matches``."""
    bucket_thresholds = F.lit(
        [
            thresholds.get(bucket, THRESHOLDS[0])
            for bucket in range(max(thresholds, default=0) + 1)
        ]
    )

    def is_random(token: Column) -> Column:
        threshold = F.coalesce(
            F.get(bucket_thresholds, _length_class(token)), F.lit(THRESHOLDS[0])
        )
        return _is_key_candidate(token) & (_p_value(token) > threshold)

    def shift_and_flag(
        span: Column, offset: Column | int, random_flag: Column
    ) -> Column:
        shifted_bounds = [
            (span[name] + offset).alias(name) for name in ("start", "end")
        ]
        return F.struct(
            *shifted_bounds,
            span["value"].alias("value"),
            random_flag.alias("is_random"),
        )

    def refine_spans(spans: Column, regex: Column) -> Column:
        def split_span(span: Column) -> Column:
            matches = _matches(span["value"], SecretPattern(RANDOM_KIND, regex))
            subspans = F.transform(
                matches,
                lambda match: shift_and_flag(
                    match, span["start"], is_random(match["value"])
                ),
            )
            return F.when(span["is_random"], F.array(span)).otherwise(subspans)

        return F.flatten(F.transform(spans, split_span))

    runs = F.transform(
        _matches(text, SecretPattern(RANDOM_KIND, _CANDIDATE_PATTERNS[0])),
        lambda run: shift_and_flag(run, 0, F.lit(False)),
    )
    return F.filter(
        F.aggregate(F.lit(_CANDIDATE_PATTERNS), runs, refine_spans),
        lambda span: span["is_random"],
    )


def _matches(text: Column, pattern: SecretPattern) -> Column:
    """Return the ``start``, ``end`` and trailing ``value`` of each match of ``pattern``.

    Spark does not return match offsets, so they are computed as cumulative sums of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches, F.when(F.size(matches) > 0, ends).otherwise(F.array()), build_span
        )
        return F.filter(
            spans, lambda candidate: F.length(candidate["value"]) >= pattern.min_length
        )

    def build_span(match: Column, end: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches)


def _is_key_candidate(token: Column) -> Column:
    """Exclude plain numbers and single-case or capitalised words, since key encodings mix character classes."""
    return ~token.rlike("^([0-9]+|[A-Z]+|[A-Z]?[a-z]+)=*$")


def _p_value(token: Column) -> Column:
    return let(F.btrim(token, F.lit("=")), randomness_p_value)


def _length_class(token: Column) -> Column:
    return F.floor(
        F.log(_LENGTH_CLASS_RATIO, F.length(token) / MIN_RANDOM_LENGTH)
    ).cast("int")


def _has_same_bounds(span: Column, other: Column) -> Column:
    return span["start"].eqNullSafe(other["start"]) & span["end"].eqNullSafe(
        other["end"]
    )


def _with_kind_name(span: Column) -> Column:
    kind = F.lit(list(KINDS))[span["rank"]]
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first, last = (
        F.floor(position / _CHUNK_SIZE).cast("int") for position in (start, end)
    )
    return F.substring(
        F.array_join(F.slice(chunks, first + 1, last - first + 1), ""),
        start % _CHUNK_SIZE + 1,
        end - start,
    )
