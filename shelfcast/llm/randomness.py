"""Statistical tests of whether a string is random in its inferred encoding.

Each test returns a p-value under the null hypothesis that the symbols are independent and uniform over the
encoding's alphabet. Random keys pass; words, identifiers, paths and sequential strings do not.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let, total

# Encodings ordered by alphabet size, each listing its character classes in order of symbol value.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# High-, medium- and low-frequency letters in English, and therefore in most code identifiers.
_LETTER_FREQUENCY_TIERS = ("aeinorst", "bcdfghlmpuy", "jkqvwxz")

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_NORMAL_PEAK = 0.3989422804


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that contains every symbol of ``token``, or null if none does."""
    candidates = [
        F.when(F.btrim(token, F.lit("".join(classes))) == "", name)
        for name, classes in ENCODINGS.items()
    ]
    return F.coalesce(*candidates)


def randomness_tests(token: Column) -> Column:
    """Return a struct of p-values (``classes``, ``symbols``, ``runs``, ``serial``), or null if no encoding matches.

    The first two are the independent components of the chi-squared test for uniformity: between character
    classes, which is effective even on short strings, and within them. Letters are binned by frequency, and
    the trend towards common letters, which indicates natural language, is tested separately.
    ``token`` must not include padding.
    """
    encoding_bins = {
        name: ["".join(classes), *_symbol_bins(classes)]
        for name, classes in ENCODINGS.items()
    }
    alphabets = F.create_map(
        *[F.lit(part) for entry in encoding_bins.items() for part in entry]
    )

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding[0]
        classes = F.slice(encoding, 2, F.size(encoding))
        centre = (F.length(alphabet) + 1) / 2
        values = let(
            alphabet,
            lambda chars: F.transform(
                F.split(token, ""), lambda symbol: F.instr(chars, symbol)
            ),
        )
        counts = F.transform(
            classes,
            lambda chars: F.transform(
                F.split(chars, ""), lambda s: _count_occurrences(token, s)
            ),
        )
        centred = let(
            centre, lambda mid: F.transform(values, lambda value: value - mid)
        )
        measured = F.struct(
            counts.alias("counts"),
            centred.alias("values"),
            F.length(token).cast("double").alias("n"),
            F.length(alphabet).cast("double").alias("k"),
        )
        return F.when(F.isnotnull(encoding), let(measured, _p_values))

    return let(F.try_element_at(alphabets, infer_encoding(token)), run_tests)


def randomness_p_value(token: Column) -> Column:
    """Return the combined p-value of all randomness tests, or 0 if the token matches no encoding."""

    def combine_p_values(tests: Column) -> Column:
        p_values = [tests[name] for name in ("classes", "symbols", "runs", "serial")]
        return F.when(F.isnull(tests), 0.0).otherwise(_tippett_p_value(*p_values))

    return let(randomness_tests(token), combine_p_values)


def _tippett_p_value(*p_values: Column) -> Column:
    """Combine independent p-values by their minimum (Tippett 1931), so one clear failure is enough to reject."""
    return 1 - (1 - F.least(*p_values)) ** len(p_values)


def _symbol_bins(classes: Sequence[str]) -> list[str]:
    """Split one letter class (lowercase if present) into descending frequency tiers, then append the other classes."""
    letters = max(filter(str.isalpha, classes), key=str.islower)
    tiers = [
        "".join(letter for letter in letters if letter.lower() in tier)
        for tier in _LETTER_FREQUENCY_TIERS
    ]
    return [*filter(None, tiers), *(chars for chars in classes if chars != letters)]


def _between_class_p_value(counts: Column, n: Column, k: Column) -> Column:
    """Test class counts by splitting chi-squared into a linear trend over the tiers and a residual (Cochran 1954)."""
    p_high = F.size(counts[0]) / k
    p_medium = F.size(counts[1]) / k
    mean = 2 * p_high + p_medium
    trend = (2 * total(counts[0]) + total(counts[1]) - n * mean) / F.sqrt(
        n * (4 * p_high + p_medium - mean**2)
    )
    statistic = (
        total(
            F.transform(
                counts,
                lambda bin_counts: total(bin_counts) ** 2
                / (n * F.size(bin_counts) / k),
            )
        )
        - n
    )

    def combine_p_values(z: Column) -> Column:
        return _tippett_p_value(
            2 * _normal_tail(F.abs(z)),
            _chi_squared_tail(statistic - z * z, F.size(counts) - 2),
        )

    return let(trend, combine_p_values)


def _p_values(measured: Column) -> Column:
    counts, values, n, k = (measured[name] for name in ("counts", "values", "n", "k"))

    def bin_chi_squared(bin_counts: Column) -> Column:
        sum_squares = total(F.transform(bin_counts, lambda count: count**2))
        return let(
            total(bin_counts),
            lambda bin_total: F.size(bin_counts) * sum_squares / bin_total - bin_total,
        )

    nonempty_bins = F.filter(counts, lambda bin_counts: F.array_max(bin_counts) > 0)
    n_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )
    # A run of symbols from one half of the alphabet ends wherever adjacent centred values differ in sign.
    n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return F.struct(
        _between_class_p_value(counts, n, k).alias("classes"),
        _chi_squared_tail(
            total(F.transform(nonempty_bins, bin_chi_squared)),
            total(
                F.transform(nonempty_bins, lambda bin_counts: F.size(bin_counts) - 1)
            ),
        ).alias("symbols"),
        (2 * _normal_tail(F.abs(2 * n_sign_changes - (n - 1)) / F.sqrt(n - 1))).alias(
            "runs"
        ),
        (
            2 * _normal_tail(F.abs(total(products)) / ((k**2 - 1) / 12 * F.sqrt(n - 1)))
        ).alias("serial"),
    )


def _count_occurrences(token: Column, symbol: Column) -> Column:
    return F.octet_length(token) - F.octet_length(F.replace(token, symbol))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability using the cube-root approximation of Wilson and Hilferty (1931)."""

    def to_z_score(dof: Column) -> Column:
        return (F.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))

    return _normal_tail(let(degrees_of_freedom, to_z_score))


def _normal_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        polynomial = let(
            1 / (1 + _TAIL_SCALE * F.abs(z)),
            lambda t: reduce(
                lambda acc, coeff: (acc + coeff) * t,
                reversed(_TAIL_POLYNOMIAL),
                F.lit(0.0),
            ),
        )
        return let(
            _NORMAL_PEAK * F.exp(-z * z / 2) * polynomial,
            lambda tail: F.when(z > 0, tail).otherwise(1 - tail),
        )

    return let(z_score, approximate_tail)
