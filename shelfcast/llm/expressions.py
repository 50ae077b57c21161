"""Building blocks for operators that are written as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at every use inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine`` (cumulative sum by default).

    Each pass doubles the stride (Hillis and Steele 1986), which takes O(n log n) steps, whereas appending
    to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return let(
        values, lambda array: F.aggregate(doubling_exponents(array), array, scan_step)
    )


def count_below(
    sorted_array: Column, limit: Column, key: Callable[[Column], Column]
) -> Column:
    """Count elements with ``key`` below ``limit`` by binary search. The array must be in ascending key order."""

    def binary_search(bound: Column) -> Column:
        def search_step(count: Column, exponent: Column) -> Column:
            candidate = count + F.pow(F.lit(2), exponent).cast("int")
            return F.when(
                key(F.get(sorted_array, candidate - 1)) < bound, candidate
            ).otherwise(count)

        return F.aggregate(
            F.reverse(doubling_exponents(sorted_array)), F.lit(0), search_step
        )

    return let(limit, binary_search)


def doubling_exponents(array: Column) -> Column:
    """Return the exponents 0, 1, ... of all powers of two up to the size of an array."""
    return F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))))


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def integer_array_literal(values: Iterable[int]) -> Column:
    """Build a constant integer array. It is sent as one string, since each literal costs a JVM call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
