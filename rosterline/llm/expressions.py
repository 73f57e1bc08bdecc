"""Column expression helpers for processing whole texts with built-in Spark functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def powers_of_two(max_value: Column) -> Column:
    """Return the powers of two up to and including the 32-bit integer `max_value`, in ascending order."""
    powers = F.expr(f"array({', '.join(str(1 << exponent) for exponent in range(31))})")
    return let(max_value, lambda limit: F.filter(powers, lambda power: power <= limit))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array, such as a running sum or maximum.

    Uses stride doubling, because appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda array: F.aggregate(powers_of_two(F.size(array) - 1), array, scan_step),
    )


def find_match_spans(
    text: Column,
    pattern: Column,
    length_fn: Callable[[Column], Column] = F.length,
    context_chars: int = 0,
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as (start, end, value, context) structs.

    Offsets are in the units of `length_fn` (code points by default), and `end` is exclusive. `context` holds up
    to `context_chars` characters on each side of a match, truncated at the neighbouring matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(
                matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            ),
            operator.add,
        )
        width = F.lit(context_chars)
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - length_fn(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.concat_ws(
                    " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
                ).alias("context"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_spans_or_empty)
