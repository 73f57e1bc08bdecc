"""Levenshtein distance up to a small limit, as a column expression.

Implements Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). One machine word holds the band's
vertical deltas for a column of the dynamic programming (DP) matrix, so each character costs a few bit operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.llm.expressions import let, powers_of_two

# The band of 2 * limit + 1 bits, plus a carry bit from addition, must fit in a signed 64-bit integer.
MAX_DISTANCE_LIMIT = 30


def edit_distance_within(a: Column, b: Column, limit: int) -> Column:
    """Return the edit distance in code points, or null if it exceeds `limit` or either input is null."""
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"the limit must be between 0 and {MAX_DISTANCE_LIMIT}")
    longer_first = F.when(F.length(a) >= F.length(b), F.array(a, b)).otherwise(
        F.array(b, a)
    )
    stripped_pair = let(
        let(longer_first, _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )
    distance = let(
        F.transform(stripped_pair, _split_chars),
        lambda pair: _banded_edit_distance(pair[0], pair[1], limit),
    )
    return F.when(
        F.abs(F.length(a) - F.length(b)) <= limit,
        let(distance, lambda dist: F.when(dist <= limit, dist)),
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings. Edit distance is preserved."""

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        next_len = prefix_len + step
        return F.when(
            F.left(pair[0], next_len) == F.left(pair[1], next_len), next_len
        ).otherwise(prefix_len)

    common_prefix_len = F.aggregate(
        F.reverse(powers_of_two(F.length(pair[1]))), F.lit(0), extend_prefix
    )
    return let(
        common_prefix_len,
        lambda length: F.transform(
            pair, lambda text: F.reverse(F.substr(text, length + 1))
        ),
    )


def _split_chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _banded_edit_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Return the distance if within `limit`, else some value above it. In DP column j, bit r is row j - limit + r."""
    width = 2 * limit + 1
    band_mask = _bitmask((1 << width) - 1)
    final_diagonal = limit + F.size(longer) - F.size(shorter)

    def build_match_mask(character: Column, column_index: Column) -> Column:
        matches = (
            (F.get(longer, column_index + (bit - limit)) == character, bit)
            for bit in range(width)
        )
        return _bitwise_or(
            *(
                F.when(is_equal, _bitmask(1 << bit)).otherwise(_bitmask(0))
                for is_equal, bit in matches
            )
        )

    def advance(state: Column, match_mask: Column) -> Column:
        rises, falls = state["rises"], state["falls"]

        def build_next_state(diagonal_zero: Column) -> Column:
            horizontal_rises = _bitwise_or(
                falls, _bitwise_or(diagonal_zero, rises).bitwiseXOR(band_mask)
            )
            shifted_zero = F.shiftright(diagonal_zero, 1)
            return _make_band_state(
                rises=_bitwise_or(
                    diagonal_zero.bitwiseAND(rises),
                    _bitwise_or(shifted_zero, horizontal_rises).bitwiseXOR(band_mask),
                ),
                falls=shifted_zero.bitwiseAND(horizontal_rises),
                distance=state["distance"]
                + 1
                - F.bit_get(diagonal_zero, final_diagonal),
            )

        # Cells with a zero diagonal delta, i.e. the same cost as their upper-left neighbour.
        diagonal_zero_mask = _bitwise_or(
            (match_mask.bitwiseAND(rises) + rises).bitwiseXOR(rises), match_mask, falls
        ).bitwiseAND(band_mask)
        return F.when(state["distance"] > limit, state).otherwise(
            let(diagonal_zero_mask, build_next_state)
        )

    above_first_row = _bitmask((1 << limit) - 1)
    initial_state = _make_band_state(
        above_first_row.bitwiseXOR(band_mask),
        above_first_row,
        F.size(longer) - F.size(shorter),
    )
    return F.aggregate(
        F.transform(shorter, build_match_mask),
        initial_state,
        advance,
        lambda state: state["distance"],
    )


def _make_band_state(rises: Column, falls: Column, distance: Column) -> Column:
    """Build a DP column's state: bitmasks of its +1 and -1 vertical deltas, and the distance on the final diagonal."""
    return F.struct(
        rises.alias("rises"), falls.alias("falls"), distance.alias("distance")
    )


def _bitmask(value: int) -> Column:
    return F.lit(value).cast("long")


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
