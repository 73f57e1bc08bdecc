"""Skew-tolerant ordered operations within groups: latest row, row numbers, running sums and lag/lead values.

A standard window processes a whole group in one task. `scan_groups` instead range-partitions skewed groups into
slices, evaluates the window within each slice, and propagates one partial aggregate row per slice to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.operators.skew import SALT_BUCKETS_COLUMN, find_skewed_keys
from rosterline.session import get_shuffle_partitions
from rosterline.workspace import checkpoint_reliably

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the greatest `order_by` per key, nulls included. Nulls in `order_by` sort first.

    This uses an aggregation, so each task shuffles only one row per key regardless of the key's frequency.
    If given, `count_as` names an additional column holding the key's input row count.
    """
    value_columns = [name for name in df.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"),
        *count_exprs,
    )
    output_columns = [
        name if name in keys else f"_latest.{name}" for name in df.columns
    ]
    return latest.select(*output_columns, *([count_as] if count_as else []))


@dataclass(frozen=True)
class Scan:
    """A running aggregate of `value` over the preceding or following rows, excluding the current row."""

    value: Column
    is_sum: bool
    looks_ahead: bool = False

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Look-ahead scans reverse the sort, as a shrinking frame would be quadratic."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        aggregate = F.sum(column) if self.is_sum else F.last(column, ignorenulls=True)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, column: str, order_by: Sequence[str]) -> Column:
        """Build a slice's partial aggregate, which is propagated to subsequent slices in the scan direction."""
        if self.is_sum:
            return F.sum(column)
        select_nearest = F.min_by if self.looks_ahead else F.max_by
        return select_nearest(column, F.when(F.isnotnull(column), F.struct(*order_by)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates, given in order from nearest to farthest from the current row."""
        if self.is_sum:
            first, *rest = (F.coalesce(partial, F.lit(0)) for partial in partials)
            return sum(rest, first)
        return F.coalesce(*partials)


def count_before() -> Scan:
    """Count the preceding rows in the group."""
    return sum_before(F.lit(1))


def sum_before(value: Column) -> Scan:
    """Sum `value` over the preceding rows in the group, yielding 0 if there are none."""
    return Scan(value, is_sum=True)


def last_before(value: Column) -> Scan:
    """Select the last non-null value among the preceding rows in the group."""
    return Scan(value, is_sum=False)


def first_after(value: Column) -> Scan:
    """Select the first non-null value among the following rows in the group."""
    return Scan(value, is_sum=False, looks_ahead=True)


def count_after() -> Scan:
    """Count the following rows in the group."""
    return sum_after(F.lit(1))


def sum_after(value: Column) -> Scan:
    """Sum `value` over the following rows in the group, yielding 0 if there are none."""
    return Scan(value, is_sum=True, looks_ahead=True)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each group of `keys`, sorted ascending by `order_by`.

    `order_by` must be unique within a group. Null keys are grouped like any other value, and empty `keys` treat
    the whole input as one group. `df` is evaluated more than once, so checkpoint it if it is expensive to compute.
    """
    df = df.withColumns({name: scan.value for name, scan in scans.items()})
    if not keys:
        return _scan_slices(
            df, get_shuffle_partitions(df.sparkSession), keys, order_by, scans
        )

    def apply_windows(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(
            {
                name: scan.combine(scan.over(name, keys, order_by))
                for name, scan in scans.items()
            }
        )

    skewed_keys = find_skewed_keys(df, keys)
    if not skewed_keys:
        return apply_windows(df)
    flagged = skewed_keys.mark(df)
    non_skewed = flagged.filter(F.isnull(SALT_BUCKETS_COLUMN)).drop(SALT_BUCKETS_COLUMN)
    skewed = flagged.filter(F.isnotnull(SALT_BUCKETS_COLUMN)).drop(SALT_BUCKETS_COLUMN)
    return apply_windows(non_skewed).unionByName(
        _scan_slices(skewed, sum(skewed_keys.pieces.values()), keys, order_by, scans)
    )


def _scan_slices(
    df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*keys) if keys else F.lit(0)
    # Range boundaries are resampled on every evaluation, so checkpoint to keep the slices stable.
    range_partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    sliced = checkpoint_reliably(
        range_partitioned.withColumns(
            {_GROUP_COLUMN: group_key, _SLICE_COLUMN: F.spark_partition_id()}
        )
    )
    slice_keys = [_SLICE_COLUMN, _GROUP_COLUMN]
    partials = sliced.groupBy(*slice_keys).agg(
        *(scan.of_slice(name, order_by).alias(name) for name, scan in scans.items())
    )
    carry_values = partials.select(
        *slice_keys,
        *(
            scan.over(name, [_GROUP_COLUMN], [_SLICE_COLUMN]).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    result_exprs = {
        name: scan.combine(
            scan.over(name, slice_keys, order_by), F.col(f"_carried_{name}")
        )
        for name, scan in scans.items()
    }
    # Safe to broadcast: one row per slice plus one per skewed group, a small multiple of the shuffle partition count.
    with_carry = sliced.repartitionById(num_slices, _SLICE_COLUMN).join(
        F.broadcast(carry_values), slice_keys
    )
    return with_carry.withColumns(result_exprs).select(*df.columns)
