"""Partition documents with a k-d tree into size-balanced shards, co-locating those with similar metadata.

All nodes at a level are split together. Each is sorted along its highest-variance dimension and split at its
weighted median, computed exactly with a distributed prefix sum. A node covering an odd number of shards is split
at the corresponding quantile instead. Neither the rows nor the tree are ever collected on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import nest_input_columns, unnest_input_columns
from rosterline.operators.ordered import count_before, scan_groups, sum_before
from rosterline.operators.skew import join_lookup
from rosterline.workspace import short_lived_stages, stage

# Groups no larger than this fraction of a shard are never split.
_MAX_UNSPLIT_GROUP_FRACTION = 0.02
# Sentinel `part` value for a group that is not split.
_UNSPLIT_PART = -1
_PREFIX_BYTES = 6


def text_sort_key(text: Column | str) -> Column:
    """Encode the leading bytes of a string as an order-preserving number, for use as a sharding dimension."""
    prefix = F.rpad(
        F.encode(F.left(text, F.lit(_PREFIX_BYTES)), "UTF-8"),
        _PREFIX_BYTES,
        F.lit(b"\0"),
    )
    return F.conv(F.hex(prefix), 16, 10).cast("double")


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group_key: Column,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (zero-based position in the shard), overwriting any existing columns with those names.

    Pass either the number of `shards` or the `target_bytes` per shard. Rows with the same `group_key` are
    co-located. An oversized group, one larger than both the largest row and 2% of a shard, is split only when
    needed to balance shard sizes.
    A null size is treated as 0, and a null or non-finite coordinate as the minimum of its dimension.
    Duplicate rows each get their own slot. Small or heavily skewed inputs may leave some shards empty.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and either a positive number of shards or their target bytes"
        )
    axes = [f"axis{index}" for index in range(len(dimensions))]
    coordinates = (
        _finite_or_null(dimension.cast("double")).alias(axis)
        for dimension, axis in zip(dimensions, axes)
    )
    weight = F.zeroifnull(size).cast("long").alias("weight")
    row_id = F.monotonically_increasing_id().alias("row_id")
    df = stage(
        df.select(
            nest_input_columns(),
            weight,
            F.xxhash64(group_key).alias("group"),
            *coordinates,
            row_id,
        )
    )
    stddevs = (F.stddev_pop(axis) for axis in axes)
    total_bytes, max_row_bytes, *axis_stats = df.agg(
        F.sum("weight"), F.max("weight"), *map(F.min, axes), *stddevs
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
    scaled_axes = {
        axis: F.zeroifnull((F.col(axis) - (minimum or 0)) / (stddev or 1))
        for axis, minimum, stddev in zip(axes, axis_stats, axis_stats[len(axes) :])
    }

    with short_lived_stages() as stage_result:
        max_unsplit_bytes = max(
            max_row_bytes or 0,
            _MAX_UNSPLIT_GROUP_FRACTION * (total_bytes or 0) / shards,
        )
        points = df.select("row_id", "weight", "group", *axes).withColumns(scaled_axes)
        unit_members = stage(_assign_units(points, axes, max_unsplit_bytes))
        units = _aggregate_points(unit_members, ["group", "part"], axes)
        units = stage(units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
        for _ in range((shards - 1).bit_length()):
            units = stage(_split_nodes(units, axes))
        assignments = stage(
            join_lookup(
                unit_members, units.select("group", "part", "shard"), ["group", "part"]
            )
        )
        slots = scan_groups(
            assignments, ["shard"], [*axes, "group", "row_id"], slot=count_before()
        )
        slots = stage_result(slots.select("row_id", "shard", "slot"))
    return unnest_input_columns(df.join(slots, "row_id", "left"), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned into `shard=<n>` directories.

    A shard may be far too large for one task, so each file holds a contiguous range of its slots.
    File names follow slot order.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def _aggregate_points(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Aggregate to one point per key, with the total weight and the minimum coordinate on each axis."""
    return points.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *(F.min(axis).alias(axis) for axis in axes)
    )


def _assign_units(
    points: DataFrame, axes: Sequence[str], max_unsplit_bytes: float
) -> DataFrame:
    """Add `part`, so that (`group`, `part`) identifies an indivisible unit of shard assignment.

    A unit is a whole small group or a single row of an oversized group. All rows of an oversized group take the
    group's coordinates.
    """
    oversized_groups = _aggregate_points(points, ["group"], axes).filter(
        F.col("weight") > max_unsplit_bytes
    )
    joined = join_lookup(
        points,
        stage(oversized_groups.select("group", F.struct(*axes).alias("heavy"))),
        "group",
        "left",
    )
    part = F.when(F.isnotnull("heavy"), F.col("row_id")).otherwise(_UNSPLIT_PART)
    return joined.withColumns(
        {"part": part} | {axis: F.coalesce(f"heavy.{axis}", axis) for axis in axes}
    ).drop("heavy")


def _split_nodes(units: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Assign each unit to a child of its node. A node is defined by its first `shard` and its number of `leaves`."""
    stddevs = F.array(*(F.round(F.stddev_pop(axis), 6) for axis in axes))
    split_axis = F.array_position(stddevs, F.array_max(stddevs)).cast("int")
    centroid = F.array(
        *(
            F.try_divide(F.sum(F.col("weight") * F.col(axis)), F.sum("weight"))
            for axis in axes
        )
    )
    node_aggs = (
        F.sum("weight").alias("total"),
        split_axis.alias("widest"),
        F.element_at(centroid, split_axis).alias("middle"),
    )
    projected = join_lookup(
        units, stage(units.groupBy("shard").agg(*node_aggs)), "shard"
    )
    projected = projected.withColumn(
        "position", F.element_at(F.array(*axes), F.col("widest"))
    )
    # Sort each oversized group to the nearer end of the axis, so the split falls between small groups if possible.
    projected = projected.withColumn(
        "end", F.expr(f"if(part = {_UNSPLIT_PART}, 0, if(position < middle, -1, 1))")
    )
    sort_keys = ["end", "position", *axes, "group", "part"]
    with_prefix_sums = scan_groups(
        projected, ["shard"], sort_keys, before=sum_before(F.col("weight"))
    )
    in_left_child = F.expr("before + weight / 2 < total * ((leaves DIV 2) / leaves)")
    left_leaves = F.shiftright("leaves", 1)
    child_columns = {
        "shard": F.when(in_left_child, F.col("shard")).otherwise(
            F.col("shard") + left_leaves
        ),
        "leaves": F.when(in_left_child, left_leaves).otherwise(
            F.col("leaves") - left_leaves
        ),
    }
    return with_prefix_sums.withColumns(child_columns).select(*units.columns)
