"""Compute each producer's batch boundaries without requiring all of its rows to fit in one task.

A producer flushes its batch when the latest document fills it, or was fetched at least `max_wait` after
the previous message (initially, after the producer's first document). Each flush thus depends on the previous one.

Each message is modelled as `batch_size` numbered slots. A document takes the producer's current slot and advances
it by one or, on timeout, to the first slot of the next message. The increment depends only on the batch's fill
level, so each document is a *step*: a transition table of `batch_size` increments. Steps compose into a step of the
same form, which allows a parallel prefix scan: blocks of documents are reduced independently, the results are
reduced recursively, and the starting slots are then propagated back down.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.dates import micros
from rosterline.operators.ordered import count_before, scan_groups
from rosterline.workspace import checkpoint_reliably


def assign_messages(
    fetches: DataFrame, batch_size: int, max_wait: timedelta, block_rows: int = 512
) -> DataFrame:
    """Assign each fetch (`producer`, `fetched_at`, `response_id`) to a message.

    Returns `producer`, `response_id`, a 1-based `message_no`, `place` (the sort key within the producer) and
    `flushes` (whether the fetch triggers a flush). No task holds more than `block_rows` steps at once. The optional
    input column `last_sent` is the time of the producer's previous message.
    """
    block_rows = max(block_rows, batch_size, 2)
    steps = _build_document_steps(fetches, batch_size, max_wait, block_rows)
    max_steps = fetches.groupBy("producer").count().agg(F.max("count")).first()[0] or 0
    return _assign_slots(steps, max_steps, batch_size, block_rows).selectExpr(
        "producer",
        "label AS response_id",
        f"slot DIV {batch_size} + 1 AS message_no",
        "slot AS place",
        f"next_slot % {batch_size} = 0 AS flushes",
    )


def _build_document_steps(
    fetches: DataFrame, batch_size: int, max_wait: timedelta, block_rows: int
) -> DataFrame:
    """Build one step per fetch: `producer`, `block`, `place`, `label` (response id) and `moves` per fill level."""
    numbered = scan_groups(
        fetches, ["producer"], ["fetched_at", "response_id"], place=count_before()
    )
    # Replicate each block's last fetches into the next block so that `lag` works across the boundary.
    own_block = f"place DIV {block_rows}"
    next_block = f"(place + {batch_size}) DIV {block_rows}"
    wait_start_sql = (
        "coalesce(last_sent, fetched_at)"
        if "last_sent" in fetches.columns
        else "fetched_at"
    )
    overlapping = numbered.selectExpr(
        "producer",
        f"explode(sequence({own_block}, {next_block})) AS block",
        "place",
        "response_id AS label",
        "unix_micros(fetched_at) AS time",
        f"unix_micros({wait_start_sql}) AS since",
    )
    block_window = Window.partitionBy("producer", "block").orderBy("place")

    def get_increment(fill_level: int) -> Column:
        last_sent = F.coalesce(
            F.lag("time", fill_level + 1).over(block_window),
            F.first("since").over(block_window),
        )
        return F.when(
            F.col("time") - last_sent >= micros(max_wait), batch_size - fill_level
        ).otherwise(1)

    return overlapping.withColumn(
        "moves", F.array(*map(get_increment, range(batch_size)))
    ).filter(f"block = {own_block}")


def _assign_slots(
    steps: DataFrame, max_steps: int, batch_size: int, block_rows: int
) -> DataFrame:
    """Return each step's starting `slot` and resulting `next_slot`, keyed by `producer` and `label`.

    `max_steps` is an upper bound on the steps per producer and determines the recursion depth.
    """
    blocks = steps.groupBy("producer", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "label", "moves"))).alias("steps")
    )
    if max_steps <= block_rows:
        return _scan_blocks(
            blocks.withColumn("slot", F.lit(0).cast("long")), batch_size
        )
    blocks = checkpoint_reliably(blocks)
    starts = _assign_slots(
        _build_block_steps(blocks, batch_size, block_rows),
        math.ceil(max_steps / block_rows),
        batch_size,
        block_rows,
    )
    blocks_with_start = blocks.join(
        starts.selectExpr("producer", "label AS block", "slot"), ["producer", "block"]
    )
    return _scan_blocks(blocks_with_start, batch_size)


def _next_slot_sql(slot_sql: str, batch_size: int) -> str:
    return f"{slot_sql} + step.moves[int({slot_sql} % {batch_size})]"


def _build_block_steps(
    blocks: DataFrame, batch_size: int, block_rows: int
) -> DataFrame:
    """Compose each block's steps into a single step for the next level of the scan."""
    last_slot_sql = f"aggregate(steps, filled, (slot, step) -> {_next_slot_sql('slot', batch_size)})"
    return blocks.selectExpr(
        "producer",
        f"block DIV {block_rows} AS block",
        "block AS place",
        "block AS label",
        f"transform(sequence(0L, {batch_size - 1}L), filled -> {last_slot_sql} - filled) AS moves",
    )


def _scan_blocks(blocks: DataFrame, batch_size: int) -> DataFrame:
    """Apply each block's steps in order, beginning at the block's starting `slot`."""
    next_slot_sql = _next_slot_sql("element_at(slots, -1)", batch_size)
    slots_sql = f"aggregate(steps, array(slot), (slots, step) -> slots || array({next_slot_sql}))"
    assignment_sql = (
        "struct(step.label AS label, slots[i] AS slot, slots[i + 1] AS next_slot)"
    )
    scanned = blocks.withColumn("slots", F.expr(slots_sql))
    return scanned.selectExpr(
        "producer", f"inline(transform(steps, (step, i) -> {assignment_sql}))"
    )
