"""Weighted sampling of corpus sources to exact word budgets.

Each source's documents are ordered pseudo-randomly by hash. A prefix sum over that order, computed across range
partitions, finds the document that exhausts the source's budget. If the budget exceeds the source's size, the whole
source is repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    nest_input_columns,
    unnest_input_columns,
    word_count,
)
from rosterline.operators.ordered import (
    count_before,
    scan_groups,
    sum_after,
    sum_before,
)
from rosterline.operators.skew import join_lookup
from rosterline.workspace import stage

# Either a mapping by source name (unlisted sources get 0) or a sequence that is cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

_ORDER_COLUMNS = ["draw", "row_id"]


def plan_mix(
    df: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `taken` to every row, replacing existing columns with those names.

    A budget of `share` times the total size is allocated to the sources by weight. Each `target` is capped at
    `max_epochs` times the source's size, and the excess is redistributed by weight. `taken` is the amount sampled
    from a row across all epochs. Per source, it sums to the target rounded to an integer.

    Sources are sorted by code point, with null as a separate source that sorts last. A null size counts as 0.
    Duplicate rows are treated as separate documents. The sampling order depends only on `doc_id`, `size` and
    `seed`, so results are reproducible.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    size = F.zeroifnull(size).cast("long").alias("size")
    sort_keys = (
        F.xxhash64(F.lit(seed), "doc_id", "size"),
        F.monotonically_increasing_id(),
    )
    sized = stage(
        df.select(nest_input_columns(), "doc_id", source_key, size).withColumns(
            dict(zip(_ORDER_COLUMNS, sort_keys))
        )
    )
    sources = _add_source_weights(
        stage(sized.groupBy("origin").agg(F.sum("size").alias("source_size"))), weights
    )
    budgets = _add_source_targets(sources, share, max_epochs).withColumn(
        "budget", F.round("target").cast("long")
    )
    budgets = budgets.withColumns(
        {
            "epochs": F.expr("budget DIV nullif(source_size, 0)"),
            "rest": F.try_mod("budget", "source_size"),
        }
    )

    row_sizes = join_lookup(
        sized.select("origin", "size", *_ORDER_COLUMNS),
        budgets.select("origin", "rest"),
        "origin",
    )
    prefix_sums = scan_groups(
        row_sizes, ["origin"], _ORDER_COLUMNS, before=sum_before(F.col("size"))
    )
    cutoff_rows = prefix_sums.filter("before <= rest AND rest < before + size")
    cutoffs = cutoff_rows.select(
        "origin",
        F.struct(*_ORDER_COLUMNS).alias("cut"),
        F.expr("rest - before AS at_cut"),
    )
    planned = join_lookup(
        sized, stage(budgets.join(cutoffs, "origin", "left")), "origin"
    )
    position = F.struct(*_ORDER_COLUMNS)
    last_epoch_size = F.when(position < F.col("cut"), F.col("size")).when(
        position == F.col("cut"), F.col("at_cut")
    )
    sampled_size = F.zeroifnull(F.col("epochs") * F.col("size")) + F.zeroifnull(
        last_epoch_size
    )
    return unnest_input_columns(
        planned.withColumn("taken", sampled_size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Sample the corpus by word count using `plan_mix`, returning one row per sampled document and `epoch`.

    In each source, the document that exhausts the budget is truncated after the last word that fits. Documents
    without words are never sampled. Other columns pass through unchanged.
    """
    nested = documents.select("doc_id", "source", nest_input_columns())
    planned = plan_mix(
        nested, word_count("carried.text"), weights, share, max_epochs, seed
    )
    exploded = planned.filter("taken > 0").selectExpr(
        "*", "explode(sequence(0, (taken - 1) DIV size)) AS epoch"
    )
    word_limit = F.expr("taken - epoch * size")
    prefix = F.regexp_substr(
        "carried.text",
        F.format_string(
            f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", word_limit
        ),
    )
    text = F.when(word_limit < F.col("size"), prefix).otherwise(F.col("carried.text"))
    return unnest_input_columns(exploded.withColumn("text", text), "text", "epoch")


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none of them negative")
    if isinstance(weights, Mapping):
        source_keys = F.array(
            *(F.struct(F.lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = F.array_position(source_keys, F.col("origin")) - 1
    else:
        sources = sources.withColumn("is_null", F.isnull("origin.source"))
        sources = scan_groups(sources, [], ["is_null", "origin"], number=count_before())
        weight_index = F.col("number") % len(values)
    weight = F.zeroifnull(F.get(F.lit(values), weight_index.cast("int")))
    return stage(sources.select("origin", "source_size", weight.alias("weight")))


def _add_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a common scale factor, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate scale factor by
    assuming that only the preceding sources are capped. A wrong assumption underestimates the factor, so the
    correct value is the largest candidate.
    """
    sources = sources.withColumn("most", F.col("source_size") * float(max_epochs))
    ranked = sources.withColumn("fills_at", F.try_divide("most", "weight"))
    size = F.col("source_size")
    weight = F.col("weight")
    cumulative = scan_groups(
        ranked,
        [],
        ["fills_at", "origin"],
        size_before=sum_before(size),
        size_after=sum_after(size),
        filled=sum_before(F.when(weight > 0, F.col("most"))),
        weight_after=sum_after(weight),
    )
    budget = (F.col("size_before") + size + F.col("size_after")) * float(share)
    scale = cumulative.agg(
        F.max(F.try_divide(budget - F.col("filled"), weight + F.col("weight_after")))
    ).first()[0]
    return sources.select(
        "origin",
        "source_size",
        F.least("most", weight * (scale or 0.0)).alias("target"),
    )
