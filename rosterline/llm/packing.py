"""Bin packing of token pieces into fixed-length training sequences, using a genetic algorithm to minimise their count.

Pieces are distributed evenly across regions of bounded size, which are packed independently. Each region is evolved
on several islands in separate tasks. After each epoch, every island's best packing migrates to the next island.
Underfilled sequences from all regions are then pooled and repacked once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.corpus import nest_input_columns, unnest_input_columns
from rosterline.llm.genetic import Island
from rosterline.operators.skew import join_payloads
from rosterline.session import get_shuffle_partitions
from rosterline.workspace import stage

SEQUENCE_TOKENS = 2048

_WELL_FILLED_RATIO = 0.9


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters. `children` is the number of offspring per island per epoch."""

    region_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 30
    seed: int = 0

    def __post_init__(self):
        if min(self.region_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "a search needs at least one piece per region, island, epoch and packing"
            )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Pack rows by `length` and add `sequence_id` and `offset`, replacing existing columns with those names.

    A sequence holds at most `capacity` tokens, contiguous from offset 0, and pieces are never split. Every row is
    assigned, including duplicates. A row whose length is null, non-positive or at least `capacity` gets its own
    sequence. Sequence ids are unique but not consecutive.
    """
    items = stage(
        pieces.select(
            nest_input_columns(),
            "length",
            F.monotonically_increasing_id().alias("item"),
        )
    )
    packable = items.filter(F.col("length").between(1, capacity - 1)).select(
        F.col("length").cast("int"), "item"
    )
    assignments = _pack_regions(packable, capacity, config)
    if packable.count() > config.region_pieces:
        is_well_filled = F.col("load") >= _WELL_FILLED_RATIO * capacity
        underfilled = assignments.filter(~is_well_filled)
        repacked = _pack_regions(
            underfilled, capacity, replace(config, seed=config.seed + 1)
        )
        if (
            repacked.filter("offset = 0").count()
            < underfilled.filter("offset = 0").count()
        ):
            assignments = assignments.filter(is_well_filled).union(repacked)
    packed = items.join(
        assignments.select("item", "sequence_id", "offset"), "item", "left"
    )
    packed = packed.withColumns(
        {
            "sequence_id": F.coalesce("sequence_id", "item"),
            "offset": F.zeroifnull("offset"),
        }
    )
    return unnest_input_columns(packed, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per `sequence_id` with its pieces' concatenated `ids`, plus `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_regions(pieces: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Pack by region and return each `item` with its `length`, `sequence_id`, `offset` and total sequence `load`."""
    region_count = max(1, math.ceil(pieces.count() / config.region_pieces))
    # Each task assigns its sorted length range round-robin from a random region, so all regions get the same mix.
    round_robin_index = F.monotonically_increasing_id() + F.hash(
        F.spark_partition_id(), F.lit(config.seed)
    )
    with_region = pieces.orderBy("length", "item").withColumn(
        "region", F.pmod(round_robin_index, F.lit(region_count))
    )
    by_region = with_region.groupBy("region")
    regions = by_region.agg(
        F.sort_array(F.collect_list(F.struct("length", "item"))).alias("all")
    )
    regions = stage(regions.select("region", "all.length", "all.item"))

    best = _find_best_packings(regions.drop("item"), capacity, config)
    binned = join_payloads(regions, best, "region").select(
        "region", F.inline(F.arrays_zip("item", "length", "bin"))
    )
    running_window = Window.partitionBy("region", "bin").orderBy("item")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    assignment_columns = {
        "sequence_id": F.first("item").over(running_window),
        "offset": F.sum("length").over(running_window) - F.col("length"),
        "load": F.sum("length").over(full_window),
    }
    return stage(binned.withColumns(assignment_columns).drop("region", "bin"))


def _find_best_packings(
    regions: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best packing found for each `region`, as a `bin` array with one bin index per piece."""
    keys = ["region", "island"]
    num_partitions = get_shuffle_partitions(regions.sparkSession)
    init_exprs = (
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS packings",
    )
    populations = regions.selectExpr("region", "length", *init_exprs)
    for epoch in range(config.epochs):
        # Rows are small but compute-heavy, so pin the partition count. Sorting makes task retries deterministic.
        packings = F.sort_array(F.flatten(F.collect_list("packings"))).alias("packings")
        islands = (
            populations.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(F.first("length").alias("length"), packings)
        )
        islands = islands.withColumn(
            "packings", _evolve_packings(capacity, config, epoch)
        )
        retain_expr = "struct(island, packings)"
        migrate_expr = f"struct((island + 1) % {config.islands} AS island, slice(packings, 1, 1) AS packings)"
        populations = islands.selectExpr(
            "region", "length", f"inline(array({retain_expr}, {migrate_expr}))"
        )
    return islands.groupBy("region").agg(
        F.expr("min_by(packings[0], struct(array_max(packings[0]), island)) AS bin")
    )


def _evolve_packings(capacity: int, config: SearchConfig, epoch: int) -> Column:
    pop_size = config.population
    n_children = config.children

    def evolve(lengths: pa.Array, populations: pa.Array, seeds: pa.Array) -> pa.Array:
        evolved = []
        for items, population, seed in zip(lengths, populations, seeds):
            packings = [packing.values.to_numpy() for packing in population.values]
            evolved.append(
                Island(items.values.to_numpy(), capacity, seed.as_py()).evolve(
                    packings, pop_size, n_children
                )
            )
        return pa.array(evolved, pa.list_(pa.list_(pa.int32())))

    seed = F.xxhash64("region", "island", F.lit(epoch), F.lit(config.seed))
    return F.arrow_udf(evolve, "ARRAY<ARRAY<INT>>")("length", "packings", seed)
