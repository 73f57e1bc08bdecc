"""Connected components and nearest-seed search on an undirected graph of edges (`a`, `b`) with string node ids."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.kernels import contract_edges, search_from_seeds
from rosterline.operators.skew import join_lookup, join_lookups
from rosterline.session import EDGES_PER_TASK, get_tuning_setting
from rosterline.workspace import checkpoint_reliably, short_lived_stages, stage

_ENDPOINT_COLUMNS = ("a", "b")
_REACHED_SCHEMA = "node STRING, hops INT, origin BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge. Each component is labelled by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass assigns new random ranks to the
    nodes, contracts the edges within each task, and merges each node into the lowest-ranked root that any task
    found for it. The graph shrinks by a constant factor per pass regardless of its diameter. Edges can be
    partitioned arbitrarily, so high-degree nodes do not cause skew.
    """
    most_edges = get_tuning_setting(edges.sparkSession, EDGES_PER_TASK)
    contracted, merges = _contract_graph(edges, most_edges)
    # The remaining edges are guaranteed to fit in one task, which contracts them completely.
    return _compose_merges(
        [
            *merges,
            checkpoint_reliably(
                _merge_neighbours(contracted.coalesce(1), len(merges), most_edges)
            ),
        ]
    )


def _contract_graph(
    edges: DataFrame, most_edges: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph to at most `most_edges` edges and return it with the node merges from each pass."""
    edges, merges = checkpoint_reliably(edges), []
    while edges.count() > most_edges:
        merges.append(stage(_merge_neighbours(edges, len(merges), most_edges)))
        relabelled = join_lookups(
            edges,
            {
                column: merges[-1].toDF(column, f"new_{column}")
                for column in _ENDPOINT_COLUMNS
            },
        )
        cross_edges = relabelled.filter("new_a != new_b")
        edges = stage(
            cross_edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
    return edges, merges


def _compose_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each `node` of the first merge to its final `component` after all merges."""
    *earlier_merges, components = merges
    for merge in reversed(earlier_merges):
        final_mapping = components.toDF("component", "merged_into")
        joined = join_lookup(merge, final_mapping, "component", "left")
        components = stage(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return components


def _merge_neighbours(edges: DataFrame, pass_no: int, most_edges: int) -> DataFrame:
    ranked = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({pass_no}, a) AS a_rank",
        f"xxhash64({pass_no}, b) AS b_rank",
    )
    roots = ranked.mapInArrow(
        partial(contract_edges, most_edges=most_edges),
        "node STRING, root STRING, rank BIGINT",
    )
    return roots.groupBy("node").agg(
        F.min_by("root", F.struct("rank", "root")).alias("component")
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `node`, `hops` and `origin` for every node reachable from the seeds (`node`, `origin`).

    `hops` is the distance to the nearest seed, with ties broken by the smallest `origin`.
    Components that fit in one task are searched locally at any depth. Larger ones are partitioned into task-sized
    buckets, so the number of passes depends on how many boundaries a shortest path crosses, not on its length.
    """
    most_edges = get_tuning_setting(edges.sparkSession, EDGES_PER_TASK)
    edges, seeds = _bucket_by_component(
        checkpoint_reliably(edges),
        checkpoint_reliably(seeds.selectExpr("node", "0 AS hops", "origin")),
        most_edges,
    )
    reached = _search_buckets(
        edges.filter("bucket IS NOT NULL"), seeds.filter("bucket IS NOT NULL")
    )
    edges, seeds = (df.filter("bucket IS NULL").drop("bucket") for df in (edges, seeds))
    if seeds.isEmpty():
        return reached
    with short_lived_stages() as retain:
        return reached.union(
            retain(
                _search_across_buckets(
                    _partition_large_components(edges, seeds, most_edges), seeds
                )
            )
        )


def _search_buckets(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the nodes reachable from the seeds of each `bucket` using only that bucket's edges."""
    return (
        edges.groupBy("bucket")
        .cogroup(seeds.groupBy("bucket"))
        .applyInArrow(search_from_seeds, _REACHED_SCHEMA)
    )


def _bucket_by_component(
    edges: DataFrame, seeds: DataFrame, most_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each whole component to a task-sized `bucket`, or to null if the component is too large.

    Components without a seed may be dropped.
    """
    num_buckets = math.ceil(edges.select().union(seeds.select()).count() / most_edges)
    if num_buckets <= 1:
        return edges.withColumn("bucket", F.lit(0)), seeds.withColumn(
            "bucket", F.lit(0)
        )

    components = connected_components(edges)
    edges = stage(join_lookup(edges, components.withColumnRenamed("node", "a"), "a"))
    seeds = stage(
        join_lookup(seeds, components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_buckets = stage(
        edges.select("component", "a")
        .unionByName(seeds, allowMissingColumns=True)
        .groupBy("component")
        .agg(F.count("a").alias("edges"), F.count("node").alias("seeds"))
        .filter("seeds > 0")
        .selectExpr(
            "component",
            f"if(edges > {most_edges}, NULL, pmod(xxhash64(component), {num_buckets})) AS bucket",
        )
    )
    edges, seeds = (
        stage(join_lookup(df, component_buckets, "component").drop("component"))
        for df in (edges, seeds)
    )
    return edges, seeds


def _partition_large_components(
    edges: DataFrame, seeds: DataFrame, most_edges: int
) -> DataFrame:
    """Add a task-sized `bucket` to the edges of large components so that shortest paths rarely cross buckets.

    Searching the contracted graph estimates each edge's nearest seed and distance, which are used to range-partition
    the edges. This only reduces the number of passes: any other partitioning would give the same result.
    """
    contracted, merges = _contract_graph(edges, most_edges)
    supernodes = _compose_merges(merges)
    contracted_seeds = (
        join_lookup(seeds, supernodes, "node").select("component").distinct()
    )
    contracted_seeds = contracted_seeds.selectExpr(
        "component AS node", "0 AS hops", "xxhash64(component) AS origin", "0 AS bucket"
    )
    estimates = stage(
        _search_buckets(
            contracted.withColumn("bucket", F.lit(0)), contracted_seeds
        ).withColumnRenamed("node", "part")
    )
    keyed_edges = join_lookup(
        join_lookup(edges, supernodes.toDF("a", "part"), "a"),
        estimates,
        "part",
        "left",
        costly=True,
    )
    partitioned = keyed_edges.repartitionByRange(
        math.ceil(edges.count() / most_edges),
        "origin",
        "hops",
        "part",
        *_ENDPOINT_COLUMNS,
    )
    return stage(
        partitioned.select(*_ENDPOINT_COLUMNS, F.spark_partition_id().alias("bucket"))
    )


def _search_across_buckets(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Search the buckets with seeds, then those with a boundary node whose result improved, until convergence."""
    endpoints = edges.select(
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"), "bucket"
    )
    node_buckets = stage(
        endpoints.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    )
    frontier = stage(seeds.join(node_buckets, "node"))
    distances = seeds.limit(0)
    while not frontier.isEmpty():
        bucket_seeds = frontier.select(
            *seeds.columns, F.explode("buckets").alias("bucket")
        )
        active_edges = edges.join(
            bucket_seeds.select("bucket").distinct(), "bucket", "left_semi"
        )
        candidates = _search_buckets(active_edges, bucket_seeds).withColumn(
            "is_new", F.lit(True)
        )
        by_node = candidates.unionByName(
            distances.withColumn("is_new", F.lit(False))
        ).groupBy("node")
        distances = stage(
            by_node.agg(
                F.min(F.struct("hops", "origin", "is_new")).alias("best")
            ).select("node", "best.*")
        )
        frontier = stage(
            distances.filter("is_new").join(
                node_buckets.filter("size(buckets) > 1"), "node"
            )
        )
    return distances.drop("is_new")
