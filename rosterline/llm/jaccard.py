"""Near-duplicate document grouping using an exact Jaccard similarity join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many shingles that occur in no other set. A sample of the shingles usually proves this.
3. Count the shingles of the remaining sets and order them globally by ascending frequency.
4. Partition sets that share a rare shingle into the same task, which runs the size-aware join on them.
5. Merge the resulting edges into connected components.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import nest_input_columns, document_key, unnest_input_columns
from rosterline.llm.shingles import shingle_set
from rosterline.llm.size_aware import SUBSET_SIZE, find_spanning_edges
from rosterline.operators.graph import connected_components
from rosterline.operators.skew import join_payloads, join_lookup
from rosterline.session import get_shuffle_partitions
from rosterline.workspace import short_lived_stages, stage

_SET_KEY_COLUMNS = ["set_hash", "size"]
# Sample fraction for step 2, as a multiple of the largest fraction of unshared shingles a matching set can have.
_PRUNING_MARGIN = 4 / 3


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id`, `component_size` and `is_first` for each input row.

    Two documents match when the Jaccard similarity of their shingle sets is at least `threshold_pct` percent.
    Groups are the connected components of the matches. `component_id` is the component's minimum `doc_id`, or
    null if it has none, and `is_first` marks that document. Null texts and texts without words match nothing.
    Duplicate rows get the same result, and different texts with the same id are separate documents. Shingles are
    compared by 64-bit hashes.

    `block_shingles` is the size of the blocks that tasks compare. It does not change the result.
    """
    if not 50 < threshold_pct <= 100:
        raise ValueError(
            "the similarity must be above 50 percent, so that linked sets share two shingles"
        )
    texts = documents.select(document_key(), "text")
    with short_lived_stages() as keep:
        sample_fraction = max(0.01, _PRUNING_MARGIN * (100 - threshold_pct) / 100)
        sketches = stage(
            texts.withColumn(
                "set", shingle_set("text", shingle_words, sample_fraction)
            ).select("key", "set.*")
        )
        candidates = stage(_prefilter_candidates(sketches, threshold_pct))
        full_sets = join_payloads(texts.dropDuplicates(["key"]), candidates, "key")
        full_sets = stage(
            full_sets.select(shingle_set("text", shingle_words).alias("set")).select(
                "set.*"
            )
        )
        components = _find_components(
            stage(_order_shingles_by_frequency(full_sets, threshold_pct)),
            threshold_pct,
            block_shingles,
        )
        return keep(
            _assign_component_ids(sketches.select("key", *_SET_KEY_COLUMNS), components)
        )


def drop_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document of each near-duplicate group, with all its columns. Duplicate rows are kept once."""
    first_keys = (
        find_near_duplicate_groups(documents, threshold_pct, shingle_words)
        .filter("is_first")
        .select("key")
        .distinct()
    )
    return unnest_input_columns(
        join_payloads(
            documents.select(nest_input_columns(), document_key()).dropDuplicates(
                ["key"]
            ),
            first_keys,
            "key",
        )
    )


def _prefilter_candidates(sketches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one document `key` for each set that may share enough shingles to reach the threshold."""
    by_shingle = sketches.select(
        "set_hash", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    hash_ranges = by_shingle.agg(
        F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("greatest")
    )
    unshared = hash_ranges.filter("set_hash = greatest")
    sets = (
        sketches.filter("size > 0")
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(F.min("key").alias("key"))
    )
    with_counts = sets.join(unshared.groupBy("set_hash").count(), "set_hash", "left")
    return with_counts.filter(
        f"100 * (size - zeroifnull(count)) >= {threshold_pct} * size"
    ).select("key")


def _order_shingles_by_frequency(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Collect each set's `shared` shingles, rarest first, and drop sets with too few to reach the threshold."""
    postings = sets.select(*_SET_KEY_COLUMNS, F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().filter("count > 1")
    shared = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = (
        join_lookup(postings, counts, "shingle")
        .groupBy(*_SET_KEY_COLUMNS)
        .agg(shared.alias("shared"))
    )
    return ordered.filter(f"100L * size(shared) >= {threshold_pct} * size")


def _assign_buckets(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign sets to buckets (`home`) by prefix filtering. Sets sharing one of their rarest shingles share a bucket.

    Any mapping of shingles to buckets would be correct. Two rounds of propagating the minimum hash map all
    shingles of a near-duplicate group to the same bucket, so most sets are sent to a single task.
    """
    prefix = F.expr(
        f"slice(shared, 1, CAST(size(shared) - ({threshold_pct} * size + 99) DIV 100 AS INT) + {SUBSET_SIZE})"
    )
    postings = stage(sets.select(*_SET_KEY_COLUMNS, F.explode(prefix).alias("shingle")))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_hash").alias("home"), F.count("*").alias("holders")
    )
    postings = stage(
        join_lookup(postings, shingle_stats.filter("holders > 1"), "shingle").drop(
            "holders"
        )
    )
    min_bucket = F.min("home").alias("home")
    propagated = (
        postings.drop("home")
        .join(postings.groupBy(*_SET_KEY_COLUMNS).agg(min_bucket), _SET_KEY_COLUMNS)
        .groupBy("shingle")
        .agg(min_bucket)
    )
    return (
        join_lookup(postings.drop("home"), propagated, "shingle")
        .select("home", *_SET_KEY_COLUMNS)
        .distinct()
    )


def _find_components(
    sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return `node` and `component` for every set with a match.

    Buckets too large for one task are split into blocks, each of which is first compared only with block 0. This
    connects most of a large duplicate group at linear cost. Only the remaining sets are then compared with all blocks.
    """
    members = stage(_assign_buckets(sets, threshold_pct).withColumn("node", _node_id()))
    buckets = stage(
        members.groupBy("home").agg(
            F.ceil(F.sum("size") / block_shingles).alias("blocks")
        )
    )
    with_blocks = join_lookup(members, buckets, "home").withColumn(
        "block", F.expr("pmod(set_hash, blocks)")
    )
    block_pair_ids = F.expr(
        "explode(if(block = 0, sequence(1, greatest(1, blocks - 1)), array(block)))"
    )
    edges = _compare_block_pairs(
        with_blocks.withColumn("meeting", block_pair_ids),
        sets,
        threshold_pct,
        block_shingles,
    )
    components = connected_components(edges)

    large_buckets = buckets.filter("blocks > 2").select("home")
    if large_buckets.isEmpty():
        return components
    members = join_lookup(members, large_buckets, "home").join(
        components, "node", "left"
    )
    members = stage(
        members.withColumn("node", F.coalesce("component", "node")).drop("component")
    )
    return connected_components(
        edges.union(
            _compare_block_pairs(
                _build_block_pairs(members, block_shingles),
                sets,
                threshold_pct,
                block_shingles,
            )
        )
    )


def _build_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Generate each bucket's block pairs (`meeting`), skipping pairs entirely within its largest component."""
    component_sizes = members.groupBy("home", "node").agg(
        F.sum("size").alias("shingles")
    )
    buckets = component_sizes.groupBy("home").agg(
        F.max_by("node", F.struct("shingles", "node")).alias("bulk"),
        F.ceil(F.max("shingles") / block_shingles).alias("bulk_blocks"),
        F.ceil((F.sum("shingles") - F.max("shingles")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    block_expr = "if(node = bulk, other_blocks + pmod(set_hash, bulk_blocks), pmod(set_hash, other_blocks))"
    partner_expr = (
        "explode(sequence(0, other_blocks - 1 + if(node = bulk, 0, bulk_blocks)))"
    )
    assignments = join_lookup(
        members, stage(buckets.filter("other_blocks > 0")), "home"
    )
    assignments = assignments.selectExpr(
        "*", f"{block_expr} AS block", f"{partner_expr} AS partner"
    )
    return assignments.withColumn("meeting", F.sort_array(F.array("block", "partner")))


def _compare_block_pairs(
    members: DataFrame, sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Find the edges within each block pair. Small pairs are hashed together into roughly block-sized batches (`cell`)."""

    def join_batch(batch: pa.Table) -> pa.Table:
        return find_spanning_edges(batch, threshold_pct)

    num_partitions = get_shuffle_partitions(sets.sparkSession)
    num_batches = max(
        num_partitions,
        math.ceil((members.agg(F.sum("size")).first()[0] or 0) / block_shingles),
    )
    assignments = members.select(
        F.pmod(F.xxhash64("home", "meeting"), F.lit(num_batches)).alias("cell"),
        "node",
        *_SET_KEY_COLUMNS,
    ).distinct()
    with_shingles = join_payloads(sets, assignments, _SET_KEY_COLUMNS).repartition(
        num_partitions, "cell"
    )
    return stage(
        with_shingles.groupBy("cell").applyInArrow(join_batch, "a STRING, b STRING")
    )


def _assign_component_ids(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Label each document with its component's minimum id. Documents without shingles form their own components."""
    node = F.when(F.col("size") > 0, _node_id()).otherwise(F.to_json("key"))
    assignments = join_lookup(
        documents.withColumn("node", node), components, "node", "left"
    )
    assignments = stage(
        assignments.select(
            "key", "size", F.coalesce("component", "node").alias("component")
        )
    )
    first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias("first")
    component_stats = stage(
        assignments.groupBy("component").agg(
            first_key, F.count("*").alias("component_size")
        )
    )
    return join_lookup(assignments, component_stats, "component").selectExpr(
        "key",
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        "key = first AS is_first",
    )


def _node_id() -> Column:
    return F.concat_ws(":", *(F.hex(name) for name in _SET_KEY_COLUMNS))
