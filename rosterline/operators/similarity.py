"""Exact similarity join on account names within edit distance 2, without a cross join.

Names are blocked into buckets by country, birth date and length, and compared only within small buckets.

Oversized buckets are split by segmenting their strings. Two edits affect at most two segments, so a matching
string contains all the others, in order and shifted by at most two positions. For each pair of segments, an
entry is assigned to a sub-bucket keyed by the remaining segments and keeps only that pair as its `text`.
Splitting repeats while buckets are oversized, which handles skew from placeholder birth dates and common
first names.
"""

from __future__ import annotations

import itertools
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import parse_date
from rosterline.operators.skew import join_many_to_many, join_lookup
from rosterline.session import get_shuffle_partitions
from rosterline.workspace import checkpoint_reliably, stage

MAX_EDITS = 2
_BLOCKING_KEYS = ("country", "birth_date")
_FEWEST_SEGMENTS, _MOST_SEGMENTS = 3, 10
_SEGMENTS_FOR_SIZE = "ceil(log(12, size))"
_SAMPLED_ROWS_PER_BUCKET = 50

# 64-bit mask of the characters in a name. An edit sets at most one bit and clears at most one.
_LETTER_MASK_SQL = "aggregate(split(name, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter)))"

# Length of the shorter string in a pair. Each entry represents the side that is `growth` characters longer.
_LENGTH_SQL = "(char_length(text) - growth)"


def near_duplicates(accounts: DataFrame) -> DataFrame:
    """Find account pairs with the same country and birth date and names within `MAX_EDITS` edits.

    Returns `left_id`, `right_id` and `name_distance`.
    """
    candidates = (
        accounts.filter("full_name != ''")
        .select(
            "id",
            "country",
            parse_date("birthday").alias("birth_date"),
            F.col("full_name").alias("name"),
        )
        .dropna()
    )
    names = checkpoint_reliably(candidates.groupBy("name", *_BLOCKING_KEYS).count())
    exact_matches = names.filter("count > 1").selectExpr(
        *_BLOCKING_KEYS, "name", "name AS other_name", "0 AS name_distance"
    )
    return _expand_to_account_pairs(
        stage(find_similar_names(names.drop("count")).unionByName(exact_matches)),
        candidates,
    )


def _expand_to_account_pairs(name_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expand each name pair into all pairs of accounts with those names in the same block."""
    paired_names = name_pairs.selectExpr(
        "explode(array(name, other_name)) AS name", *_BLOCKING_KEYS
    ).distinct()
    accounts = checkpoint_reliably(
        join_lookup(accounts, paired_names, ["name", *_BLOCKING_KEYS], "left_semi")
    )
    other_accounts = accounts.withColumnsRenamed(
        {"id": "other_id", "name": "other_name"}
    )
    pairs_with_id = join_many_to_many(name_pairs, accounts, ["name", *_BLOCKING_KEYS])
    return (
        join_many_to_many(
            pairs_with_id, other_accounts, ["other_name", *_BLOCKING_KEYS]
        )
        .filter("name_distance > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS left_id",
            "greatest(id, other_id) AS right_id",
            "name_distance",
        )
    )


def find_similar_names(names: DataFrame, max_bucket_rows: int = 500) -> DataFrame:
    """Find unordered pairs of distinct names within `MAX_EDITS` edits in each block.

    Returns `name`, `other_name` and `name_distance` with the blocking keys. Buckets estimated to exceed
    `max_bucket_rows` entries are split; this threshold does not affect the result.
    """
    entries = _assign_length_buckets(names)
    pairs = []
    while True:
        oversized = stage(_find_oversized_buckets(entries, max_bucket_rows))
        pairs.append(
            _match_within_buckets(
                join_lookup(entries, oversized, "bucket", "left_anti"), is_crowded=False
            )
        )
        min_segments, max_segments = oversized.agg(
            F.min("segments"), F.max("segments")
        ).first()
        if max_segments is None:
            break
        oversized_entries = join_lookup(entries, oversized, "bucket")
        if min_segments < _FEWEST_SEGMENTS:
            # Strings too short to segment differ in at most two positions, so these buckets are dense with matches.
            pairs.append(
                _match_within_buckets(
                    oversized_entries.filter(f"segments < {_FEWEST_SEGMENTS}"),
                    is_crowded=True,
                )
            )
        if max_segments < _FEWEST_SEGMENTS:
            break
        entries = _split_buckets(
            oversized_entries.filter(f"segments >= {_FEWEST_SEGMENTS}")
        )
    return reduce(DataFrame.union, pairs).distinct()


def _assign_length_buckets(names: DataFrame) -> DataFrame:
    """Assign each name to the bucket for its length (flagged `may_be_shorter`) and the next two shorter lengths."""
    return (
        names.selectExpr(
            *_BLOCKING_KEYS, "name", f"{_LETTER_MASK_SQL} AS letters", "name AS text"
        )
        .withColumn("growth", F.explode(F.lit(list(range(MAX_EDITS + 1)))))
        .withColumns(
            {
                "bucket": F.xxhash64(*_BLOCKING_KEYS, F.expr(_LENGTH_SQL)),
                "may_be_shorter": F.expr("growth = 0"),
            }
        )
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Return the buckets to split and their `segments` count. Larger buckets require more matching segments."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / max_bucket_rows)
    target_segments = f"greatest({_SEGMENTS_FOR_SIZE}, {_FEWEST_SEGMENTS})"
    return (
        entries.selectExpr("bucket", f"{_LENGTH_SQL} AS length")
        .sample(fraction, seed=0)
        .groupBy("bucket")
        .agg((F.count("*") / fraction).alias("size"), F.min("length").alias("length"))
        .filter(f"size > {max_bucket_rows}")
        .selectExpr(
            "bucket", f"least({target_segments}, {_MOST_SEGMENTS}, length) AS segments"
        )
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per edit pattern that matches its `growth`."""
    spark = entries.sparkSession

    def offset(segment: str) -> str:
        return f"({segment}) * {_LENGTH_SQL} DIV segments"

    boundaries = [
        "0",
        offset("i"),
        f"{offset('i + 1')} + shift",
        f"{offset('j')} + shift",
        f"{offset('j + 1')} + growth",
    ]
    prefix, segment_i, middle, segment_j, suffix = (
        F.expr(f"substr(text, {begin} + 1, {end} - ({begin}))")
        for begin, end in itertools.pairwise([*boundaries, "char_length(text)"])
    )
    # The join fans out rows, so use more partitions than the input size alone would need.
    repartitioned = checkpoint_reliably(
        entries.repartition(get_shuffle_partitions(spark), "name", "bucket")
    )
    # Safe to broadcast: a fixed table of fewer than 1,000 rows.
    patterns = F.broadcast(spark.createDataFrame(_build_edit_patterns()))
    return repartitioned.join(patterns, ["segments", "growth"]).select(
        *_BLOCKING_KEYS,
        "name",
        "letters",
        "growth",
        F.concat(segment_i, segment_j).alias("text"),
        F.xxhash64("bucket", "i", "j", prefix, middle, suffix).alias("bucket"),
        F.expr("may_be_shorter AND shift = 0").alias("may_be_shorter"),
    )


def _build_edit_patterns() -> pa.Table:
    """Enumerate the patterns of two edits, in segments `i` and `j`, that do not shorten a string.

    `shift` is the displacement of the segments between `i` and `j`, and `growth` that of the segments after `j`.
    Delete-then-insert is omitted because it equals insert-then-delete with the strings swapped.
    Two edits in a single segment are treated as affecting that segment and an adjacent one.
    """
    adjacent_shifts = [(0, 0), (0, 1), (0, 2)]
    non_adjacent_shifts = [(0, 0), (1, 0), (0, 1), (1, 1), (1, 2)]
    return pa.Table.from_pylist(
        [
            {"segments": segments, "i": i, "j": j, "shift": shift, "growth": growth}
            for segments in range(_FEWEST_SEGMENTS, _MOST_SEGMENTS + 1)
            for i, j in itertools.combinations(range(segments), 2)
            for shift, growth in (
                adjacent_shifts if j == i + 1 else non_adjacent_shifts
            )
        ]
    )


def _match_within_buckets(entries: DataFrame, is_crowded: bool) -> DataFrame:
    """Self-join each bucket to find similar names. Filters are pushed into the join condition, cheapest first."""
    keys = ["bucket", *_BLOCKING_KEYS]
    shorter = entries.filter("may_be_shorter").select(*keys, "name", "letters")
    longer = entries.selectExpr(
        *keys,
        "name AS other_name",
        "letters AS other_letters",
        "may_be_shorter AS is_mutual",
    )
    # Prevent a broadcast join, because Spark underestimates the size of the exploded entries.
    if is_crowded:
        candidates = join_many_to_many(longer, shorter, keys, may_broadcast=False)
    else:
        candidates = longer.join(shorter.hint("merge"), keys)
    return (
        candidates.filter(
            f"greatest(bit_count(letters & ~other_letters), bit_count(other_letters & ~letters)) <= {MAX_EDITS}"
        )
        .filter("NOT is_mutual OR name < other_name")
        .selectExpr(
            *_BLOCKING_KEYS,
            f"levenshtein(name, other_name, {MAX_EDITS}) AS name_distance",
            "least(name, other_name) AS name",
            "greatest(name, other_name) AS other_name",
        )
        .filter("name_distance > 0")
    )
