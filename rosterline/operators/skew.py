"""Skew-aware joins for data with hot keys, such as a test account or a placeholder email.

Adaptive query execution only splits a skewed join when both inputs come directly from a shuffle, which is not
the case when one was just aggregated by the join key. These joins detect skewed keys up front and salt them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.session import (
    MIN_SKEWED_ROWS,
    get_shuffle_partitions,
    get_tuning_setting,
)
from rosterline.workspace import checkpoint_reliably

SALT_BUCKETS_COLUMN = "_pieces"
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SALT_BUCKET = 100


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task. `pieces` maps each key hash to its number of salt buckets."""

    keys: Sequence[str]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count as `SALT_BUCKETS_COLUMN`, which is null for non-skewed keys."""
        buckets_json = json.dumps(
            [
                {_KEY_HASH: key, SALT_BUCKETS_COLUMN: num_buckets}
                for key, num_buckets in self.pieces.items()
            ]
        )
        entries = F.from_json(
            F.lit(buckets_json),
            f"ARRAY<STRUCT<{_KEY_HASH}: BIGINT, {SALT_BUCKETS_COLUMN}: BIGINT>>",
        )
        # Safe to broadcast: at most _SALT_BUCKETS_PER_PARTITION rows per shuffle partition, regardless of data size.
        bucket_counts = F.broadcast(
            df.sparkSession.range(0, 1, 1, 1).select(F.inline(entries))
        )
        hashed = df.withColumn(_KEY_HASH, F.xxhash64(*self.keys))
        return hashed.join(bucket_counts, _KEY_HASH, "left").drop(_KEY_HASH)


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Estimate, in one pass, which keys fill more than a quarter of an average shuffle partition.

    The estimate only affects partitioning, never which rows are processed.
    """
    spark = df.sparkSession
    min_rows = get_tuning_setting(spark, MIN_SKEWED_ROWS)
    max_keys = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / min_rows)
    top_keys = (
        df.select(F.xxhash64(*keys).alias(_KEY_HASH))
        .sample(fraction, seed=0)
        .rollup(_KEY_HASH)
        .count()
        .filter(f"count > {min_rows * fraction}")
        .orderBy(F.desc("count"), _KEY_HASH)
        .take(max_keys + 1)
    )
    counts = dict(top_keys)
    bucket_size = max(min_rows * fraction, counts.pop(None, 0) / max_keys)
    bucket_counts = {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }
    return SkewedKeys(keys, bucket_counts)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup `table` with one row per key.

    `how` is inner, left, left_semi or left_anti. A table within Spark's broadcast threshold is broadcast.
    Otherwise, skew detection takes an extra scan of `df`; set `costly` to checkpoint it first.
    """
    return join_lookups(
        df, {on if isinstance(on, str) else tuple(on): table}, how, costly=costly
    )


def join_lookups(
    df: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join `df` to each lookup table on its join key, as in `join_lookup`.

    Skew is detected on `df` rather than on intermediate results, so no join is recomputed.
    """
    shuffle_join_keys = [
        on for on, table in tables.items() if not will_be_broadcast(table)
    ]
    joined = df = checkpoint_reliably(df) if costly and shuffle_join_keys else df
    for on, table in tables.items():
        keys = _as_list(on)
        if on in shuffle_join_keys and (skew := find_skewed_keys(df, keys)):
            joined, table = _salt(joined, table, skew, _SALT)
            keys = [*keys, _SALT]
        joined = joined.join(table, keys, how).drop(_SALT)
    return joined


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner join two possibly skewed inputs. A key skewed on both sides gets an independent salt for each.

    Disable `may_broadcast` for exploded inputs, whose size Spark underestimates.
    """
    keys = _as_list(on)
    if may_broadcast and (will_be_broadcast(right) or will_be_broadcast(left)):
        return left.join(right, keys)
    left_skew = find_skewed_keys(left, keys)
    right_skew = find_skewed_keys(right, keys)
    salt_columns = []
    if left_skew:
        left, right = _salt(left, right, left_skew, "_left_salt")
        salt_columns.append("_left_salt")
    if right_skew:
        right, left = _salt(right, left, right_skew, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(
        right if may_broadcast else right.hint("merge"), [*keys, *salt_columns]
    ).drop(*salt_columns)


def join_payloads(
    payloads: DataFrame, facts: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join rows with full JSON payloads on a unique key, forcing a sort-merge join.

    Spark estimates each string at 20 bytes or its compressed size, so it would otherwise broadcast too much data.
    """
    return payloads.hint("merge").join(facts, _as_list(on))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, skew: SkewedKeys, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys in `skewed_df` and replicate the matching rows of `other_df` to every salt bucket.

    The salt is a hash of the row and its partition id. This distributes even exact duplicates, and a retried
    task assigns the same salts.
    """
    for key in skew.keys:
        if dict(skewed_df.dtypes)[key] != dict(other_df.dtypes)[key]:
            raise TypeError(f"join key {key!r} must have the same type on both sides")
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(name for name, dtype in skewed_df.dtypes if "map<" not in dtype),
    )
    all_salts = F.expr(
        f"explode(sequence(0L, coalesce({SALT_BUCKETS_COLUMN} - 1, 0L)))"
    )
    return (
        skew.mark(skewed_df)
        .withColumn(salt_column, F.zeroifnull(F.pmod(row_hash, SALT_BUCKETS_COLUMN)))
        .drop(SALT_BUCKETS_COLUMN),
        skew.mark(other_df)
        .withColumn(salt_column, all_salts)
        .drop(SALT_BUCKETS_COLUMN),
    )


def will_be_broadcast(table: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimiser's size estimate for the table, as shown by `explain("cost")`."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
