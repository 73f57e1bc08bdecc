"""Tests that skew-aware joins and scans match their standard equivalents and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterline.operators.ordered import (
    count_after,
    count_before,
    first_after,
    last_before,
    latest_by_key,
    scan_groups,
    sum_before,
)
from rosterline.operators.skew import find_skewed_keys, join_many_to_many, join_lookup
from rosterline.session import configured
from tests.support import to_row_multiset, make_df


def generate_skewed_rows(num_rows, seed=0):
    rng = random.Random(seed)
    keys = ["crowded"] * 12 + [None] * 8 + list("abcdefghijklmnop")
    return [
        (rng.choice(keys), position, rng.choice([None, None, None, position]))
        for position in rng.sample(range(10**6), num_rows)
    ]


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(spark, as_if_large):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = make_df(spark, generate_skewed_rows(300), "key STRING, place INT, value INT")
    lookup_df = make_df(
        spark,
        [("crowded", 1), ("a", 2), (None, 3), ("unused", 4)],
        "key STRING, found INT",
    )
    assert to_row_multiset(join_lookup(df, lookup_df, "key", how)) == to_row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_matches_standard_join(spark, either_size):
    left_df = make_df(spark, generate_skewed_rows(150), "key STRING, a INT, b INT")
    right_df = make_df(
        spark, generate_skewed_rows(120, seed=1), "key STRING, c INT, d INT"
    )
    assert to_row_multiset(
        join_many_to_many(left_df, right_df, "key")
    ) == to_row_multiset(left_df.join(right_df, "key"))


def test_salting_rejects_mismatched_join_key_types(spark, as_if_large):
    with pytest.raises(TypeError):
        join_lookup(
            spark.range(100).selectExpr("1 AS key", "id"),
            spark.range(3).toDF("key"),
            "key",
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_groups_matches_sequential_reference(spark, either_size, keys):
    rows = generate_skewed_rows(400)
    value_col = F.col("value")
    result_df = scan_groups(
        make_df(spark, rows, "key STRING, place INT, value INT"),
        keys,
        ["place"],
        before=count_before(),
        after=count_after(),
        total=sum_before(value_col),
        last=last_before(value_col),
        next=first_after(value_col),
    )
    expected = Counter()
    for key, position, value in rows:
        group = sorted(row[1:] for row in rows if not keys or row[0] == key)
        preceding, following = [v for p, v in group if p < position], [
            v for p, v in group if p > position
        ]
        non_null_preceding, non_null_following = (
            [v for v in frame if v is not None] for frame in (preceding, following)
        )
        nearest_values = (non_null_preceding or [None])[-1], (
            non_null_following or [None]
        )[0]
        expected[
            (
                key,
                position,
                value,
                len(preceding),
                len(following),
                sum(non_null_preceding),
                *nearest_values,
            )
        ] += 1
    assert to_row_multiset(result_df) == expected


def test_last_before_forward_fills_across_all_null_partitions(spark, many_tasks):
    df = spark.range(2000).selectExpr(
        "'only' AS key", "id", "if(id = 3, 'early', NULL) AS value"
    )
    result_df = scan_groups(df, ["key"], ["id"], last=last_before(F.col("value")))
    assert to_row_multiset(result_df.select("last")) == {(None,): 4, ("early",): 1996}


def test_hot_key_is_distributed_across_tasks(spark, many_tasks):
    df = spark.range(6000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id")
    lookup_df = spark.range(-1, 6000).selectExpr("id AS key", "id AS found")
    assert largest_task_share(df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(join_lookup(df, lookup_df, "key")) < 0.2
    assert largest_task_share(join_many_to_many(lookup_df, df, "key")) < 0.2
    assert (
        largest_task_share(scan_groups(df, ["key"], ["id"], before=count_before()))
        < 0.2
    )
    assert largest_task_share(scan_groups(df, [], ["id"], before=count_before())) < 0.2


def test_uniform_keys_are_not_flagged_as_skewed(spark, as_if_large):
    assert not find_skewed_keys(
        spark.range(5000).selectExpr("id % 100 AS key"), ["key"]
    )


def test_latest_by_key_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        [("a", None, "unordered"), ("a", 1, "old"), ("a", 2, None)],
        "key STRING, place INT, value STRING",
    )
    assert to_row_multiset(latest_by_key(df, ["key"], ["place"], count_as="rows")) == {
        ("a", 2, None, 3): 1
    }
