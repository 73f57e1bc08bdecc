"""Test that approximate aggregations stay within their error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rosterline.operators import sketches
from rosterline.plans import estimates
from tests.made_up import append_rows, make_message, make_profile
from tests.support import (
    to_row_multiset,
    make_df,
    leaf,
    extract_profiles,
    records,
    read_table_rows,
)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_users(spark, data_dir):
    emails_by_group = defaultdict(list)
    for document in read_table_rows(data_dir, "user_collection"):
        for group in (
            ("nationality", document["nationality"]),
            ("country", document["country"]),
            ("all", None),
        ):
            emails_by_group[group].append(document["email"])
    for row in records(estimates.approx_distinct_users(spark, data_dir)):
        group = emails_by_group.pop((row["dimension"], row["label"]))
        assert row["documents"] == len(group) and is_close(
            row["distinct_users"], len(set(group) - {None})
        )
    assert not emails_by_group


def test_distinct_users_counts_empty_email_but_not_null(spark):
    documents_df = make_df(
        spark,
        [("", "A", None), (None, "B", None)],
        "email STRING, nationality STRING, country STRING",
    )
    by_nationality_df = sketches.distinct_users(documents_df).filter(
        "dimension = 'nationality'"
    )
    assert to_row_multiset(by_nationality_df.select("label", "distinct_users")) == {
        ("A", 1): 1,
        ("B", 0): 1,
    }


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    documents_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "string(id) AS email",
        "string(floor(log2(id + 1))) AS nationality",
        "'C' AS country",
    )
    baseline, with_duplicates = (
        to_row_multiset(sketches.distinct_users(df).drop("documents"))
        for df in (
            documents_df,
            documents_df.orderBy(F.desc("email")).union(documents_df).repartition(3),
        )
    )
    assert baseline == with_duplicates
    assert is_close(
        next(count for dimension, _, count in baseline if dimension == "all"), 120_000
    )


def test_rolling_reach(spark, data_dir):
    ids_by_date = defaultdict(list)
    for row in read_table_rows(data_dir, "profile_messages"):
        for profile in extract_profiles(row):
            if leaf(profile, "login.uuid") is not None:
                ids_by_date[row["msg_time"].date()].append(leaf(profile, "login.uuid"))
    reach = records(estimates.approx_rolling_reach(spark, data_dir))
    assert sorted(row["msg_date"] for row in reach) == sorted(ids_by_date)
    for row in reach:
        ids_1d = ids_by_date[row["msg_date"]]
        ids_7d = {
            account_id
            for lag in range(7)
            for account_id in ids_by_date.get(row["msg_date"] - timedelta(lag), ())
        }
        assert row["profiles"] == len(ids_1d)
        assert is_close(row["accounts_1d"], len(set(ids_1d))) and is_close(
            row["accounts_7d"], len(ids_7d)
        )


def test_age_quantiles(spark, data_dir):
    ages_by_country = defaultdict(list)
    for document in read_table_rows(data_dir, "user_collection"):
        if document["age"] is not None:
            ages_by_country[document["country"]].append(document["age"])
    quantiles = records(estimates.approx_age_quantiles(spark, data_dir))
    assert Counter(row["country"] for row in quantiles) == dict.fromkeys(
        ages_by_country, 5
    )
    for row in quantiles:
        ages, probability = ages_by_country[row["country"]], row["pct"] / 100
        assert row["ages_known"] == len(ages) and row["age"] in ages
        assert sum(age < row["age"] for age in ages) <= (probability + 0.01) * len(ages)
        assert sum(age <= row["age"] for age in ages) >= (probability - 0.01) * len(
            ages
        )


def assert_frequent_domains(actual_rows, messages):
    emails = [
        leaf(profile, "email") or ""
        for row in messages
        for profile in extract_profiles(row)
    ]
    exact_counts = Counter(f"{email}@".split("@")[1] for email in emails)
    reported_domains = {row["email_domain"] for row in actual_rows}
    assert reported_domains >= {
        domain for domain, count in exact_counts.items() if count >= 0.01 * len(emails)
    }
    for row in actual_rows:
        assert row["total_profiles"] == len(emails) and exact_counts[
            row["email_domain"]
        ] >= 0.005 * len(emails)
        assert (
            0
            <= exact_counts[row["email_domain"]] - row["estimated_count"]
            <= 0.001 * len(emails)
        )


def test_frequent_domains(spark, data_dir):
    assert_frequent_domains(
        records(estimates.approx_frequent_domains(spark, data_dir)),
        read_table_rows(data_dir, "profile_messages"),
    )


def test_counter_state_stays_bounded_with_many_rare_domains(spark, tmp_path):
    rng, messages = random.Random(0), []
    for batch_id in range(3):
        domains = (
            [f"rare{rng.random()}" for _ in range(2000)]
            + ["steady"] * 23
            + [f"burst{batch_id}"] * 100
        )
        messages.append(
            make_message(
                batch_id, [make_profile(None, f"x@{domain}") for domain in domains]
            )
        )
        append_rows(tmp_path, "profile_messages", messages[-1:])
        actual_rows = records(
            estimates.approx_frequent_domains(spark, tmp_path, output=tmp_path / "out")
        )
        assert_frequent_domains(actual_rows, messages)
    state_sizes_df = (
        spark.read.parquet(str(tmp_path / "out/checkpoint/counters"))
        .groupBy("version")
        .agg(F.count("item"))
    )
    assert all(
        num_counters <= 1000 for _, num_counters in to_row_multiset(state_sizes_df)
    )


def test_insufficient_counter_capacity_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError):
        estimates.approx_frequent_domains(spark, odd_dir, capacity=10)
