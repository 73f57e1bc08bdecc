"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators import sketches
from rosterline.operators.messages import parse_profiles
from rosterline.plans.defaults import resolve_output_folder
from rosterline.sources.stores import FolderTable, publish_table
from rosterline.sources.tables import open_message_topic, read_messages, read_table
from rosterline.streaming.summaries import start_domain_counters


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct emails in the collection by nationality, by country and overall."""
    return sketches.distinct_users(read_table(spark, data_dir, "user_collection"))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None, days: int = 7
) -> DataFrame:
    """Store one distinct-account sketch per day, and use the sketches to estimate daily and rolling reach."""
    daily_sketches = sketches.build_daily_account_sketches(
        parse_profiles(read_messages(spark, data_dir), "id")
    )
    return sketches.estimate_rolling_reach(
        publish_table(daily_sketches, resolve_output_folder(spark, output, "reach")),
        days,
    )


def approx_age_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate age quantiles per country, which are less sensitive to outliers than the mean."""
    return sketches.estimate_age_quantiles(
        read_table(spark, data_dir, "user_collection"), percents
    )


def approx_frequent_domains(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    share: float = 0.01,
    capacity: int = 1000,
) -> DataFrame:
    """Track email domains that account for at least `share` of streamed profiles, using `capacity` counters.

    There are no false negatives. Counts are underestimated by at most the total profile count / `capacity`.
    """
    if share * capacity < 1:
        raise ValueError(
            f"{capacity} counters cannot track every domain with a share of {share}"
        )
    checkpoint = f"{resolve_output_folder(spark, output, 'domains')}/checkpoint"
    counters = FolderTable(spark, f"{checkpoint}/counters", sketches.COUNTER_SCHEMA)
    start_domain_counters(
        open_message_topic(spark, data_dir).subscribe(), counters, checkpoint, capacity
    ).awaitTermination()
    frequent_domains = sketches.get_frequent_items(counters.read(), capacity, share)
    return frequent_domains.toDF("email_domain", "estimated_count", "total_profiles")
