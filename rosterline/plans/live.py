"""Streaming aggregations. Each job processes all available messages and returns its stored results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators.messages import parse_profiles
from rosterline.operators.quality import compute_hourly_quality
from rosterline.operators.summaries import (
    PANEL_SCHEMA,
    TOTALS_SCHEMA,
    mean_age,
    summarise_by,
)
from rosterline.plans.defaults import resolve_output_folder
from rosterline.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from rosterline.sources.stores import FolderTable, KeyedTable
from rosterline.sources.tables import open_message_topic, read_table, stream_table
from rosterline.streaming.batches import (
    limit_state_partitions,
    open_live_table,
    read_live_table,
    start_upsert_stream,
)
from rosterline.streaming.sessions import open_session_table, start_producer_sessions
from rosterline.streaming.summaries import (
    aggregate_sliding_arrivals,
    start_country_totals,
    start_dashboard,
)


def stream_running_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a running profile count and mean age per nationality."""
    profiles = parse_profiles(
        open_message_topic(spark, data_dir).subscribe(), "nationality", "age"
    )
    return _materialise_aggregation(
        summarise_by(profiles, "nationality"),
        ["nationality"],
        resolve_output_folder(spark, output, "summary"),
    )


def stream_sliding_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> DataFrame:
    """Maintain arrival counts and mean age per nationality over sliding windows, updating them for late data."""
    windows = aggregate_sliding_arrivals(
        open_message_topic(spark, data_dir).subscribe(), length, step
    )
    return _materialise_aggregation(
        windows,
        ["window_start", "nationality"],
        resolve_output_folder(spark, output, "arrivals"),
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    alert_share: float = 0.1,
) -> DataFrame:
    """Track the hourly share of invalid documents, and flag the hours in which it exceeds `alert_share`."""
    hourly_quality = compute_hourly_quality(
        open_message_topic(spark, data_dir).subscribe(), alert_share
    )
    return _materialise_aggregation(
        hourly_quality, ["hour_start"], resolve_output_folder(spark, output, "quality")
    )


def _materialise_aggregation(
    aggregated: DataFrame, keys: list[str], folder: str
) -> DataFrame:
    table = open_live_table(
        aggregated.sparkSession, f"{folder}/figures", aggregated.schema.toDDL(), keys
    )
    with limit_state_partitions(aggregated.sparkSession):
        query = start_upsert_stream(aggregated, table, f"{folder}/checkpoint")
    query.awaitTermination()
    return read_live_table(table)


def stream_dashboard(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Seed all four charts from the collection once, then update them with each micro-batch."""
    folder = resolve_output_folder(spark, output, "dashboard")
    baseline = FolderTable(
        spark, f"{folder}/baseline", f"dimension STRING, label STRING, {TOTALS_SCHEMA}"
    )
    table = open_live_table(spark, f"{folder}/panels", PANEL_SCHEMA, ["panel", "label"])
    documents = read_table(spark, data_dir, "user_collection")
    messages = open_message_topic(spark, data_dir).subscribe()
    start_dashboard(
        documents, messages, baseline, table, f"{folder}/checkpoint"
    ).awaitTermination()
    return read_live_table(table)


def stream_current_user_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain account count and mean age per country, counting each account only in its latest country."""
    folder = resolve_output_folder(spark, output, "census")
    residence_schema = f"id STRING, country STRING, age INT, {POSITION_SCHEMA}"
    residences = KeyedTable(
        spark,
        f"{folder}/checkpoint/residences",
        residence_schema,
        ["id"],
        POSITION_COLUMNS,
    )
    totals = FolderTable(spark, f"{folder}/totals", f"country STRING, {TOTALS_SCHEMA}")
    messages = open_message_topic(spark, data_dir).subscribe()
    start_country_totals(
        messages, residences, totals, f"{folder}/checkpoint"
    ).awaitTermination()
    return totals.read().select(
        "country", F.col("user_count").alias("accounts"), mean_age()
    )


def stream_producer_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    gap_minutes: float = 5,
) -> DataFrame:
    """Sessionise messages per producer. A gap longer than `gap_minutes` counts as an outage and ends the session."""
    checkpoint = f"{resolve_output_folder(spark, output, 'sessions')}/checkpoint"
    sessions = open_session_table(spark, f"{checkpoint}/sessions")
    messages = stream_table(spark, data_dir, "profile_messages")
    start_producer_sessions(
        messages, sessions, checkpoint, timedelta(minutes=gap_minutes)
    ).awaitTermination()
    return read_live_table(sessions)
