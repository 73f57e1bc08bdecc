"""Incremental sessionisation of producer activity that handles arbitrarily late messages.

Spark's session windows either drop late messages or emit every session in every batch. Here the session table
serves as the state: each batch reads the sessions near its time range and writes only those that it changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.functions.dates import micros
from rosterline.functions.text import decode_utf8
from rosterline.sources.stores import TOMBSTONE_COLUMN, KeyedTable
from rosterline.streaming.batches import (
    Batch,
    open_live_table,
    start_foreach_batch,
    upsert_live_table,
)
from rosterline.workspace import cached

_SESSION_KEY = ["producer", "first_time"]
_SESSION_SCHEMA = "producer STRING, first_time TIMESTAMP, last_time TIMESTAMP, messages BIGINT, payload_bytes BIGINT"


def open_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the live table used by `start_producer_sessions`."""
    return open_live_table(
        spark, path, f"{_SESSION_SCHEMA}, {TOMBSTONE_COLUMN} BOOLEAN", _SESSION_KEY
    )


def start_producer_sessions(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    gap: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each producer's sessions in `table`. Consecutive messages at most `gap` apart share a session."""

    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_preaggregate_sessions(batch_df, gap)) as partial_sessions:
            start_micros, end_micros = partial_sessions.agg(
                F.min(F.unix_micros("first_time")), F.max(F.unix_micros("last_time"))
            ).first()
            if start_micros is None:
                return
            lower_bound, upper_bound = (
                F.timestamp_micros(F.lit(bound))
                for bound in (start_micros - micros(gap), end_micros + micros(gap))
            )
            # A session only grows at its end, so if any stored version matches this filter, the latest one does too.
            nearby_sessions = table.read(
                where=(F.col("last_time") >= lower_bound)
                & (F.col("first_time") <= upper_bound)
            )
            upsert_live_table(
                table,
                _compute_session_changes(
                    nearby_sessions.select(*partial_sessions.columns),
                    partial_sessions,
                    gap,
                ),
                batch,
            )

    table.create()
    events = messages.filter("msg_key IS NOT NULL").select(
        decode_utf8("msg_key").alias("producer"),
        F.col("msg_time").alias("first_time"),
        F.col("msg_time").alias("last_time"),
        F.lit(1).alias("messages"),
        F.zeroifnull(F.octet_length("msg_value")).alias("payload_bytes"),
    )
    return start_foreach_batch(events, update_sessions, checkpoint, every)


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
    ]


def _preaggregate_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each producer's messages by tumbling windows of length `gap`, within which they must share a session.

    The number of output rows per producer is bounded by the batch's time range, regardless of message volume.
    """
    tumbling_window = F.window("first_time", f"{micros(gap)} microseconds")
    return (
        events.groupBy("producer", tumbling_window)
        .agg(*_session_aggregates())
        .drop("window")
    )


def _compute_session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus a tombstone for each stored session merged into an earlier one."""
    intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        partial_sessions.withColumn("is_new", F.lit(True))
    )
    producer_window = Window.partitionBy("producer").orderBy("first_time", "is_new")
    previous_max_end = F.max(F.unix_micros("last_time")).over(
        producer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        F.unix_micros("first_time") - previous_max_end <= micros(gap), F.lit(False)
    )
    sessionised_intervals = intervals.withColumn(
        "continues", continues_session
    ).withColumn("session_no", F.count_if(~F.col("continues")).over(producer_window))
    merged_sessions = sessionised_intervals.groupBy("producer", "session_no").agg(
        *_session_aggregates(), F.max("is_new").alias("is_new")
    )
    superseded_sessions = sessionised_intervals.filter("continues AND NOT is_new")
    return (
        merged_sessions.filter("is_new")
        .select(*partial_sessions.columns, F.lit(False).alias(TOMBSTONE_COLUMN))
        .union(superseded_sessions.select(*partial_sessions.columns, F.lit(True)))
    )
