"""Aggregates maintained incrementally from the message stream.

These queries have no watermark, so late messages still update their aggregates. State is kept per group or
account, and each batch is partially aggregated within its tasks before being merged into the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.functions.text import email_domain
from rosterline.operators.messages import parse_profiles
from rosterline.operators.profiles import current_profiles
from rosterline.operators.sketches import update_frequency_counters
from rosterline.operators.summaries import (
    TOTALS_COLUMNS,
    merge_totals,
    aggregate_age_totals,
    aggregate_panel_totals,
    build_chart_points,
    summarise_by,
)
from rosterline.schemas import DOCUMENT_FIELDS
from rosterline.sources.stores import RETAINED_VERSIONS, FolderTable, KeyedTable
from rosterline.streaming.batches import Batch, start_foreach_batch, start_upsert_stream
from rosterline.workspace import cached


def aggregate_sliding_arrivals(
    messages: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Compute the profile count and mean age per nationality and sliding window of message time."""
    profiles = parse_profiles(messages, "nationality", "age")
    window_stats = summarise_by(
        profiles, F.window("msg_time", window_duration, slide_duration), "nationality"
    )
    return window_stats.selectExpr(
        "window.start AS window_start", "nationality", "user_count", "avg_age"
    )


def start_dashboard(
    documents: DataFrame,
    messages: DataFrame,
    baseline: FolderTable,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain all dashboard panels in one live table, combining the existing `documents` with streamed profiles.

    The documents are read once, on the first start, and their totals are stored in `baseline`. Each batch upserts
    the chart points that it changed across all panels in a single write.
    """
    baseline.seed(aggregate_panel_totals(documents))
    table.seed(build_chart_points(baseline.read()))

    def merge_with_baseline(updated_groups: DataFrame) -> DataFrame:
        baseline_totals = baseline.read().select(
            "dimension", "label", F.struct(*TOTALS_COLUMNS).alias("earlier")
        )
        sum_exprs = {
            name: F.expr(f"zeroifnull({name}) + zeroifnull(earlier.{name})")
            for name in TOTALS_COLUMNS
        }
        return build_chart_points(
            updated_groups.join(
                baseline_totals, ["dimension", "label"], "left"
            ).withColumns(sum_exprs)
        )

    totals = aggregate_panel_totals(parse_profiles(messages, *DOCUMENT_FIELDS))
    return start_upsert_stream(
        totals, table, checkpoint, every, finish=merge_with_baseline
    )


def start_country_totals(
    messages: DataFrame,
    residences: KeyedTable,
    totals: FolderTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-country `totals` over each account's current profile, which is stored in `residences`.

    Each batch adds the profiles that become current and retracts those that they replace. The previous profiles
    are looked up by reading only the buckets that contain the batch's accounts.
    """

    def update_totals(profiles: DataFrame, batch: Batch) -> None:
        latest_profiles = current_profiles(profiles.select(*residences.schema.names))
        with cached(latest_profiles, measured=True) as incoming_profiles, cached(
            residences.read(only=incoming_profiles)
        ) as previous_profiles:
            retractions = aggregate_age_totals(
                previous_profiles, "country"
            ).withColumns({name: -F.col(name) for name in TOTALS_COLUMNS})
            additions = aggregate_age_totals(
                current_profiles(incoming_profiles.unionByName(previous_profiles)),
                "country",
            )
            # Write the totals first: if the job stops between the two writes, the replay must not see the new
            # residences unless the totals already include the batch.
            updated_totals = merge_totals(
                totals.read(), additions.union(retractions), ["country"]
            )
            totals.replace(updated_totals.filter("user_count > 0"), batch.label)
            residences.write(incoming_profiles, batch.label)
        totals.purge(RETAINED_VERSIONS)

    residences.create()
    totals.create()
    return start_foreach_batch(
        parse_profiles(messages, "id", "country", "age"),
        update_totals,
        checkpoint,
        every,
    )


def start_domain_counters(
    messages: DataFrame,
    counters: FolderTable,
    checkpoint: str,
    capacity: int,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of the profiles' email domains with at most `capacity` counters."""

    def update_counters(domains: DataFrame, batch: Batch) -> None:
        counters.replace(
            update_frequency_counters(counters.read(), domains, capacity), batch.label
        )
        counters.purge(RETAINED_VERSIONS)

    counters.create()
    domains = parse_profiles(messages, "email").select(email_domain().alias("item"))
    return start_foreach_batch(domains, update_counters, checkpoint, every)
