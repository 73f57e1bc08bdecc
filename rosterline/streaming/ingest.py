"""The ingest job: parse a message stream once and fan it out to any number of sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators.messages import parse_profiles
from rosterline.operators.profiles import (
    ACCOUNT_FIELDS,
    profiles_to_documents,
    curate_accounts,
    current_profiles,
)
from rosterline.operators.quality import validate_messages
from rosterline.operators.summaries import with_email_domain
from rosterline.schemas import (
    DOCUMENT_FIELDS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    parse_column_names,
)
from rosterline.sources.stores import Sink
from rosterline.streaming.batches import Batch, advance_state, start_foreach_batch
from rosterline.workspace import cached

COLLECTION = "collection"
REJECT_SCHEMA = f"{POSITION_SCHEMA}, reason STRING, raw_text STRING"


@dataclass(frozen=True)
class Feed:
    """One output of the ingest job: its required profile `fields`, its transformation (`shape`) and its sink."""

    name: str
    fields: Sequence[str]
    shape: Callable[[DataFrame], DataFrame]
    sink: Sink


def build_account_feed(sink: Sink, as_of: date | None = None) -> Feed:
    """Build a feed of each account's latest profile per batch, as a pseudonymised record with its message position."""
    return Feed(
        "keyed",
        ACCOUNT_FIELDS,
        lambda profiles: curate_accounts(current_profiles(profiles), as_of),
        sink,
    )


def collection_feed(sink: Sink, keep: Sequence[str] = POSITION_COLUMNS) -> Feed:
    """Build a feed of one analytics document per profile, with `email_domain` and `keep` if the sink declares them."""
    return Feed(
        COLLECTION,
        DOCUMENT_FIELDS,
        lambda profiles: with_email_domain(profiles_to_documents(profiles, keep)),
        sink,
    )


def build_preview_feed(sink: Sink, as_of: date | None = None) -> Feed:
    """Build a feed of all profiles as pseudonymised records, including those without an id."""
    return Feed(
        "preview",
        ACCOUNT_FIELDS,
        lambda profiles: curate_accounts(profiles, as_of),
        sink,
    )


def start_ingest(
    messages: DataFrame,
    feeds: Sequence[Feed],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Create any missing sinks and write every batch of profiles to all sinks.

    A batch is committed only once every sink has written it. If a write fails, the query stops with that error.
    After a restart, sinks that already wrote the batch skip it.
    """
    fields = dict.fromkeys(field for feed in feeds for field in feed.fields)

    def write_to_sinks(profiles: DataFrame, batch: Batch) -> None:
        with cached(profiles) if len(feeds) > 1 else nullcontext():
            write_results = [
                feed.sink.write(feed.shape(profiles), batch.label) for feed in feeds
            ]
        if not any(write_results):
            advance_state(profiles)

    for feed in feeds:
        feed.sink.create()
    return start_foreach_batch(
        parse_profiles(messages, *fields), write_to_sinks, checkpoint, every
    )


def start_validated_ingest(
    messages: DataFrame,
    valid_sink: Sink,
    quarantine_sink: Sink,
    checkpoint: str,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write profiles with a valid UUID to `valid_sink` as account records, and all other messages to `quarantine_sink`."""

    def route_batch(validated_df: DataFrame, batch: Batch) -> None:
        with cached(validated_df):
            quarantine_sink.write(
                validated_df.filter("reason IS NOT NULL").select(
                    *parse_column_names(REJECT_SCHEMA)
                ),
                batch.label,
            )
            valid_sink.write(
                curate_accounts(validated_df.filter("reason IS NULL"), as_of),
                batch.label,
            )

    valid_sink.create()
    quarantine_sink.create()
    return start_foreach_batch(
        validate_messages(messages, *ACCOUNT_FIELDS), route_batch, checkpoint, every
    )
