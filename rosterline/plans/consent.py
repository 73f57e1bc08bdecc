"""Consent enforcement and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators import consent
from rosterline.operators.consent import ANALYTICS_PURPOSE
from rosterline.operators.messages import parse_profiles
from rosterline.operators.summaries import summarise_by
from rosterline.plans.defaults import resolve_output_folder
from rosterline.sources.tables import (
    open_message_topic,
    read_messages,
    read_table,
    stream_table,
)
from rosterline.streaming.batches import (
    open_live_table,
    read_live_table,
    start_upsert_stream,
)
from rosterline.streaming.privacy import CONSENTED_PROFILE_SCHEMA, gate_by_consent


def consent_filter(
    spark: SparkSession, data_dir: str, *, purpose: str = ANALYTICS_PURPOSE
) -> DataFrame:
    """Return the accounts whose latest decision grants consent for `purpose`."""
    accounts = read_table(spark, data_dir, "user_profiles")
    return consent.filter_consenting_accounts(
        accounts, read_table(spark, data_dir, "consent_events"), purpose
    )


def consented_nationality_summary(
    spark: SparkSession, data_dir: str, *, purpose: str = ANALYTICS_PURPOSE
) -> DataFrame:
    """Compute the count and mean age per nationality, using only documents whose owners all consent."""
    documents = consent.filter_consented_documents(
        read_table(spark, data_dir, "user_collection"),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "consent_events"),
        purpose,
    )
    return summarise_by(documents, "nationality")


def consent_at_ingest_audit(
    spark: SparkSession, data_dir: str, *, purpose: str = ANALYTICS_PURPOSE
) -> DataFrame:
    """Return the consent status of each profile on the topic as of its message timestamp."""
    profiles = parse_profiles(read_messages(spark, data_dir), "id")
    return consent.get_consent_at_message_time(
        profiles, read_table(spark, data_dir, "consent_events"), purpose
    )


def consent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consenting users per purpose at the end of each day, with daily gains and losses."""
    return consent.summarise_daily_consent(
        read_table(spark, data_dir, "consent_events")
    )


def stream_consent_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    purpose: str = ANALYTICS_PURPOSE,
) -> DataFrame:
    """Maintain a live table of consenting accounts. A withdrawal removes an account and a new grant restores it."""
    output_dir = resolve_output_folder(spark, output, "served")
    live_table = open_live_table(
        spark, f"{output_dir}/accounts", CONSENTED_PROFILE_SCHEMA, ["id"]
    )
    messages = open_message_topic(spark, data_dir).subscribe()
    events = stream_table(spark, data_dir, "consent_events")
    start_upsert_stream(
        gate_by_consent(messages, events, purpose),
        live_table,
        f"{output_dir}/checkpoint",
    ).awaitTermination()
    return read_live_table(live_table)
