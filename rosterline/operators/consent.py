"""Current and point-in-time consent per purpose, and filters that restrict data to consenting accounts.

Only an explicit grant counts as consent. A refusal, a null decision or a missing decision does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.dates import to_utc_date
from rosterline.operators.ordered import last_before, scan_groups
from rosterline.operators.profiles import pseudonymise
from rosterline.operators.skew import join_lookup
from rosterline.schemas import POSITION_COLUMNS
from rosterline.workspace import checkpoint_reliably

ANALYTICS_PURPOSE = "analytics"

# The struct sorts by decision time first, so its maximum is the decision in effect.
_DECISION_SQL = "struct(decided_at, consent_id, is_granted IS TRUE AS is_granted)"


def get_consent_decisions(events: DataFrame, purpose: str) -> DataFrame:
    """Return the events for one purpose as `id` and `decision`. Supports batch and streaming input."""
    purpose_events = events.filter(
        (F.col("purpose") == purpose) & F.isnotnull("profile_id")
    )
    return purpose_events.selectExpr("profile_id AS id", f"{_DECISION_SQL} AS decision")


def get_consenting_ids(events: DataFrame, purpose: str) -> DataFrame:
    """Return the `id` of every account whose latest decision grants consent for the purpose."""
    latest = (
        get_consent_decisions(events, purpose)
        .groupBy("id")
        .agg(F.max("decision").alias("decision"))
    )
    return latest.filter("decision.is_granted").select("id")


def filter_consenting_accounts(
    accounts: DataFrame, events: DataFrame, purpose: str
) -> DataFrame:
    """Return the accounts that currently consent to the purpose."""
    return accounts.join(get_consenting_ids(events, purpose), "id", "left_semi")


def filter_consented_documents(
    documents: DataFrame, accounts: DataFrame, events: DataFrame, purpose: str
) -> DataFrame:
    """Return the documents, with emails hashed, that have at least one owner and whose owners all consent.

    A document's owners are the accounts that share its email.
    """
    consenting_ids = get_consenting_ids(events, purpose).withColumn(
        "consents", F.lit(True)
    )
    consented_emails = (
        accounts.join(consenting_ids, "id", "left")
        .groupBy("email")
        .agg(F.expr("count(consents) = count(*) AS is_unanimous"))
        .filter("is_unanimous")
    )
    return join_lookup(
        pseudonymise(documents, ["email"]),
        consented_emails.select("email"),
        "email",
        "left_semi",
    )


def get_consent_at_message_time(
    profiles: DataFrame, events: DataFrame, purpose: str
) -> DataFrame:
    """Return each profile's `consent_id` and `status` (granted, refused or none) as of its `msg_time`.

    This as-of join unions decisions and profiles into one timeline per account and forward-fills the latest
    decision. Cost scales with the sum of the row counts, not their product, even for an account with millions of both.
    """
    profile_events = profiles.select(
        "id", F.col("msg_time").alias("time"), *POSITION_COLUMNS
    )
    decisions = (
        get_consent_decisions(events, purpose)
        .groupBy("id", F.col("decision.decided_at").alias("time"))
        .agg(F.max("decision").alias("decision"))
    )
    # Decisions have null position columns and nulls sort first, so they apply to profiles with the same timestamp.
    timeline = checkpoint_reliably(
        profile_events.unionByName(decisions, allowMissingColumns=True)
    )
    return (
        scan_groups(
            timeline,
            ["id"],
            ["time", *POSITION_COLUMNS],
            in_force=last_before(F.col("decision")),
        )
        .filter("decision IS NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "id",
            "in_force.consent_id",
            "CASE in_force.is_granted WHEN true THEN 'granted' WHEN false THEN 'refused' ELSE 'none' END AS status",
        )
    )


def summarise_daily_consent(events: DataFrame) -> DataFrame:
    """Return end-of-day consenting, gained and lost account counts per purpose and UTC day with an event.

    Events are first reduced to one per account, purpose and day, so both windows hold at most one row per day.
    """
    end_of_day_consent = (
        events.dropna(subset=["profile_id", "purpose"])
        .groupBy(
            "profile_id", "purpose", to_utc_date("decided_at").alias("decision_date")
        )
        .agg(F.expr(f"int(max({_DECISION_SQL}).is_granted) AS consents"))
    )
    account_window = Window.partitionBy("profile_id", "purpose").orderBy(
        "decision_date"
    )
    return (
        end_of_day_consent.withColumn(
            "change", F.col("consents") - F.lag("consents", 1, 0).over(account_window)
        )
        .groupBy("purpose", "decision_date")
        .agg(
            F.expr("count_if(change > 0) AS gained"),
            F.expr("count_if(change < 0) AS lost"),
        )
        .selectExpr(
            "purpose",
            "decision_date",
            "sum(gained - lost) OVER (PARTITION BY purpose ORDER BY decision_date) AS consenting",
            "gained",
            "lost",
        )
    )
