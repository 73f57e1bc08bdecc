"""Streaming consent enforcement. Results do not depend on how the profile and consent streams interleave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.consent import get_consent_decisions
from rosterline.operators.messages import parse_profiles
from rosterline.operators.profiles import filter_with_account_id
from rosterline.schemas import POSITION_COLUMNS
from rosterline.sources.stores import TOMBSTONE_COLUMN

CONSENTED_PROFILE_SCHEMA = f"id STRING, consent_id BIGINT, nationality STRING, country STRING, age INT, {TOMBSTONE_COLUMN} BOOLEAN"
_CONSENTED_PROFILE_FIELDS = ("nationality", "country", "age")


def gate_by_consent(
    messages: DataFrame, consent_events: DataFrame, purpose: str
) -> DataFrame:
    """Emit each account's current profile while consent is granted, and a tombstone otherwise.

    The result is an update-mode stream in `CONSENTED_PROFILE_SCHEMA`. The inputs are joined by aggregating their
    union, so the state holds one profile and one decision per account, and either may arrive any time before the other.
    """
    profiles = filter_with_account_id(
        parse_profiles(messages, "id", *_CONSENTED_PROFILE_FIELDS)
    )
    latest_by_account = (
        profiles.select(
            "id",
            F.struct(*POSITION_COLUMNS, *_CONSENTED_PROFILE_FIELDS).alias("profile"),
        )
        .unionByName(
            get_consent_decisions(consent_events, purpose), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("profile").alias("profile"), F.max("decision").alias("decision"))
    )
    return latest_by_account.filter(
        "profile IS NOT NULL AND decision IS NOT NULL"
    ).selectExpr(
        "id",
        "decision.consent_id",
        *(
            f"if(decision.is_granted, profile.{name}, NULL) AS {name}"
            for name in _CONSENTED_PROFILE_FIELDS
        ),
        f"NOT decision.is_granted AS {TOMBSTONE_COLUMN}",
    )
