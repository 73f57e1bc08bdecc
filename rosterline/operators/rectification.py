"""Apply data subjects' corrections to the stores, on their own or combined with erasure and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import salted_sha256
from rosterline.operators.profiles import DERIVED_FROM, derived_columns, pseudonymise
from rosterline.operators.skew import join_lookup
from rosterline.operators.subjects import (
    ERASURE,
    get_hashed_requests,
    flag_subject_rows,
)
from rosterline.schemas import ACCOUNT_COLUMNS
from rosterline.workspace import stage

CORRECTABLE_COLUMNS = (
    "first",
    "last",
    "email",
    "phone",
    "birthday",
    "city",
    "state",
    "country",
)
CORRECTION_ORDER = ("submitted_at", "correction_id")


def rectify(
    accounts: DataFrame, corrections: DataFrame, as_of: date | None
) -> DataFrame:
    """Apply the latest correction to each column and set `is_corrected` on accounts with any matching correction.

    A derived column is recomputed only when one of its source columns has a non-null correction.
    """
    return apply_corrections(
        accounts,
        pseudonymise(_get_latest_corrections(corrections, CORRECTABLE_COLUMNS)),
        as_of,
    )


def rectify_documents(
    documents: DataFrame, accounts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Update documents with their owner's corrected email and country, recording the outcome in `status`.

    A document's owners are the accounts with its email. If there are several and any of them submitted a correction,
    ownership cannot be determined, so the document is left unchanged and marked as ambiguous.
    """
    latest_corrections = _get_latest_corrections(
        corrections.dropna("all", subset=["email", "country"]), ["email", "country"]
    )
    owners = accounts.select("id", "email").join(
        latest_corrections.selectExpr("id", "struct(email, country) AS fix"),
        "id",
        "left",
    )
    by_email = owners.groupBy(F.col("email").alias("email_hash"))
    affected_emails = by_email.agg(
        F.count("*").alias("owners"), F.max("fix").alias("fix")
    ).dropna()
    joined = join_lookup(
        documents.withColumn("email_hash", salted_sha256("email")),
        stage(affected_emails),
        "email_hash",
        "left",
    )
    update_exprs = {
        name: F.expr(f"coalesce(if(owners = 1, fix.{name}, NULL), {name})")
        for name in ("email", "country")
    }
    status_sql = "CASE WHEN owners IS NULL THEN 'untouched' WHEN owners > 1 THEN 'ambiguous' ELSE 'corrected' END AS status"
    return joined.withColumns(update_exprs).selectExpr(*documents.columns, status_sql)


def _get_latest_corrections(
    corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    sort_key = F.struct(*CORRECTION_ORDER)
    latest_values = (
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in columns
    )
    return corrections.groupBy(F.col("profile_id").alias("id")).agg(*latest_values)


def apply_corrections(
    accounts: DataFrame, latest_corrections: DataFrame, as_of: date | None
) -> DataFrame:
    """Like `rectify`, but take one pseudonymised correction row per `id`. Nulls leave the stored value unchanged."""

    def recompute_if_corrected(name: str, value: Column) -> Column:
        corrected_input = F.coalesce(
            *(f"_fix.{source}" for source in DERIVED_FROM[name])
        )
        return F.when(F.isnotnull(corrected_input), value).otherwise(F.col(name))

    derived_exprs = {
        name: recompute_if_corrected(name, value)
        for name, value in derived_columns(as_of).items()
    }
    return (
        accounts.join(
            latest_corrections.select(
                "id", F.struct(*CORRECTABLE_COLUMNS).alias("_fix")
            ),
            "id",
            "left",
        )
        .withColumns(
            {name: F.coalesce(f"_fix.{name}", name) for name in CORRECTABLE_COLUMNS}
        )
        .withColumns(derived_exprs)
        .selectExpr(*accounts.columns, "_fix IS NOT NULL AS is_corrected")
    )


def apply_privacy_rules(
    accounts: DataFrame,
    requests: DataFrame,
    corrections: DataFrame,
    is_retained: Column,
    as_of: date | None,
) -> DataFrame:
    """Apply erasure, retention and rectification in one pass, in that order of precedence.

    Every account gets an `outcome`: erased, expired, corrected or kept. Erased and expired accounts keep only their id.
    Erasure and `is_retained` are evaluated on the stored values, before any correction.
    """
    flagged = flag_subject_rows(
        accounts, get_hashed_requests(requests, ERASURE)
    ).withColumn("is_retained", is_retained)
    outcome_sql = """CASE WHEN is_named THEN 'erased' WHEN NOT is_retained THEN 'expired'
                      WHEN is_corrected THEN 'corrected' ELSE 'kept' END AS outcome"""
    redaction_exprs = [
        f"if(is_retained AND NOT is_named, {name}, NULL) AS {name}"
        for name in ACCOUNT_COLUMNS[1:]
    ]
    return rectify(flagged, corrections, as_of).selectExpr(
        "id", outcome_sql, *redaction_exprs
    )
