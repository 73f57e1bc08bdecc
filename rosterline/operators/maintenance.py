"""Maintenance of the account and document stores: backfills, restores, compaction, change feeds and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.messages import first_document_line, leaves, parse_profiles
from rosterline.operators.ordered import (
    count_after,
    count_before,
    first_after,
    last_before,
    latest_by_key,
    scan_groups,
)
from rosterline.operators.profiles import (
    ACCOUNT_FIELDS,
    profiles_to_documents,
    curate_accounts,
    current_profiles,
    derived_columns,
    pseudonymise,
    filter_with_account_id,
)
from rosterline.operators.skew import join_lookup
from rosterline.schemas import DOCUMENT_COLUMNS, DOCUMENT_FIELDS, POSITION_COLUMNS
from rosterline.workspace import checkpoint_reliably

TRACKED_FIELDS = ("nationality", "city", "state", "country", "email")


def backfill_accounts(
    accounts: DataFrame, archive: DataFrame, as_of: date | None
) -> DataFrame:
    """Append an account for each id missing from `accounts`, built from its latest archived profile."""
    archived = filter_with_account_id(
        archive.select("archive_id", *leaves(*ACCOUNT_FIELDS))
    )
    missing = latest_by_key(archived, ["id"], ["archive_id"]).join(
        accounts.select("id"), "id", "left_anti"
    )
    return accounts.unionByName(curate_accounts(missing, as_of, keep=()))


def restore_documents(documents: DataFrame, backup: DataFrame) -> DataFrame:
    """Append the latest backup row for each `doc_id` missing from `documents`, flagged with `is_restored`."""
    valid_backup = backup.filter("doc_id IS NOT NULL").select(
        "line_id", *DOCUMENT_COLUMNS
    )
    missing = latest_by_key(valid_backup, ["doc_id"], ["line_id"]).join(
        documents.select("doc_id"), "doc_id", "left_anti"
    )
    return documents.selectExpr(*DOCUMENT_COLUMNS, "false AS is_restored").union(
        missing.selectExpr(*DOCUMENT_COLUMNS, "true AS is_restored")
    )


def compact_documents(documents: DataFrame) -> DataFrame:
    """Keep the latest document per email, with the row count in `copies`. Null emails are not deduplicated."""
    keyed = documents.withColumn("_alone", F.expr("if(email IS NULL, doc_id, NULL)"))
    return latest_by_key(
        keyed, ["email", "_alone"], ["doc_id"], count_as="copies"
    ).drop("_alone")


def refresh_ages(accounts: DataFrame, as_of: date | None) -> DataFrame:
    """Recompute each account's `age` from its birthday."""
    return accounts.withColumn("age", derived_columns(as_of)["age"])


def find_skipped_documents(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the analytics documents missed by a consumer that reads only the first document of each message.

    `account_missing` flags ids that are not in the accounts table and were never read by that consumer.
    """
    parsed = parse_profiles(
        messages.withColumn("first_line", first_document_line()), "id", *DOCUMENT_FIELDS
    )
    profiles = checkpoint_reliably(
        parsed.withColumn("was_skipped", F.expr("line_no > first_line")).drop(
            "first_line"
        )
    )
    missing_accounts = (
        filter_with_account_id(profiles)
        .select("id", "was_skipped")
        .union(accounts.select("id", F.lit(False)))
        .groupBy("id")
        .agg(F.every("was_skipped").alias("account_missing"))
        .filter("account_missing")
    )
    skipped = profiles_to_documents(
        profiles.filter("was_skipped"), keep=(*POSITION_COLUMNS, "id")
    )
    return join_lookup(skipped, missing_accounts, "id", "left").fillna(
        {"account_missing": False}
    )


def detect_account_changes(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare each account's latest profile with the accounts table, returning the change type and changed columns."""
    compared_columns = sorted(name for name in ACCOUNT_FIELDS if name != "id")
    incoming = pseudonymise(current_profiles(parse_profiles(messages, *ACCOUNT_FIELDS)))
    stored = accounts.select("id", F.struct(*compared_columns).alias("stored"))
    changed_columns_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        incoming.join(stored, "id", "left")
        .withColumn(
            "changed_columns",
            F.expr(f"if(stored IS NULL, '', concat_ws(',', {changed_columns_sql}))"),
        )
        .selectExpr(
            "id",
            """CASE WHEN stored IS NULL THEN 'insert'
                    WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS change_type""",
            "changed_columns",
        )
    )


def build_account_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 account history, starting a new version whenever any of the `TRACKED_FIELDS` changes."""
    order_by = ("msg_time", *POSITION_COLUMNS)
    profiles = pseudonymise(
        filter_with_account_id(parse_profiles(messages, "id", *TRACKED_FIELDS)),
        ["email"],
    )
    deliveries = checkpoint_reliably(
        profiles.select("id", *order_by, F.struct(*TRACKED_FIELDS).alias("tracked"))
    )
    version_starts = checkpoint_reliably(
        scan_groups(
            deliveries,
            ["id"],
            order_by,
            previous=last_before(F.col("tracked")),
            later=count_after(),
        )
        .filter("NOT tracked <=> previous")
        .drop("previous")
    )
    return scan_groups(
        version_starts,
        ["id"],
        order_by,
        earlier=count_before(),
        next=first_after(F.struct("msg_time", "later")),
    ).selectExpr(
        "id",
        "earlier + 1 AS version_no",
        "tracked.*",
        "msg_time AS valid_from",
        "next.msg_time AS valid_to",
        "later - coalesce(next.later, -1) AS deliveries",
    )
