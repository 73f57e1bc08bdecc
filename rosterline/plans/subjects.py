"""Data subject request jobs: access, rectification, objection, and erasure from every store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import erasure, holdings, rectification, subjects
from rosterline.operators.protection import registered_within
from rosterline.plans.defaults import AS_OF, RETENTION_DAYS, resolve_output_folder
from rosterline.schemas import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, MESSAGE_KEY
from rosterline.sources.stores import FolderTable, account_table, publish_table
from rosterline.sources.tables import (
    open_message_topic,
    read_messages,
    read_table,
    stream_table,
)
from rosterline.streaming.erasure import SuppressionList, start_ingest_with_erasure
from rosterline.streaming.ingest import build_account_feed
from rosterline.workspace import short_lived_stages, stage


def subject_access(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the account records matching each access request, and write unmatched requests separately."""
    folder = resolve_output_folder(spark, output, "access")
    requests = read_table(spark, data_dir, "subject_requests")
    records = subjects.match_requests_to_accounts(
        read_table(spark, data_dir, "user_profiles"), requests, subjects.ACCESS
    )
    export = publish_table(records, f"{folder}/export")
    publish_table(
        subjects.get_unmatched_requests(requests, subjects.ACCESS, export),
        f"{folder}/unmatched",
    )
    return export


def subject_rectification(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the accounts table with each field's latest correction applied and derived columns recomputed."""
    accounts = read_table(spark, data_dir, "user_profiles")
    corrected = rectification.rectify(
        accounts, read_table(spark, data_dir, "profile_corrections"), as_of
    )
    return publish_table(
        corrected.select(*ACCOUNT_COLUMNS),
        resolve_output_folder(spark, output, "accounts"),
    )


def collection_rectification(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the collection with corrected emails and countries, flagging documents with an ambiguous account match."""
    corrected = rectification.rectify_documents(
        read_table(spark, data_dir, "user_collection"),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "profile_corrections"),
    )
    return publish_table(corrected, resolve_output_folder(spark, output, "collection"))


def subject_objection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts eligible for analysis, excluding those that match an objection to processing."""
    accounts = read_table(spark, data_dir, "user_profiles")
    return subjects.exclude_subjects(
        accounts, read_table(spark, data_dir, "subject_requests"), subjects.OBJECTION
    )


def subject_erasure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the accounts table into a working store and erase the requested accounts from all of its files."""
    store = FolderTable(
        spark, resolve_output_folder(spark, output, "accounts"), ACCOUNT_SCHEMA
    )
    store.seed(read_table(spark, data_dir, "user_profiles"))
    store.rewrite(
        subjects.exclude_subjects(
            store.read(), read_table(spark, data_dir, "subject_requests")
        )
    )
    return store.read()


def collection_erasure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the collection without erased subjects, looking up their emails in the accounts table when needed."""
    remaining = erasure.erase_documents(
        read_table(spark, data_dir, "user_collection"),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "subject_requests"),
    )
    return publish_table(remaining, resolve_output_folder(spark, output, "collection"))


def archive_erasure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the archive without erased subjects so backfills cannot restore them, and list the remaining records."""
    archive = read_table(spark, data_dir, "profile_archive")
    accounts = read_table(spark, data_dir, "user_profiles")
    remaining = erasure.erase_archive(
        archive, accounts, read_table(spark, data_dir, "subject_requests")
    )
    return publish_table(
        remaining, resolve_output_folder(spark, output, "archive")
    ).selectExpr("archive_id", "login.uuid AS id", "email")


def message_log_erasure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the message log with erased subjects removed from the payloads, and return a per-message report.

    Keys, offsets, timestamps and all other profiles are preserved, so the cleaned log can still be replayed.
    """
    messages = read_messages(spark, data_dir)
    requests = read_table(spark, data_dir, "subject_requests")
    edits = erasure.plan_message_edits(
        messages, subjects.get_hashed_requests(requests, subjects.ERASURE)
    )
    cleaned = stage(erasure.apply_message_edits(messages, edits))
    publish_table(
        cleaned.select(*messages.columns), resolve_output_folder(spark, output, "log")
    )
    return cleaned.selectExpr(
        *MESSAGE_KEY, *erasure.EDIT_COUNT_COLUMNS, "string(msg_value) AS payload"
    )


def erasure_across_stores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply erasure requests to working copies of all six profile stores, verify the result, and return a receipt.

    Erasure targets are resolved from the immutable input tables, so an interrupted run is safe to retry.
    """
    folder = resolve_output_folder(spark, output, "erasure")
    tables = {name: read_table(spark, data_dir, name) for name in holdings.STORES}
    stores = {
        name: FolderTable(spark, f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }
    requests = subjects.get_hashed_requests(
        read_table(spark, data_dir, "subject_requests"), subjects.ERASURE
    )
    with short_lived_stages():
        requests, records = stage(requests), stage(
            holdings.collect_store_records(tables)
        )
        erasure_targets = stage(holdings.resolve_erasure_targets(requests, records))
        for name, store in stores.items():
            store.seed(tables[name])
            store.rewrite(holdings.without_erased(name, store.read(), erasure_targets))
        remaining = holdings.collect_store_records(
            {name: store.read() for name, store in stores.items()}
        )
        candidates = subjects.prefilter_subject_rows(
            remaining.select("id", "email"), requests
        )
        if (
            unerased_count := subjects.flag_subject_rows(candidates, requests)
            .filter("is_named")
            .count()
        ):
            raise RuntimeError(
                f"{unerased_count} records with a requested id or email are still in the stores"
            )
        return publish_table(
            holdings.build_erasure_receipt(records, erasure_targets),
            f"{folder}/receipt",
        )


def stream_erasure_suppression(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Apply erasure requests as they arrive, and prevent redelivered profiles from recreating erased accounts."""
    folder = resolve_output_folder(spark, output, "suppression")
    accounts = account_table(spark, f"{folder}/accounts")
    feeds = [build_account_feed(accounts, as_of)]
    suppression_list = SuppressionList(spark, f"{folder}/suppressed")
    messages = open_message_topic(spark, data_dir).subscribe()
    requests = stream_table(spark, data_dir, "subject_requests")
    start_ingest_with_erasure(
        messages, requests, feeds, suppression_list, f"{folder}/checkpoint"
    ).awaitTermination()
    return accounts.read().select("id", "email", "nationality", "country")


def privacy_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Erase, expire and correct accounts in one scheduled run, and return each account's outcome.

    The resulting table is published only once complete, and counts per outcome are saved as an audit record.
    """
    folder = resolve_output_folder(spark, output, "maintenance")
    outcomes = stage(
        rectification.apply_privacy_rules(
            read_table(spark, data_dir, "user_profiles"),
            read_table(spark, data_dir, "subject_requests"),
            read_table(spark, data_dir, "profile_corrections"),
            registered_within(retention_days, as_of),
            as_of,
        )
    )
    publish_table(
        outcomes.filter("outcome IN ('corrected', 'kept')").select(*ACCOUNT_COLUMNS),
        f"{folder}/accounts",
    )
    counts = outcomes.groupBy("outcome").agg(F.count("*").alias("accounts"))
    publish_table(counts.withColumn("as_of", F.lit(as_of)), f"{folder}/audit")
    return outcomes.select("id", "outcome", "last", "city", "country")


def subject_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each request's data subject in every store, including the raw stores."""
    return subjects.count_subject_records(
        read_table(spark, data_dir, "subject_requests"),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "user_collection"),
        read_table(spark, data_dir, "profile_archive"),
        read_messages(spark, data_dir),
    )


def request_deadline_report(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, deadline_days: int = 30
) -> DataFrame:
    """Report open and overdue request counts and median days to close, by month and request kind."""
    return subjects.response_times(
        read_table(spark, data_dir, "subject_requests"), as_of, timedelta(deadline_days)
    )
