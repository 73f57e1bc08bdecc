"""Store maintenance jobs: backups, repairs, compaction and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import maintenance
from rosterline.plans.defaults import AS_OF, resolve_output_folder
from rosterline.schemas import (
    DOCUMENT_COLUMNS,
    DOCUMENT_FIELD_SCHEMA,
    DOCUMENT_FIELDS,
    POSITION_COLUMNS,
)
from rosterline.sources import backups
from rosterline.sources.stores import FolderTable, publish_table
from rosterline.sources.tables import read_messages, read_table
from rosterline.workspace import cached


def collection_scan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the full collection to a new folder as JSON Lines, then read back and return the export."""
    folder = resolve_output_folder(spark, output, "export")
    backups.write_lines(
        backups.encode_backup(read_table(spark, data_dir, "user_collection")), folder
    )
    return backups.parse_backup(backups.read_lines(spark, folder)).select(
        *DOCUMENT_COLUMNS
    )


def collection_projected_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fields: str = DOCUMENT_FIELD_SCHEMA,
) -> DataFrame:
    """Write the backup as JSON Lines files and read only `fields` from each well-formed document."""
    folder = resolve_output_folder(spark, output, "backup")
    backups.write_lines(read_table(spark, data_dir, "collection_dump"), folder)
    return backups.project_backup(backups.read_lines(spark, folder), fields)


def collection_restore(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the collection with missing documents restored from the backup, and quarantine invalid lines."""
    folder = resolve_output_folder(spark, output, "restore")
    documents = read_table(spark, data_dir, "user_collection")
    parsed = backups.parse_backup(read_table(spark, data_dir, "collection_dump"))
    with cached(
        parsed.withColumn("doc", F.expr("if(doc_id IS NULL, doc, NULL)"))
    ) as backup:
        publish_table(
            backup.filter("doc_id IS NULL").select("line_id", "doc"),
            f"{folder}/unusable",
        )
        return publish_table(
            maintenance.restore_documents(documents, backup), f"{folder}/collection"
        )


def collection_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the collection deduplicated by email, keeping the latest document and the original document count."""
    compacted = maintenance.compact_documents(
        read_table(spark, data_dir, "user_collection")
    )
    return publish_table(compacted, resolve_output_folder(spark, output, "collection"))


def archive_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the accounts table backfilled from the archive. Existing rows are newer and take precedence."""
    accounts = read_table(spark, data_dir, "user_profiles")
    archive = read_table(spark, data_dir, "profile_archive")
    merged = maintenance.backfill_accounts(accounts, archive, as_of)
    return publish_table(merged, resolve_output_folder(spark, output, "accounts"))


def refresh_stored_ages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the accounts table with ages recomputed for `as_of`, and return each account's old and new age."""
    accounts = read_table(spark, data_dir, "user_profiles")
    refreshed = maintenance.refresh_ages(
        accounts.withColumn("old_age", F.col("age")), as_of
    )
    publish_table(
        refreshed.drop("old_age"), resolve_output_folder(spark, output, "accounts")
    )
    return refreshed.selectExpr(
        "id", "old_age", "age", "NOT age <=> old_age AS is_changed"
    )


def recover_skipped_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append to a collection the profiles skipped by a consumer that parsed only each message's first document.

    Reruns are idempotent: profiles already recovered into the same folder are not appended again.
    """
    accounts = read_table(spark, data_dir, "user_profiles")
    skipped = maintenance.find_skipped_documents(
        read_messages(spark, data_dir), accounts
    )
    recovered = FolderTable(
        spark, resolve_output_folder(spark, output, "recovered"), skipped.schema
    )
    if recovered.batch_count():
        skipped = skipped.join(
            recovered.read().select(*POSITION_COLUMNS),
            list(POSITION_COLUMNS),
            "left_anti",
        )
    recovered.write(skipped)
    return recovered.read().select(
        *POSITION_COLUMNS, "id", *DOCUMENT_FIELDS, "account_missing"
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account on the topic as an insert, update or no-op, and report what changed."""
    return maintenance.detect_account_changes(
        read_messages(spark, data_dir), read_table(spark, data_dir, "user_profiles")
    )


def profile_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's timestamped history of nationality, location and email, which upserts overwrite."""
    return maintenance.build_account_history(read_messages(spark, data_dir))
