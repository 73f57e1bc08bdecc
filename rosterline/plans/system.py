"""End-to-end streaming jobs. Each processes all available input and returns results from its output stores.

`topic` accepts the same settings as a deployment's `[topic]` section, and defaults to the log in `data_dir`.
The store and checkpoint parameters are paths, and default to subfolders of `output`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.deployment import Deployment
from rosterline.operators import subjects
from rosterline.plans.defaults import AS_OF, RETENTION_DAYS, resolve_output_folder
from rosterline.sources import backups
from rosterline.sources.stores import FolderTable, publish_table
from rosterline.sources.tables import (
    MESSAGES_TABLE,
    read_table,
    stream_table,
    table_path,
)
from rosterline.streaming.upkeep import MaintainedAccounts
from rosterline.workspace import short_lived_stages


def live_deployment_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    topic: Mapping | None = None,
    accounts: str | None = None,
    collection: str | None = None,
    summaries: str | None = None,
    checkpoint: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest into both stores, apply erasures, update summaries, export the collection, and list both stores' rows."""
    folder = resolve_output_folder(spark, output, "deployment")
    paths = {"accounts": accounts, "collection": collection, "summaries": summaries}
    store_settings = {
        name: {"kind": "folder", "path": path or f"{folder}/{name}"}
        for name, path in paths.items()
    }
    settings = {
        "topic": _topic(data_dir, topic),
        "checkpoint": checkpoint or f"{folder}/checkpoint",
        "as_of": as_of,
    }
    deployment = Deployment(spark, settings | store_settings)
    account_store = deployment.open("accounts")
    document_store = deployment.open("collection")
    account_store.seed(read_table(spark, data_dir, "user_profiles"))
    document_store.seed(read_table(spark, data_dir, "user_collection"))
    deployment.start_ingest(
        stream_table(spark, data_dir, "subject_requests")
    ).awaitTermination()

    backups.write_lines(
        backups.encode_backup(document_store.read()),
        f"{folder}/exports/{uuid.uuid4().hex}",
    )
    columns = ("email", "nationality", "country")
    documents = document_store.read().selectExpr("'collection'", "NULL", *columns)
    return (
        account_store.read_columns("id", *columns)
        .selectExpr("'keyed' AS store", "id", *columns)
        .union(documents)
    )


def live_account_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    topic: Mapping | None = None,
    accounts: str | None = None,
    checkpoint: str | None = None,
    as_of: date = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest, correct and expire accounts in one table, serve access requests from it, and return the accounts."""
    folder = resolve_output_folder(spark, output, "upkeep")
    paths = accounts or f"{folder}/accounts", checkpoint or f"{folder}/checkpoint"
    store = MaintainedAccounts(spark, *paths, as_of, retention_days)
    messages = (
        Deployment(spark, {"topic": _topic(data_dir, topic)}).open("topic").subscribe()
    )
    corrections = stream_table(spark, data_dir, "profile_corrections")
    store.start(
        read_table(spark, data_dir, "user_profiles"), messages, corrections
    ).awaitTermination()

    requests = read_table(spark, data_dir, "subject_requests")
    with short_lived_stages():
        records = subjects.match_requests_to_accounts(
            store.read(), requests, subjects.ACCESS, costly=True
        )
        export = FolderTable(spark, f"{folder}/export", records.schema)
        export.rewrite(records)
    publish_table(
        subjects.get_unmatched_requests(requests, subjects.ACCESS, export.read()),
        f"{folder}/unmatched",
    )
    request_counts = (
        export.read()
        .groupBy("id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    columns = (
        "id",
        "first",
        "last",
        "email",
        "phone",
        "birthday",
        "city",
        "state",
        "country",
        "inscription",
    )
    accounts_with_counts = store.read(columns).join(request_counts, "id", "left")
    return accounts_with_counts.select(
        *columns, F.zeroifnull("requests").alias("access_requests")
    )


def _topic(data_dir: str, topic: Mapping | None) -> Mapping:
    return topic or {"kind": "folder", "path": table_path(data_dir, MESSAGES_TABLE)}
