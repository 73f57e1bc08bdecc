"""A live deployment whose topic, stores and checkpoint location are configured in a TOML file.

    checkpoint = "hdfs:///rosterline/checkpoint"
    every = "10 seconds"

    [topic]
    kind = "kafka"
    servers = "broker:9092"

    [accounts]
    kind = "folder"
    path = "hdfs:///rosterline/accounts"

Each section's `kind` selects a backend from `_BACKENDS`. Its other keys are passed as keyword arguments.
"""

from __future__ import annotations

import tomllib
import uuid
from collections.abc import Mapping
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators import summaries
from rosterline.operators.messages import as_single_documents
from rosterline.operators.protection import registered_within
from rosterline.operators.rectification import rectify, rectify_documents
from rosterline.operators.subjects import ERASURE, get_hashed_requests
from rosterline.sources.connectors import (
    ConsoleSink,
    cassandra_accounts,
    mongodb_collection,
)
from rosterline.sources.stores import (
    PURGE_FLAG_COLUMN,
    RETAINED_VERSIONS,
    FolderTable,
    account_table,
    collection_table,
    record_table,
)
from rosterline.sources.tables import LiveFolder
from rosterline.sources.topics import EARLIEST, FolderTopic, KafkaTopic
from rosterline.streaming.batches import Batch
from rosterline.streaming.dedup import drop_resent
from rosterline.streaming.erasure import SuppressionList, start_ingest_with_erasure
from rosterline.streaming.ingest import (
    Feed,
    build_account_feed,
    collection_feed,
    build_preview_feed,
)
from rosterline.streaming.producer import start_publishing
from rosterline.workspace import short_lived_stages, stage

_SUMMARY_KEYS = ("dimension", "label")
_SUMMARY_SCHEMA = f"dimension STRING, label STRING, {summaries.TOTALS_SCHEMA}"
_BACKENDS = {
    "topic": {"folder": FolderTopic, "kafka": KafkaTopic},
    "accounts": {"folder": account_table, "cassandra": cassandra_accounts},
    "collection": {"folder": collection_table, "mongodb": mongodb_collection},
    "preview": {
        "folder": record_table,
        "console": lambda spark, **settings: ConsoleSink(**settings),
    },
    "summaries": {
        "folder": lambda spark, path: FolderTable(spark, path, _SUMMARY_SCHEMA)
    },
    "suppressed": {"folder": SuppressionList},
}
_OTHER_SETTINGS = ("checkpoint", "every", "start", "as_of", "packed", "drop_resent")


class Deployment:
    """Runs the producer, ingest, dashboard and privacy operations for one configured topic and its stores."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        unknown = sorted(set(settings) - {*_BACKENDS, *_OTHER_SETTINGS})
        if unknown:
            raise ValueError(f"unknown settings: {unknown}")
        self.spark = spark
        self.settings = settings

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Deployment:
        return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def start_publishing(self, responses: DataFrame) -> StreamingQuery:
        """Publish a stream of API responses to the topic, resuming from the checkpoint."""
        return start_publishing(
            responses,
            self.open("topic"),
            self._checkpoint("publish"),
            self.settings.get("every"),
        )

    def start_ingest(self, requests: DataFrame | None = None) -> StreamingQuery:
        """Stream the topic into whichever of the `accounts`, `collection` and `preview` sinks are configured.

        Erased subjects are suppressed, streamed erasure `requests` are applied on arrival, and `summaries` stay in
        sync with the collection. Ages are computed as of the day each batch runs unless `as_of` is set.
        `drop_resent = true` deduplicates retried messages, and `packed = false` reads each message as one document.
        """
        feeds = self._feeds()
        suppression_list = self._suppressed()
        messages = self.open("topic").subscribe(self.settings.get("start", EARLIEST))
        if self.settings.get("drop_resent", False):
            messages = drop_resent(messages)
        if not self.settings.get("packed", True):
            messages = as_single_documents(messages)
        if "accounts" in self.settings:
            self.open("accounts").create()
            suppression_list.seed(self.open("accounts").read())
        stream_args = self._checkpoint("ingest"), self.settings.get("every")
        return start_ingest_with_erasure(
            messages,
            requests,
            feeds,
            suppression_list,
            *stream_args,
            after_batch=self._summarise,
        )

    def tables(self, data_dir: str) -> LiveFolder:
        """Return a data directory argument that makes any job read this deployment's topic and stores."""
        sections = {"user_profiles": "accounts", "user_collection": "collection"}
        stores = {
            table: self.open(section)
            for table, section in sections.items()
            if section in self.settings
        }
        return LiveFolder(data_dir, self.open("topic"), stores)

    def dashboard(self) -> DataFrame:
        """Compute the four dashboard charts from the current state of the collection."""
        return summaries.with_panel_sort_order(
            summaries.build_chart_points(
                summaries.aggregate_panel_totals(self.open("collection").read())
            )
        )

    def erase(self, requests: DataFrame) -> list[str]:
        """Apply erasure requests to the stores, which must be folder-backed, and to future ingest. Stop ingest first.

        Returns the superseded directories from earlier runs. They still hold erased rows; the caller must delete them.
        """
        suppression_list = self._suppressed()
        accounts = self._folder("accounts").read()
        with short_lived_stages():
            suppression_list.add(
                get_hashed_requests(requests, ERASURE), accounts, uuid.uuid4().hex
            )
            # Apply the full suppression list in case an earlier call was interrupted between stores.
            superseded_paths = suppression_list.erase(
                suppression_list.entries(), self._feeds()
            )
        self._summarise()
        return superseded_paths

    def rectify(self, corrections: DataFrame) -> list[str]:
        """Apply corrections to the accounts table and collection. See `erase` for preconditions and return value."""
        accounts = self._folder("accounts")
        suppression_list = self._suppressed()
        superseded_paths = []
        with short_lived_stages():
            # Rewrite the accounts table last, because documents are matched to accounts by their old emails.
            if (
                "collection" in self.settings
                and "email" in (documents := self._folder("collection")).schema.names
            ):
                superseded_paths += documents.rewrite(
                    rectify_documents(documents.read(), accounts.read(), corrections)
                )
            corrected = stage(
                rectify(accounts.read(), corrections, self.settings.get("as_of"))
            )
            suppression_list.seed(accounts.read())
            suppression_list.remember(corrected.filter("is_corrected"))
            superseded_paths += accounts.rewrite(corrected)
        self._summarise()
        return superseded_paths

    def expire(self, days: int) -> list[str]:
        """Delete accounts registered more than `days` days ago. See `erase` for preconditions and return value."""
        accounts = self._folder("accounts")
        is_retained = registered_within(
            days, self.settings.get("as_of") or date.today()
        )
        with short_lived_stages():
            expired = stage(
                accounts.read()
                .filter(~is_retained)
                .select("id", F.lit(True).alias(PURGE_FLAG_COLUMN))
            )
            return accounts.delete(
                lambda df: df.join(expired, "id", "left").fillna(
                    {PURGE_FLAG_COLUMN: False}
                ),
                expired,
            )

    def superseded(self) -> list[str]:
        """List every store's superseded directories. They may still contain erased rows or pre-correction values."""
        stores = (
            self.open(section) for section in _BACKENDS if section in self.settings
        )
        return [
            path
            for store in stores
            if isinstance(store, FolderTable)
            for path in store.superseded()
        ]

    def open(self, section: str):
        """Instantiate the topic or store configured in `section`."""
        settings = dict(self.settings.get(section, {}))
        kind = settings.pop("kind", None)
        if kind not in _BACKENDS[section]:
            raise ValueError(
                f"[{section}] needs a kind, one of {list(_BACKENDS[section])}"
            )
        return _BACKENDS[section][kind](self.spark, **settings)

    def _feeds(self) -> list[Feed]:
        as_of = self.settings.get("as_of")
        factories = {
            "accounts": lambda sink: build_account_feed(sink, as_of),
            "collection": collection_feed,
            "preview": lambda sink: build_preview_feed(sink, as_of),
        }
        feeds = [
            factory(self.open(section))
            for section, factory in factories.items()
            if section in self.settings
        ]
        if not feeds:
            raise ValueError(f"ingest needs at least one of {list(factories)}")
        return feeds

    def _summarise(self, batch: Batch | None = None, append_only: bool = False) -> None:
        """Update totals by nationality and country: incrementally for an append-only batch, otherwise in full."""
        if "summaries" not in self.settings:
            return

        def compute_totals(documents: DataFrame) -> DataFrame:
            return summaries.aggregate_age_totals(
                summaries.unpivot_dimensions(documents, ["nationality", "country"]),
                *_SUMMARY_KEYS,
            )

        summary_table = self.open("summaries")
        collection = self._folder("collection")
        if append_only and summary_table.batch_count():
            totals = summaries.merge_totals(
                summary_table.read(),
                compute_totals(collection.read_batch(batch.label)),
                _SUMMARY_KEYS,
            )
        else:
            totals = compute_totals(collection.read())
        summary_table.replace(totals, batch and batch.label)
        summary_table.purge(RETAINED_VERSIONS)

    def _suppressed(self) -> SuppressionList:
        if "suppressed" in self.settings:
            return self.open("suppressed")
        return SuppressionList(self.spark, self._checkpoint("suppressed"))

    def _folder(self, section: str) -> FolderTable:
        if not isinstance(store := self.open(section), FolderTable):
            raise ValueError(
                f"[{section}] must be a folder for this; a Spark connector cannot delete rows"
            )
        return store

    def _checkpoint(self, query_name: str) -> str:
        if "checkpoint" not in self.settings:
            raise ValueError("a stream needs the setting `checkpoint`")
        return f"{self.settings['checkpoint']}/{query_name}"
