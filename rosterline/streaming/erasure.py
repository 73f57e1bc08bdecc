"""Ingest that permanently enforces erasure requests, regardless of the order in which requests and profiles arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators.messages import parse_profiles
from rosterline.operators.profiles import (
    profiles_to_documents,
    pseudonymise,
    filter_with_account_id,
)
from rosterline.operators.sieve import BloomFilter, bloom_semi_join
from rosterline.operators.skew import join_lookups, will_be_broadcast
from rosterline.operators.subjects import ERASURE, filter_requests_by_kind
from rosterline.sources.connectors import ConnectorTable
from rosterline.sources.stores import PURGE_FLAG_COLUMN, FolderTable, KeyedTable
from rosterline.streaming.batches import Batch, start_foreach_batch
from rosterline.streaming.ingest import COLLECTION, Feed
from rosterline.workspace import cached, short_lived_stages, stage

# SQL expressions that build each kind of suppression list entry from an `id`, a hashed `email` or a `doc_id`.
_ERASED_ACCOUNT_KEY = "'account:' || id"
_ERASED_ADDRESS_KEY = "'address:' || email"
_ERASED_DOCUMENT_KEY = "'document:' || doc_id"
_REQUESTED_ID_KEY = "'id:' || id"
_REQUESTED_EMAIL_KEY = "'email:' || email"
_ADDRESS_KEY_FROM_RAW_EMAIL = "'address:' || sha2(email, 256)"

# A stored link is a hashed email and an id, neither of which compresses.
_LINK_BYTES = 100


class SuppressionList:
    """Tracks erased data subjects and the further erasures a request would cascade to. Stores no raw emails.

    A request for an id erases that account, and the documents with any address that the account ever uses.
    A request for an email erases the documents with that address, and every account that ever uses it.
    Erasing an account also erases the documents created from its profiles.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(spark, f"{path}/entries", "entry STRING", ["entry"])
        self._links = KeyedTable(
            spark, f"{path}/links", "entry STRING, implied STRING", ["entry", "implied"]
        )
        self._documents = KeyedTable(
            spark, f"{path}/documents", "id STRING, doc_id STRING", ["id", "doc_id"]
        )

    def entries(self) -> DataFrame:
        return self._entries.read()

    def seed(self, accounts: DataFrame) -> None:
        """Backfill the id-email links of accounts stored before the suppression list existed."""
        self._links.seed_in_buckets(_links(accounts), _LINK_BYTES)

    def remember(self, accounts: DataFrame, batch_label: str | None = None) -> None:
        """Record the link between each `id` and its hashed `email`. Duplicate pairs only cost storage."""
        self._links.write(_links(accounts), batch_label)

    def remember_documents(self, profiles: DataFrame, batch_label: str) -> None:
        self._documents.write(
            profiles_to_documents(filter_with_account_id(profiles), keep=["id"]),
            batch_label,
        )

    def add(
        self, subjects: DataFrame, accounts: DataFrame, batch_label: str
    ) -> DataFrame:
        """Add the entries implied by new requests and newly seen accounts, both given as `id` and hashed `email`.

        Return the entries that this batch added, even when it is replayed.
        """
        key_exprs = ", ".join(
            [
                _ERASED_ACCOUNT_KEY,
                _REQUESTED_ID_KEY,
                _ERASED_ADDRESS_KEY,
                _REQUESTED_EMAIL_KEY,
            ]
        )
        requested_entries = subjects.selectExpr(
            f"explode(array({key_exprs})) AS entry"
        ).dropna()
        links = _links(accounts)
        active_entries = stage(self._entries.read(only=links).union(requested_entries))
        matched_links = bloom_semi_join(links, active_entries, "entry")
        if not subjects.isEmpty():
            matched_links = matched_links.union(
                self._links.read(only=requested_entries)
            )
        candidate_entries = stage(
            requested_entries.union(matched_links.select("implied")).distinct()
        )
        self._entries.write(
            candidate_entries.join(
                self._entries.read(only=candidate_entries), "entry", "left_anti"
            ),
            batch_label,
        )
        return self._entries.read_batch(batch_label)

    def erase(self, entries: DataFrame, feeds: Sequence[Feed]) -> list[str]:
        """Delete rows matching `entries` from the feeds' sinks. Return what `FolderTable.purge` could not remove."""
        accounts = entries.filter("entry LIKE 'account:%'").selectExpr(
            "substr(entry, instr(entry, ':') + 1) AS id"
        )
        entries = stage(
            entries.union(
                self._documents.read(only=accounts)
                .selectExpr(_ERASED_DOCUMENT_KEY)
                .distinct()
            )
        )
        bloom_filter = _build_bloom_filter_if_large(entries)
        unpurged = []
        for feed in feeds:
            if isinstance(feed.sink, ConnectorTable):
                raise ValueError(
                    "a Spark connector cannot delete rows; erase them in the database itself"
                )
            if isinstance(feed.sink, FolderTable):
                address_key_exprs = (
                    [_ADDRESS_KEY_FROM_RAW_EMAIL]
                    if "email" in feed.sink.schema.names
                    else []
                )
                key_exprs = (
                    [_ERASED_DOCUMENT_KEY, *address_key_exprs]
                    if feed.name == COLLECTION
                    else [_ERASED_ACCOUNT_KEY]
                )
                with ExitStack() as caches:
                    flag_rows = partial(
                        _flag_suppressed,
                        entries=entries,
                        sieve=bloom_filter,
                        kinds=key_exprs,
                        caches=caches,
                    )
                    unpurged += feed.sink.delete(flag_rows)
        return unpurged

    def concerning(self, accounts: DataFrame) -> DataFrame:
        """Return the entries that suppress any of the given ids or hashed emails."""
        lookup_keys = accounts.selectExpr(
            f"explode(array({_ERASED_ACCOUNT_KEY}, {_ERASED_ADDRESS_KEY})) AS entry"
        )
        return stage(self._entries.read(only=lookup_keys))


def _links(accounts: DataFrame) -> DataFrame:
    bidirectional_expr = f"stack(2, {_REQUESTED_EMAIL_KEY}, {_ERASED_ACCOUNT_KEY}, {_REQUESTED_ID_KEY}, {_ERASED_ADDRESS_KEY})"
    return (
        accounts.select("id", "email")
        .dropna()
        .selectExpr(f"{bidirectional_expr} AS (entry, implied)")
    )


def _build_bloom_filter_if_large(entries: DataFrame) -> BloomFilter | None:
    return (
        None
        if will_be_broadcast(_to_suppression_lookup(entries, "entry"))
        else BloomFilter.of(entries, "entry").staged()
    )


def _to_suppression_lookup(entries: DataFrame, key_column: str) -> DataFrame:
    return entries.selectExpr(
        f"entry AS {key_column}", f"true AS {key_column}_is_listed"
    )


def _flag_suppressed(
    rows: DataFrame,
    entries: DataFrame,
    sieve: BloomFilter | None,
    kinds: Sequence[str],
    caches: ExitStack,
) -> DataFrame:
    """Add `PURGE_FLAG_COLUMN`, which is true if any key expression in `kinds` matches one of the entries.

    Given `sieve`, a Bloom filter of the entries, only possible matches are shuffled for the join. Each key expression
    rescans those rows to detect hot keys, so with several expressions they are cached until `caches` is closed.
    """
    if sieve is None:
        return _flag_suppressed_by_join(rows, entries, kinds)
    candidates, non_matches = sieve.split(rows, *map(F.expr, kinds))
    if len(kinds) > 1:
        # Cache instead of staging, which would write erased subjects' raw emails to the shared directory.
        candidates = caches.enter_context(cached(candidates))
    return _flag_suppressed_by_join(candidates, entries, kinds).union(
        non_matches.withColumn(PURGE_FLAG_COLUMN, F.lit(False))
    )


def _flag_suppressed_by_join(
    rows: DataFrame, entries: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    join_keys = {
        f"_entry{index}": F.expr(key_expr) for index, key_expr in enumerate(kinds)
    }
    lookups = {name: _to_suppression_lookup(entries, name) for name in join_keys}
    is_suppressed = F.coalesce(
        *(f"{name}_is_listed" for name in join_keys), F.lit(False)
    )
    return join_lookups(rows.withColumns(join_keys), lookups, "left").select(
        *rows.columns, is_suppressed.alias(PURGE_FLAG_COLUMN)
    )


def start_ingest_with_erasure(
    messages: DataFrame,
    requests: DataFrame | None,
    feeds: Sequence[Feed],
    suppression_list: SuppressionList,
    checkpoint: str,
    every: str | None = None,
    after_batch: Callable[[Batch, bool], None] = lambda batch, is_new_append: None,
) -> StreamingQuery:
    """Like `start_ingest`, but filter out erased subjects and delete stored rows as erasure `requests` arrive.

    Every step is guarded by the batch label or is idempotent, so an interrupted batch is completed on restart.
    `after_batch` receives the batch and a flag that is true if it was append-only and written for the first time.
    """
    fields = dict.fromkeys(
        ["id", "email", *(field for feed in feeds for field in feed.fields)]
    )
    stream = parse_profiles(messages, *fields).withColumn("is_request", F.lit(False))
    if requests is not None:
        erasures = filter_requests_by_kind(requests, ERASURE).selectExpr(
            "id", "email", "true AS is_request"
        )
        stream = stream.unionByName(erasures, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with short_lived_stages(), cached(batch_df), ExitStack() as caches:
            profiles = batch_df.filter("NOT is_request")
            accounts = stage(
                pseudonymise(profiles.select("id", "email").distinct(), ["email"])
            )
            subjects = stage(
                pseudonymise(
                    batch_df.filter("is_request").select("id", "email"), ["email"]
                )
            )
            new_entries = suppression_list.add(subjects, accounts, batch.label)
            if has_erasures := not new_entries.isEmpty():
                suppression_list.erase(new_entries, feeds)

            matching_entries = suppression_list.concerning(accounts)
            write_results = []
            bloom_filter = _build_bloom_filter_if_large(matching_entries)
            for feed in feeds:
                key_exprs = (
                    [_ERASED_ACCOUNT_KEY, _ADDRESS_KEY_FROM_RAW_EMAIL]
                    if feed.name == COLLECTION
                    else [_ERASED_ACCOUNT_KEY]
                )
                allowed_profiles = _flag_suppressed(
                    profiles, matching_entries, bloom_filter, key_exprs, caches
                ).filter(f"NOT {PURGE_FLAG_COLUMN}")
                if feed.name == COLLECTION:
                    suppression_list.remember_documents(allowed_profiles, batch.label)
                write_results.append(
                    feed.sink.write(feed.shape(allowed_profiles), batch.label)
                )
            suppression_list.remember(accounts, batch.label)
            after_batch(batch, all(write_results) and not has_erasures)

    for feed in feeds:
        feed.sink.create()
    return start_foreach_batch(stream, process_batch, checkpoint, every)
