"""Parquet-backed tables with atomic append, upsert and replace operations.

Every write has a batch label, and writes are idempotent per label. This turns
Structured Streaming's at-least-once replay into exactly-once results.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterline.operators.ordered import latest_by_key
from rosterline.operators.sieve import bloom_semi_join
from rosterline.operators.skew import will_be_broadcast
from rosterline.schemas import (
    ACCOUNT_SCHEMA,
    DOCUMENT_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from rosterline.session import BUCKET_BYTES, get_tuning_setting
from rosterline.sources.files import Folder

BATCH_COLUMN = "batch"
TOMBSTONE_COLUMN = "is_deleted"
# Column that flags the rows for `FolderTable.delete` to remove.
PURGE_FLAG_COLUMN = "is_doomed"
# Batch label of a table's initial load.
SEED_BATCH = "seed"
# Routine cleanup retains the previous version for in-flight readers.
RETAINED_VERSIONS = 2
MAX_BATCHES = 16

_DEFINITION_FILE = "_table.json"
_COMPACTED_BATCH_PREFIX = f"{BATCH_COLUMN}=~"
_COMPACTION_MANIFEST_FILE = "_merge.json"
_BUCKET_COLUMN = "bucket"
_MAX_BUCKETS = 1 << 14

logger = logging.getLogger(__name__)


class Sink(Protocol):
    """A target for streaming writes."""

    def create(self) -> None:
        """Create the target if it does not exist."""

    def write(self, df: DataFrame, batch: str) -> bool:
        """Write one labelled batch. Return False, without evaluating `df`, if it was already committed."""


def make_batch_folder_name(label: str | None) -> str:
    """Return the folder name for a batch, generating a unique label if none is given."""
    if label is None:
        label = uuid.uuid4().hex
    if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
        raise ValueError(
            f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return f"{BATCH_COLUMN}={label}"


class FolderTable:
    """A table stored as plain Parquet under `<path>/version=<n>/batch=<label>`. The latest version is current.

    Small batches are periodically compacted into a bucketed batch `~<n>`, whose manifest records what it
    replaces. A *piece* is either an uncompacted batch or one bucket of a compacted batch. Each batch and version
    is committed by a single rename, so readers never see partial writes. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._folder = Folder(spark, path)
        self._definition = {"schema": self.schema.toDDL()}

    def create(self) -> None:
        """Create the table with its declared schema, or validate the schema if the table already exists."""
        if not self._check_existing():
            with self._next_version():
                pass

    def holds(self, batch: str | None) -> bool:
        """Return whether a batch label has been committed. Compaction retains the last label of each stream."""
        if batch is None:
            return False
        name = make_batch_folder_name(batch)
        return (
            bool(self._folder.names(f"version=*/{name}"))
            or name in self._last_merge()["absorbed"]
        )

    def batch_count(self) -> int:
        """Return the number of active batches in the table."""
        return len(_get_batch_folders(self._pieces()))

    def seed(self, df: DataFrame) -> None:
        """Load the table's initial rows, unless a batch has already been written."""
        if not self._names(f"{BATCH_COLUMN}=*"):
            self.replace(df, SEED_BATCH)

    def write(self, df: DataFrame, batch: str | None = None) -> bool:
        """Append `df` in the table schema, with nulls for missing columns. Return False if already committed."""
        if self.holds(batch):
            return False
        self.create()
        if batches_to_compact := self._due_for_merging():
            # Cleanup of the files replaced by the last compaction was deferred for in-flight readers.
            self.purge(RETAINED_VERSIONS)
            self._merge(
                [
                    piece
                    for piece in self._pieces()
                    if _get_batch_folder(piece) in batches_to_compact
                ]
            )
        with self._folder.building(
            self._in_newest(make_batch_folder_name(batch))
        ) as staging_dir:
            self._save(df, staging_dir)
        return True

    def replace(self, df: DataFrame, batch: str | None = None) -> bool:
        """Write `df`, which may be derived from this table, as the next version. Return False if already committed."""
        if self.holds(batch):
            return False
        self._check_existing()
        with self._next_version() as staging_dir:
            self._save(df, f"{staging_dir}/{make_batch_folder_name(batch)}")
        return True

    def rewrite(self, df: DataFrame) -> list[str]:
        """Replace the table and `purge` previous versions. Use this when old rows must be physically deleted."""
        self.replace(df)
        return self._purge_or_warn()

    def delete(
        self, flag_rows: Callable[[DataFrame], DataFrame], only: DataFrame | None = None
    ) -> list[str]:
        """Delete rows where `flag_rows` sets `PURGE_FLAG_COLUMN` by rewriting only the affected pieces, then `purge`.

        For a keyed table, pass a DataFrame of keys as `only` to prune buckets that cannot contain them.
        """
        pieces = self._pieces() if only is None else self._pieces_that_can_hold(only)
        piece = F.regexp_extract(
            "_metadata.file_path",
            f"({BATCH_COLUMN}=[^/]+(/{_BUCKET_COLUMN}=[0-9]+)?)/[^/]+$",
            1,
        )
        flagged_df = flag_rows(self._scan(pieces).withColumn("_piece", piece)).filter(
            PURGE_FLAG_COLUMN
        )
        if pieces and (
            affected_pieces := [
                row["_piece"]
                for row in flagged_df.select("_piece").distinct().collect()
            ]
        ):
            self._merge(
                affected_pieces,
                lambda df: flag_rows(df).filter(f"NOT {PURGE_FLAG_COLUMN}"),
            )
        return self._purge_or_warn()

    def superseded(self) -> list[str]:
        """List the folders that are no longer part of the table and can be removed once they have no readers."""
        return list(map(self._folder.child, self._superseded(1)))

    def purge(self, retained_versions: int = 1) -> list[str]:
        """Delete superseded folders written by this run, keeping the latest `retained_versions` versions.

        Folders from earlier runs are never deleted. Their paths are returned for manual cleanup.
        """
        return [
            self._folder.child(name)
            for name in self._superseded(retained_versions)
            if not self._folder.discard(name)
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the result."""
        return self._scan(self._pieces())

    def read_batches(self) -> DataFrame:
        """Read all rows as stored, with their batch label in the `batch` column."""
        label = F.regexp_extract(
            "_metadata.file_path", f".*/{BATCH_COLUMN}=([^/]+)/", 1
        )
        return self._scan(self._pieces()).withColumn(BATCH_COLUMN, label)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the most recently written batch by its label, without listing or opening other batches."""
        return self._scan([make_batch_folder_name(batch)])

    def _scan(self, pieces: Iterable[str]) -> DataFrame:
        version_path = self._folder.child(self._in_newest(""))
        return self.spark.read.schema(self.schema).parquet(
            *(version_path + piece for piece in pieces)
        )

    def _save(self, df: DataFrame, name: str) -> None:
        df.to(self.schema).write.mode("append").parquet(self._folder.child(name))

    def _due_for_merging(self) -> set[str]:
        """Select batches for size-tiered compaction once the table reaches `MAX_BATCHES`.

        Take the smaller half, plus each further batch no larger than the total selected so far. A row is thus
        rewritten only when the data around it has doubled. The seed batch is excluded so that it keeps its label.
        """
        batches = _get_batch_folders(self._pieces())
        if len(batches) < MAX_BATCHES:
            return set()
        selected, total_bytes = set(), 0
        for size, batch in sorted(
            (self._size(batch), batch)
            for batch in batches - {make_batch_folder_name(SEED_BATCH)}
        ):
            if 2 * len(selected) < MAX_BATCHES or size <= total_bytes:
                selected = selected | {batch}
                total_bytes = total_bytes + size
        return selected

    def _merge(
        self,
        pieces: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._write_buckets(
            transform(self._scan(pieces)), sum(map(self._size, pieces)), pieces
        )

    def _write_buckets(
        self, df: DataFrame, size_bytes: int, pieces: Sequence[str] = ()
    ) -> None:
        """Write `df`, estimated at `size_bytes`, as a compacted batch that replaces `pieces`."""
        prev_manifest = self._last_merge()
        batches_on_disk = set(self._names(f"{BATCH_COLUMN}=*"))
        name = f"{_COMPACTED_BATCH_PREFIX}{prev_manifest['number'] + 1:010d}"
        replaced_batches = sorted(
            {
                *prev_manifest["absorbed"],
                *(piece for piece in pieces if piece == _get_batch_folder(piece)),
            }
        )
        latest_per_stream = {
            label.rpartition("-")[0]: label for label in replaced_batches
        }.values()
        df = self._in_buckets(df.to(self.schema), size_bytes)
        with self._folder.building(self._in_newest(name)) as staging_dir:
            df.write.mode("append").partitionBy(_BUCKET_COLUMN).parquet(
                self._folder.child(staging_dir)
            )
            buckets = [
                f"{name}/{bucket}"
                for bucket in self._folder.names(f"{staging_dir}/{_BUCKET_COLUMN}=*")
            ]
            manifest = {
                "number": prev_manifest["number"] + 1,
                "buckets": sorted(
                    {*prev_manifest["buckets"], *buckets}.difference(pieces)
                ),
                "absorbed": sorted(
                    batches_on_disk.intersection(replaced_batches).union(
                        latest_per_stream
                    )
                ),
            }
            self._folder.write_text(
                f"{staging_dir}/{_COMPACTION_MANIFEST_FILE}", json.dumps(manifest)
            )

    def _in_buckets(self, df: DataFrame, size_bytes: int) -> DataFrame:
        return df.withColumn(_BUCKET_COLUMN, F.lit(1))

    def _pieces_that_can_hold(self, keys: DataFrame) -> list[str]:
        return self._pieces()

    def _last_merge(self) -> dict:
        """Return the latest compaction manifest: its `number`, active `buckets` and replaced (`absorbed`) batches."""
        if compacted_batches := self._names(f"{_COMPACTED_BATCH_PREFIX}*"):
            return json.loads(
                self._folder.read_text(
                    self._in_newest(
                        f"{compacted_batches[-1]}/{_COMPACTION_MANIFEST_FILE}"
                    )
                )
            )
        return {"number": 0, "buckets": [], "absorbed": []}

    def _pieces(self) -> list[str]:
        written_batches = self._names(f"{BATCH_COLUMN}=[^~]*")
        manifest = self._last_merge()
        return [
            batch for batch in written_batches if batch not in manifest["absorbed"]
        ] + manifest["buckets"]

    def _superseded(self, retained_versions: int) -> list[str]:
        pieces = set(self._pieces())
        active_batches = _get_batch_folders(pieces).union(
            self._names(f"{_COMPACTED_BATCH_PREFIX}*")[-1:]
        )
        compacted_batches = (
            batch
            for batch in active_batches
            if batch.startswith(_COMPACTED_BATCH_PREFIX)
        )
        buckets = {
            f"{batch}/{bucket}"
            for batch in compacted_batches
            for bucket in self._names(f"{batch}/{_BUCKET_COLUMN}=*")
        }
        unreferenced = (
            set(self._names(f"{BATCH_COLUMN}=*")) - active_batches | buckets - pieces
        )
        return _list_versions(self._folder)[:-retained_versions] + sorted(
            map(self._in_newest, unreferenced)
        )

    def _purge_or_warn(self) -> list[str]:
        remaining_paths = self.purge()
        if remaining_paths:
            logger.warning(
                "Old rows remain in folders from earlier runs; remove them: %s",
                remaining_paths,
            )
        return remaining_paths

    def _in_newest(self, name: str) -> str:
        return "/".join([*_list_versions(self._folder)[-1:], name])

    def _names(self, pattern: str) -> list[str]:
        return self._folder.names(self._in_newest(pattern))

    def _size(self, name: str) -> int:
        return self._folder.size(self._in_newest(name))

    def _check_existing(self) -> bool:
        stored_definition = _read_definition(self._folder)
        if stored_definition not in (None, self._definition):
            raise ValueError(
                f"{self._folder.path} is defined as {stored_definition}, not as {self._definition}"
            )
        return stored_definition is not None

    @contextmanager
    def _next_version(self) -> Iterator[str]:
        latest_version = max(
            (int(name.partition("=")[2]) for name in _list_versions(self._folder)),
            default=0,
        )
        with self._folder.building(f"version={latest_version + 1:010d}") as staging_dir:
            self._folder.write_text(
                f"{staging_dir}/{_DEFINITION_FILE}", json.dumps(self._definition)
            )
            yield staging_dir


class KeyedTable(FolderTable):
    """A merge-on-read folder table in which the row with the highest `order` per key is current.

    Keys must be unique within a batch. Upserts are appends, so their cost scales with the batch rather than the
    table, and reads deduplicate by key. If the schema has an `is_deleted` column, a key whose latest row is a
    tombstone (`is_deleted` is true) is treated as deleted.

    Compacted rows are hash-bucketed on the first key column, with a power-of-two bucket count. With n buckets,
    hash h maps to bucket id n + (h mod n), so the id alone determines which keys a bucket can contain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys, self.order = list(keys), list(order)
        self._definition |= {"keys": self.keys, "order": self.order}

    def seed_in_buckets(self, df: DataFrame, row_bytes: int) -> None:
        """Like `seed`, but bucket the rows up front so later writes need not. `row_bytes` is the estimated row size."""
        if not self._names(f"{BATCH_COLUMN}=*"):
            self.create()
            self._write_buckets(df, df.count() * row_bytes)

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current row for each key, optionally limited to keys whose first column appears in `only`.

        `where` is pushed down to the scan. It must match a key's current row whenever it matches an earlier one.
        """
        latest_df = self.winners(only, where)
        return (
            latest_df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
            if TOMBSTONE_COLUMN in self.schema.names
            else latest_df
        )

    def read_columns(self, *columns: str) -> DataFrame:
        """Read the given columns of the current rows. Selecting after `read` would also shuffle the other columns."""
        required_columns = {*columns, *self.keys, *self.order, TOMBSTONE_COLUMN}
        schema = StructType(
            [field for field in self.schema if field.name in required_columns]
        )
        return (
            KeyedTable(self.spark, self._folder.path, schema, self.keys, self.order)
            .read()
            .select(*columns)
        )

    def winners(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Like `read`, but include tombstones."""
        pieces = self._pieces()
        where = F.lit(True) if where is None else where
        if only is not None:
            df = self._scan(self._pieces_that_can_hold(only)).filter(where)
            return (
                self._settle(bloom_semi_join(df, only, self.keys[0]))
                if pieces
                else df.limit(0)
            )
        if len(batches := _get_batch_folders(pieces)) <= 1:
            return self._scan(pieces).filter(where)

        largest_batch = max(batches, key=self._size)
        base_df = self._scan(
            piece for piece in pieces if _get_batch_folder(piece) == largest_batch
        ).filter(where)
        changes_df = self._scan(
            piece for piece in pieces if _get_batch_folder(piece) != largest_batch
        ).filter(where)
        changed_keys_df = changes_df.select(F.struct(*self.keys).alias("_changed"))
        if not will_be_broadcast(changed_keys_df):
            return self._settle(base_df.union(changes_df))
        join_condition = F.struct(*self.keys) == F.col("_changed")
        candidates_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).union(changes_df)
        return base_df.join(changed_keys_df, join_condition, "left_anti").union(
            self._settle(candidates_df)
        )

    def _settle(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        df = df.select(*self.schema.names, *extra_keys)
        return (
            latest_by_key(df, [*extra_keys, *self.keys], self.order)
            if self.order
            else df.distinct()
        )

    def _due_for_merging(self) -> set[str]:
        """Select batches for compaction, including unbucketed batches large enough to split into buckets."""
        threshold_bytes = 2 * get_tuning_setting(self.spark, BUCKET_BYTES)
        unbucketed = (
            piece for piece in self._pieces() if piece == _get_batch_folder(piece)
        )
        return super()._due_for_merging() | {
            batch for batch in unbucketed if self._size(batch) > threshold_bytes
        }

    def _in_buckets(self, df: DataFrame, size_bytes: int) -> DataFrame:
        num_buckets = (
            1
            << (size_bytes // get_tuning_setting(self.spark, BUCKET_BYTES)).bit_length()
        )
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, self._bucket(min(num_buckets, _MAX_BUCKETS))
        )
        return self._settle(
            bucketed_df.repartitionByRange(_BUCKET_COLUMN, *self.keys), _BUCKET_COLUMN
        )

    def _bucket(self, num_buckets: int) -> Column:
        return num_buckets + F.pmod(F.xxhash64(self.keys[0]), F.lit(num_buckets))

    def _pieces_that_can_hold(self, keys: DataFrame) -> list[str]:
        pieces = self._pieces()
        bucket_ids = [
            int(piece.partition(f"/{_BUCKET_COLUMN}=")[2] or 1) for piece in pieces
        ]
        if max(bucket_ids, default=1) == 1:
            return pieces
        bucket_counts = {1 << (bucket_id.bit_length() - 1) for bucket_id in bucket_ids}
        key_buckets = keys.select(self._bucket(max(bucket_counts))).distinct().collect()
        matching_ids = {
            num_buckets + bucket % num_buckets
            for (bucket,) in key_buckets
            for num_buckets in bucket_counts
        }
        return [
            piece
            for piece, bucket_id in zip(pieces, bucket_ids)
            if bucket_id in matching_ids
        ]


def _get_batch_folder(piece: str) -> str:
    return piece.partition("/")[0]


def _get_batch_folders(pieces: Iterable[str]) -> set[str]:
    return set(map(_get_batch_folder, pieces))


def _list_versions(folder: Folder) -> list[str]:
    return folder.names("version=*")


def _read_definition(folder: Folder) -> dict | None:
    versions = _list_versions(folder)
    return (
        json.loads(folder.read_text(f"{versions[-1]}/{_DEFINITION_FILE}"))
        if versions
        else None
    )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder table. Reading one as plain Parquet would include superseded rows."""
    return bool(Folder(spark, path).names(f"version=*/{_DEFINITION_FILE}"))


def open_table(spark: SparkSession, path: str) -> FolderTable:
    """Open an existing folder table using its stored schema and keys."""
    definition = _read_definition(Folder(spark, path))
    if definition is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return (KeyedTable if "keys" in definition else FolderTable)(
        spark, path, **definition
    )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the folder table at `path`, and read it back."""
    table = FolderTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def account_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed account table. Rows from the log take precedence over rows loaded without a position."""
    return KeyedTable(
        spark, path, f"{ACCOUNT_SCHEMA}, {POSITION_SCHEMA}", ["id"], POSITION_COLUMNS
    )


def record_table(spark: SparkSession, path: str) -> FolderTable:
    """Return an append-only table of account records with their log positions, one row per profile."""
    return FolderTable(spark, path, f"{POSITION_SCHEMA}, {ACCOUNT_SCHEMA}")


def collection_table(
    spark: SparkSession, path: str, minimised: bool = False
) -> FolderTable:
    """Return the append-only analytics collection. If `minimised`, it stores `email_domain` instead of `email`."""
    return FolderTable(
        spark,
        path,
        (
            DOCUMENT_SCHEMA.replace("email", "email_domain")
            if minimised
            else DOCUMENT_SCHEMA
        ),
    )
