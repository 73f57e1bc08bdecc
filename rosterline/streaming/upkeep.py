"""A keyed table that applies corrections and retention during streaming ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators.messages import parse_profiles
from rosterline.operators.ordered import latest_by_key
from rosterline.operators.profiles import (
    ACCOUNT_FIELDS,
    curate_accounts,
    current_profiles,
    pseudonymise,
    filter_with_account_id,
)
from rosterline.operators.protection import registered_within
from rosterline.operators.rectification import (
    CORRECTABLE_COLUMNS,
    CORRECTION_ORDER,
    apply_corrections,
)
from rosterline.operators.skew import estimate_size_bytes
from rosterline.schemas import (
    ACCOUNT_COLUMNS,
    ACCOUNT_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from rosterline.sources.stores import TOMBSTONE_COLUMN, PURGE_FLAG_COLUMN, KeyedTable
from rosterline.streaming.batches import (
    Batch,
    open_live_table,
    start_foreach_batch,
    upsert_live_table,
)
from rosterline.workspace import cached, short_lived_stages, stage

_SOURCE_METADATA_COLUMNS = (*POSITION_COLUMNS, "msg_time")
_CORRECTION_SCHEMA = "id STRING, field STRING, submitted_at TIMESTAMP, correction_id BIGINT, value STRING"


class MaintainedAccounts:
    """The current profile of each retained account, with corrections applied unless they predate the profile.

    An expired account becomes a tombstone that keeps only its id and position, so an older profile cannot restore it.
    The latest correction per field is pseudonymised and stored with the checkpoint for late-arriving profiles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        as_of: date,
        retention_days: int,
    ):
        schema = f"{ACCOUNT_SCHEMA}, {POSITION_SCHEMA}, msg_time TIMESTAMP, {TOMBSTONE_COLUMN} BOOLEAN"
        self._table = open_live_table(spark, path, schema, ["id"])
        self._fixes = KeyedTable(
            spark,
            f"{checkpoint}/fixes",
            _CORRECTION_SCHEMA,
            ["id", "field"],
            CORRECTION_ORDER,
        )
        self._checkpoint, self._as_of = checkpoint, as_of
        self._is_retained = registered_within(retention_days, as_of)

    def read(self, columns: Sequence[str] = ACCOUNT_COLUMNS) -> DataFrame:
        return self._table.read_columns(*columns)

    def start(
        self,
        accounts: DataFrame,
        messages: DataFrame,
        corrections: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Seed `accounts` on the first run, expire rows that aged out since the last run, and consume both streams."""
        if (
            self._table.batch_count()
            and not self._table.read().filter(~self._is_retained).isEmpty()
        ):
            self._table.rewrite(self._expire(self._table.winners()))
        self._table.seed(accounts.filter(self._is_retained))
        field_updates = pseudonymise(corrections).withColumnRenamed("profile_id", "id")
        field_updates = field_updates.unpivot(
            ["id", *CORRECTION_ORDER], list(CORRECTABLE_COLUMNS), "field", "value"
        )
        profiles = parse_profiles(messages, *ACCOUNT_FIELDS)
        events = profiles.unionByName(
            field_updates.filter("value IS NOT NULL"), allowMissingColumns=True
        )
        return start_foreach_batch(
            filter_with_account_id(events),
            self._apply,
            self._checkpoint,
            trigger_interval,
        )

    def _apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with short_lived_stages(), cached(batch_df):
            corrections = batch_df.filter("field IS NOT NULL").select(
                *self._fixes.schema.names
            )
            self._fixes.write(
                latest_by_key(corrections, self._fixes.keys, CORRECTION_ORDER),
                batch.label,
            )

            affected_ids = stage(batch_df.select("id").distinct())
            incoming = curate_accounts(
                current_profiles(batch_df.filter("field IS NULL")),
                self._as_of,
                keep=_SOURCE_METADATA_COLUMNS,
            )
            current = stage(
                current_profiles(
                    incoming.union(
                        self._table.winners(affected_ids).select(*incoming.columns)
                    )
                )
            )
            corrected = apply_corrections(
                current, self._fixes_for(current), self._as_of
            )
            upsert_live_table(self._table, self._expire(corrected), batch)

            expired = current.filter(~self._is_retained).selectExpr(
                "id", "true AS has_expired"
            )
            needs_purge = F.expr(
                f"has_expired IS TRUE AND {TOMBSTONE_COLUMN} IS NOT TRUE"
            )
            if not expired.isEmpty():
                self._table.delete(
                    lambda df: df.join(expired, "id", "left").withColumn(
                        PURGE_FLAG_COLUMN, needs_purge
                    ),
                    expired,
                )

    def _fixes_for(self, profiles: DataFrame) -> DataFrame:
        """Return the corrected field values per id, ignoring corrections older than the account's profile."""
        corrections = self._fixes.read()
        # The join drops other accounts' corrections anyway, so pre-filter only if corrections are larger than the batch.
        if estimate_size_bytes(corrections) > estimate_size_bytes(profiles):
            corrections = self._fixes.read(only=profiles)
        corrections = corrections.join(profiles.select("id", "msg_time"), "id")
        agg_exprs = (
            F.expr(f"max(if(field = '{name}', value, NULL)) AS {name}")
            for name in CORRECTABLE_COLUMNS
        )
        return (
            corrections.filter("(msg_time > submitted_at) IS NOT TRUE")
            .groupBy("id")
            .agg(*agg_exprs)
        )

    def _expire(self, df: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(self._is_retained, F.col(name))
            for name in ACCOUNT_COLUMNS
            if name != "id"
        }
        return df.withColumns(masked_columns | {TOMBSTONE_COLUMN: ~self._is_retained})
