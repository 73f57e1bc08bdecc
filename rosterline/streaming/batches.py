"""Micro-batch processing helpers that use batch labels to make writes idempotent on replay.

Every `start_*` function in this package takes `every`, a trigger interval such as "10 seconds". Without
it the query processes all available data and then stops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.session import configured, get_shuffle_partitions
from rosterline.sources.stores import TOMBSTONE_COLUMN, KeyedTable, Sink

_BATCH_NO = "batch_no"


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. The label is stable across replays and differs between checkpoints."""

    number: int
    label: str


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` for each micro-batch. If it raises, the query stops and a restart replays that batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Batch(batch_id, f"{query_id}-{batch_id:010d}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    started_queries = []
    try:
        started_queries.extend(queries)
        while not all([query.awaitTermination(1) for query in started_queries]):
            continue
    finally:
        for query in started_queries:
            query.stop()


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already written. Spark only commits state as rows are consumed."""
    batch_df.write.save(format="noop", mode="append")


def start_append_stream(
    stream: DataFrame, sink: Sink, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write each row of an append-mode stream to the sink exactly once."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not sink.write(batch_df, batch.label):
            advance_state(batch_df)

    sink.create()
    return start_foreach_batch(stream, append_batch, checkpoint, every)


def open_live_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a live table: a keyed table that keeps each key's row from the latest batch. Use with one checkpoint only."""
    return KeyedTable(spark, path, f"{schema}, {_BATCH_NO} BIGINT", keys, [_BATCH_NO])


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Keep a live table in sync with a streaming aggregation by upserting only the groups each batch changed.

    `finish` transforms those groups into the rows to store.
    """

    def upsert_batch(updated_groups: DataFrame, batch: Batch) -> None:
        if not upsert_live_table(table, finish(updated_groups), batch):
            advance_state(updated_groups)

    table.create()
    return start_foreach_batch(aggregated_df, upsert_batch, checkpoint, every, "update")


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce shuffle partitions while starting a query whose state is per label or period, not per account or message.

    Each state partition writes files in every batch, and such state is too small to need many partitions.
    """
    return configured(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                math.ceil(math.sqrt(get_shuffle_partitions(spark)))
            )
        },
    )


def upsert_live_table(table: KeyedTable, batch_df: DataFrame, batch: Batch) -> bool:
    """Upsert one batch into a live table. Return False if the batch was already written."""
    return table.write(batch_df.withColumn(_BATCH_NO, F.lit(batch.number)), batch.label)


def read_live_table(table: KeyedTable) -> DataFrame:
    """Return the current rows of a live table without its metadata columns."""
    return table.read().drop(_BATCH_NO, TOMBSTONE_COLUMN)
