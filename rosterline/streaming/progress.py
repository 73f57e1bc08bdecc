"""Ingest with a progress log per sink, so that operators can see when one sink lags behind the others."""

from __future__ import annotations

import logging
import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators.messages import parse_profiles
from rosterline.sources.stores import FolderTable
from rosterline.sources.topics import Topic
from rosterline.streaming.backlog import Backlog
from rosterline.streaming.batches import Batch, start_foreach_batch
from rosterline.streaming.ingest import Feed
from rosterline.workspace import cached

PROGRESS_SCHEMA = (
    "sink STRING, batch_id BIGINT, msg_partition INT, first_offset BIGINT, last_offset BIGINT, messages BIGINT, "
    "rows_written BIGINT, backlog_messages BIGINT, duration_ms BIGINT, finished_at TIMESTAMP"
)
_BACKLOG_SCHEMA = pa.schema(
    {"msg_partition": pa.int32(), "backlog_messages": pa.int64()}
)

logger = logging.getLogger(__name__)


def start_monitored_feed(
    topic: Topic,
    feed: Feed,
    progress_table: FolderTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run one feed as an independent query and append metrics to `progress_table` after each batch.

    Each batch adds a row in `PROGRESS_SCHEMA` for every partition that it read or that has a backlog, meaning
    messages after the highest offset written to the sink. `duration_ms` is the write time of the whole batch.
    """
    feed.sink.create()
    progress_table.create()
    # Collects only one offset per topic partition.
    next_offsets = dict(
        progress_table.read()
        .groupBy("msg_partition")
        .agg(F.max("last_offset") + 1)
        .dropna()
        .collect()
    )
    backlog = Backlog(topic)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        offset_ranges = messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("messages"),
        )
        with cached(
            feed.shape(parse_profiles(messages, *feed.fields))
        ) as output_df, cached(offset_ranges):
            # Progress is only recorded after the write, so this log line is the only trace if the sink hangs.
            logger.info("Writing batch %d to the %s sink", batch.number, feed.name)
            start_time = time.monotonic()
            feed.sink.write(output_df, batch.label)
            duration_ms = round(1000 * (time.monotonic() - start_time))

            for partition, last_offset in offset_ranges.select(
                "msg_partition", "last_offset"
            ).collect():
                next_offsets[partition] = max(
                    next_offsets.get(partition, 0), last_offset + 1
                )
            written_counts = output_df.groupBy("msg_partition").agg(
                F.count("*").alias("rows_written")
            )
            backlog_counts = backlog.count(next_offsets)
            backlog_table = pa.table(
                [list(backlog_counts), list(backlog_counts.values())],
                schema=_BACKLOG_SCHEMA,
            )
            batch_metadata = {
                "sink": feed.name,
                "batch_id": batch.number,
                "duration_ms": duration_ms,
            }
            progress_table.write(
                offset_ranges.join(written_counts, "msg_partition", "left")
                .join(
                    output_df.sparkSession.createDataFrame(backlog_table),
                    "msg_partition",
                    "full",
                )
                .fillna(0, ["messages", "rows_written", "backlog_messages"])
                .withColumns(
                    {name: F.lit(value) for name, value in batch_metadata.items()}
                )
                .withColumn("finished_at", F.current_timestamp()),
                batch.label,
            )

    return start_foreach_batch(topic.subscribe(), process_batch, checkpoint, every)
