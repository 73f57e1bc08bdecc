"""Streaming producer that publishes responses as they are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterline.operators.packing import pack_responses
from rosterline.operators.skew import join_lookup
from rosterline.sources.stores import KeyedTable
from rosterline.sources.topics import Topic
from rosterline.streaming.batches import Batch, start_foreach_batch
from rosterline.workspace import short_lived_stages


def start_publishing(
    responses: DataFrame, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Pack each micro-batch of responses into messages and publish them to the topic.

    Partial message batches are flushed with their micro-batch, so no document waits longer than the trigger interval.
    Processed response ids are stored with the checkpoint to deduplicate responses across micro-batches.
    """
    seen_ids = KeyedTable(
        responses.sparkSession,
        f"{checkpoint}/seen",
        "response_id BIGINT",
        ["response_id"],
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with short_lived_stages():
            new_responses = join_lookup(
                batch_df, seen_ids.read(only=batch_df), "response_id", "left_anti"
            )
            topic.publish(pack_responses(new_responses, flush_open=True), batch.label)
            seen_ids.write(batch_df.select("response_id").distinct(), batch.label)

    return start_foreach_batch(responses, publish_batch, checkpoint, every)
