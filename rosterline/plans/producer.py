"""Jobs that publish profiles to a topic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators.messages import leaves
from rosterline.operators.packing import (
    MAX_WAIT,
    DOCUMENTS_PER_MESSAGE,
    build_archive_envelope,
    pack_archive,
    pack_responses,
)
from rosterline.plans.defaults import resolve_output_folder
from rosterline.sources.tables import LiveFolder, read_table
from rosterline.sources.topics import DEFAULT_TOPIC, FolderTopic, Topic

REPLAY_KEYS = tuple(f"archive-replay-{i}" for i in range(64))


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
    size: int = DOCUMENTS_PER_MESSAGE,
    max_wait_seconds: float = MAX_WAIT.total_seconds(),
) -> DataFrame:
    """Batch each producer's API responses into messages, publish them, and return the topic's messages.

    A batch is flushed when it reaches `size` documents or `max_wait_seconds` have elapsed since the producer's
    last message. Non-JSON bodies are skipped, and a batch that is still open stays unpublished. A rerun
    sends only responses not already recorded in the topic's message headers.
    """
    responses = read_table(spark, data_dir, "api_responses")
    target = _resolve_target_topic(spark, data_dir, output, topic)
    published = target.read_with_headers()
    published = None if published.isEmpty() else published
    target.publish(
        pack_responses(
            responses, size, timedelta(seconds=max_wait_seconds), published=published
        )
    )
    return target.read_with_headers().selectExpr(
        "string(msg_key) AS msg_key",
        "bigint(headers.message_no) AS message_no",
        "bigint(headers.first_id) AS first_response_id",
        "bigint(headers.last_id) AS last_response_id",
        "msg_time AS sent_at",
        "int(headers.doc_count) AS doc_count",
        "string(msg_value) AS payload",
    )


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each archived profile as a single-line JSON envelope for ingestion."""
    archive = read_table(spark, data_dir, "profile_archive")
    return archive.select(
        "archive_id", *leaves("id"), build_archive_envelope(archive).alias("envelope")
    )


def pack_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
    size: int = DOCUMENTS_PER_MESSAGE,
    key: str | Sequence[str] = REPLAY_KEYS,
) -> DataFrame:
    """Replay the archive to a topic in export order, with `size` envelopes per message, and return the messages.

    Keys are assigned round-robin. A single key preserves total ordering but limits throughput to one partition.
    """
    archive = read_table(spark, data_dir, "profile_archive")
    target = _resolve_target_topic(spark, data_dir, output, topic)
    target.publish(pack_archive(archive, key, size))
    return target.read_with_headers().selectExpr(
        "bigint(headers.message_no) AS message_no",
        "bigint(headers.first_id) AS first_archive_id",
        "bigint(headers.last_id) AS last_archive_id",
        "int(headers.doc_count) AS doc_count",
        "string(msg_value) AS payload",
    )


def _resolve_target_topic(
    spark: SparkSession, data_dir: str, output: str | None, topic_name: str
) -> Topic:
    """Return a folder topic at `output` if set, falling back to the live topic and then to a temporary folder."""
    is_live = isinstance(data_dir, LiveFolder) and not output
    target = (
        data_dir.topic
        if is_live
        else FolderTopic(
            spark, resolve_output_folder(spark, output, "topic"), topic_name
        )
    )
    if isinstance(target, FolderTopic):
        target.create()
    return target
