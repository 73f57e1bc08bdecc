"""Streaming ingestion from the message topic into the stores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.text import decode_utf8
from rosterline.operators.messages import decode_messages
from rosterline.operators.summaries import aggregate_panel_totals, build_chart_points
from rosterline.plans.defaults import AS_OF, CUTOFF_TIME, resolve_output_folder
from rosterline.schemas import (
    ACCOUNT_COLUMNS,
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    MESSAGE_KEY,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from rosterline.sources.connectors import ConsoleSink
from rosterline.sources.files import Folder
from rosterline.sources.stores import (
    BATCH_COLUMN,
    SEED_BATCH,
    FolderTable,
    account_table,
    collection_table,
    record_table,
)
from rosterline.sources.tables import open_message_topic, read_table, stream_table
from rosterline.sources.topics import EARLIEST, FolderTopic, StartingOffsets
from rosterline.streaming.batches import await_all, start_append_stream
from rosterline.streaming.dedup import drop_resent
from rosterline.streaming.ingest import (
    REJECT_SCHEMA,
    build_account_feed,
    collection_feed,
    build_preview_feed,
    start_ingest,
    start_validated_ingest,
)
from rosterline.streaming.producer import start_publishing
from rosterline.streaming.progress import PROGRESS_SCHEMA, start_monitored_feed


def message_stream_source(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: StartingOffsets = EARLIEST,
) -> DataFrame:
    """Stream decoded messages from the topic into a landing table. Offset gaps are tolerated."""
    folder = resolve_output_folder(spark, output, "landing")
    decoded = decode_messages(open_message_topic(spark, data_dir).subscribe(start))
    landing_table = FolderTable(spark, f"{folder}/messages", decoded.schema)
    start_append_stream(
        decoded, landing_table, f"{folder}/checkpoint"
    ).awaitTermination()
    return landing_table.read()


def stream_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fan out one stream to the keyed table, the collection and a preview table, and return each sink's rows."""
    folder = resolve_output_folder(spark, output, "fanout")
    feeds = [
        build_account_feed(account_table(spark, f"{folder}/accounts"), as_of),
        collection_feed(collection_table(spark, f"{folder}/collection")),
        build_preview_feed(record_table(spark, f"{folder}/preview"), as_of),
    ]
    start_ingest(
        open_message_topic(spark, data_dir).subscribe(), feeds, f"{folder}/checkpoint"
    ).awaitTermination()
    accounts, collection, preview = (
        feed.sink.read().withColumn("sink", F.lit(feed.name)) for feed in feeds
    )
    combined = accounts.unionByName(preview).unionByName(
        collection, allowMissingColumns=True
    )
    return combined.select("sink", "id", "nationality", "country", "email", "age")


def keyed_upsert_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert pseudonymised profiles into a copy of the keyed table, keeping the latest per ID by log position."""
    folder = resolve_output_folder(spark, output, "accounts")
    accounts = account_table(spark, f"{folder}/accounts")
    accounts.seed(read_table(spark, data_dir, "user_profiles"))
    messages = open_message_topic(spark, data_dir).subscribe()
    start_ingest(
        messages, [build_account_feed(accounts, as_of)], f"{folder}/checkpoint"
    ).awaitTermination()
    return accounts.read().select(*ACCOUNT_COLUMNS)


def append_sink(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append one document per streamed profile to a copy of the collection, exactly once."""
    folder = resolve_output_folder(spark, output, "collection")
    collection = collection_table(spark, f"{folder}/collection")
    collection.seed(read_table(spark, data_dir, "user_collection"))
    messages = open_message_topic(spark, data_dir).subscribe()
    start_ingest(
        messages, [collection_feed(collection)], f"{folder}/checkpoint"
    ).awaitTermination()
    return collection.read_batches().select(
        *DOCUMENT_FIELDS, (F.col(BATCH_COLUMN) != SEED_BATCH).alias("is_new")
    )


def console_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    show: int = 20,
) -> DataFrame:
    """Preview ingested records, including those with null IDs, and print the first `show` rows of each batch."""
    folder = resolve_output_folder(spark, output, "preview")
    preview = record_table(spark, f"{folder}/preview")
    feeds = [
        build_preview_feed(sink, as_of)
        for sink in ([preview, ConsoleSink(show)] if show else [preview])
    ]
    start_ingest(
        open_message_topic(spark, data_dir).subscribe(), feeds, f"{folder}/checkpoint"
    ).awaitTermination()
    return preview.read()


def stream_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    stop_at: datetime = CUTOFF_TIME,
) -> DataFrame:
    """Simulate an outage: ingest up to `stop_at`, resume from the checkpoint, then restart once more.

    Returns each stored profile with its run number and whether it is the current version in the keyed table.
    The last run has no new input and must write no rows. The simulation cannot be resumed: `output` must be unused.
    """
    folder = resolve_output_folder(spark, output, "restart")
    if Folder(spark, folder).names("topic"):
        raise FileExistsError(
            f"{folder} holds an earlier rehearsal; choose a new output folder"
        )
    topic = FolderTopic(spark, f"{folder}/topic")
    accounts = account_table(spark, f"{folder}/accounts")
    schema_with_lineage = f"{DOCUMENT_SCHEMA}, {POSITION_SCHEMA}, id STRING, run_no INT"
    collection = FolderTable(spark, f"{folder}/collection", schema_with_lineage)
    feeds = [
        build_account_feed(accounts, as_of),
        collection_feed(collection, keep=(*POSITION_COLUMNS, "id", "run_no")),
    ]

    def run_ingest(run_no: int) -> None:
        messages = topic.subscribe().withColumn("run_no", F.lit(run_no))
        start_ingest(messages, feeds, f"{folder}/checkpoint").awaitTermination()

    source_messages = open_message_topic(spark, data_dir).read()
    topic.write(source_messages.filter(F.col("msg_time") < stop_at), "before-outage")
    run_ingest(1)
    topic.write(source_messages.filter(F.col("msg_time") >= stop_at), "during-outage")
    run_ingest(2)
    run_ingest(3)

    current_positions = accounts.read().select(
        *POSITION_COLUMNS, F.lit(True).alias("is_current")
    )
    stored_profiles = collection.read().select(
        *POSITION_COLUMNS, "id", "email", "run_no"
    )
    return stored_profiles.join(
        current_positions, list(POSITION_COLUMNS), "left"
    ).fillna({"is_current": False})


def ingest_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Ingest valid profiles, quarantine invalid records, and return each reject's log position and reason."""
    folder = resolve_output_folder(spark, output, "screening")
    accepted = record_table(spark, f"{folder}/accepted")
    quarantine = FolderTable(spark, f"{folder}/quarantine", REJECT_SCHEMA)
    messages = open_message_topic(spark, data_dir).subscribe()
    start_validated_ingest(
        messages, accepted, quarantine, f"{folder}/checkpoint", as_of
    ).awaitTermination()
    return quarantine.read().drop("raw_text")


def stream_message_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream into a second topic, and return metadata for the retained messages."""
    folder = resolve_output_folder(spark, output, "dedup")
    deduplicated_topic = FolderTopic(spark, f"{folder}/topic")
    messages = open_message_topic(spark, data_dir).subscribe()
    start_append_stream(
        drop_resent(messages), deduplicated_topic, f"{folder}/checkpoint"
    ).awaitTermination()
    return deduplicated_topic.read().select(
        decode_utf8("msg_key").alias("producer"),
        F.sha2("msg_value", 256).alias("payload_hash"),
        F.octet_length("msg_value").alias("payload_bytes"),
        *MESSAGE_KEY,
    )


def stream_progress_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream to both stores independently, logging offsets, row count, duration and lag per batch and partition."""
    folder = resolve_output_folder(spark, output, "progress")
    topic = open_message_topic(
        spark,
        data_dir,
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else None,
    )
    feeds = [
        build_account_feed(account_table(spark, f"{folder}/accounts"), as_of),
        collection_feed(collection_table(spark, f"{folder}/collection")),
    ]
    progress_tables = [
        FolderTable(spark, f"{folder}/progress/{feed.name}", PROGRESS_SCHEMA)
        for feed in feeds
    ]
    await_all(
        start_monitored_feed(topic, feed, table, f"{folder}/checkpoint/{feed.name}")
        for feed, table in zip(feeds, progress_tables)
    )
    return progress_tables[0].read().union(progress_tables[1].read())


def responses_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the pipeline end to end: publish API responses, ingest them, and build chart data from the collection."""
    folder = resolve_output_folder(spark, output, "system")
    topic = FolderTopic(spark, f"{folder}/topic")
    topic.create()
    start_publishing(
        stream_table(spark, data_dir, "api_responses"), topic, f"{folder}/publishing"
    ).awaitTermination()
    collection = collection_table(spark, f"{folder}/collection")
    feeds = [
        build_account_feed(account_table(spark, f"{folder}/accounts"), as_of),
        collection_feed(collection),
    ]
    start_ingest(topic.subscribe(), feeds, f"{folder}/checkpoint").awaitTermination()
    return build_chart_points(aggregate_panel_totals(collection.read()))
