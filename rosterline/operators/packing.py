"""Producer-side operators: encode profiles as envelopes and batch documents into outgoing messages.

Each message has the headers `message_no`, `doc_count`, and the `ids`, `first_id` and `last_id` of its source rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import is_json, to_single_line
from rosterline.operators.flushing import assign_messages
from rosterline.operators.messages import RESULTS_FIELD
from rosterline.operators.ordered import count_before, scan_groups
from rosterline.operators.skew import join_payloads, join_lookup
from rosterline.workspace import checkpoint_reliably

DOCUMENTS_PER_MESSAGE = 5
MAX_WAIT = timedelta(seconds=10)


def build_archive_envelope(archive: DataFrame) -> Column:
    """Serialise an archive row as a single-line JSON envelope, omitting `archive_id` and null fields."""
    profile = F.struct(*(name for name in archive.columns if name != "archive_id"))
    return F.to_json(F.struct(F.array(profile).alias(RESULTS_FIELD)))


def pack_archive(
    archive: DataFrame,
    key: str | Sequence[str],
    batch_size: int = DOCUMENTS_PER_MESSAGE,
) -> DataFrame:
    """Batch the archive, in export order, into messages of `batch_size` envelopes, numbered from 0.

    Multiple keys are assigned round-robin to spread the load across tasks and partitions; the header then holds
    the global message number. Only the ids are sorted; the profiles are joined back afterwards.
    """
    _validate_message_size(batch_size)
    keys = [key] if isinstance(key, str) else list(dict.fromkeys(key))
    round_robin_exprs = {
        "msg_key": F.lit(keys)[F.col("message_no") % len(keys)].cast("binary"),
        "message_no": F.expr(f"message_no DIV {len(keys)}"),
    }
    numbered = scan_groups(
        archive.select("archive_id"), [], ["archive_id"], place=count_before()
    )
    documents = archive.select(
        "archive_id", build_archive_envelope(archive).alias("document")
    )
    return (
        join_payloads(documents, numbered, "archive_id")
        .withColumn("message_no", F.expr(f"place DIV {batch_size}"))
        .groupBy("message_no")
        .agg(*_message_body_aggregates("archive_id"))
        .withColumns(round_robin_exprs | {"msg_time": F.current_timestamp()})
    )


def pack_responses(
    responses: DataFrame,
    batch_size: int = DOCUMENTS_PER_MESSAGE,
    max_wait: timedelta = MAX_WAIT,
    *,
    flush_open: bool = False,
    published: DataFrame | None = None,
) -> DataFrame:
    """Batch responses with a well-formed JSON body into messages keyed by producer and numbered from 1.

    A message is flushed when it has `batch_size` documents or `max_wait` has elapsed since the previous one. Each
    producer's last batch may still be open; it is included only with `flush_open`.
    Pass the previously `published` messages, with their headers, to resume each producer from its last message.
    """
    _validate_message_size(batch_size)
    fetches = (
        responses.filter(is_json(F.col("body")))
        .select("producer", "fetched_at", "response_id")
        .distinct()
    )
    if published is None:
        assigned = checkpoint_reliably(
            assign_messages(checkpoint_reliably(fetches), batch_size, max_wait)
        )
    else:
        assigned = checkpoint_reliably(
            _assign_unpublished_fetches(published, fetches, batch_size, max_wait)
        )
    # Bodies are excluded from the sort and deduplicated before the shuffle.
    documents = responses.groupBy("response_id").agg(
        F.any_value("fetched_at").alias("fetched_at"),
        to_single_line(F.any_value("body")).alias("document"),
    )
    flush_aggregates = [
        F.max("fetched_at").alias("msg_time"),
        F.max("flushes").alias("is_sent"),
    ]
    # Spark eliminates an outer join on a unique key when the body is unused, e.g. when computing a topic's offsets.
    messages = (
        assigned.join(documents.hint("merge"), "response_id", "left")
        .groupBy(F.col("producer").cast("binary").alias("msg_key"), "message_no")
        .agg(*_message_body_aggregates("response_id"), *flush_aggregates)
    )
    return (messages if flush_open else messages.filter("is_sent")).drop("is_sent")


def _assign_unpublished_fetches(
    published: DataFrame, fetches: DataFrame, batch_size: int, max_wait: timedelta
) -> DataFrame:
    """Run `assign_messages` on unpublished fetches, resuming from each producer's last message number and time."""
    published_ids = published.selectExpr(
        "explode(CAST(split(headers.ids, ',') AS ARRAY<BIGINT>)) AS response_id"
    )
    by_producer = published.groupBy(F.col("msg_key").cast("string").alias("producer"))
    last_published = checkpoint_reliably(
        by_producer.agg(
            F.expr(
                "max(struct(bigint(headers.message_no) AS number, msg_time)) AS last"
            )
        )
    )
    pending = join_lookup(
        fetches.join(published_ids, "response_id", "left_anti"),
        last_published,
        "producer",
        "left",
        costly=True,
    )
    assigned = assign_messages(
        checkpoint_reliably(
            pending.selectExpr("* EXCEPT (last)", "last.msg_time AS last_sent")
        ),
        batch_size,
        max_wait,
    )
    numbered = join_lookup(assigned, last_published, "producer", "left", costly=True)
    return numbered.withColumn(
        "message_no", F.expr("message_no + zeroifnull(last.number)")
    ).drop("last")


def _message_body_aggregates(source_id_column: str) -> list[Column]:
    """Build aggregates for a message's headers and value, concatenating its small batch of documents by `place`."""
    lines = F.sort_array(F.collect_list(F.struct("place", "document")))["document"]
    headers = {
        "message_no": F.col("message_no"),
        "doc_count": F.count("*"),
        "ids": F.array_join(F.sort_array(F.collect_list(source_id_column)), ","),
        "first_id": F.min_by(source_id_column, "place"),
        "last_id": F.max_by(source_id_column, "place"),
    }
    header_entries = [
        part
        for name, value in headers.items()
        for part in (F.lit(name), value.cast("string"))
    ]
    return [
        F.array_join(lines, "\n").cast("binary").alias("msg_value"),
        F.create_map(*header_entries).alias("headers"),
    ]


def _validate_message_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"a message holds at least one document, not {batch_size}")
