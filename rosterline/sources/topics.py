"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both return rows in `MESSAGE_SCHEMA`, and both publish rows with these columns: `msg_key`, `msg_value`,
`msg_time`, `message_no` (consecutive per key) and `headers` (a string-to-string map).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators.ordered import scan_groups, sum_before
from rosterline.operators.skew import join_lookup
from rosterline.schemas import MESSAGE_KEY, MESSAGE_SCHEMA, parse_column_names
from rosterline.session import get_shuffle_partitions
from rosterline.sources.files import Folder, stream_parquet
from rosterline.sources.stores import make_batch_folder_name
from rosterline.workspace import checkpoint_reliably, stage

EARLIEST = "earliest"
DEFAULT_TOPIC = "user_profiles"

# Where reading begins: "earliest", "latest" (Kafka only), or the first offset to read per partition.
StartingOffsets = str | Mapping[int, int]

_END_OFFSETS_FILE_TEMPLATE = "_end_offsets_{entries}.json"


class Topic(Protocol):
    """A partitioned log of key-value messages."""

    def read(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""

    def read_with_headers(self) -> DataFrame:
        """Read all messages, including the `headers` they were published with."""

    def subscribe(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        """Read the messages as a stream. A query with an existing checkpoint resumes from it."""

    def publish(self, messages: DataFrame, batch_label: str | None = None) -> None:
        """Append messages, preserving `message_no` order within each key."""


class FolderTopic:
    """A topic stored as a Parquet file or directory. `options` are passed to Spark's file source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        num_partitions: int = 12,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.partitions = num_partitions
        self._options = {"recursiveFileLookup": "true", **(options or {})}
        self._folder = Folder(spark, path)

    def read(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        return self._deliver(self._scan(MESSAGE_SCHEMA), starting_offsets)

    def read_with_headers(self) -> DataFrame:
        return self._scan(f"{MESSAGE_SCHEMA}, headers MAP<STRING, STRING>")

    def subscribe(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        return self._deliver(
            stream_parquet(
                self.spark, self._folder.path, MESSAGE_SCHEMA, self._options
            ),
            starting_offsets,
        )

    def end_offsets(self) -> dict[int, int]:
        """Return the next offset of each partition. Subscribing from these skips all existing messages."""
        num_entries = len(self._folder.names("[^_.]*"))
        if not num_entries and not self._folder.is_file():
            return {}
        # The offsets saved by the last publisher are valid as long as nothing else has been added.
        if saved_offsets := self._folder.read_matching(
            f"batch=*/{_END_OFFSETS_FILE_TEMPLATE.format(entries=num_entries)}"
        ):
            return dict(json.loads(saved_offsets[0]))
        return _compute_end_offsets(self._scan(MESSAGE_SCHEMA))

    def publish(self, messages: DataFrame, batch_label: str | None = None) -> None:
        if self._holds(batch_label):
            return
        end_offsets = self.end_offsets()
        num_entries = len(self._folder.names("[^_.]*")) + 1
        with self._folder.building(make_batch_folder_name(batch_label)) as staging_dir:
            self._place(messages, end_offsets).write.mode("append").parquet(
                self._folder.child(staging_dir)
            )
            end_offsets |= _compute_end_offsets(
                self.spark.read.schema(MESSAGE_SCHEMA).parquet(
                    self._folder.child(f"{staging_dir}/part-*")
                )
            )
            self._folder.write_text(
                f"{staging_dir}/{_END_OFFSETS_FILE_TEMPLATE.format(entries=num_entries)}",
                json.dumps(list(end_offsets.items())),
            )

    def create(self) -> None:
        self._folder.create()

    def write(self, messages: DataFrame, batch_label: str | None = None) -> bool:
        """Atomically append messages that already have partitions and offsets. Return False if the batch exists."""
        if self._holds(batch_label):
            return False
        with self._folder.building(make_batch_folder_name(batch_label)) as staging_dir:
            messages.write.mode("append").parquet(self._folder.child(staging_dir))
        return True

    def _holds(self, batch_label: str | None) -> bool:
        return batch_label is not None and bool(
            self._folder.names(make_batch_folder_name(batch_label))
        )

    def _place(self, messages: DataFrame, end_offsets: Mapping[int, int]) -> DataFrame:
        """Assign each key a contiguous offset range in its partition.

        Only the ranges are ordered across tasks, so the payloads of a hot key stay distributed over all of them.
        """
        keyed_messages = messages.withColumn("_key", F.struct("msg_key"))
        key_ranges = (
            keyed_messages.groupBy("_key")
            .agg(
                F.min("message_no").alias("first_no"),
                F.max("message_no").alias("last_no"),
            )
            .withColumn("msg_partition", F.pmod(F.hash("_key"), F.lit(self.partitions)))
        )
        range_length = F.expr("last_no - first_no + 1")
        key_ranges = scan_groups(
            checkpoint_reliably(key_ranges),
            ["msg_partition"],
            ["_key"],
            run_start=sum_before(range_length),
        )
        offset_shift = _offset_for_partition(end_offsets) + F.expr(
            "run_start - first_no"
        )
        shifts_by_key = stage(
            key_ranges.select("_key", "msg_partition", offset_shift.alias("shift"))
        )
        return (
            join_lookup(keyed_messages, shifts_by_key, "_key")
            .withColumns(
                {"msg_offset": F.expr("message_no + shift"), "topic": F.lit(self.name)}
            )
            .select(*parse_column_names(MESSAGE_SCHEMA), "headers")
            .sortWithinPartitions(*MESSAGE_KEY)
        )

    def _scan(self, schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**self._options)
            .parquet(self._folder.path)
        )

    def _deliver(
        self, messages: DataFrame, starting_offsets: StartingOffsets
    ) -> DataFrame:
        if isinstance(starting_offsets, Mapping):
            return messages.filter(_build_offset_predicate(starting_offsets))
        if starting_offsets != EARLIEST:
            raise ValueError(
                f"a folder topic starts at {EARLIEST!r} or at offsets such as its end_offsets()"
            )
        return messages


def _compute_end_offsets(messages: DataFrame) -> dict[int, int]:
    return dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )


def _offset_for_partition(offsets: Mapping[int, int]) -> Column:
    """Look up the offset for each row's partition, defaulting to 0."""
    cases = " ".join(
        f"WHEN {int(partition)} THEN {int(offset)}L"
        for partition, offset in offsets.items()
    )
    return F.expr(f"CASE msg_partition {cases} ELSE 0L END" if cases else "0L")


def _build_offset_predicate(offsets: Mapping[int, int]) -> str:
    """Build a filter from simple comparisons so predicate pushdown skips Parquet row groups before the offsets."""
    partition_predicates = (
        f"(msg_partition != {int(partition)} OR msg_offset >= {int(offset)}L)"
        for partition, offset in offsets.items()
    )
    # A row group that spans several partitions can only be pruned by a lower bound common to all of them.
    partition_range = range(min(offsets, default=0), max(offsets, default=0) + 1)
    min_offset = min(int(offsets.get(partition, 0)) for partition in partition_range)
    common_predicate = f"(msg_partition < {partition_range[0]} OR msg_partition > {partition_range[-1]} OR msg_offset >= {min_offset}L)"
    return " AND ".join([common_predicate, *partition_predicates])


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through the spark-sql-kafka connector. `options` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options(starting_offsets))
        )

    def read_with_headers(self) -> DataFrame:
        records = self.spark.read.load(
            format="kafka", includeHeaders="true", **self.read_options(EARLIEST)
        )
        headers_expr = "map_from_entries(transform(headers, h -> struct(h.key, string(h.value)))) AS headers"
        return from_kafka_records(records, headers_expr)

    def subscribe(self, starting_offsets: StartingOffsets = EARLIEST) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **self.read_options(starting_offsets)
            )
        )

    def publish(self, messages: DataFrame, batch_label: str | None = None) -> None:
        """Publish with at-least-once delivery; `streaming.dedup` removes the duplicates caused by retries."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.save(format="kafka", mode="append", **options)

    def read_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return connector options that tolerate lost offsets and split a hot partition across many tasks.

        Kafka requires explicit starting offsets to list every partition.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                starting_offsets
                if isinstance(starting_offsets, str)
                else json.dumps({self.name: dict(starting_offsets)})
            ),
            "failOnDataLoss": "false",
            "minPartitions": str(get_shuffle_partitions(self.spark)),
            **self.options,
        }


def from_kafka_records(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert Kafka source rows to the message schema, appending `extra_exprs` as additional columns."""
    kafka_columns = ("offset", "partition", "topic", "key", "value", "timestamp")
    return records.selectExpr(
        *map("`{}` AS {}".format, kafka_columns, parse_column_names(MESSAGE_SCHEMA)),
        *extra_exprs,
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink's schema.

    A broker orders messages by arrival, so each key must be sent by a single task. Use more keys for higher
    throughput; one key is limited to a single Kafka partition anyway.
    """
    headers_expr = "transform(map_entries(headers), h -> struct(h.key AS key, CAST(h.value AS BINARY) AS value))"
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("msg_key", "message_no")
        .selectExpr(
            "msg_key AS key", "msg_value AS value", f"{headers_expr} AS headers"
        )
    )
