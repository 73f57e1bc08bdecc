"""Readers for a data folder's input tables. Each `<name>.parquet` is a file, a folder of files, or a folder table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.schemas import TABLE_SCHEMAS
from rosterline.sources.files import stream_parquet
from rosterline.sources.stores import is_table, open_table
from rosterline.sources.topics import FolderTopic, Topic

MESSAGES_TABLE = "profile_messages"


class Store(Protocol):
    def read(self) -> DataFrame:
        """Read the store's current rows."""


@dataclass(frozen=True)
class LiveFolder:
    """A data folder in which a running system's `topic` and `stores` override the corresponding tables."""

    path: str
    topic: Topic
    stores: Mapping[str, Store]

    def __str__(self) -> str:
        return str(self.path)


def table_path(data_dir: str | LiveFolder, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | LiveFolder, name: str) -> DataFrame:
    """Read a table's current rows using its declared schema."""
    live_sources = (
        {MESSAGES_TABLE: data_dir.topic, **data_dir.stores}
        if isinstance(data_dir, LiveFolder)
        else {}
    )
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    if name in live_sources or is_table(spark, path):
        return (
            (live_sources.get(name) or open_table(spark, path))
            .read()
            .select(*StructType.fromDDL(schema).names)
        )
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str | LiveFolder, name: str
) -> DataFrame:
    """Read a table as a stream that processes new files as they arrive."""
    if name == MESSAGES_TABLE:
        return open_message_topic(spark, data_dir).subscribe()
    if is_table(spark, path := table_path(data_dir, name)):
        raise ValueError(
            f"{path} is a folder table, whose files are replaced; it cannot be read as a stream"
        )
    return stream_parquet(spark, path, TABLE_SCHEMAS[name])


def open_message_topic(
    spark: SparkSession,
    data_dir: str | LiveFolder,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return the live topic if there is one, or open `profile_messages` as a topic with the file source `options`."""
    if isinstance(data_dir, LiveFolder):
        return data_dir.topic
    return FolderTopic(spark, table_path(data_dir, MESSAGES_TABLE), options=options)


def read_messages(spark: SparkSession, data_dir: str | LiveFolder) -> DataFrame:
    """Read all messages from the topic for downstream parsing."""
    return open_message_topic(spark, data_dir).read()
