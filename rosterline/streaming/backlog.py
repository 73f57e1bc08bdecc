"""Consumer lag: the number of messages in a topic that a consumer has not yet read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import functions as F

from rosterline.sources.files import source_file_column, list_source_files
from rosterline.sources.topics import FolderTopic, Topic


class OffsetRange(NamedTuple):
    """The offset range and count of unread messages for one partition in one file."""

    partition: int
    first_offset: int
    last_offset: int
    messages: int


class Backlog:
    """Tracks the backlog of a single consumer whose offsets never decrease.

    Each file of a folder topic is scanned when it first appears, and again only if the consumer stops partway
    through it. The cache mirrors Spark's file listing: it holds the file names and their unread offset ranges.
    """

    def __init__(self, topic: Topic):
        self._topic = topic
        self._waiting: dict[str, list[OffsetRange]] = {}

    def count(self, next_offsets: Mapping[int, int]) -> dict[int, int]:
        """Count the messages at or after `next_offsets` per partition, omitting partitions with none."""
        unread_messages = self._topic.read(next_offsets)
        if not isinstance(self._topic, FolderTopic):
            return dict(unread_messages.groupBy("msg_partition").count().collect())

        ranges_by_file = {
            file: self._still_waiting(file, next_offsets)
            for file in list_source_files(unread_messages)
        }
        if cache_misses := {
            file: [] for file, ranges in ranges_by_file.items() if ranges is None
        }:
            grouped_by_file = unread_messages.filter(
                source_file_column().isin(list(cache_misses))
            ).groupBy(source_file_column(), "msg_partition")
            for file, *range_fields in grouped_by_file.agg(
                F.min("msg_offset"), F.max("msg_offset"), F.count("*")
            ).collect():
                cache_misses[file].append(OffsetRange(*range_fields))
        self._waiting, totals = ranges_by_file | cache_misses, Counter()
        for ranges in self._waiting.values():
            totals.update(
                {
                    offset_range.partition: offset_range.messages
                    for offset_range in ranges
                }
            )
        return dict(totals)

    def _still_waiting(
        self, file: str, next_offsets: Mapping[int, int]
    ) -> list[OffsetRange] | None:
        """Return the file's cached unread offset ranges, or None if the file must be scanned."""
        if file not in self._waiting:
            return None
        ranges = [
            offset_range
            for offset_range in self._waiting[file]
            if offset_range.last_offset >= next_offsets.get(offset_range.partition, 0)
        ]
        return (
            ranges
            if all(
                offset_range.first_offset >= next_offsets.get(offset_range.partition, 0)
                for offset_range in ranges
            )
            else None
        )
