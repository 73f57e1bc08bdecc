"""Tests for counting a consumer's backlog of unread messages."""

import pyarrow as pa
import pyarrow.parquet as pq

from rosterline.sources.topics import FolderTopic
from rosterline.streaming.backlog import Backlog

OFFSET_SCHEMA = pa.schema({"msg_partition": pa.int32(), "msg_offset": pa.int64()})


def write_offsets(path, *partition_offsets):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(list(map(list, zip(*partition_offsets))), schema=OFFSET_SCHEMA), path
    )


def test_file_is_reread_only_if_consumer_offset_is_within_its_range(spark, tmp_path):
    first, second, third = (
        tmp_path / "my topic" / name / "part.parquet"
        for name in ("one", "twö", "three")
    )
    write_offsets(first, (0, 1), (0, 5), (1, 2**40))
    write_offsets(second, (0, 7), (0, 9), (0, 20), (1, 2**40 + 3))
    backlog = Backlog(FolderTopic(spark, tmp_path / "my topic"))
    assert backlog.count({}) == {0: 5, 1: 2}

    # Deliberately corrupt the file so that any attempt to reread it fails.
    first.write_bytes(b"damaged")
    assert backlog.count({0: 9}) == {0: 2, 1: 2}
    second.write_bytes(b"damaged")
    write_offsets(third, (0, 3), (2, 0))
    assert backlog.count({0: 9, 1: 2**40 + 1}) == {0: 2, 1: 1, 2: 1}
    assert backlog.count({0: 21, 1: 2**41, 2: 1}) == {}


def test_empty_topic_has_no_backlog(spark, tmp_path):
    assert Backlog(FolderTopic(spark, tmp_path)).count({}) == {}
