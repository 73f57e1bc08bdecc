"""Tests for message packing and publishing, using a sequential producer as the reference."""

import json
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from rosterline.operators.messages import leaves, parse_profiles
from rosterline.operators.packing import assign_messages, pack_archive
from rosterline.operators.quality import find_offset_gaps
from rosterline.plans import producer
from rosterline.schemas import PROFILE_LEAVES
from rosterline.session import configured
from rosterline.sources.tables import read_table
from rosterline.sources.topics import FolderTopic, to_kafka_records
from tests.made_up import BASE_TIME, append_rows
from tests.support import (
    to_row_multiset,
    make_df,
    leaf,
    records,
    parse_strict_json,
    read_table_rows,
)


def build_expected_batches(responses, batch_size=5, max_wait=timedelta(seconds=10)):
    """Return the flushed batches for each producer, excluding any trailing unflushed batch."""
    flushed_batches = defaultdict(list)
    buffers = defaultdict(list)
    last_flush_at = {}
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        producer_name = response["producer"]
        fetched_at = response["fetched_at"]
        buffers[producer_name].append(response)
        if (
            fetched_at - last_flush_at.setdefault(producer_name, fetched_at) >= max_wait
            or len(buffers[producer_name]) == batch_size
        ):
            flushed_batches[producer_name].append(buffers.pop(producer_name))
            last_flush_at[producer_name] = fetched_at
    return flushed_batches


def test_published_messages_match_sequential_producer(spark, data_dir, tmp_path):
    responses = {
        row["response_id"]: row
        for row in read_table_rows(data_dir, "api_responses")
        if parse_strict_json(row["body"])[0]
    }
    expected = [
        {
            "msg_key": producer_name,
            "message_no": message_no,
            "first_response_id": batch[0]["response_id"],
            "last_response_id": batch[-1]["response_id"],
            "sent_at": batch[-1]["fetched_at"],
            "doc_count": len(batch),
            "payload": [json.loads(row["body"]) for row in batch],
        }
        for producer_name, batches in sorted(
            build_expected_batches(responses.values()).items()
        )
        for message_no, batch in enumerate(batches, 1)
    ]
    published = records(
        producer.publish_messages(spark, data_dir, output=tmp_path).orderBy(
            "msg_key", "message_no"
        )
    )
    assert [
        row | {"payload": [json.loads(line) for line in row["payload"].split("\n")]}
        for row in published
    ] == expected

    topic = FolderTopic(spark, tmp_path)
    log_rows = records(topic.read_with_headers().orderBy("msg_key", "msg_offset"))
    assert [int(dict(row["headers"])["message_no"]) for row in log_rows] == [
        row["message_no"] for row in expected
    ]
    assert len({(row["msg_key"], row["msg_partition"]) for row in log_rows}) == len(
        {row["msg_key"] for row in log_rows}
    )
    assert len({(row["msg_partition"], row["msg_offset"]) for row in log_rows}) == len(
        log_rows
    )
    assert find_offset_gaps(topic.read()).isEmpty()


@pytest.mark.parametrize("size, wait_seconds", [(5, 10), (1, 10), (3, 0), (7, 9)])
def test_flush_state_propagates_across_blocks_in_continuous_burst(
    spark, as_if_large, size, wait_seconds
):
    rng = random.Random(size)
    fetched_at = BASE_TIME
    responses = []
    for response_id in range(500):
        fetched_at += timedelta(seconds=rng.choice([0, 1, 1, 2, 4]))
        responses.append(
            {
                "response_id": response_id,
                "producer": rng.choice("aaaaab"),
                "fetched_at": fetched_at,
            }
        )
    responses_df = make_df(
        spark,
        [tuple(row.values()) for row in responses],
        "response_id BIGINT, producer STRING, fetched_at TIMESTAMP",
    )
    max_wait = timedelta(seconds=wait_seconds)
    assignments = {
        row["response_id"]: row
        for row in records(assign_messages(responses_df, size, max_wait, block_rows=8))
    }

    assert len(assignments) == len(responses)
    for batches in build_expected_batches(responses, size, max_wait).values():
        for message_no, batch in enumerate(batches, 1):
            batch_assignments = [assignments.pop(row["response_id"]) for row in batch]
            assert [
                (row["message_no"], row["flushes"]) for row in batch_assignments
            ] == [(message_no, row is batch[-1]) for row in batch]
    assert not any(row["flushes"] for row in assignments.values())


def all_leaves(profile):
    return [leaf(profile, path) for path in PROFILE_LEAVES.values()]


def test_envelope_encoding_preserves_all_leaf_fields(spark, data_dir):
    archive = {
        row["archive_id"]: row for row in read_table_rows(data_dir, "profile_archive")
    }
    for row in records(producer.encode_envelopes(spark, data_dir)):
        original, envelope = archive.pop(row["archive_id"]), json.loads(row["envelope"])
        assert not set(row["envelope"]) & set("\r\n")
        assert list(envelope) == ["results"] and row["id"] == leaf(
            original, "login.uuid"
        )
        assert [all_leaves(profile) for profile in envelope["results"]] == [
            all_leaves(original)
        ]
    assert not archive


def test_archive_is_packed_in_order_and_round_trips_through_ingest(
    spark, data_dir, tmp_path
):
    archive = sorted(
        read_table_rows(data_dir, "profile_archive"), key=lambda row: row["archive_id"]
    )
    batches = [archive[start : start + 5] for start in range(0, len(archive), 5)]
    messages = records(
        producer.pack_messages(spark, data_dir, output=tmp_path).orderBy("message_no")
    )
    for message_no, (message, batch) in enumerate(zip(messages, batches, strict=True)):
        profiles = [
            json.loads(line)["results"][0]
            for line in message.pop("payload").split("\n")
        ]
        assert list(message.values()) == [
            message_no,
            batch[0]["archive_id"],
            batch[-1]["archive_id"],
            len(batch),
        ]
        assert list(map(all_leaves, profiles)) == list(map(all_leaves, batch))

    ingested_df = parse_profiles(
        FolderTopic(spark, tmp_path).read(), *PROFILE_LEAVES
    ).select(*PROFILE_LEAVES)
    assert to_row_multiset(ingested_df) == to_row_multiset(
        read_table(spark, data_dir, "profile_archive").select(*leaves(*PROFILE_LEAVES))
    )


def test_second_replay_continues_offsets_with_its_own_settings(
    spark, odd_dir, tmp_path
):
    producer.pack_messages(
        spark, odd_dir, output=tmp_path, size=100, key="replay", topic="again"
    )
    producer.pack_messages(
        spark, odd_dir, output=tmp_path, size=50, key="replay", topic="again"
    )
    log_df = FolderTopic(spark, tmp_path).read_with_headers().orderBy("msg_offset")
    assert list(
        to_row_multiset(
            log_df.select("topic", "msg_key", "msg_offset", "headers.doc_count")
        )
    ) == [
        ("again", b"replay", offset, count)
        for offset, count in enumerate(["100", "23", "50", "50", "23"])
    ]


def test_incremental_publishing_matches_single_run_without_duplicates(
    spark, sample_dir, tmp_path
):
    responses = sorted(
        read_table_rows(sample_dir, "api_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    for batch in (responses[:250], responses[200:], []):
        append_rows(tmp_path, "api_responses", batch)
        published_df = producer.publish_messages(
            spark, tmp_path, output=tmp_path / "topic"
        )
    assert to_row_multiset(published_df) == to_row_multiset(
        producer.publish_messages(spark, sample_dir)
    )


def test_publishing_does_not_scan_the_topic(spark, odd_dir, tmp_path, monkeypatch):
    topic = FolderTopic(spark, tmp_path)
    messages_df = pack_archive(read_table(spark, odd_dir, "profile_archive"), "k", 50)
    monkeypatch.delattr(FolderTopic, "_scan")
    for _ in range(2):
        topic.publish(messages_df)
    assert list(topic.end_offsets().values()) == [6]


def test_kafka_replay_is_distributed_across_tasks(spark, odd_dir):
    kafka_df = to_kafka_records(
        pack_archive(
            read_table(spark, odd_dir, "profile_archive"), producer.REPLAY_KEYS
        )
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert len(to_row_multiset(kafka_df.selectExpr("spark_partition_id()"))) == 4
