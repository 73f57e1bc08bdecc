"""Tests for streaming jobs across multiple micro-batches, restarts and crashes."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterline.plans import get_all_jobs, consent, ingest, live, subjects
from rosterline.plans.defaults import AS_OF
from rosterline.plans.shared_sql import (
    ACCOUNT_COLUMNS_SQL,
    POSITION_COLUMNS_SQL,
    TOPIC_CTES,
)
from rosterline.schemas import ACCOUNT_COLUMNS, DOCUMENT_FIELDS
from rosterline.sources.stores import (
    FolderTable,
    account_table,
    collection_table,
    open_table,
    record_table,
)
from rosterline.sources.tables import open_message_topic
from rosterline.sources.topics import FolderTopic
from rosterline.streaming.ingest import (
    build_account_feed,
    collection_feed,
    start_ingest,
)
from tests.made_up import BASE_TIME, append_rows, make_message, make_profile, sha256
from tests.support import (
    SQL,
    assert_matches_sql,
    to_row_multiset,
    extract_profiles,
    records,
    run_sql,
    read_all_parquet_as_text,
    read_table_rows,
)

JOBS = get_all_jobs()
STREAMED_TABLES = (
    "profile_messages",
    "consent_events",
    "subject_requests",
    "profile_corrections",
    "api_responses",
)


class StreamingSourceSimulator:
    """Write streamed tables to a data folder in parts, out of event-time and offset order."""

    def __init__(self, folder, tables, parts):
        self.folder = folder
        self._tables = tables
        self._parts = parts
        for table, rows in tables.items():
            if table not in STREAMED_TABLES:
                append_rows(folder, table, rows)

    def deliver(self, part):
        for table in STREAMED_TABLES:
            append_rows(self.folder, table, self._tables[table][part :: self._parts])


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    (commits_dir,) = (Path(output_dir) / "checkpoint").rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def fail_on_write(monkeypatch, nth):
    """Make the nth write to any folder table fail after its files are written but before they are committed."""
    original_save, saved_paths = FolderTable._save, []

    def failing_save(table, df, path):
        original_save(table, df, path)
        saved_paths.append(path)
        if len(saved_paths) == nth:
            raise OSError("the store went away")

    monkeypatch.setattr(FolderTable, "_save", failing_save)


@pytest.mark.parametrize(
    "name",
    [
        "message_stream_source",
        "stream_fanout",
        "keyed_upsert_sink",
        "append_sink",
        "ingest_quarantine",
        "stream_running_summary",
        "stream_sliding_arrivals",
        "stream_quality_monitor",
        "stream_dashboard",
        "stream_current_user_summary",
        "stream_producer_sessions",
        "stream_consent_gate",
        "stream_erasure_suppression",
        "incremental_summary_merge",
        "responses_to_dashboard",
        "live_deployment_run",
        "live_account_upkeep",
    ],
)
def test_stream_matches_batch_result_after_late_data_restart_and_replay(
    spark, odd_tables, tmp_path, name
):
    source = StreamingSourceSimulator(tmp_path / "data", odd_tables, parts=2)
    output_dir = tmp_path / "output"
    source.deliver(0)
    JOBS[name](spark, source.folder, output=output_dir)
    delete_last_commit(output_dir)
    source.deliver(1)
    assert_matches_sql(
        JOBS[name](spark, source.folder, output=output_dir), SQL[name], source.folder
    )


@pytest.mark.parametrize(
    "name",
    ["stream_fanout", "stream_current_user_summary", "stream_erasure_suppression"],
)
def test_failure_between_sink_writes_stops_job_and_restart_recovers(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    source = StreamingSourceSimulator(tmp_path / "data", odd_tables, parts=2)
    output_dir = tmp_path / "output"
    source.deliver(0)
    JOBS[name](spark, source.folder, output=output_dir)
    source.deliver(1)
    fail_on_write(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="the store went away"):
        JOBS[name](spark, source.folder, output=output_dir)
    assert_matches_sql(
        JOBS[name](spark, source.folder, output=output_dir), SQL[name], source.folder
    )


@pytest.mark.parametrize(
    "name", ["incremental_summary_merge", "responses_to_dashboard"]
)
def test_rerun_processes_only_new_input(spark, tmp_path, name):
    append_rows(tmp_path, "user_collection", [])
    for offsets, response_ids in (([0], [1]), ([1], [1, 2]), ([], [])):
        append_rows(
            tmp_path,
            "profile_messages",
            [make_message(offset, [make_profile("a")]) for offset in offsets],
        )
        response = {
            "producer": "p",
            "fetched_at": BASE_TIME,
            "body": '{"results": [{}]}',
        }
        append_rows(
            tmp_path,
            "api_responses",
            [response | {"response_id": response_id} for response_id in response_ids],
        )
        assert_matches_sql(
            JOBS[name](spark, tmp_path, output=tmp_path / "output"), SQL[name], tmp_path
        )


def test_checkpoint_resume_job_rejects_existing_output(spark, odd_dir, tmp_path):
    (tmp_path / "topic").mkdir()
    with pytest.raises(FileExistsError):
        ingest.stream_checkpoint_resume(spark, odd_dir, output=tmp_path)


def test_running_query_ingests_messages_in_micro_batches(spark, odd_tables, tmp_path):
    source = StreamingSourceSimulator(tmp_path / "data", odd_tables, parts=3)
    source.deliver(0)
    accounts = account_table(spark, tmp_path / "accounts")
    collection = collection_table(spark, tmp_path / "collection")
    feeds = [build_account_feed(accounts, AS_OF), collection_feed(collection)]
    query = start_ingest(
        open_message_topic(spark, source.folder).subscribe(),
        feeds,
        str(tmp_path / "checkpoint"),
        every="100 milliseconds",
    )
    try:
        for part in (1, 2):
            query.processAllAvailable()
            source.deliver(part)
        query.processAllAvailable()
    finally:
        query.stop()

    assert collection.batch_count() == 3
    assert_matches_sql(
        accounts.read().select(*ACCOUNT_COLUMNS),
        f"{TOPIC_CTES} SELECT {ACCOUNT_COLUMNS_SQL} FROM current_records",
        source.folder,
    )
    assert_matches_sql(
        collection.read().select(*DOCUMENT_FIELDS),
        f"{TOPIC_CTES} FROM new_documents",
        source.folder,
    )
    assert max(to_row_multiset(collection.read().select("doc_id")).values()) == 1
    assert not any(
        raw_pii in read_all_parquet_as_text(tmp_path / "accounts")
        for raw_pii in ("made-up", "555-01", "AB1 2CD", "@mail0")
    )


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    append_rows(tmp_path, "profile_messages", [make_message(0, [make_profile("a")])])
    collection = collection_table(spark, tmp_path / "collection")
    for checkpoint in ("first", "second"):
        messages_df = open_message_topic(spark, tmp_path).subscribe()
        start_ingest(
            messages_df, [collection_feed(collection)], str(tmp_path / checkpoint)
        ).awaitTermination()
    assert collection.read().count() == 2


def test_late_file_with_old_modification_time_is_ingested(spark, tmp_path):
    append_rows(tmp_path, "profile_messages", [make_message(1, "x")])
    ingest.message_stream_source(spark, tmp_path, output=tmp_path / "output")
    os.utime(
        append_rows(tmp_path, "profile_messages", [make_message(0, "x")]),
        (10**9, 10**9),
    )
    assert (
        ingest.message_stream_source(
            spark, tmp_path, output=tmp_path / "output"
        ).count()
        == 2
    )


def test_subscription_starts_at_given_offsets(spark, tmp_path):
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(offset, "x", partition=offset % 2) for offset in range(4)],
    )
    starting_offsets = open_message_topic(spark, tmp_path).end_offsets()
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(9, "x"), make_message(0, "x", partition=5)],
    )
    ingested_df = ingest.message_stream_source(spark, tmp_path, start=starting_offsets)
    assert set(to_row_multiset(ingested_df.select("msg_partition", "msg_offset"))) == {
        (0, 9),
        (5, 0),
    }


def test_console_sink_prints_records_without_raw_contact_details(
    spark, tmp_path, capsys
):
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(0, [make_profile(None, "a@b.example", "Veld")])],
    )
    ingest.console_sink(spark, tmp_path)
    stdout = capsys.readouterr().out
    assert "Veld" in stdout and "a@b.example" not in stdout


def test_every_profile_is_accepted_or_quarantined_with_raw_text(
    spark, odd_dir, tmp_path
):
    ingest.ingest_quarantine(spark, odd_dir, output=tmp_path)
    accepted_df = record_table(spark, tmp_path / "accepted").read()
    quarantined_df = open_table(spark, tmp_path / "quarantine").read()
    position_cols = POSITION_COLUMNS_SQL.split(", ")
    combined_df = accepted_df.select(*position_cols).union(
        quarantined_df.filter("item_no IS NOT NULL").select(*position_cols)
    )
    assert to_row_multiset(combined_df) == to_row_multiset(
        run_sql(f"{TOPIC_CTES} SELECT {POSITION_COLUMNS_SQL} FROM profiles", odd_dir)
    )
    assert set(to_row_multiset(quarantined_df.select("reason", "raw_text"))) >= {
        ("empty_message", None),
        ("empty_message", "\n \r\n"),
        ("malformed_document", "<html>down</html>"),
        ("no_profiles", '{"error": "busy"}'),
        ("missing_id", "null"),
        ("missing_id", '{"email":"x@y","dob":{"age":41.0}}'),
    }
    assert all(
        '"uuid"' in text
        for (text,) in to_row_multiset(
            quarantined_df.filter("reason = 'invalid_id'").select("raw_text")
        )
    )


def assert_deduplicated(output_messages, input_messages):
    input_by_position = {
        (row["msg_partition"], row["msg_offset"]): row for row in input_messages
    }
    assert all(
        row == input_by_position[row["msg_partition"], row["msg_offset"]]
        for row in output_messages
    )
    dedup_keys = {
        (row["msg_key"], row["msg_value"])
        for row in input_messages
        if row["msg_value"] is not None
    }
    assert Counter(
        (row["msg_key"], row["msg_value"]) for row in output_messages
    ) == dict.fromkeys(dedup_keys, 1)


def test_resent_messages_are_deduplicated(spark, sample_dir, tmp_path):
    result_df = ingest.stream_message_dedup(spark, sample_dir, output=tmp_path)
    assert_deduplicated(
        records(FolderTopic(spark, tmp_path / "topic").read()),
        read_table_rows(sample_dir, "profile_messages"),
    )
    distinct_payloads_sql = f"""{TOPIC_CTES}
        SELECT DISTINCT producer, sha256(msg_value) AS payload_hash, octet_length(msg_value)::INT AS payload_bytes
        FROM payloads WHERE msg_value IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("msg_partition", "msg_offset"), distinct_payloads_sql, sample_dir
    )


def test_duplicates_are_detected_after_restart_and_replay(spark, odd_tables, tmp_path):
    source = StreamingSourceSimulator(tmp_path / "data", odd_tables, parts=2)
    output_dir = tmp_path / "output"
    for part in (0, 1):
        source.deliver(part)
        ingest.stream_message_dedup(spark, source.folder, output=output_dir)
        delete_last_commit(output_dir)
    assert_deduplicated(
        records(FolderTopic(spark, output_dir / "topic").read()),
        odd_tables["profile_messages"],
    )


def test_late_message_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    def run_and_get_session_sizes(*event_seconds):
        append_rows(
            tmp_path,
            "profile_messages",
            [
                make_message(int(second), "x", seconds=second)
                for second in event_seconds
            ],
        )
        sessions_df = live.stream_producer_sessions(
            spark, tmp_path, output=tmp_path / "output"
        )
        return [row["messages"] for row in records(sessions_df.orderBy("first_time"))]

    assert run_and_get_session_sizes(0, 600, 900.000001) == [1, 1, 1]
    assert run_and_get_session_sizes(300) == [3, 1]


def test_batch_rewrites_only_changed_sessions(spark, tmp_path):
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(hour, "x", seconds=3600 * hour) for hour in range(50)],
    )
    live.stream_producer_sessions(spark, tmp_path, output=tmp_path / "output")
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(50, "x", seconds=-1), make_message(51, "x", seconds=3600 * 40)],
    )
    sessions_df = live.stream_producer_sessions(
        spark, tmp_path, output=tmp_path / "output"
    )
    assert_matches_sql(sessions_df, SQL["stream_producer_sessions"], tmp_path)
    batch_sizes_df = (
        open_table(spark, tmp_path / "output/checkpoint/sessions")
        .read_batches()
        .groupBy("batch")
        .count()
    )
    assert sorted(count for _, count in to_row_multiset(batch_sizes_df)) == [3, 50]


def test_user_summary_applies_country_change_and_ignores_stale_profile(spark, tmp_path):
    def run_and_get_summary(offset, country):
        append_rows(
            tmp_path,
            "profile_messages",
            [make_message(offset, [make_profile("a", country=country, age=offset)])],
        )
        return set(
            to_row_multiset(
                live.stream_current_user_summary(
                    spark, tmp_path, output=tmp_path / "output"
                )
            )
        )

    assert run_and_get_summary(1, "Veld") == {("Veld", 1, 1)}
    assert run_and_get_summary(3, None) == {(None, 1, 3)}
    assert run_and_get_summary(2, "Veld") == {(None, 1, 3)}


def test_withdrawing_consent_removes_an_account_and_granting_restores_it(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(0, [make_profile("a", country="Veld")])],
    )

    def run_and_get_consented_accounts(consent_id, is_granted):
        event = {
            "consent_id": consent_id,
            "profile_id": "a",
            "purpose": "analytics",
            "is_granted": is_granted,
        }
        append_rows(tmp_path, "consent_events", [event | {"decided_at": BASE_TIME}])
        return set(
            to_row_multiset(
                consent.stream_consent_gate(
                    spark, tmp_path, output=tmp_path / "output"
                ).select("consent_id", "country")
            )
        )

    assert run_and_get_consented_accounts(1, True) == {(1, "Veld")}
    assert run_and_get_consented_accounts(2, False) == set()
    assert run_and_get_consented_accounts(3, True) == {(3, "Veld")}


def test_erasure_by_old_email_purges_data_and_suppresses_reingestion(spark, tmp_path):
    output_dir = tmp_path / "output"

    def run_and_get_ids(messages, requests):
        append_rows(tmp_path, "profile_messages", messages)
        append_rows(tmp_path, "subject_requests", requests)
        return {
            row["id"]
            for row in records(
                subjects.stream_erasure_suppression(spark, tmp_path, output=output_dir)
            )
        }

    profiles = [
        make_profile("gone", "old@mail.example"),
        make_profile("gone", "new@mail.example", "Secretia"),
        make_profile("stays"),
    ]
    request = {
        "request_id": 1,
        "kind": "erasure",
        "email": "old@mail.example",
        "received_at": BASE_TIME,
    }
    assert run_and_get_ids([make_message(0, profiles)], []) == {"gone", "stays"}
    assert run_and_get_ids([], [request]) == {"stays"}
    assert run_and_get_ids(
        [make_message(1, [profiles[1], make_profile("second", "old@mail.example")])], []
    ) == {"stays"}

    assert "Secretia" not in read_all_parquet_as_text(output_dir)
    assert "@" not in read_all_parquet_as_text(output_dir) and sha256(
        "old@mail.example"
    ) in read_all_parquet_as_text(output_dir / "suppressed")


def test_progress_monitor_reports_totals_and_remaining_backlog(
    spark, odd_tables, tmp_path
):
    source = StreamingSourceSimulator(tmp_path / "data", odd_tables, parts=3)
    output_dir = tmp_path / "output"
    source.deliver(0)
    ingest.stream_progress_monitor(spark, source.folder, output=output_dir)
    source.deliver(1)
    source.deliver(2)
    progress = records(
        ingest.stream_progress_monitor(
            spark, source.folder, output=output_dir, files_per_batch=1
        )
    )

    messages = odd_tables["profile_messages"]
    for sink in ("keyed", "collection"):
        rows = sorted(
            (row for row in progress if row["sink"] == sink),
            key=lambda row: row["batch_id"],
        )
        assert sum(row["messages"] for row in rows) == len(messages)
        max_written_offsets = defaultdict(int)
        for row in rows:
            partition = row["msg_partition"]
            max_written_offsets[partition] = max(
                max_written_offsets[partition], row["last_offset"]
            )
            available_messages = messages[::3] if row["batch_id"] == 0 else messages
            backlog = [
                m
                for m in available_messages
                if m["msg_partition"] == partition
                and m["msg_offset"] > max_written_offsets[partition]
            ]
            assert row["backlog_messages"] == len(backlog) and row["duration_ms"] > 0
    document_count = sum(
        row["rows_written"] for row in progress if row["sink"] == "collection"
    )
    assert document_count == sum(len(extract_profiles(row)) for row in messages)
