"""Tests for folder tables, connectors, topics and the shared staging folder."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterline.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from rosterline.session import BUCKET_BYTES, configured
from rosterline.sources.connectors import (
    ConnectorTable,
    cassandra_accounts,
    mongodb_collection,
)
from rosterline.sources.stores import (
    PURGE_FLAG_COLUMN,
    MAX_BATCHES,
    FolderTable,
    KeyedTable,
    open_table,
)
from rosterline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from rosterline.workspace import (
    SHARED_FOLDER_CONF,
    checkpoint_reliably,
    get_shared_folder,
    short_lived_stages,
    stage,
)
from tests.made_up import BASE_TIME
from tests.support import (
    to_row_multiset,
    make_df,
    get_query_plan,
    records,
    read_all_parquet_as_text,
)

SCHEMA = "key STRING, turn INT, value STRING, is_deleted BOOLEAN"


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(spark, list(tuples), SCHEMA)


def values(table):
    return sorted(row["value"] for row in records(table.read()))


def test_empty_table_reads_with_declared_schema(spark, tmp_path):
    table = FolderTable(spark, tmp_path / "table", SCHEMA)
    assert table.read().isEmpty()
    table.create()
    assert table.read().isEmpty() and table.read().schema == table.schema


def test_table_persists_definition_and_rejects_mismatch(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], ["turn"])
    table.seed(rows(("a", 1, "old")))
    table.write(rows(("a", 2, "new")))
    table.seed(rows(("b", 1, "too late to be the first rows")))
    assert values(open_table(spark, tmp_path)) == ["new"]
    for mismatched_table in (
        FolderTable(spark, tmp_path, SCHEMA),
        KeyedTable(spark, tmp_path, "key INT", ["key"], ["turn"]),
    ):
        with pytest.raises(ValueError, match="defined"):
            mismatched_table.write(rows())
    with pytest.raises(FileNotFoundError):
        open_table(spark, tmp_path / "nothing")


def test_labeled_write_is_idempotent_across_runs(spark, rows, tmp_path):
    assert FolderTable(spark, tmp_path, SCHEMA).write(rows(("a", 1, "first")), "one")
    table = FolderTable(spark, tmp_path, SCHEMA)
    assert not table.write(rows(("a", 1, "again")), "one") and not table.replace(
        rows(), "one"
    )
    assert table.write(rows(("a", 1, "second")), "two")
    assert values(table) == ["first", "second"]


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = FolderTable(spark, tmp_path, SCHEMA)
    table.write(rows(("a", 1, "kept")))
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('broken'), 'half') AS value"
    )
    for write in (table.write, table.replace):
        with pytest.raises(Exception, match="broken"):
            write(failing_df, "retry")
    assert values(table) == ["kept"] and not table.holds("retry")


def test_write_rejects_path_traversal_in_label(spark, rows, tmp_path):
    with pytest.raises(ValueError):
        FolderTable(spark, tmp_path, SCHEMA).write(rows(), "../elsewhere")


def test_rewrite_deletes_current_run_batches_and_only_reports_others(
    spark, rows, tmp_path
):
    FolderTable(spark, tmp_path / "source", SCHEMA).write(
        rows(("a", 1, "from an earlier run")), "old"
    )
    path = shutil.copytree(tmp_path / "source", tmp_path / "table")
    (path / "notes").mkdir()
    FolderTable(spark, path, SCHEMA).write(rows(("a", 2, "from this run")))
    FolderTable(spark, path, SCHEMA).replace(rows(("a", 2, "from this run")))
    shutil.copytree(
        next(path.glob("version=*1/batch=old")),
        max(path.glob("version=*")) / "batch=foreign",
    )
    table = FolderTable(spark, path, SCHEMA)
    superseded_paths = table.rewrite(rows(("a", 3, "current")))
    assert (
        values(table) == ["current"]
        and "from this run" not in read_all_parquet_as_text(path)
        and (path / "notes").exists()
    )
    assert [
        "from an earlier run" in read_all_parquet_as_text(folder)
        for folder in superseded_paths
    ] == [True, True]


def test_delete_hides_rows_from_earlier_run_and_reports_superseded_folder(
    spark, rows, tmp_path
):
    FolderTable(spark, tmp_path / "source", SCHEMA).write(
        rows(("a", 1, "gone"), ("b", 1, "stays")), "old"
    )
    table = open_table(spark, shutil.copytree(tmp_path / "source", tmp_path / "table"))
    superseded_paths = table.delete(
        lambda df: df.withColumn(PURGE_FLAG_COLUMN, df["key"] == "a")
    )
    assert values(table) == ["stays"] and table.holds("old")
    assert (
        superseded_paths
        == table.superseded()
        == [str(next(tmp_path.glob("table/*/batch=old")))]
    )


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], ["turn"])
    table.write(
        rows(
            ("a", 5, "new a"),
            ("b", 1, "old b"),
            ("c", 1, "old c"),
            (None, 1, "old null"),
        )
    )
    table.write(
        rows(
            ("a", 2, "late a"),
            ("b", 2, "new b"),
            ("c", 2, None, True),
            (None, 2, "new null"),
        )
    )
    assert values(table) == ["new a", "new b", "new null"]
    assert to_row_multiset(table.read(only=rows(("b",), ("c",))).select("value")) == {
        ("new b",): 1
    }


@pytest.mark.parametrize("is_keyed", [True, False])
def test_compaction_bounds_batch_count_and_keeps_replay_idempotent(
    spark, rows, tmp_path, is_keyed
):
    table = (
        KeyedTable(spark, tmp_path, SCHEMA, ["key"], ["turn"])
        if is_keyed
        else FolderTable(spark, tmp_path, SCHEMA)
    )
    table.seed(spark.range(50_000).selectExpr("sha2(string(id), 256) AS key"))
    versions = range(3 * MAX_BATCHES)
    for version in versions:
        table.write(rows(("a", version)), f"turn-{version:02d}")
        assert (
            table.batch_count() <= MAX_BATCHES
            and len(list(tmp_path.glob("*/batch=*"))) <= 2 * MAX_BATCHES
        )
    assert not table.write(rows(("a", 99)), f"turn-{versions[-1]}")
    stored_versions = sorted(
        row["turn"] for row in records(table.read().filter("key = 'a'"))
    )
    assert stored_versions == list(versions[-1:] if is_keyed else versions)


def test_key_lookup_and_delete_touch_only_matching_buckets(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], ["turn"])
    table.seed(
        spark.range(5000).selectExpr(
            "string(id) AS key", "0 AS turn", "sha2(string(id), 256) AS value"
        )
    )
    with configured(spark, {BUCKET_BYTES: "20000"}):
        table.write(rows(("7", 1, "new")))
    files_before = set(table.read().inputFiles())
    lookup_df = table.read(only=rows(("7",), ("8",)))
    assert to_row_multiset(lookup_df.select("key", "turn")) == {
        ("7", 1): 1,
        ("8", 0): 1,
    }
    assert spark.read.parquet(*lookup_df.inputFiles()).count() < 1000

    assert (
        table.delete(lambda df: df.withColumn(PURGE_FLAG_COLUMN, df["key"] == "7"))
        == []
    )
    assert table.read().count() == 4999 and "'7'" not in read_all_parquet_as_text(
        tmp_path
    )
    assert (
        len(files_before - set(table.read().inputFiles())) <= 3 < len(files_before) / 4
    )


def test_read_after_small_upsert_shuffles_only_changed_keys(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], ["turn"])
    table.seed(spark.range(5000).selectExpr("string(id) AS key", "1 AS turn"))
    table.write(rows(("7", 2, "new"), ("8", 0, "late")))
    unchanged_plan, _, changed_plan = get_query_plan(table.read(), "simple").partition(
        "+- SortAggregate"
    )
    assert (
        "LeftAnti" in unchanged_plan
        and "Exchange hash" not in unchanged_plan
        and "LeftSemi" in changed_plan
    )
    assert to_row_multiset(table.read().select("value")) == {(None,): 4999, ("new",): 1}


def test_connector_table_maps_columns_to_target_names(spark, tmp_path):
    table = ConnectorTable(
        spark,
        "json",
        {"path": str(tmp_path)},
        DOCUMENT_SCHEMA,
        stored_names={"doc_id": "_id"},
    )
    documents_df = make_df(
        spark, [("d1", "a@b", None, "", 4, "extra")], f"{DOCUMENT_SCHEMA}, other STRING"
    )
    table.write(documents_df, "one")
    assert to_row_multiset(table.read()) == to_row_multiset(documents_df.drop("other"))
    assert spark.read.json(str(tmp_path)).columns == ["_id", "age", "country", "email"]


def test_connector_settings(spark):
    assert (
        mongodb_collection(spark, "mongodb://host", "db", "people").options[
            "connection.uri"
        ]
        == "mongodb://host"
    )
    [create_sql] = cassandra_accounts(spark, "space", "accounts", catalog="ring").setup
    assert create_sql.startswith(
        "CREATE TABLE IF NOT EXISTS `ring`.`space`.`accounts` (id STRING,"
    )
    options = KafkaTopic(
        spark, "host:9092", "people", {"maxOffsetsPerTrigger": "9"}
    ).read_options({0: 2**40})
    assert json.loads(options["startingOffsets"]) == {"people": {"0": 2**40}}
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == (
        "false",
        "9",
    )


def test_converts_to_and_from_kafka_records(spark):
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    incoming_df = from_kafka_records(
        make_df(spark, [(b"k", b"v", "t", 3, 7, BASE_TIME, 0)], kafka_schema)
    )
    assert records(incoming_df) == records(
        make_df(spark, [(7, 3, "t", b"k", b"v", BASE_TIME)], MESSAGE_SCHEMA)
    )

    outgoing_schema = "msg_key BINARY, message_no BIGINT, msg_value BINARY, headers MAP<STRING, STRING>"
    outgoing_df = make_df(
        spark,
        [(b"k", 2, b"second", []), (b"k", 1, b"first", [("doc_count", "5")])],
        outgoing_schema,
    )
    assert records(to_kafka_records(outgoing_df)) == [
        {
            "key": b"k",
            "value": b"first",
            "headers": [{"key": "doc_count", "value": b"5"}],
        },
        {"key": b"k", "value": b"second", "headers": []},
    ]


def test_folder_topic_rejects_latest_as_starting_offset(spark, tmp_path):
    with pytest.raises(ValueError, match="end_offsets"):
        FolderTopic(spark, tmp_path).subscribe("latest")


def test_staged_tables_use_configured_shared_folder_and_are_cleaned_up(spark, tmp_path):
    (tmp_path / "other.txt").write_text("made by someone else")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(
            spark, {SHARED_FOLDER_CONF: str(tmp_path)}
        ), short_lived_stages():
            assert {
                str(tmp_path) in path for path in stage(spark.range(3)).inputFiles()
            } == {True}
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_staging_scope_cleans_up_checkpoints_and_preserves_retained_results(spark):
    get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    with short_lived_stages() as retain:
        checkpointed_df = checkpoint_reliably(spark.range(3))
        assert set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
        retained_df = retain(checkpointed_df)
    assert (
        not set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
        and retained_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "k8s://https://host"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
