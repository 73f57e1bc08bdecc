"""Selective erasures and lookups must not shuffle unrelated rows. All personal data in these tests is synthetic."""

import pytest
from pyspark.sql import DataFrame

from rosterline.session import BUCKET_BYTES, configured
from rosterline.sources.stores import (
    FolderTable,
    KeyedTable,
    account_table,
    collection_table,
)
from rosterline.streaming.erasure import SuppressionList
from rosterline.streaming.ingest import build_account_feed, collection_feed
from tests.support import to_row_multiset, make_df, get_query_plan

NUM_USERS = 2000


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto-broadcast so joins shuffle as they would at scale, and AQE so the plan stays fixed at runtime."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def people(spark, num_rows: int = NUM_USERS) -> DataFrame:
    return spark.range(0, num_rows, 1, 1).selectExpr(
        "'p' || id AS id", "'d' || id AS doc_id", "id || '@x' AS email"
    )


def count_shuffled_rows(df: DataFrame) -> int:
    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if node.nodeName() == "Exchange" else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_erasure_matches_records_without_shuffling_full_tables(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    accounts = account_table(spark, tmp_path / "accounts")
    documents = collection_table(spark, tmp_path / "documents")
    accounts.seed(people(spark))
    documents.seed(people(spark))
    original_delete = FolderTable.delete
    shuffled_row_counts = []

    def spy_delete(table, mark_rows):
        shuffled_row_counts.append(count_shuffled_rows(mark_rows(table.read())))
        return original_delete(table, mark_rows)

    monkeypatch.setattr(FolderTable, "delete", spy_delete)
    entries_df = spark.sql(
        "SELECT explode(array('account:p1', 'document:d2', 'address:' || sha2('3@x', 256))) AS entry"
    )
    SuppressionList(spark, tmp_path / "list").erase(
        entries_df, [build_account_feed(accounts), collection_feed(documents)]
    )

    assert to_row_multiset(accounts.read().select("id")) == {
        (f"p{n}",): 1 for n in range(NUM_USERS) if n != 1
    }
    assert to_row_multiset(documents.read().select("doc_id")) == {
        (f"d{n}",): 1 for n in range(NUM_USERS) if n not in (2, 3)
    }
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 20


@pytest.mark.parametrize(("stored", "wanted"), [(NUM_USERS, 3), (3, NUM_USERS)])
def test_lookup_does_not_shuffle_larger_side(
    spark, tmp_path, without_broadcasts, stored, wanted
):
    table = KeyedTable(spark, tmp_path, "id STRING", ["id"])
    table.write(people(spark, stored))
    matched_df = table.read(only=people(spark, wanted))
    assert count_shuffled_rows(matched_df) < 20
    assert to_row_multiset(matched_df) == {("p0",): 1, ("p1",): 1, ("p2",): 1}


def test_saturated_bloom_filter_does_not_erase_unrelated_records(
    spark, tmp_path, as_if_large
):
    documents = collection_table(spark, tmp_path / "documents")
    documents.seed(
        people(spark, 400).union(
            make_df(spark, [(None,) * 3] * 2, "id STRING, doc_id STRING, email STRING")
        )
    )
    entries_df = people(spark, 200).selectExpr("'document:' || doc_id AS entry")
    with configured(spark, {"spark.rosterline.sieveWords": "1"}):
        SuppressionList(spark, tmp_path / "list").erase(
            entries_df, [collection_feed(documents)]
        )
    assert to_row_multiset(documents.read().select("doc_id")) == {
        (f"d{n}",): 1 for n in range(200, 400)
    } | {(None,): 2}


def test_seeded_account_links_are_written_once(spark, tmp_path):
    suppression_list = SuppressionList(spark, tmp_path)
    with configured(spark, {BUCKET_BYTES: "1000"}):
        suppression_list.seed(people(spark, 150))
        seed_files = set(tmp_path.rglob("*.parquet"))
        suppression_list.seed(people(spark, 200))
        assert set(tmp_path.rglob("*.parquet")) == seed_files
        suppression_list.remember(people(spark, 1), "next")
    assert {
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) - seed_files
    } == {"batch=next"}
    requesters_df = make_df(
        spark, [("p149", None), ("p150", None)], "id STRING, email STRING"
    )
    added_df = suppression_list.add(requesters_df, people(spark, 0), "requests")
    assert to_row_multiset(added_df.filter("entry LIKE 'address:%'")) == {
        ("address:149@x",): 1
    }


def test_read_columns_prunes_unselected_columns(spark, tmp_path, either_size):
    schema = (
        "id STRING, country STRING, biography STRING, place INT, is_deleted BOOLEAN"
    )
    table = KeyedTable(spark, tmp_path, schema, ["id"], ["place"])
    table.write(
        make_df(
            spark,
            [(key, "Old", "long", 1, False) for key in ("a", "b", "c", None)],
            schema,
        )
    )
    table.write(
        make_df(
            spark,
            [("a", None, "long", 2, False), ("b", "New", "long", 2, True)],
            schema,
        )
    )
    countries_df = table.read_columns("country", "id")
    assert "biography" not in get_query_plan(countries_df)
    assert to_row_multiset(countries_df) == {
        (None, "a"): 1,
        ("Old", "c"): 1,
        ("Old", None): 1,
    }
