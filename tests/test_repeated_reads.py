"""Selective lookups must not trigger repeated full scans. All personal data in these tests is synthetic."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators import holdings
from rosterline.plans import subjects, system
from rosterline.schemas import ACCOUNT_COLUMNS
from rosterline.sources.stores import (
    FolderTable,
    KeyedTable,
    collection_table,
    open_table,
)
from rosterline.streaming.erasure import SuppressionList
from rosterline.streaming.ingest import collection_feed
from rosterline.streaming.upkeep import MaintainedAccounts
from tests.made_up import (
    BASE_TIME,
    append_rows,
    make_message,
    make_profile,
    make_request,
    sha256,
)
from tests.support import to_row_multiset, make_df

NUM_USERS = 200
RECORD_SCHEMA = (
    "store STRING, row_key STRING, place ARRAY<INT>, id STRING, email STRING"
)
SUBJECT_SCHEMA = "request_id BIGINT, id STRING, email STRING"
VERDICT_SCHEMA = f"{SUBJECT_SCHEMA}, only_documents BOOLEAN"


@pytest.fixture
def reads(spark) -> Accumulator:
    return spark.sparkContext.accumulator(0)


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return `df` with a pass-through filter that increments `counter` each time a row is evaluated."""

    def count_read() -> bool:
        counter.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()())


def test_erasure_target_resolution_and_receipt_each_scan_records_once(
    spark, as_if_large, reads
):
    accounts = [
        ("user_profiles", f"p{n}", [0], f"p{n}", f"hash{n}") for n in range(NUM_USERS)
    ]
    records_df = with_read_counter(make_df(spark, accounts, RECORD_SCHEMA), reads)
    targets = to_row_multiset(
        holdings.resolve_erasure_targets(
            make_df(spark, [(7, None, "hash1")], SUBJECT_SCHEMA), records_df
        )
    )
    assert targets == {(7, None, "hash1", False): 1, (7, "p1", None, False): 1}
    assert reads.value == NUM_USERS
    receipt_df = holdings.build_erasure_receipt(
        records_df, make_df(spark, list(targets), VERDICT_SCHEMA)
    )
    assert to_row_multiset(receipt_df) == {("user_profiles", "p1", 1, 7): 1}
    assert reads.value == 2 * NUM_USERS


def test_document_erasure_skips_lookup_by_account_id(spark, as_if_large, reads):
    documents_df = with_read_counter(
        spark.range(NUM_USERS).selectExpr("'d' || id AS doc_id", "id || '@x' AS email"),
        reads,
    )
    targets_df = make_df(spark, [(1, "d1", None, False)], VERDICT_SCHEMA)
    assert (
        len(
            to_row_multiset(
                holdings.without_erased("user_collection", documents_df, targets_df)
            )
        )
        == NUM_USERS
    )
    assert reads.value <= 2 * NUM_USERS


def test_receipt_counts_duplicates_once_and_does_not_match_null_keys(
    spark, tmp_path, either_size
):
    documents = [
        {"doc_id": "d", "email": email} for email in ("a@x", "a@x", "b@x", "c@x", None)
    ]
    profiles = [
        make_profile("a", "a@x"),
        make_profile("a"),
        make_profile(None, "a@x"),
        make_profile(None, "b@x"),
        make_profile(None),
        make_profile(""),
    ]
    requests = [
        make_request(1, "erasure"),
        make_request(2, "erasure", "a"),
        make_request(3, "erasure", email="b@x"),
    ]
    tables = {
        "user_collection": documents,
        "profile_messages": [make_message(5, profiles)],
        "subject_requests": requests,
    }
    for table in (*holdings.STORES, "subject_requests"):
        append_rows(tmp_path, table, tables.get(table, []) * 2)
    receipt_df = subjects.erasure_across_stores(spark, tmp_path)
    assert to_row_multiset(receipt_df) == {
        ("user_collection", "d", 2, 2): 1,
        ("profile_messages", "0:5", 3, 2): 1,
    }


def test_erasure_raises_when_targeted_records_remain(
    spark, tmp_path, monkeypatch, as_if_large
):
    tables = {
        "user_profiles": [{"id": "a"}, {"id": "b"}],
        "user_collection": [{"doc_id": "d", "email": "c@x"}] * 2 + [{"doc_id": "e"}],
        "subject_requests": [
            make_request(1, "erasure", "a"),
            make_request(2, "erasure", email="c@x"),
        ],
    }
    for table in (*holdings.STORES, "subject_requests"):
        append_rows(tmp_path, table, tables.get(table, []))
    monkeypatch.setattr(holdings, "without_erased", lambda store, df, targets_df: df)
    with pytest.raises(RuntimeError, match="^3 records"):
        subjects.erasure_across_stores(spark, tmp_path)


def test_account_maintenance_scans_table_once_each_for_export_and_listing(
    spark, tmp_path, monkeypatch, either_size, reads
):
    emails = {
        "a": sha256("shared@x"),
        "b": sha256("shared@x"),
        "": None,
        "unasked": None,
    }
    accounts = [
        {"id": key, "email": email, "inscription": "2020-01-01"}
        for key, email in emails.items()
    ]
    access_subjects = [
        ("a", "shared@x"),
        ("", None),
        (None, None),
        ("nobody", "nobody@x"),
    ]
    append_rows(tmp_path, "user_profiles", accounts)
    append_rows(
        tmp_path,
        "subject_requests",
        [
            make_request(n, "access", *subject)
            for n, subject in enumerate(access_subjects)
        ]
        * 2,
    )
    append_rows(tmp_path, "profile_messages", [])
    append_rows(tmp_path, "profile_corrections", [])
    original_read = MaintainedAccounts.read
    monkeypatch.setattr(
        MaintainedAccounts,
        "read",
        lambda *args: with_read_counter(original_read(*args), reads),
    )

    result_df = system.live_account_upkeep(spark, tmp_path, output=tmp_path / "output")
    assert to_row_multiset(result_df.select("id", "access_requests")) == {
        ("a", 1): 1,
        ("b", 1): 1,
        ("", 1): 1,
        ("unasked", 0): 1,
    }
    export_df, unmatched_df = (
        open_table(spark, tmp_path / "output" / name).read()
        for name in ("export", "unmatched")
    )
    assert export_df.columns == ["request_id", *ACCOUNT_COLUMNS]
    assert to_row_multiset(export_df.select("request_id", "id")) == {
        (0, "a"): 1,
        (0, "b"): 1,
        (1, ""): 1,
    }
    assert to_row_multiset(unmatched_df.select("request_id")) == {(2,): 1, (3,): 1}
    assert reads.value == 2 * len(accounts)


@pytest.mark.parametrize("others", [0, 5 * NUM_USERS])
def test_corrections_are_filtered_by_key_only_when_larger_than_batch(
    spark, tmp_path, monkeypatch, others
):
    ids = ["a", "a", None, *(sha256(str(n)) for n in range(others))]
    base_correction = {"submitted_at": BASE_TIME, "country": "Veld"}
    corrections = [
        base_correction | {"correction_id": n, "profile_id": key}
        for n, key in enumerate(ids)
    ]
    append_rows(tmp_path, "profile_corrections", corrections)
    append_rows(
        tmp_path,
        "user_profiles",
        [{"id": key, "inscription": "2020-01-01"} for key in "ab"],
    )
    append_rows(tmp_path, "profile_messages", [])
    append_rows(tmp_path, "subject_requests", [])
    original_winners = KeyedTable.winners
    lookup_keys = []

    def spy_winners(table, only=None, *args, **kwargs):
        if only is not None:
            lookup_keys.append(table.keys)
        return original_winners(table, only, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "winners", spy_winners)
    result_df = system.live_account_upkeep(spark, tmp_path)
    assert to_row_multiset(result_df.select("id", "country")) == {
        ("a", "Veld"): 1,
        ("b", None): 1,
    }
    assert (["id", "field"] in lookup_keys) == bool(others)


def test_streaming_erasure_scans_documents_once_to_match_and_twice_to_rewrite(
    spark, tmp_path, monkeypatch, as_if_large, reads
):
    retained_rows = [(f"d{n}", f"{n}@x") for n in range(NUM_USERS)] + [
        (None, None),
        (None, None),
        ("", ""),
    ]
    erased_rows = [("gone", None), ("gone", "1@x")] + [
        (f"d{n}", "crowded@x") for n in range(NUM_USERS // 4)
    ]
    documents = collection_table(spark, tmp_path / "documents")
    documents.seed(
        make_df(spark, retained_rows + erased_rows, "doc_id STRING, email STRING")
    )
    monkeypatch.setattr(
        documents,
        "_scan",
        lambda segments: with_read_counter(
            FolderTable._scan(documents, segments), reads
        ),
    )
    entries_df = make_df(
        spark, [("document:gone",), (f"address:{sha256('crowded@x')}",)], "entry STRING"
    )
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    SuppressionList(spark, tmp_path / "list").erase(
        entries_df, [collection_feed(documents)]
    )
    assert reads.value <= 3 * len(retained_rows + erased_rows)
    assert to_row_multiset(documents.read().select("doc_id", "email")) == {
        row: retained_rows.count(row) for row in retained_rows
    }
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


def test_streaming_requests_are_read_without_scanning_profiles_in_same_batch(
    spark, tmp_path, monkeypatch
):
    profiles = [
        make_profile("a", "a@x"),
        make_profile(None, "a@x"),
        make_profile("b"),
        make_profile("b"),
        make_profile(None),
    ]
    append_rows(tmp_path, "profile_messages", [make_message(0, profiles)])
    append_rows(
        tmp_path,
        "subject_requests",
        [make_request(1, "erasure", "a"), make_request(2, "erasure")] * 2,
    )
    append_rows(tmp_path, "user_profiles", [])
    append_rows(tmp_path, "user_collection", [])
    original_add = SuppressionList.add
    scanned_ids = set()

    def spy_add(suppression_list, requesters_df, *args):
        scanned_ids.update(
            to_row_multiset(
                spark.read.parquet(*requesters_df.inputFiles()).select("id")
            )
        )
        return original_add(suppression_list, requesters_df, *args)

    monkeypatch.setattr(SuppressionList, "add", spy_add)
    stored_df = system.live_deployment_run(spark, tmp_path)
    assert to_row_multiset(stored_df.select("store", "id", "email")) == {
        ("keyed", "b", None): 1,
        ("collection", None, None): 3,
    }
    assert scanned_ids == {("a",), (None,)}
