"""End-to-end tests for privacy compliance on the stores written by ingestion, across restarts."""

from datetime import date, timedelta

import pytest

from rosterline.deployment import Deployment
from rosterline.plans import dashboards, live, subjects, system, upkeep
from rosterline.plans.defaults import AS_OF
from rosterline.sources.stores import open_table
from rosterline.sources.tables import read_table, stream_table
from tests.made_up import (
    BASE_TIME,
    append_rows,
    make_message,
    make_profile,
    make_request,
    sha256,
)
from tests.support import to_row_multiset, read_all_parquet_as_text


def registered(profile: dict, registration_date: str) -> dict:
    return profile | {"registered": {"date": registration_date}}


def deliver(folder, **tables) -> None:
    for table, rows in tables.items():
        append_rows(folder, table, rows)


def test_jobs_read_deployment_stores_after_ingestion_erasure_and_rectification(
    spark, tmp_path
):
    profiles = [
        make_profile("gone", "gone@mail.example", "Secretia"),
        make_profile("stays", "old@mail.example", "Veld", 30),
    ]
    correction = {
        "correction_id": 1,
        "profile_id": "stays",
        "email": "new@mail.example",
        "country": "Ávra",
    }
    requests = [
        make_request(1, "erasure", "gone"),
        make_request(2, "access", "gone"),
        make_request(3, "access", "stays"),
    ]
    deliver(
        tmp_path,
        profile_messages=[make_message(0, profiles)],
        subject_requests=requests,
    )
    deliver(tmp_path, profile_corrections=[correction])
    paths = {
        "topic": "profile_messages.parquet",
        "accounts": "user_profiles.parquet",
        "collection": "collection",
    }
    config_sections = {
        name: {"kind": "folder", "path": tmp_path / path}
        for name, path in paths.items()
    }
    deployment = Deployment(
        spark,
        {"checkpoint": str(tmp_path / "checkpoint"), "as_of": AS_OF, **config_sections},
    )

    deployment.start_ingest().awaitTermination()
    assert deployment.erase(read_table(spark, tmp_path, "subject_requests")) == []
    deliver(tmp_path, profile_messages=[make_message(1, profiles[:1])])
    deployment.start_ingest().awaitTermination()
    assert deployment.rectify(read_table(spark, tmp_path, "profile_corrections")) == []

    tables = deployment.tables(tmp_path)
    for data_dir in (tables, tmp_path):
        exported_df = subjects.subject_access(spark, data_dir).select(
            "request_id", "email", "full_address"
        )
        assert to_row_multiset(exported_df) == {
            (3, sha256("new@mail.example"), "Ávra"): 1
        }
    summary_df = dashboards.dashboard_summary_report(spark, tables)
    assert to_row_multiset(summary_df) == {
        ("nationality", None, 1, 30): 1,
        ("country", "Ávra", 1, 30): 1,
    }
    assert to_row_multiset(upkeep.collection_scan(spark, tables).drop("doc_id")) == {
        ("new@mail.example", None, "Ávra", 30): 1
    }
    assert to_row_multiset(
        live.stream_running_summary(spark, deployment.tables("/nowhere"))
    ) == {(None, 3, 30): 1}
    with pytest.raises(ValueError, match="folder table"):
        stream_table(spark, tmp_path, "user_profiles")

    assert deployment.expire(days=10) == deployment.superseded() == []
    assert "stays" not in read_all_parquet_as_text(tmp_path / paths["accounts"])


def test_late_erasure_requests_cascade_to_documents_via_accounts_and_emails(
    spark, tmp_path
):
    output_dir = tmp_path / "output"

    def run_and_get_countries(**tables):
        deliver(tmp_path, **tables)
        stored_df = system.live_deployment_run(spark, tmp_path, output=output_dir)
        doc_countries = sorted(
            country
            for (country,) in to_row_multiset(
                stored_df.filter("store = 'collection'").select("country")
            )
        )
        summary_df = (
            open_table(spark, output_dir / "summaries")
            .read()
            .filter("dimension = 'country'")
        )
        assert to_row_multiset(summary_df.select("label", "user_count")) == {
            (country, 1): 1 for country in doc_countries
        }
        return (
            sorted(
                country
                for (country,) in to_row_multiset(
                    stored_df.filter("store = 'keyed'").select("country")
                )
            ),
            doc_countries,
        )

    accounts = [{"id": "a", "email": sha256("a1@x"), "country": "Land-a1"}]
    documents = [
        {"doc_id": name, "email": f"{name}@x", "country": f"Old-{name}"}
        for name in ("a1", "a2", "b2")
    ]
    profiles = [
        make_profile("b", "b1@x", "Land-b1"),
        make_profile("b", "b2@x", "Land-b2"),
    ]
    deliver(
        tmp_path, user_profiles=accounts, user_collection=documents, subject_requests=[]
    )
    assert run_and_get_countries(profile_messages=[make_message(0, profiles)])[0] == [
        "Land-a1",
        "Land-b2",
    ]
    erasure_requests = [
        make_request(1, "erasure", "a"),
        make_request(2, "erasure", email="b1@x"),
    ]
    assert run_and_get_countries(subject_requests=erasure_requests) == (
        [],
        ["Old-a2", "Old-b2"],
    )
    assert run_and_get_countries(
        profile_messages=[make_message(1, [make_profile("a", "a2@x", "Land-a2")])]
    ) == ([], ["Old-b2"])
    resent_messages = [make_message(2, [*profiles, make_profile("c", "c@x", "Veld")])]
    assert run_and_get_countries(profile_messages=resent_messages) == (
        ["Veld"],
        ["Old-b2", "Veld"],
    )
    parquet_text = read_all_parquet_as_text(
        output_dir / "accounts"
    ) + read_all_parquet_as_text(output_dir / "collection")
    assert (
        "Land" not in parquet_text
        and "Old-a" not in parquet_text
        and "@" not in read_all_parquet_as_text(output_dir / "checkpoint")
    )


def test_corrections_and_retention_are_enforced_with_out_of_order_messages(
    spark, tmp_path
):
    output_dir = tmp_path / "output"

    def run_and_get_accounts(offset, country, registration_date, as_of=AS_OF):
        profile = registered(make_profile("a", country=country), registration_date)
        deliver(
            tmp_path, profile_messages=[make_message(offset, [profile], seconds=offset)]
        )
        accounts_df = system.live_account_upkeep(
            spark, tmp_path, output=output_dir, as_of=as_of
        )
        return list(to_row_multiset(accounts_df.select("country", "access_requests")))

    correction = {
        "correction_id": 1,
        "profile_id": "a",
        "submitted_at": BASE_TIME + timedelta(seconds=1),
        "country": "Fixed",
    }
    deliver(
        tmp_path,
        user_profiles=[],
        profile_corrections=[correction],
        subject_requests=[make_request(1, "access", "a")] * 2,
    )
    assert run_and_get_accounts(1, "First", "2014-02-03") == [("Fixed", 1)]
    assert run_and_get_accounts(3, "Expired", "2014-02-02") == []
    assert run_and_get_accounts(2, "Late", "2020-01-01") == []
    assert not any(
        country in read_all_parquet_as_text(output_dir / "accounts")
        for country in ("Fixed", "Expired", "Late")
    )
    assert run_and_get_accounts(4, "Newer", "2020-01-01") == [("Newer", 1)]
    assert run_and_get_accounts(0, "Late", "2030-01-01", as_of=date(2031, 1, 1)) == []
    assert "Newer" not in read_all_parquet_as_text(output_dir)


def test_erasure_rerun_purges_subject_from_all_stores_and_preserves_others(
    spark, tmp_path
):
    erased_profile = make_profile("a", "a2@x", "Secretia")
    retained_profile = make_profile("b", "b@x", "Veld")
    body = (
        make_message(0, [erased_profile, retained_profile])["msg_value"]
        .decode()
        .replace(", ", ",\n")
    )
    deliver(
        tmp_path,
        user_profiles=[
            {"id": "a", "email": sha256("a1@x"), "country": "Secretia"},
            {"id": "b", "country": "Veld"},
        ],
        user_collection=[
            {"doc_id": "d", "email": "a1@x", "country": "Secretia"},
            {"doc_id": "e", "country": "Veld"},
        ],
        profile_archive=[
            erased_profile | {"archive_id": 7},
            retained_profile | {"archive_id": 8},
        ],
        collection_dump=[
            {"line_id": line_id, "doc": doc}
            for line_id, doc in enumerate(
                [
                    '{"email": "a2@x", "country": "Secretia"}',
                    '{"Secretia',
                    '{"country": "Veld"}',
                ]
            )
        ],
        profile_messages=[
            make_message(
                5, [erased_profile, retained_profile, erased_profile], "Secretia"
            )
        ],
        api_responses=[{"response_id": 3, "body": body}] * 2
        + [{"response_id": 4, "body": "Secretia"}],
    )
    for requests in (
        [],
        [make_request(9, "erasure", "a"), make_request(2, "erasure", email="a1@x")],
    ):
        deliver(tmp_path, subject_requests=requests)
        receipt_df = subjects.erasure_across_stores(
            spark, tmp_path, output=tmp_path / "output"
        )
    assert sorted(to_row_multiset(receipt_df)) == [
        ("api_responses", "3", 1, 2),
        ("collection_dump", "0", 1, 9),
        ("profile_archive", "7", 1, 2),
        ("profile_messages", "0:5", 2, 2),
        ("user_collection", "d", 1, 2),
        ("user_profiles", "a", 1, 2),
    ]
    for store, *_ in to_row_multiset(receipt_df):
        parquet_text = read_all_parquet_as_text(tmp_path / "output" / store)
        assert "Secretia" not in parquet_text and "Veld" in parquet_text
