"""Tests for the persisted output and idempotency of the privacy jobs."""

import json

import pytest

from rosterline.operators import protection
from rosterline.operators.erasure import erase_archive
from rosterline.operators.maintenance import backfill_accounts
from rosterline.operators.rectification import rectify
from rosterline.operators.summaries import aggregate_panel_totals, build_chart_points
from rosterline.plans import subjects
from rosterline.plans.defaults import AS_OF
from rosterline.sources.stores import open_table
from rosterline.sources.tables import read_table
from tests.made_up import append_rows
from tests.support import (
    SQL,
    assert_matches_sql,
    to_row_multiset,
    parse_envelopes,
    leaf,
    records,
    results_of,
    read_all_parquet_as_text,
    read_table_rows,
)


def test_log_erasure_removes_subjects_and_preserves_other_data(
    spark, data_dir, tmp_path
):
    erasure_requests = [
        row
        for row in read_table_rows(data_dir, "subject_requests")
        if row["kind"] == "erasure"
    ]
    ids, emails = (
        {row[column] for row in erasure_requests} - {None}
        for column in ("profile_id", "email")
    )
    report_df = subjects.message_log_erasure(spark, data_dir, output=tmp_path)
    report_rows, written_rows = (
        {(row["msg_partition"], row["msg_offset"]): row for row in records(df)}
        for df in (report_df, open_table(spark, tmp_path).read())
    )
    original_rows = read_table_rows(data_dir, "profile_messages")
    assert report_df.count() == len(written_rows) == len(original_rows)

    for original in original_rows:
        documents = [envelope for _, envelope in parse_envelopes(original)]
        envelopes = [envelope for envelope in documents if envelope is not None]
        original_count = sum(len(results_of(envelope)) for envelope in envelopes)
        for results in map(results_of, envelopes):
            results[:] = [
                profile
                for profile in results
                if leaf(profile, "login.uuid") not in ids
                and leaf(profile, "email") not in emails
            ]
        retained_count = sum(len(results_of(envelope)) for envelope in envelopes)

        partition_offset = original["msg_partition"], original["msg_offset"]
        *_, kept_profiles, removed_profiles, dropped_lines, payload = report_rows[
            partition_offset
        ].values()
        assert (kept_profiles, removed_profiles) == (
            retained_count,
            original_count - retained_count,
        )
        assert dropped_lines == len(documents) - len(envelopes)
        assert (payload is None) == (original["msg_value"] is None)
        assert [
            json.loads(line) for line in (payload.split("\n") if payload else [])
        ] == envelopes
        assert written_rows[partition_offset] == original | {
            "msg_value": None if payload is None else payload.encode()
        }
    assert any(row["removed_profiles"] for row in report_rows.values())


def test_incremental_erasure_purges_accounts_from_all_data_files(
    spark, sample_dir, tmp_path
):
    accounts, requests = (
        read_table_rows(sample_dir, table)
        for table in ("user_profiles", "subject_requests")
    )
    append_rows(tmp_path, "user_profiles", accounts)
    for batch in (requests[::2], requests[1::2], []):
        append_rows(tmp_path, "subject_requests", batch)
        remaining_df = subjects.subject_erasure(
            spark, tmp_path, output=tmp_path / "output"
        )
        assert_matches_sql(remaining_df, SQL["subject_erasure"], tmp_path)
        erased_ids = {row["id"] for row in accounts} - {
            row["id"] for row in records(remaining_df)
        }
        parquet_text = read_all_parquet_as_text(tmp_path / "output")
        assert erased_ids and not any(
            account_id in parquet_text for account_id in erased_ids
        )


def test_backfill_from_erased_archive_does_not_restore_erased_accounts(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    accounts_df, requests_df = (
        read_table(spark, data_dir, table)
        for table in ("user_profiles", "subject_requests")
    )
    remaining_df = subjects.subject_erasure(spark, data_dir)
    archive_df = erase_archive(
        read_table(spark, data_dir, "profile_archive"), accounts_df, requests_df
    )
    erased_df = accounts_df.join(remaining_df, "id", "left_anti")
    assert (
        backfill_accounts(remaining_df, archive_df, AS_OF)
        .join(erased_df, "id", "left_semi")
        .isEmpty()
    )


def test_every_access_request_is_answered_or_listed_as_unmatched(
    spark, odd_dir, tmp_path
):
    answered_ids = {
        row["request_id"]
        for row in records(subjects.subject_access(spark, odd_dir, output=tmp_path))
    }
    unmatched_df = open_table(spark, tmp_path / "unmatched").read()
    request_ids = {
        row["request_id"]
        for row in read_table_rows(odd_dir, "subject_requests")
        if row["kind"] == "access"
    }
    assert (
        sorted(row["request_id"] for row in records(unmatched_df))
        == sorted(request_ids - answered_ids)
        != []
    )


def test_maintenance_publishes_rectified_remaining_accounts_and_audit_record(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        subjects.privacy_maintenance_run(spark, odd_dir, output=tmp_path)
    outcomes_sql = SQL["privacy_maintenance_run"]
    retained_sql = f"FROM ({outcomes_sql}) WHERE outcome IN ('kept', 'corrected')"
    expected_accounts_sql = (
        f"FROM ({SQL['subject_rectification']}) SEMI JOIN ({retained_sql}) USING (id)"
    )
    assert_matches_sql(
        open_table(spark, tmp_path / "accounts").read(), expected_accounts_sql, odd_dir
    )
    audit_df = open_table(spark, tmp_path / "audit").read().drop("as_of")
    assert_matches_sql(
        audit_df,
        f"SELECT outcome, count(*) AS accounts FROM ({outcomes_sql}) GROUP BY outcome",
        odd_dir,
    )


def test_rectification_is_idempotent(spark, odd_dir):
    corrections_df = read_table(spark, odd_dir, "profile_corrections")
    rectified_df = rectify(
        read_table(spark, odd_dir, "user_profiles"), corrections_df, AS_OF
    )
    assert to_row_multiset(
        rectify(rectified_df.drop("is_corrected"), corrections_df, AS_OF)
    ) == to_row_multiset(rectified_df)


def test_minimisation_preserves_dashboard_results(spark, odd_dir):
    documents_df = read_table(spark, odd_dir, "user_collection")
    minimised_df = protection.minimise_documents(documents_df)
    assert "email" not in minimised_df.columns
    assert to_row_multiset(
        build_chart_points(aggregate_panel_totals(minimised_df))
    ) == to_row_multiset(build_chart_points(aggregate_panel_totals(documents_df)))


def test_anonymise_drops_columns_not_retained_by_policy(spark, odd_dir):
    accounts_df = read_table(spark, odd_dir, "user_profiles")
    assert protection.anonymise(
        accounts_df, {"age": "hash", "city": "drop", "state": "keep"}, "salt"
    ).columns == ["age", "state"]


@pytest.mark.parametrize(
    "policy", [{"age": "blur"}, {"age": "band:0"}, {"age": "band"}, {"agee": "keep"}]
)
def test_anonymise_rejects_invalid_policy(spark, odd_dir, policy):
    with pytest.raises(ValueError):
        protection.anonymise(
            read_table(spark, odd_dir, "user_profiles"), policy, "salt"
        )
