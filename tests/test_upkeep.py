"""Tests for the side outputs and idempotency of maintenance jobs."""

import json

from rosterline.operators import maintenance
from rosterline.plans import dashboards, profiles, upkeep
from rosterline.plans.defaults import AS_OF
from rosterline.plans.shared_sql import TOPIC_CTES, age_on
from rosterline.sources.backups import parse_backup
from rosterline.sources.stores import open_table
from rosterline.sources.tables import read_table
from tests.support import (
    SQL,
    assert_matches_sql,
    to_row_multiset,
    parse_envelopes,
    leaf,
    records,
    results_of,
    parse_strict_json,
    read_table_rows,
)


def test_skipped_profile_recovery_is_idempotent(spark, odd_dir, tmp_path):
    upkeep.recover_skipped_profiles(spark, odd_dir, output=tmp_path)
    assert_matches_sql(
        upkeep.recover_skipped_profiles(spark, odd_dir, output=tmp_path),
        SQL["recover_skipped_profiles"],
        odd_dir,
    )


def test_incremental_summary_merge_is_idempotent(spark, odd_dir, tmp_path):
    dashboards.incremental_summary_merge(spark, odd_dir, output=tmp_path)
    rerun_df = dashboards.incremental_summary_merge(spark, odd_dir, output=tmp_path)
    assert_matches_sql(rerun_df, SQL["incremental_summary_merge"], odd_dir)


def test_restore_quarantines_invalid_lines_and_is_idempotent(spark, odd_dir, tmp_path):
    restored_df = upkeep.collection_restore(spark, odd_dir, output=tmp_path)
    dump_lines = read_table_rows(odd_dir, "collection_dump")
    invalid_lines = {
        (row["line_id"], row["doc"])
        for row in dump_lines
        if not isinstance(leaf(parse_strict_json(row["doc"])[1], "_id.$oid"), str)
    }
    assert (
        set(to_row_multiset(open_table(spark, tmp_path / "unusable").read()))
        == invalid_lines
    )
    rerun_df = maintenance.restore_documents(
        restored_df, parse_backup(read_table(spark, odd_dir, "collection_dump"))
    )
    assert rerun_df.filter("is_restored").isEmpty()


def test_backfill_and_compaction_are_idempotent(spark, odd_dir):
    merged_df = upkeep.archive_backfill_merge(spark, odd_dir)
    assert to_row_multiset(
        maintenance.backfill_accounts(
            merged_df, read_table(spark, odd_dir, "profile_archive"), AS_OF
        )
    ) == to_row_multiset(merged_df)
    compacted_df = upkeep.collection_compaction(spark, odd_dir).drop("copies")
    assert to_row_multiset(
        maintenance.compact_documents(compacted_df).drop("copies")
    ) == to_row_multiset(compacted_df)


def test_age_refresh_updates_only_age_column(spark, odd_dir, tmp_path):
    upkeep.refresh_stored_ages(
        spark, odd_dir, output=tmp_path, as_of=AS_OF.replace(year=2030)
    )
    expected_sql = f"""SELECT * REPLACE ({age_on("birthday", "DATE '2030-02-01'")} AS age) FROM user_profiles"""
    assert_matches_sql(open_table(spark, tmp_path).read(), expected_sql, odd_dir)


def test_snapshot_contains_full_records(spark, odd_dir, tmp_path):
    profiles.latest_profile_per_id(spark, odd_dir, output=tmp_path)
    assert_matches_sql(
        open_table(spark, tmp_path).read(),
        f"{TOPIC_CTES} FROM current_records",
        odd_dir,
    )


def test_backup_scan_projection_is_configurable(spark, odd_dir):
    ages_df = upkeep.collection_projected_scan(spark, odd_dir, fields="age INT")
    assert_matches_sql(
        ages_df, f"SELECT age FROM ({SQL['collection_projected_scan']})", odd_dir
    )


def test_parse_envelope_returns_profiles_or_null(spark, data_dir):
    parsed_by_position = {
        tuple(row.values())[:3]: row
        for row in records(profiles.parse_envelope(spark, data_dir))
    }
    for message in read_table_rows(data_dir, "profile_messages"):
        for line_no, envelope in parse_envelopes(message):
            row = parsed_by_position.pop(
                (message["msg_partition"], message["msg_offset"], line_no)
            )
            if envelope is None:
                assert row["profile_count"] is row["results"] is None
            else:
                emails = [leaf(profile, "email") for profile in results_of(envelope)]
                assert [
                    leaf(profile, "email") for profile in json.loads(row["results"])
                ] == emails
                assert row["profile_count"] == len(emails)
    assert not parsed_by_position
