"""Physical plan tests for column pruning, predicate pushdown, JSON parse counts and shuffles."""

import re

import pytest
from pyspark.util import PythonEvalType

from rosterline.operators.erasure import apply_message_edits, plan_message_edits
from rosterline.operators.packing import pack_archive, pack_responses
from rosterline.operators.quality import validate_messages
from rosterline.operators.subjects import ERASURE, get_hashed_requests
from rosterline.plans import get_all_jobs
from rosterline.sources.backups import parse_backup
from rosterline.sources.tables import open_message_topic, read_messages, read_table
from tests.support import get_query_plan

JOBS = get_all_jobs()


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def build_message_edits(spark, data_dir):
    subjects_df = get_hashed_requests(
        read_table(spark, data_dir, "subject_requests"), ERASURE
    )
    return plan_message_edits(read_messages(spark, data_dir), subjects_df)


def count_json_parses(plan):
    return plan.count("from_json(StructField(sealed,")


@pytest.mark.parametrize(
    "name",
    ["explode_profiles", "curated_profiles", "filter_keyed_profiles", "parse_envelope"],
)
def test_profiles_are_parsed_once_without_shuffle_or_python_udf(spark, odd_dir, name):
    plan = get_query_plan(JOBS[name](spark, odd_dir))
    assert (count_json_parses(plan), steps(plan, "Exchange")) == (
        1,
        0,
    ) and "Python" not in plan


def test_filters_and_validation_do_not_reparse_json(spark, odd_dir):
    messages_df = read_messages(spark, odd_dir)
    for df in (
        JOBS["ingest_quality_report"](spark, odd_dir),
        JOBS["upsert_change_feed"](spark, odd_dir),
        validate_messages(messages_df, "id").filter("reason IS NULL"),
        build_message_edits(spark, odd_dir),
        parse_backup(read_table(spark, odd_dir, "collection_dump")).filter(
            "doc_id IS NOT NULL"
        ),
    ):
        assert count_json_parses(get_query_plan(df)) == 1


def test_unused_json_fields_are_not_parsed(spark, odd_dir):
    plan = get_query_plan(JOBS["curated_profiles"](spark, odd_dir))
    assert "username" in plan and not re.search(
        "password|cell|street|coordinates", plan
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("dashboard_summary_report", "nationality:string,country:string,age:int"),
        ("users_by_nationality", "nationality:string"),
        ("age_from_birth_date", "archive_id:bigint,dob:struct<date:string>"),
        ("offset_gap_report", "msg_offset:bigint,msg_partition:int,msg_time:timestamp"),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, odd_dir, name, columns):
    assert re.findall(
        "ReadSchema: struct<(.*)>", get_query_plan(JOBS[name](spark, odd_dir))
    ) == [columns]


def test_payloads_use_sort_merge_join_regardless_of_estimated_size(spark, odd_dir):
    for df in (
        pack_archive(read_table(spark, odd_dir, "profile_archive"), "key"),
        pack_responses(read_table(spark, odd_dir, "api_responses")),
        apply_message_edits(
            read_messages(spark, odd_dir), build_message_edits(spark, odd_dir)
        ),
    ):
        assert steps(get_query_plan(df), "SortMergeJoin") == 1


def test_selecting_message_numbers_does_not_rescan_response_bodies(spark, odd_dir):
    plan = get_query_plan(
        pack_responses(read_table(spark, odd_dir, "api_responses")).select(
            "msg_key", "message_no"
        )
    )
    assert "Join" not in plan and "Scan parquet" not in plan


def test_log_erasure_uses_arrow_udf_and_reports_without_extra_shuffle(spark, odd_dir):
    edit_plan = get_query_plan(
        apply_message_edits(
            read_messages(spark, odd_dir), build_message_edits(spark, odd_dir)
        ),
        "simple",
    )
    assert re.findall(r"EvalPython.*, (\d+)$", edit_plan, re.MULTILINE) == [
        str(PythonEvalType.SQL_SCALAR_ARROW_UDF)
    ]
    assert (
        steps(get_query_plan(JOBS["message_log_erasure"](spark, odd_dir)), "Exchange")
        == 0
    )


def test_larger_log_does_not_introduce_shuffle(spark, sample_dir):
    assert (
        steps(
            get_query_plan(
                JOBS["curated_profiles"](spark, sample_dir.replace("sf0.01", "sf0.1"))
            ),
            "Exchange",
        )
        == 0
    )


def test_start_offset_filters_are_pushed_down(spark, odd_dir):
    plan = get_query_plan(open_message_topic(spark, odd_dir).read({0: 70, 1: 90}))
    assert (
        "GreaterThanOrEqual(msg_offset,70)" in plan
        and "GreaterThanOrEqual(msg_offset,90)" in plan
    )


def test_purpose_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(purpose,analytics)" in get_query_plan(
        JOBS["consent_filter"](spark, odd_dir)
    )


def test_top_domains_applies_partial_window_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(JOBS["top_domains_per_country"](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "consent_filter",
        "subject_objection",
        "email_domain_share",
        "consent_at_ingest_audit",
        "subject_data_inventory",
    ],
)
def test_large_joins_avoid_nested_loops_and_single_partition(
    spark, odd_dir, as_if_large, name
):
    main_plan = get_query_plan(JOBS[name](spark, odd_dir)).partition(
        "===== Subqueries"
    )[0]
    assert not re.search("NestedLoop|CartesianProduct|SinglePartition", main_plan)
