"""Job tests on small hand-written inputs with manually computed results. All personal data is synthetic."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from rosterline.plans import get_all_jobs
from rosterline.schemas import DOCUMENT_COLUMNS
from tests.made_up import (
    BASE_TIME,
    append_rows,
    make_message,
    make_profile,
    make_request,
    sha256,
)
from tests.support import to_row_multiset

JOBS = get_all_jobs()


def rows(columns, *values) -> list[dict]:
    return [
        dict(zip(columns.split() if isinstance(columns, str) else columns, row))
        for row in values
    ]


def day(offset_days: float) -> datetime:
    return BASE_TIME + timedelta(days=offset_days)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job: str, expected: list[tuple], columns: str = "*", **tables
    ) -> None:
        for table, table_rows in tables.items():
            append_rows(tmp_path, table, table_rows)
        assert to_row_multiset(
            JOBS[job](spark, tmp_path).select(*columns.split())
        ) == Counter(expected)

    return assert_job_output


DOCUMENTS = rows(
    DOCUMENT_COLUMNS,
    ("1", "a@x", "QM", "Veld", 20),
    ("2", "a@x", "QM", " veld", 30),
    ("3", "b@X@y", "", "Veld", None),
    ("4", None, None, "Ávra", 70),
)
EXPECTED_CHARTS = {
    "users_by_nationality": [("", 1), ("QM", 2)],
    "avg_age_by_nationality": [("", None), ("QM", 25)],
    "avg_age_by_country": [(" veld", 30), ("Veld", 20), ("Ávra", 70)],
    "nationality_summary": [("", 1, None), ("QM", 2, 25), (None, 1, 70)],
    "country_summary": [(" veld", 30), ("Veld", 20), ("Ávra", 70)],
    "collection_minimisation": [
        ("1", "x", "QM", "Veld", 20),
        ("2", "x", "QM", " veld", 30),
        ("3", "X", "", "Veld", None),
        ("4", "", None, "Ávra", 70),
    ],
    "email_domain_counts": [("x", 2), ("", 1), ("X", 1)],
    "email_domain_share": [("x", 2, 0.5), ("", 1, 0.25), ("X", 1, 0.25)],
    "top_domains_per_country": [
        ("Veld", 1, "X", 1, 0.5),
        ("Veld", 2, "x", 1, 0.5),
        (" veld", 1, "x", 1, 1),
        ("Ávra", 1, "", 1, 1),
    ],
    "country_map_ages": [("V1", None, 3, 25), (None, "Ávra", 1, 70)],
    "distinct_user_summary": [
        ("QM", 2, 25, 1, 30),
        ("", 1, None, 1, None),
        (None, 1, 70, 1, 70),
    ],
    "collection_compaction": [
        (*row.values(), copies) for row, copies in zip(DOCUMENTS[1:], (2, 1, 1))
    ],
    "dashboard_report": [
        ("users_by_nationality", "", 1, 1),
        ("users_by_nationality", "QM", 2, 2),
        ("avg_age_by_nationality", "", None, 1),
        ("avg_age_by_nationality", "QM", 25, 2),
        ("avg_age_by_country", " veld", 30, 1),
        ("avg_age_by_country", "Veld", 20, 2),
        ("avg_age_by_country", "Ávra", 70, 3),
        ("email_domain_counts", "x", 2, 1),
        ("email_domain_counts", "", 1, 2),
        ("email_domain_counts", "X", 1, 3),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_CHARTS)
def test_collection_metrics(check, job):
    country_mappings = rows(
        "spelling map_code", ("VELD", "V2"), ("Veld", "V1"), ("Avra", "A")
    )
    check(
        job,
        EXPECTED_CHARTS[job],
        user_collection=DOCUMENTS,
        map_countries=country_mappings,
    )


ACCOUNTS = rows(
    "id email nationality age inscription",
    ("a", sha256("a@x"), "QM", -3, "2014-02-03T00:00:00Z"),
    ("b", sha256("shared@x"), "QM", 10, "2014-02-02T23:59:59Z"),
    ("c", sha256("shared@x"), "QM", 19, "2031-01-31"),
    ("d", None, "QM", None, "2023-02-29"),
)
EXPECTED_ACCOUNT_METRICS = {
    "age_gender_pyramid": [
        ("QM", None, -10, 1, 0.25),
        ("QM", None, 10, 2, 0.5),
        ("QM", None, None, 1, 0.25),
    ],
    "registration_cohorts": [
        ("QM", date(2014, 2, 1), 2, 2),
        ("QM", date(2031, 1, 1), 1, 3),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ACCOUNT_METRICS)
def test_account_metrics(check, job):
    check(job, EXPECTED_ACCOUNT_METRICS[job], user_profiles=ACCOUNTS)


def test_retention_keeps_cutoff_date_and_future_dates(check):
    check("retention_expiry", [("a",), ("c",)], "id", user_profiles=ACCOUNTS)


def test_collection_retention_applies_cutoffs_with_second_precision(check):
    cutoffs = [
        int(datetime(year, 2, 1, tzinfo=UTC).timestamp()) for year in (2022, 2023)
    ]
    ids = [f"{cutoff + offset:08X}" for cutoff in cutoffs for offset in (-1, 0)] + [
        "no time at all"
    ]
    expected = [(ids[1], None, True), (ids[2], None, True), (ids[3], "a@x", False)]
    documents = [{"doc_id": doc_id, "email": "a@x"} for doc_id in ids]
    check(
        "collection_retention",
        expected,
        "doc_id email is_anonymised",
        user_collection=documents,
    )


CONSENTS = rows(
    "consent_id profile_id purpose is_granted decided_at",
    (9, "a", "analytics", False, day(0)),
    (1, "a", "analytics", True, day(1)),
    (2, "b", "analytics", True, day(0)),
    (3, "b", "analytics", False, day(0)),
    (4, "c", "analytics", True, day(0.5)),
    (5, "c", "analytics", None, day(1)),
    (6, "d", "marketing", True, day(0)),
)


def test_uses_latest_consent_and_breaks_ties_by_arrival_order(check):
    check(
        "consent_filter",
        [("a",)],
        "id",
        user_profiles=ACCOUNTS,
        consent_events=CONSENTS * 2,
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    totals = [
        ("analytics", first_day, 1, 1, 0),
        ("analytics", second_day, 1, 1, 1),
        ("marketing", first_day, 1, 1, 0),
    ]
    check("consent_daily_totals", totals)


def test_objection_excludes_all_accounts_matching_email_and_ignores_other_request_kinds(
    check,
):
    requests = [
        make_request(1, "objection", email="shared@x"),
        make_request(2, "objection", email="A@x"),
        make_request(3, "access", "d"),
    ]
    check(
        "subject_objection",
        [("a",), ("d",)],
        "id",
        user_profiles=ACCOUNTS,
        subject_requests=requests,
    )


def test_collection_erasure_matches_by_email_or_account_id(check):
    documents = rows(
        "doc_id email",
        ("1", "a@x"),
        ("2", "A@x"),
        ("3", "shared@x"),
        ("4", None),
        ("5", "z@x"),
    )
    requests = [
        make_request(1, "erasure", "b", "z@x"),
        make_request(2, "erasure", "d"),
        make_request(3, "access", "a"),
    ]
    tables = {
        "user_collection": documents,
        "user_profiles": ACCOUNTS,
        "subject_requests": requests,
    }
    check("collection_erasure", [("1",), ("2",), ("4",)], "doc_id", **tables)


def test_archive_erasure_removes_account_rows_with_other_emails(check):
    identities = [
        ("a", "older@x"),
        ("e", "e1@x"),
        ("e", "e2@x"),
        (None, "a@x"),
        (None, "e2@x"),
        ("b", None),
    ]
    archive = [
        make_profile(*identity) | {"archive_id": archive_id}
        for archive_id, identity in enumerate(identities)
    ]
    requests = [
        make_request(1, "erasure", email="a@x"),
        make_request(2, "erasure", email="e1@x"),
    ]
    tables = {
        "profile_archive": archive,
        "user_profiles": ACCOUNTS,
        "subject_requests": requests,
    }
    check("archive_erasure", [(4,), (5,)], "archive_id", **tables)


def test_privacy_audit_distinguishes_hashes_from_raw_emails(spark, tmp_path):
    emails = [
        sha256("a@x"),
        sha256("a@x").upper(),
        sha256("a@x") + "\n",
        "see a@x",
        "a @x",
        "",
        None,
    ]
    append_rows(tmp_path, "user_profiles", [])
    append_rows(tmp_path, "user_collection", [{"email": email} for email in emails])
    audit_df = JOBS["privacy_audit"](spark, tmp_path)
    assert (
        to_row_multiset(audit_df.filter("non_null > 0"))
        == {("user_collection", "email", 6, 1, 1): 1}
        and audit_df.count() == 20
    )


def test_request_is_overdue_only_after_30_days(check):
    timestamps = [
        (day(0), day(30)),
        (day(0), day(31)),
        (day(1), day(0)),
        (day(0.5), None),
    ]
    requests = rows(
        "request_id kind received_at closed_at",
        *((n, "access", *pair) for n, pair in enumerate(timestamps)),
    )
    check(
        "request_deadline_report",
        [(date(2024, 1, 1), "access", 4, 2, 2, 30.5)],
        subject_requests=requests * 2,
    )


def test_offset_gaps_are_detected_per_partition(check):
    messages = [
        make_message(3),
        make_message(4),
        make_message(6),
        make_message(2**33),
        make_message(5, partition=1),
    ]
    expected = [(0, 5, 5, 1), (0, 7, 2**33 - 1, 2**33 - 7)]
    check(
        "offset_gap_report",
        expected,
        "msg_partition first_missing last_missing missing_count",
        profile_messages=messages,
    )


def test_change_feed_compares_latest_profile_with_stored_row(check):
    stored_rows = rows(
        "id email country", ("a", sha256("a@x"), "Veld"), ("b", None, "Veld")
    )
    profiles = [
        make_profile("a", "other@x"),
        make_profile("a", "a@x", "Veld"),
        make_profile("b", "", None),
        make_profile("c"),
        make_profile(None),
    ]
    expected = [
        ("a", "unchanged", ""),
        ("b", "update", "country,email"),
        ("c", "insert", ""),
    ]
    check(
        "upsert_change_feed",
        expected,
        user_profiles=stored_rows,
        profile_messages=[make_message(0, profiles)],
    )


def test_line_numbers_count_blank_lines_and_carriage_returns_are_preserved(check):
    invalid_utf8, null_payload = (
        make_message(offset) | {"msg_value": value}
        for offset, value in [(1, b"a\xff"), (2, None)]
    )
    messages = [make_message(0, "x\r", " \t\r", "", "x\r"), invalid_utf8, null_payload]
    expected = [(0, 0, 0, "x\r"), (0, 0, 3, "x\r"), (0, 1, 0, "a\ufffd")]
    check("split_packed_messages", expected, profile_messages=messages)
    check(
        "decode_payload",
        [("x\r\n \t\r\n\nx\r", 10), ("a\ufffd", 2), (None, None)],
        "payload payload_bytes",
    )


SAMPLE_PROFILE = {
    "login": {"uuid": "a"},
    "nat": "QM",
    "email": " A@x",
    "name": {"first": "Ana", "last": ""},
    "location": {"city": "Orn", "country": "Veld", "postcode": 70},
    "dob": {"date": "1994-02-05T10:00:00Z", "age": 29},
}
MIXED_MESSAGES = [
    make_message(0, "", [SAMPLE_PROFILE, None], "<html>", "{}"),
    make_message(1, " ", seconds=86_400),
]
EXPECTED_TOPIC_VIEWS = {
    "explode_profiles": (
        "line_no item_no uuid postcode",
        [(1, 0, "a", "70"), (1, 1, None, None)],
    ),
    "flatten_profile": (
        "id nationality birthday",
        [("a", "QM", "1994-02-05T10:00:00Z"), (None, None, None)],
    ),
    "curated_profiles": (
        "id full_name full_address email age",
        [("a", "Ana ", "Orn, Veld", sha256(" A@x"), 30), (None, "", "", None, None)],
    ),
    "filter_keyed_profiles": ("id email", [("a", sha256(" A@x"))]),
    "analytics_projection": (
        "email nationality country age",
        [(" A@x", "QM", "Veld", 29), (None,) * 4],
    ),
    "age_consistency_report": (
        "*",
        [("QM", 1, 0, 1, 0, 0, 0), (None, 1, 1, 0, 0, 0, None)],
    ),
    "ingest_quality_report": (
        "*",
        [
            (date(2024, 1, 1), 1, 0, 3, 1, 1, 2, 1, 1),
            (date(2024, 1, 2), 1, 1, *[0] * 6),
        ],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_TOPIC_VIEWS)
def test_topic_views_handle_valid_null_and_malformed_records(check, job):
    columns, expected = EXPECTED_TOPIC_VIEWS[job]
    check(job, expected, columns, profile_messages=MIXED_MESSAGES)


def test_schema_drift_recurses_into_objects_but_not_arrays(check):
    messages = [
        make_message(
            0,
            [
                {"dob": {"age": 4}, "Nat": [{"x": 1}]},
                {"dob": {"age": "4", "era": None}},
                7,
            ],
        )
    ]
    declared_fields = [
        ("dob", "object", 2, True),
        ("dob.age", "number", 1, True),
        ("dob.age", "string", 1, True),
    ]
    expected = [
        *declared_fields,
        ("dob.era", "null", 1, False),
        ("Nat", "array", 1, False),
    ]
    check(
        "schema_drift_report",
        expected,
        "field_path json_type occurrences is_declared",
        profile_messages=messages,
    )


def test_versions_are_ordered_by_message_time_and_reverted_value_creates_new_version(
    check,
):
    updates = [(3, "Veld"), (0, "Veld"), (1, "Veld"), (2, None), (2, None)]
    messages = [
        make_message(n, [make_profile("a", country=country)], seconds=second)
        for n, (second, country) in enumerate(updates)
    ]
    created_at, changed_at, reverted_at = (
        datetime(2024, 1, 1, second=second) for second in (0, 2, 3)
    )
    expected = [
        (1, "Veld", created_at, changed_at, 2),
        (2, None, changed_at, reverted_at, 2),
        (3, "Veld", reverted_at, None, 1),
    ]
    columns = "version_no country valid_from valid_to deliveries"
    check("profile_version_history", expected, columns, profile_messages=messages)


def test_consent_applies_from_decision_timestamp_inclusive(check):
    events = [
        ("a", -1),
        ("a", 0),
        ("a", 86_400),
        ("b", 0),
        ("c", 86_400),
        ("d", 0),
        (None, 0),
    ]
    messages = [
        make_message(n, [make_profile(account_id)], seconds=second)
        for n, (account_id, second) in enumerate(events)
    ]
    matched_rows = [
        (1, 9, "refused"),
        (2, 1, "granted"),
        (3, 3, "refused"),
        (4, 5, "refused"),
    ]
    expected = matched_rows + [(offset, None, "none") for offset in (0, 5, 6)]
    tables = {"profile_messages": messages, "consent_events": CONSENTS * 2}
    check("consent_at_ingest_audit", expected, "msg_offset consent_id status", **tables)


def test_summary_includes_document_only_if_all_matching_accounts_consent(check):
    documents = [
        *DOCUMENTS,
        {"doc_id": "5", "email": "shared@x", "nationality": "QM", "age": 99},
    ]
    consents = [*CONSENTS, CONSENTS[2] | {"consent_id": 10}]
    tables = {
        "user_collection": documents,
        "user_profiles": ACCOUNTS,
        "consent_events": consents,
    }
    check("consented_nationality_summary", [("QM", 2, 25)], **tables)


ARCHIVE = rows(
    "archive_id email phone dob",
    (1, " A@x", "", {"date": "1994-02-02T00:00:00+14:00", "age": -12}),
    (2, None, "  ", {"date": "2024-06-01"}),
    (3, None, "🌿🌿🌿", {"date": "2023-02-29"}),
    (4, None, None, None),
)


def test_contact_fields_are_hashed_without_normalisation(check):
    phone_only_rows = [
        (None, sha256("handover-1:  ")),
        (None, sha256("handover-1:🌿🌿🌿")),
        (None, None),
    ]
    expected = [(sha256(" A@x"), sha256("handover-1:")), *phone_only_rows]
    check(
        "hash_contact_fields",
        expected,
        "email_hash phone_salted",
        profile_archive=ARCHIVE,
    )


def test_day_count_and_calendar_ages_differ_before_birthday_and_for_future_dates(check):
    expected = [
        (1, date(1994, 2, 2), 30, 29),
        (2, date(2024, 6, 1), 0, -1),
        (3, *[None] * 3),
        (4, *[None] * 3),
    ]
    check("age_from_birth_date", expected, profile_archive=ARCHIVE)


def test_completeness_counts_null_parents_blanks_and_code_points(spark, tmp_path):
    append_rows(tmp_path, "profile_archive", ARCHIVE)
    field_stats = to_row_multiset(JOBS["field_completeness"](spark, tmp_path))
    populated_fields = {row for row in field_stats if row[1:] != (4, 0, 0, None)}
    assert len(field_stats) == 23 and populated_fields == {
        ("email", 3, 0, 1, 4),
        ("phone", 1, 2, 3, 3),
        ("dob.date", 1, 0, 3, 25),
        ("dob.age", 3, 0, 1, 3),
    }


def test_store_reconciliation_compares_distinct_values(check):
    accounts = [*ACCOUNTS, {"id": "e", "email": sha256("")}]
    documents = rows(
        "doc_id email nationality",
        ("1", "a@x", "qm"),
        ("2", "shared@x", "QM"),
        ("3", "A@x", "QM"),
    )
    outcomes = [
        ("a@x", 1, 1, "differ"),
        ("shared@x", 2, 1, "agree"),
        ("A@x", 0, 1, "collection_only"),
    ]
    expected = [
        (sha256(email), *rest) for email, *rest in [*outcomes, ("", 1, 0, "keyed_only")]
    ]
    check(
        "store_reconciliation",
        expected,
        user_profiles=accounts,
        user_collection=documents,
    )


def test_rectification_applies_latest_correction_per_field_unless_account_is_ambiguous(
    check,
):
    documents = rows(
        "doc_id email country",
        ("1", "a@x", "Veld"),
        ("2", "shared@x", "Veld"),
        ("3", None, "Veld"),
    )
    corrections = rows(
        "correction_id profile_id submitted_at email country",
        (1, "a", day(1), None, ""),
        (2, "a", day(0), "first@x", "Ávra"),
        (3, "a", day(0), "second@x", None),
        (4, "b", day(0), "b@x", None),
        (5, "d", day(0), "d@x", None),
    )
    expected = [
        ("second@x", "", "corrected"),
        ("shared@x", "Veld", "ambiguous"),
        (None, "Veld", "untouched"),
    ]
    tables = {
        "user_collection": documents,
        "user_profiles": ACCOUNTS,
        "profile_corrections": corrections * 2,
    }
    check("collection_rectification", expected, "email country status", **tables)


def test_inventory_counts_record_once_when_multiple_keys_match(check):
    profiles = [
        make_profile("a", "a@x"),
        make_profile("a"),
        make_profile("z", "a@x"),
        make_profile(None),
    ]
    requests = [
        make_request(1, "access", "a", "a@x"),
        make_request(2, "erasure", "a", "shared@x"),
        make_request(3, "objection"),
    ]
    tables = {
        "subject_requests": requests * 2,
        "user_profiles": ACCOUNTS,
        "user_collection": DOCUMENTS,
        "profile_archive": [
            profile | {"archive_id": archive_id}
            for archive_id, profile in enumerate(profiles)
        ],
        "profile_messages": [make_message(0, profiles), make_message(1, profiles)],
    }
    check(
        "subject_data_inventory",
        [(1, 1, 2, 3, 6), (2, 3, 2, 2, 4), (3, 0, 0, 0, 0)],
        **tables,
    )


def test_anonymisation_rounds_ages_down_to_bands_and_preserves_nulls(check):
    expected = [
        (sha256(f"release-1:{account_id}"), None, age)
        for account_id, age in zip("abcd", (-10, 10, 10, None))
    ]
    check("anonymise_profiles", expected, "id username age", user_profiles=ACCOUNTS)


def test_rollup_level_distinguishes_null_locations_from_subtotals(check):
    expected = [
        (level, None, None, None, 4, 1, 26 / 3)
        for level in ("world", "country", "state", "city")
    ]
    check("location_rollup", expected, user_profiles=ACCOUNTS)


def test_k_anonymity_requires_groups_of_five_and_smaller_groups_are_reported_as_risk(
    check,
):
    city_ages = [
        *[("Orn", 31)] * 5,
        *[("Orn", 36)] * 3,
        *[("Yle", 30)] * 2,
        ("Sel", 70),
    ]
    accounts = rows(
        "id country city age",
        *((str(n), "Veld", *city_age) for n, city_age in enumerate(city_ages)),
    )
    accounts[0]["email"] = sha256("a@x")
    expected_release = [
        (0, None, 30, "Veld", None, "Orn", 5),
        (1, None, 30, "Veld", None, None, 5),
    ]
    check("k_anonymous_release", expected_release, user_profiles=accounts)
    check("reidentification_risk", [("Veld", 11, 1, 3, 1)], user_collection=DOCUMENTS)


def test_audit_samples_second_account_when_stratum_exceeds_100(check):
    strata = {
        "Veld": [f"v{n}" for n in range(100)],
        None: [f"n{n}" for n in range(101)],
    }
    veld_ids, null_country_ids = (
        sorted(ids, key=lambda account_id: sha256(f"audit-2024-02:{account_id}"))
        for ids in strata.values()
    )
    accounts = [
        {"id": account_id, "country": country}
        for country, ids in strata.items()
        for account_id in ids
    ]
    expected = [
        (veld_ids[0], "Veld", 100, 1),
        (null_country_ids[0], None, 101, 1),
        (null_country_ids[1], None, 101, 2),
    ]
    check("audit_sample", expected, user_profiles=accounts)
