"""Data quality tests for cases that cannot be expressed in SQL. Payloads are synthetic and deliberately malformed."""

import json

from rosterline.operators.drift import discover_fields
from rosterline.operators.messages import parse_profiles
from rosterline.schemas import MESSAGE_SCHEMA
from tests.made_up import make_message, make_profile
from tests.support import to_row_multiset, make_df


def create_messages_df(spark, *lines):
    return make_df(spark, [tuple(make_message(0, *lines).values())], MESSAGE_SCHEMA)


def collect_observed_fields(spark, *lines):
    return set(
        to_row_multiset(
            discover_fields(create_messages_df(spark, *lines)).select(
                "field_path", "json_type", "occurrences"
            )
        )
    )


def test_field_discovery_handles_duplicate_json_keys(spark):
    assert collect_observed_fields(spark, '{"results": [{"nat": 1, "nat": "QM"}]}') == {
        ("nat", "string", 1)
    }


def test_field_discovery_distinguishes_schemas_with_ambiguous_string_forms(spark):
    profiles = [{"a": "x", "b": "y"}, {"a: STRING, b": "y"}, {"a`: STRING, `b": "y"}]
    assert collect_observed_fields(spark, profiles) == {
        (field_name, "string", 1) for profile in profiles for field_name in profile
    }


def test_field_discovery_handles_mixed_case_unicode_and_extreme_numbers(spark):
    line = (
        '{"results": [{"a": [{"K": 1}, {"k": "x"}, 2], "A": 1e999, "Ａ": %s, "🌿": -0.0}]}'
        % ("9" * 60)
    )
    assert collect_observed_fields(spark, line) == {
        ("a", "array", 1),
        ("A", "number", 1),
        ("Ａ", "number", 1),
        ("🌿", "number", 1),
    }


def test_large_values_and_arrays_are_parsed_without_truncation(spark):
    email = "x" * 3_000_000 + "@mail.example"
    lines = [
        json.dumps({"results": [make_profile(str(i)) for i in range(20_000)]}),
        [make_profile("long", email)],
    ]
    profiles_df = parse_profiles(create_messages_df(spark, *lines), "id", "email")
    assert tuple(
        profiles_df.selectExpr("count(DISTINCT id)", "max(char_length(email))").first()
    ) == (20_001, len(email))
