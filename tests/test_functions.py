"""Column expression tests on hand-picked values. All inputs, including malformed ones, are synthetic."""

import json
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterline.functions import dates, text
from rosterline.functions.json import is_json, to_single_line, parse_object_array
from rosterline.functions.kernels import remove_array_elements
from tests.made_up import EDGE_CASE_LINES, sha256
from tests.support import make_df, parse_strict_json


def evaluate_expression(spark, expression, values, schema="v STRING"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def assert_expression_results(spark, expression, expected: dict, schema="v STRING"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, schema)))
        == expected
    )


def test_names_and_addresses_skip_nulls_but_keep_empty_parts(spark):
    assert_expression_results(
        spark,
        text.full_name(),
        {("A", "B"): "A B", (None, "B"): "B", (None, None): ""},
        "first STRING, last STRING",
    )
    addresses = {
        ("a", "", "c"): "a, , c",
        ("a", None, "c"): "a, c",
        (None, None, None): "",
    }
    assert_expression_results(
        spark,
        text.full_address(),
        addresses,
        "city STRING, state STRING, country STRING",
    )


def test_email_domain_is_second_token_when_split_on_at_sign(spark):
    assert_expression_results(
        spark,
        text.email_domain("v"),
        {None: "", "nope": "", "a@": "", "a@b@c": "b", "a@ B ": " B "},
    )


def test_salted_sha256_hashes_input_without_normalisation(spark):
    assert_expression_results(
        spark,
        text.salted_sha256("v"),
        {value: sha256(value) for value in ("abc", " ABC", "", "é", None)},
    )
    assert_expression_results(
        spark, text.salted_sha256("v", "s:"), {"abc": sha256("s:abc"), None: None}
    )


def test_uuid_and_sha256_patterns_reject_trailing_newline(spark):
    uuid = "0a0a0a0a-0000-4000-8000-ABCDEFabcdef"
    assert_expression_results(
        spark,
        text.is_uuid(F.col("v")),
        {uuid: True, uuid + "\n": False, " " + uuid: False, uuid[1:]: False},
    )
    assert_expression_results(
        spark,
        text.is_sha256_hex(F.col("v")),
        {"a" * 64: True, "a" * 63 + "\n": False, "A" * 64: False},
    )


def test_decode_utf8_matches_python_on_invalid_bytes(spark):
    values = [
        b"ok",
        b"\xff\xfe",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x8c x",
        "🌿".encode(),
        b"",
    ]
    assert_expression_results(
        spark,
        text.decode_utf8("v"),
        {value: value.decode(errors="replace") for value in values},
        "v BINARY",
    )


def test_document_id_round_trips_timestamp_with_second_precision(spark):
    timestamp = datetime(2024, 1, 5, 6, 7, 8, 999_999, tzinfo=UTC)
    round_trip = text.extract_insertion_time(text.make_document_id("v", F.lit(1)))
    assert_expression_results(
        spark, round_trip, {timestamp: timestamp.replace(microsecond=0)}, "v TIMESTAMP"
    )


def test_day_count_and_calendar_ages_differ_around_birthdays(spark):
    birth_date = dates.parse_date("born")
    ages = F.array(
        dates.age_by_days(birth_date, F.col("day")),
        dates.age_by_calendar(birth_date, F.col("day")),
    )
    expected = {
        ("1994-01-05T23:00:00Z", date(2024, 1, 1)): [30, 29],
        ("2000-02-29", date(2023, 2, 28)): [23, 22],
        ("2000-02-29", date(2023, 3, 1)): [23, 23],
        ("2024-06-01", date(2024, 1, 1)): [0, -1],
        ("junk", date(2024, 1, 1)): [None, None],
    }
    assert_expression_results(spark, ages, expected, "born STRING, day DATE")


def test_age_reference_date_defaults_to_today(spark):
    birth_date = date(datetime.now(UTC).year - 30, 1, 1)
    assert evaluate_expression(
        spark, dates.age_by_days(F.col("v"), None), [birth_date], "v DATE"
    )[0] in (30, 31)


def test_bands_round_down(spark):
    assert_expression_results(
        spark,
        dates.band("v", 10),
        {-3: -10, 0: 0, 19: 10, 2**31 - 1: 2147483640, -(2**31): None, None: None},
        "v INT",
    )


def test_duplicate_json_key_uses_last_value(spark):
    parsed = parse_object_array(F.col("v"), "results", "nat STRING")
    assert_expression_results(
        spark,
        parsed,
        {
            '{"results": [{"nat": "A"}], "results": [{"nat": "B", "nat": "C"}]}': [
                {"nat": "C"}
            ]
        },
    )


FIELD_NAMES = st.sampled_from(["results", "dob", "age", "_seal", 'q"]}'])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats(-9, 9)
    | st.text('a,]}"\\\né', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(FIELD_NAMES, children, max_size=3),
    max_leaves=6,
)
PROFILES = JSON_VALUES | st.fixed_dictionaries(
    {"dob": st.fixed_dictionaries({"age": JSON_VALUES})}
)
ENVELOPES = st.fixed_dictionaries(
    {
        "before": JSON_VALUES,
        "results": st.lists(PROFILES, max_size=4),
        "after": JSON_VALUES,
    }
)


def expected_ages(line):
    is_valid, value = parse_strict_json(line)
    if not is_valid or not isinstance(value, dict):
        return None
    ages = []
    for profile in value["results"] if isinstance(value.get("results"), list) else []:
        dob = profile.get("dob") if isinstance(profile, dict) else None
        age = dob.get("age") if isinstance(dob, dict) else None
        ages.append(age if type(age) is int and -(2**31) <= age < 2**31 else None)
    return ages


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ENVELOPES | JSON_VALUES, min_size=4, max_size=4))
def test_parsing_matches_strict_parser_for_every_truncation_and_character_deletion(
    spark, values
):
    documents = [json.dumps(value) for value in values]
    lines = [*EDGE_CASE_LINES, *documents]
    lines += [
        corrupted
        for document in documents
        for n in range(len(document))
        for corrupted in (document[:n], document[:n] + document[n + 1 :])
    ]
    line_col = F.col("v")
    parsed = F.struct(
        is_json(line_col),
        parse_object_array(line_col, "results", "dob STRUCT<age INT>")["dob"]["age"],
    )
    for line, result in zip(lines, evaluate_expression(spark, parsed, lines)):
        assert list(result.values()) == [
            parse_strict_json(line)[0],
            expected_ages(line),
        ], line


def test_to_single_line_preserves_json_value(spark):
    value = {"a": ["line\nbreak", "  padded  "], "b": {"c": 1.50}}
    [line] = evaluate_expression(
        spark,
        to_single_line(F.col("v")),
        ["\n" + json.dumps(value, indent=4).replace("\n", "\r\n")],
    )
    assert json.loads(line) == value and not set(line) & set("\r\n")


@settings(derandomize=True, database=None)
@given(ENVELOPES, st.sets(st.integers(0, 3)), st.sampled_from([None, 1]))
def test_remove_array_elements_preserves_other_content(envelope, indices, indent):
    remaining_profiles = [
        profile
        for index, profile in enumerate(envelope["results"])
        if index not in indices
    ]
    edited = remove_array_elements(
        json.dumps(envelope, indent=indent), "results", indices
    )
    assert json.loads(edited) == envelope | {"results": remaining_profiles}


def test_remove_array_elements_preserves_numeric_literals():
    document = '{"n": 1e999, "r\\u0065sults" : [ {"age": 41.0} , 2, 0.12345678901234567890123 ] }'
    edited = remove_array_elements(document, "results", [1])
    assert (
        edited
        == '{"n": 1e999, "r\\u0065sults" : [{"age": 41.0}, 0.12345678901234567890123] }'
    )


def test_string_fields_preserve_numeric_literals_and_strings_are_not_parsed_as_objects(
    spark,
):
    expected = {
        '{"r": [{"t": 0.0005}, {"t":12345678.5}, {"t": -12.50}, {"t": 7}]}': [
            "0.0005",
            "12345678.5",
            "-12.50",
            "7",
        ],
        r'{"r": [{"t": "5.0E-4"}, {"t": "\": 1.5", "n": 1.5}]}': ["5.0E-4", '": 1.5'],
        r'{"a": 1, "a": 2, "r": ["{\"t\": \"ghost@x\"}", {"t": "real"}]}': [
            None,
            "real",
        ],
        '{"r": [{"t": 1e999}]}': ["1e999"],
        '{"r": [5, {"t": -1E-999}]}': [None, "-1E-999"],
        '{"r": [{"t": "plain", "n": 1.5}]}': ["plain"],
        '{"r": [{"t": 01.5}]}': None,
        '{"r": [{"t": 1.}]}': None,
        '{"r": [{"t": 1.5e}]}': None,
    }
    assert_expression_results(
        spark, parse_object_array(F.col("v"), "r", "t STRING, n INT")["t"], expected
    )
