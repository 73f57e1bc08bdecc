"""DuckDB SQL fragments shared by the reference queries in the other `_sql` modules.

The queries define each job's expected output and favour clarity over scalability. They expect each input
table to be registered as a view with the same name, and return timezone-naive UTC timestamps.
"""

from __future__ import annotations

from rosterline.schemas import ACCOUNT_COLUMNS, INTEGER_LEAVES, PROFILE_LEAVES

POSITION_COLUMNS_SQL = "msg_partition, msg_offset, line_no, item_no"
POSITION_DESC_SQL = "msg_partition DESC, msg_offset DESC, line_no DESC, item_no DESC"
ACCOUNT_COLUMNS_SQL = ", ".join(f'"{name}"' for name in ACCOUNT_COLUMNS)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def mean(value: str) -> str:
    return f"sum({value})::DOUBLE / count({value})"


def extract_domain(email: str = "email") -> str:
    return f"coalesce(string_split({email}, '@')[2], '')"


def parse_date_prefix(text: str) -> str:
    has_date_prefix = f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {has_date_prefix} THEN try_cast(left({text}, 10) AS DATE) END"


def age_on(birthday: str, as_of: str = "DATE '2024-02-01'") -> str:
    return f"trunc(({as_of} - {parse_date_prefix(birthday)}) / 365)::INT"


def age_band(width: int) -> str:
    return f"(floor(age / {width}) * {width})::INT"


def extract_json_integer(value: str, path: str) -> str:
    is_integer = f"json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string({value}, '$.{path}') AS INT) END"


def strict_json(text: str) -> str:
    """Build SQL that nulls malformed JSON, including the NaN values and trailing commas that DuckDB accepts."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    )
    return (
        f"CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END"
    )


def decode_utf8(blob: str) -> str:
    """Build SQL that decodes UTF-8, replacing each invalid sequence with U+FFFD using a regex over the hex bytes."""
    continuation = "[89AB]."
    three_byte_prefix = f"(?:E0[AB].|E[1-9A-CEF]{continuation}|ED[89].)"
    four_byte_prefix = f"(?:F0[9AB].|F[1-3]{continuation}|F48.)"
    valid = f"[0-7].|(?:C[2-9A-F]|D.){continuation}|{three_byte_prefix}{continuation}|{four_byte_prefix}{continuation}{continuation}"
    invalid_blob = (
        f"CASE WHEN encode(decode({blob}, 'ignore')) != {blob} THEN {blob} END"
    )
    sequences = f"regexp_extract_all(hex({invalid_blob}), '{valid}|{four_byte_prefix}(?:{continuation})?|{three_byte_prefix}|..')"
    repaired = f"list_transform({sequences}, lambda piece: if(regexp_full_match(piece, '{valid}'), piece, 'EFBFBD'))"
    return f"decode(coalesce(unhex(array_to_string({repaired}, '')), {blob}))"


def select_account_records(profiles: str, passthrough_columns: str) -> str:
    """Build a query that selects `passthrough_columns`, then the account columns, from flattened profiles."""
    return f"""
    SELECT {passthrough_columns}, uuid AS id, gender, nat AS nationality, title, "first", "last",
           concat_ws(' ', "first", "last") AS full_name, username, sha256(email) AS email,
           sha256(phone) AS phone, concat_ws(', ', city, state, country) AS full_address,
           {age_on("dob_date")} AS age, registered_date AS inscription, dob_date AS birthday,
           city, country, state
    FROM {profiles}"""


def select_chart_points(documents: str) -> str:
    """Build a query that aggregates analytics documents for the four dashboard panels."""
    return f"""
    SELECT 'users_by_nationality' AS panel, nationality AS label, count(*)::DOUBLE AS value
    FROM {documents} WHERE nationality IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'avg_age_by_nationality', nationality, {mean("age")}
    FROM {documents} WHERE nationality IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'avg_age_by_country', country, {mean("age")} FROM {documents} WHERE country IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'email_domain_counts', {extract_domain()}, count(*) FROM {documents} GROUP BY ALL"""


def is_named(kind: str, account_id: str, email_hash: str) -> str:
    """Build a predicate that checks whether a request of the given kind matches the account id or email hash."""
    requests = f"SELECT 1 FROM subject_requests r WHERE r.kind = '{kind}'"
    return (
        f"(EXISTS ({requests} AND r.profile_id = {account_id})"
        f" OR EXISTS ({requests} AND sha256(r.email) = {email_hash}))"
    )


def _extract_leaf(name: str, path: str) -> str:
    is_integer = path in INTEGER_LEAVES
    value = (
        extract_json_integer("profile", path)
        if is_integer
        else f"json_extract_string(profile, '$.{path}')"
    )
    return f'{value} AS "{name}"'


PROFILE_LEAVES_SQL = ",\n           ".join(
    _extract_leaf(name, path) for name, path in PROFILE_LEAVES.items()
)

# Leading WITH clause that defines a CTE for each stage of parsing the topic's messages.
TOPIC_CTES = rf"""
WITH payloads AS (
    SELECT *, {decode_utf8("msg_key")} AS producer, {decode_utf8("msg_value")} AS payload FROM profile_messages
), lines AS (
    SELECT msg_partition, msg_offset, {to_utc("msg_time")} AS msg_time,
           (generate_subscripts(parts, 1) - 1)::INT AS line_no, unnest(parts) AS document
    FROM (SELECT *, string_split(payload, chr(10)) AS parts FROM payloads)
), envelopes AS (
    SELECT * EXCLUDE (checked),
           CASE WHEN json_type(checked) = 'OBJECT' THEN json_extract(checked, '$.results[*]') END AS results
    FROM (SELECT *, {strict_json("document")} AS checked FROM lines WHERE regexp_matches(document, '[^ \t\r]'))
), items AS (
    SELECT msg_partition, msg_offset, msg_time, line_no,
           (generate_subscripts(results, 1) - 1)::INT AS item_no, unnest(results) AS profile
    FROM envelopes
), profiles AS (
    SELECT {POSITION_COLUMNS_SQL}, msg_time,
           {PROFILE_LEAVES_SQL}
    FROM items
), current_profiles AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS deliveries FROM profiles WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {POSITION_DESC_SQL}) = 1
), records AS ({select_account_records("profiles", POSITION_COLUMNS_SQL)}
), current_records AS ({select_account_records("current_profiles", f"{POSITION_COLUMNS_SQL}, deliveries")}
), new_documents AS (
    SELECT email, nat AS nationality, country, dob_age AS age FROM profiles
)"""
