"""Explicit schemas for messages, profiles and stored tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable

# Leaf fields of a nested profile: flattened column name -> path in the JSON payload.
PROFILE_LEAVES = {
    "gender": "gender",
    "nat": "nat",
    "title": "name.title",
    "first": "name.first",
    "last": "name.last",
    "street_number": "location.street.number",
    "street_name": "location.street.name",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "email": "email",
    "uuid": "login.uuid",
    "username": "login.username",
    "password": "login.password",
    "dob_date": "dob.date",
    "dob_age": "dob.age",
    "registered_date": "registered.date",
    "registered_age": "registered.age",
    "phone": "phone",
    "cell": "cell",
}
INTEGER_LEAVES = frozenset({"location.street.number", "dob.age", "registered.age"})

# All accepted field names: the flattened names plus the aliases used in stored tables.
PROFILE_FIELDS = PROFILE_LEAVES | {
    "id": "login.uuid",
    "nationality": "nat",
    "birthday": "dob.date",
    "inscription": "registered.date",
    "age": "dob.age",
}

# A profile's position in the log. For each account, the profile with the highest position is current.
MESSAGE_KEY = ("msg_partition", "msg_offset")
POSITION_COLUMNS = (*MESSAGE_KEY, "line_no", "item_no")
POSITION_SCHEMA = "msg_partition INT, msg_offset BIGINT, line_no INT, item_no INT"


def parse_column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema."""
    return tuple(column.split()[0] for column in schema.split(","))


def build_profile_schema(fields: Iterable[str] = PROFILE_LEAVES) -> str:
    """Build a nested profile DDL schema pruned to the given fields, so the parser can skip the rest."""
    tree: dict = {}
    for field in fields:
        path = PROFILE_FIELDS[field]
        *parents, leaf = path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = "INT" if path in INTEGER_LEAVES else "STRING"
    return _render_ddl(tree)


def _render_ddl(tree: dict) -> str:
    return ", ".join(
        (
            f"`{name}` {data_type}"
            if isinstance(data_type, str)
            else f"`{name}` STRUCT<{_render_ddl(data_type)}>"
        )
        for name, data_type in tree.items()
    )


MESSAGE_SCHEMA = "msg_offset BIGINT, msg_partition INT, topic STRING, msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP"

# Keyed account table: one pseudonymised record per account.
ACCOUNT_SCHEMA = (
    "id STRING, gender STRING, nationality STRING, title STRING, first STRING, last STRING, "
    "full_name STRING, username STRING, email STRING, phone STRING, full_address STRING, age INT, "
    "inscription STRING, birthday STRING, city STRING, country STRING, state STRING"
)
ACCOUNT_COLUMNS = parse_column_names(ACCOUNT_SCHEMA)

# Analytics collection: one document per delivery, with the raw email and the reported age.
DOCUMENT_FIELD_SCHEMA = "email STRING, nationality STRING, country STRING, age INT"
DOCUMENT_FIELDS = parse_column_names(DOCUMENT_FIELD_SCHEMA)
DOCUMENT_SCHEMA = f"doc_id STRING, {DOCUMENT_FIELD_SCHEMA}"
DOCUMENT_COLUMNS = parse_column_names(DOCUMENT_SCHEMA)

TABLE_SCHEMAS = {
    "profile_messages": MESSAGE_SCHEMA,
    "api_responses": (
        "response_id BIGINT, producer STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    "profile_archive": f"archive_id BIGINT, {build_profile_schema()}",
    "user_profiles": ACCOUNT_SCHEMA,
    "user_collection": DOCUMENT_SCHEMA,
    "collection_dump": "line_id BIGINT, doc STRING",
    "subject_requests": (
        "request_id BIGINT, kind STRING, profile_id STRING, email STRING, "
        "received_at TIMESTAMP, closed_at TIMESTAMP"
    ),
    "profile_corrections": (
        "correction_id BIGINT, profile_id STRING, submitted_at TIMESTAMP, first STRING, last STRING, "
        "email STRING, phone STRING, birthday STRING, city STRING, state STRING, country STRING"
    ),
    "consent_events": (
        "consent_id BIGINT, profile_id STRING, purpose STRING, is_granted BOOLEAN, decided_at TIMESTAMP"
    ),
    "reviewed_pairs": "pair_id BIGINT, left_id STRING, right_id STRING, same_person BOOLEAN",
    "map_countries": "spelling STRING, map_code STRING",
}
