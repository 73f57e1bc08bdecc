"""Parse packed messages into profiles. All transformations are shuffle-free and support streaming DataFrames.

A message's value holds one JSON *document* per line. A well-formed document is an *envelope*,
`{"results": [...]}`, and each element of its array is a *profile*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import parse_object_array, replace_line_feeds
from rosterline.functions.text import decode_utf8
from rosterline.schemas import MESSAGE_KEY, PROFILE_FIELDS, build_profile_schema

RESULTS_FIELD = "results"

_DOCUMENTS_SQL = r"""
    filter(
        transform(split(payload, '\n'), (document, line_no) -> struct(line_no, document)),
        line -> trim(LEADING ' \t\r' FROM line.document) != ''
    )
"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as text (`producer`, `payload`) and add the value's size in bytes."""
    return messages.select(
        *MESSAGE_KEY,
        "topic",
        "msg_time",
        decode_utf8("msg_key").alias("producer"),
        decode_utf8("msg_value").alias("payload"),
        F.octet_length("msg_value").alias("payload_bytes"),
    )


def as_single_documents(messages: DataFrame) -> DataFrame:
    """Collapse each value to one line, for producers that send a single, possibly multiline, document per message."""
    return messages.withColumn(
        "msg_value",
        replace_line_feeds(F.col("msg_value").cast("string")).cast("binary"),
    )


def first_document_line() -> Column:
    """Return the `line_no` of a message's first document, which equals the number of leading blank lines."""
    return F.expr(
        r"regexp_count(regexp_extract(string(msg_value), '^[ \t\r\n]*', 0), '\n')"
    )


def split_documents(messages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode each message into one row per non-blank line, keeping its passthrough columns.

    `line_no` is the zero-based index among all lines, and `document_no` the index among documents only. With
    `keep_empty`, a message without documents yields one row in which both indexes and `document` are null.
    """
    passthrough_columns = _passthrough_columns(messages)
    explode_function = "posexplode_outer" if keep_empty else "posexplode"
    return (
        messages.withColumn("payload", decode_utf8("msg_value"))
        .selectExpr(
            *passthrough_columns,
            f"{explode_function}({_DOCUMENTS_SQL}) AS (document_no, line)",
        )
        .select(*passthrough_columns, "document_no", "line.line_no", "line.document")
    )


def parse_envelopes(
    messages: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Apply `split_documents` and add `profiles`, an array of nested profiles with only the given fields parsed.

    `profiles` is null for a malformed document and empty for an envelope without an array.
    """
    return split_documents(messages, keep_empty=keep_empty).withColumn(
        "profiles", _parse_profile_array(fields)
    )


def parse_profiles(messages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per profile, with its log position and the given fields as top-level columns."""
    # The parser already skips blank lines and replaces invalid bytes.
    passthrough_columns = _passthrough_columns(messages)
    lines = messages.selectExpr(
        *passthrough_columns,
        r"posexplode(split(string(msg_value), '\n')) AS (line_no, document)",
    )
    items = lines.select(
        *passthrough_columns,
        "line_no",
        F.posexplode(_parse_profile_array(fields)).alias("item_no", "profile"),
    )
    return items.select(
        *passthrough_columns, "line_no", "item_no", *leaves(*fields, root="profile.")
    )


def leaves(*fields: str, root: str = "") -> list[Column]:
    """Return expressions that flatten the given fields of a nested profile into top-level columns."""
    return [F.expr(f"{root}{PROFILE_FIELDS[field]} AS `{field}`") for field in fields]


def _parse_profile_array(fields: Sequence[str]) -> Column:
    return parse_object_array(
        F.col("document"), RESULTS_FIELD, build_profile_schema(fields)
    )


def _passthrough_columns(messages: DataFrame) -> list[str]:
    return [
        name
        for name in messages.columns
        if name not in ("topic", "msg_key", "msg_value")
    ]
