"""Column expressions for names, addresses, emails, pseudonyms and identifiers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(data) if isinstance(data, str) else data).cast("string")
    )


def full_name(first: Column | str = "first", last: Column | str = "last") -> Column:
    """Concatenate first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", first, last)


def full_address(
    city: Column | str = "city",
    state: Column | str = "state",
    country: Column | str = "country",
) -> Column:
    """Concatenate city, state and country with commas, skipping nulls. Street and postcode are not included."""
    return F.concat_ws(", ", city, state, country)


def email_domain(email: Column | str = "email") -> Column:
    """Return the second '@'-separated part of an email without normalising it, or '' if there is none."""
    return F.coalesce(F.split_part(email, F.lit("@"), F.lit(2)), F.lit(""))


def salted_sha256(value: Column | str, salt: str = "") -> Column:
    """Return the lowercase hex SHA-256 of the salt followed by the raw value, or null for null input."""
    return F.sha2(F.concat(F.lit(salt), value) if salt else value, 256)


def is_sha256_hex(text: Column) -> Column:
    """Return whether the text is exactly 64 lowercase hex digits."""
    return (F.octet_length(text) == 64) & text.rlike(r"\A[0-9a-f]{64}\z")


def contains_email(text: Column) -> Column:
    """Return whether the text contains an '@' between two ASCII letters or digits."""
    return text.contains("@") & text.rlike("[A-Za-z0-9]@[A-Za-z0-9]")


def is_uuid(text: Column) -> Column:
    """Return whether the text is exactly a UUID in 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")


def normalise_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Accented letters are unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def make_document_id(timestamp: Column | str, *key_columns: Column | str) -> Column:
    """Build a 24-digit hex id: 8 digits of epoch seconds from `timestamp`, then a 16-digit hash of `key_columns`.

    The id is deterministic, so replayed writes are idempotent in stores that upsert by id.
    """
    return F.format_string(
        "%08x%016x",
        F.pmod(F.unix_seconds(timestamp), F.lit(1 << 32)),
        F.xxhash64(*key_columns),
    )


def extract_insertion_time(doc_id: Column | str) -> Column:
    """Decode the timestamp in the first eight characters of a document id, or return null if they are not hex."""
    digits = F.substring(doc_id, 1, 8)
    return F.when(
        digits.rlike(r"\p{XDigit}{8}"),
        F.timestamp_seconds(F.conv(digits, 16, 10).cast("long")),
    )
