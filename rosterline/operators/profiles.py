"""Transform profiles into their two stored forms: pseudonymised account records and analytics documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from rosterline.functions.dates import age_by_days, parse_date
from rosterline.functions.text import (
    make_document_id,
    full_address,
    full_name,
    salted_sha256,
)
from rosterline.operators.ordered import latest_by_key
from rosterline.schemas import ACCOUNT_COLUMNS, DOCUMENT_FIELDS, POSITION_COLUMNS

HASHED_COLUMNS = ("email", "phone")

# Maps each derived account column to its source columns.
DERIVED_FROM = {
    "full_name": ("first", "last"),
    "full_address": ("city", "state", "country"),
    "age": ("birthday",),
}

# Profile fields used to build an account record. Password, cell, street and coordinates are never read for it.
ACCOUNT_FIELDS = tuple(name for name in ACCOUNT_COLUMNS if name not in DERIVED_FROM)


def derived_columns(as_of: date | None) -> dict[str, Column]:
    """Return expressions for the columns in `DERIVED_FROM`, computing age on the `as_of` date."""
    return {
        "full_name": full_name(),
        "full_address": full_address(),
        "age": age_by_days(parse_date("birthday"), as_of),
    }


def pseudonymise(
    df: DataFrame, columns: Sequence[str] = HASHED_COLUMNS, salt: str = ""
) -> DataFrame:
    """Replace the given columns with their SHA-256 hashes."""
    return df.withColumns({name: salted_sha256(name, salt) for name in columns})


def curate_accounts(
    profiles: DataFrame, as_of: date | None, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Convert flattened profiles with the `ACCOUNT_FIELDS` into account records, with the `keep` columns first."""
    return (
        pseudonymise(profiles)
        .withColumns(derived_columns(as_of))
        .select(*keep, *ACCOUNT_COLUMNS)
    )


def filter_with_account_id(profiles: DataFrame) -> DataFrame:
    """Keep profiles with a non-null `id`. An empty string counts as a valid key."""
    return profiles.filter("id IS NOT NULL")


def current_profiles(profiles: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest profile for each account, by log position."""
    return latest_by_key(
        filter_with_account_id(profiles), ["id"], POSITION_COLUMNS, count_as
    )


def profiles_to_documents(
    profiles: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Build one analytics document per profile, with the `keep` columns first. `doc_id` encodes the message time."""
    return profiles.select(
        *keep,
        make_document_id("msg_time", *POSITION_COLUMNS).alias("doc_id"),
        *DOCUMENT_FIELDS,
    )
