"""Standalone batch jobs for each transformation step from raw message to stored record."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.functions.dates import age_by_calendar, age_by_days, parse_date
from rosterline.operators.messages import (
    decode_messages,
    parse_envelopes,
    parse_profiles,
    split_documents,
)
from rosterline.operators.profiles import (
    ACCOUNT_FIELDS,
    HASHED_COLUMNS,
    curate_accounts,
    current_profiles,
    filter_with_account_id,
)
from rosterline.plans.defaults import AS_OF, resolve_output_folder
from rosterline.schemas import (
    DOCUMENT_FIELDS,
    MESSAGE_KEY,
    POSITION_COLUMNS,
    PROFILE_LEAVES,
)
from rosterline.sources.stores import publish_table
from rosterline.sources.tables import read_messages, read_table


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message's key and value as UTF-8, replacing invalid bytes."""
    return decode_messages(read_table(spark, data_dir, "profile_messages"))


def split_packed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into non-blank lines with their log positions, without validating the JSON."""
    messages = read_table(spark, data_dir, "profile_messages")
    return split_documents(messages).select(*MESSAGE_KEY, "line_no", "document")


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document and return its profile count and schema-defined fields, or nulls if malformed."""
    return parse_envelopes(read_messages(spark, data_dir), *PROFILE_LEAVES).selectExpr(
        *MESSAGE_KEY,
        "line_no",
        "array_size(profiles) AS profile_count",
        "to_json(profiles) AS results",
    )


def explode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profile on the topic, with all leaf fields of the schema flattened into columns."""
    return parse_profiles(read_messages(spark, data_dir), *PROFILE_LEAVES).select(
        *POSITION_COLUMNS, *PROFILE_LEAVES
    )


def flatten_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the profile fields that pass through unchanged to the keyed table, using its column names."""
    fields = [name for name in ACCOUNT_FIELDS if name not in HASHED_COLUMNS]
    return parse_profiles(read_messages(spark, data_dir), *fields).select(
        *POSITION_COLUMNS, *fields
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the first and last name of each profile on the topic."""
    profiles = parse_profiles(read_messages(spark, data_dir), "first", "last")
    return profiles.select(*POSITION_COLUMNS, text.full_name().alias("full_name"))


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the city, state and country of each profile on the topic."""
    profiles = parse_profiles(
        read_messages(spark, data_dir), "city", "state", "country"
    )
    return profiles.select(*POSITION_COLUMNS, text.full_address().alias("full_address"))


def curated_profiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Transform each profile on the topic into a pseudonymised record for the keyed table."""
    return curate_accounts(
        parse_profiles(read_messages(spark, data_dir), *ACCOUNT_FIELDS), as_of
    )


def filter_keyed_profiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return pseudonymised records with a non-null ID, which the keyed table requires."""
    return filter_with_account_id(curated_profiles(spark, data_dir, as_of=as_of))


def analytics_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the profile fields stored in the collection: raw email, nationality, country and reported age."""
    return parse_profiles(read_messages(spark, data_dir), *DOCUMENT_FIELDS).select(
        *POSITION_COLUMNS, *DOCUMENT_FIELDS
    )


def latest_profile_per_id(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compact the topic into a snapshot of the latest record and delivery count for each account.

    The snapshot has all columns of the keyed table; only a subset of columns is returned.
    """
    latest_profiles = current_profiles(
        parse_profiles(read_messages(spark, data_dir), *ACCOUNT_FIELDS),
        count_as="deliveries",
    )
    records = curate_accounts(
        latest_profiles, as_of, keep=(*POSITION_COLUMNS, "deliveries")
    )
    snapshot = publish_table(records, resolve_output_folder(spark, output, "snapshot"))
    return snapshot.select(
        "id",
        *POSITION_COLUMNS,
        "username",
        "nationality",
        "city",
        "country",
        "deliveries",
    )


def hash_contact_fields(
    spark: SparkSession, data_dir: str, *, salt: str = "handover-1:"
) -> DataFrame:
    """Hash archived emails and phone numbers: unsalted to match the keyed table, and salted for external sharing."""
    return read_table(spark, data_dir, "profile_archive").select(
        "archive_id",
        *(text.salted_sha256(name).alias(f"{name}_hash") for name in HASHED_COLUMNS),
        *(
            text.salted_sha256(name, salt).alias(f"{name}_salted")
            for name in HASHED_COLUMNS
        ),
    )


def age_from_birth_date(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each archived profile's age on `as_of`, in 365-day years (as in the keyed table) and calendar years."""
    archive = read_table(spark, data_dir, "profile_archive")
    birth_dates = archive.select(
        "archive_id", parse_date("dob.date").alias("birth_date")
    )
    birth_date = F.col("birth_date")
    return birth_dates.withColumns(
        {
            "age_days365": age_by_days(birth_date, as_of),
            "age_calendar": age_by_calendar(birth_date, as_of),
        }
    )


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the email domain of each document in the collection, or an empty string if there is none."""
    return read_table(spark, data_dir, "user_collection").select(
        "doc_id", text.email_domain().alias("email_domain")
    )
