"""Data quality reports for incoming and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.functions.dates import to_utc_date
from rosterline.operators import quality
from rosterline.operators.drift import discover_fields
from rosterline.sources.tables import read_messages, read_table


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data dropped or nulled at ingest per UTC day: empty or malformed input, null ids, invalid birth dates."""
    return quality.compute_ingest_counts(
        read_messages(spark, data_dir), to_utc_date("msg_time").alias("msg_date")
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's missing offset ranges, with the message timestamps before and after each gap."""
    return quality.find_offset_gaps(read_table(spark, data_dir, "profile_messages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed fields and JSON types, when each was first seen, and whether the schema declares the field."""
    return discover_fields(read_messages(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each leaf field of the archive before loading: null, blank and distinct counts, and maximum length."""
    return quality.compute_leaf_statistics(
        read_table(spark, data_dir, "profile_archive")
    )


def age_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported age used in charts with the computed age stored in the accounts table."""
    return quality.check_age_consistency(read_messages(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the accounts table with the collection on email, their only shared join key."""
    accounts = read_table(spark, data_dir, "user_profiles")
    return quality.reconcile_stores(
        accounts, read_table(spark, data_dir, "user_collection")
    )
