"""Data protection jobs: retention, minimisation, anonymisation and audits."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import protection
from rosterline.plans.defaults import AS_OF, RETENTION_DAYS, resolve_output_folder
from rosterline.sources.stores import publish_table
from rosterline.sources.tables import read_table

ANALYSIS_POLICY = MappingProxyType(
    {
        "id": "hash",
        "username": "hash",
        "gender": "keep",
        "nationality": "keep",
        "country": "keep",
        "age": "band:10",
    }
)


def retention_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the accounts table, dropping rows whose registration date is unparseable or over `days` days old."""
    retained = read_table(spark, data_dir, "user_profiles").filter(
        protection.registered_within(days, as_of)
    )
    return publish_table(retained, resolve_output_folder(spark, output, "accounts"))


def collection_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    anonymise_after_days: int = 365,
    delete_after_days: int = 730,
) -> DataFrame:
    """Write the collection, nulling emails past the anonymisation threshold and dropping expired documents."""
    documents = read_table(spark, data_dir, "user_collection")
    retained = protection.apply_document_retention(
        documents, as_of, anonymise_after_days, delete_after_days
    )
    return publish_table(retained, resolve_output_folder(spark, output, "collection"))


def collection_minimisation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the collection with each email reduced to its domain. Dashboard results are unaffected."""
    minimised = protection.minimise_documents(
        read_table(spark, data_dir, "user_collection")
    )
    return publish_table(minimised, resolve_output_folder(spark, output, "collection"))


def anonymise_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: Mapping[str, str] = ANALYSIS_POLICY,
    salt: str = "release-1:",
) -> DataFrame:
    """Write an analytics copy of the accounts table, with each column kept, hashed, banded or dropped per `policy`."""
    anonymised = protection.anonymise(
        read_table(spark, data_dir, "user_profiles"), policy, salt
    )
    return publish_table(anonymised, resolve_output_folder(spark, output, "release"))


def k_anonymous_release(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return account counts for groups of at least `k`, generalising age and location for smaller groups."""
    return protection.build_k_anonymous_groups(
        read_table(spark, data_dir, "user_profiles"), k
    )


def privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashed values and values containing a plaintext email in each string column of both stores."""
    accounts_audit, collection_audit = (
        protection.audit_columns(read_table(spark, data_dir, store)).select(
            F.lit(store).alias("store"), "*"
        )
        for store in ("user_profiles", "user_collection")
    )
    return accounts_audit.union(collection_audit)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pseudonymised accounts per country that can still be singled out or linked to an email."""
    accounts = read_table(spark, data_dir, "user_profiles")
    return protection.measure_reidentification_risk(
        accounts, read_table(spark, data_dir, "user_collection")
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "audit-2024-02:",
    one_in: int = 100,
) -> DataFrame:
    """Return an audit sample of accounts stratified by country. `label` acts as a seed for reproducibility."""
    return protection.draw_audit_sample(
        read_table(spark, data_dir, "user_profiles"), label, one_in
    )
