"""Data protection operators: retention, data minimisation, anonymised releases and privacy audits."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.dates import band, parse_date, utc_midnight
from rosterline.functions.text import (
    contains_email,
    email_domain,
    extract_insertion_time,
    is_sha256_hex,
    salted_sha256,
)
from rosterline.operators.profiles import pseudonymise
from rosterline.operators.skew import join_lookup
from rosterline.workspace import checkpoint_reliably, stage

# Generalisation levels of a k-anonymous release, finest first: (age band width, other grouping columns).
# Each width divides the next, and each level uses a subset of the previous level's columns.
RELEASE_LEVELS = (
    (5, ("gender", "country", "state", "city")),
    (10, ("gender", "country", "state")),
    (10, ("gender", "country")),
    (20, ()),
)

# Number of leading hex digits of the hash used to bucket accounts before ranking them for an audit sample.
_SAMPLE_BUCKET_DIGITS = 3


def registered_within(days: int, as_of: date) -> Column:
    """Check whether an account registered at most `days` before `as_of`. Unparseable dates yield false."""
    return F.coalesce(
        parse_date("inscription") >= F.lit(as_of - timedelta(days)), F.lit(False)
    )


def apply_document_retention(
    documents: DataFrame, as_of: date, anonymise_after_days: int, delete_after_days: int
) -> DataFrame:
    """Drop expired documents and those whose id has no timestamp; null the email after `anonymise_after_days`."""
    inserted_at = F.col("inserted_at")
    is_anonymised = inserted_at < utc_midnight(as_of - timedelta(anonymise_after_days))
    return (
        documents.withColumn("inserted_at", extract_insertion_time("doc_id"))
        .filter(inserted_at >= utc_midnight(as_of - timedelta(delete_after_days)))
        .withColumns(
            {
                "email": F.when(~is_anonymised, F.col("email")),
                "is_anonymised": is_anonymised,
            }
        )
        .select(
            "doc_id",
            "inserted_at",
            "email",
            "nationality",
            "country",
            "age",
            "is_anonymised",
        )
    )


def minimise_documents(documents: DataFrame) -> DataFrame:
    """Replace `email` with `email_domain`, which is all that the dashboards need."""
    domain = email_domain().alias("email_domain")
    return documents.select(
        *(domain if name == "email" else name for name in documents.columns)
    )


def anonymise(df: DataFrame, policy: Mapping[str, str], salt: str) -> DataFrame:
    """Apply one action per column: "keep", "hash", "band:<width>" or "drop". Unlisted columns are dropped."""
    unknown_columns = [name for name in policy if name not in df.columns]
    if unknown_columns:
        raise ValueError(
            f"the policy names columns that do not exist: {unknown_columns}"
        )

    def apply_action(name: str, action: str) -> Column:
        match action.split(":"):
            case ["keep"]:
                return F.col(name)
            case ["hash"]:
                return salted_sha256(F.col(name).cast("string"), salt)
            case ["band", width] if width.isdigit() and int(width) > 0:
                return band(name, int(width))
        raise ValueError(f"unknown action {action!r} for column {name!r}")

    return df.select(
        *(
            apply_action(name, action).alias(name)
            for name, action in policy.items()
            if action != "drop"
        )
    )


def audit_columns(df: DataFrame) -> DataFrame:
    """Count values that are non-null, look hashed or contain a raw email, per string column. No values are exposed."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("non_null"),
            F.count_if(is_sha256_hex(value)).alias("hashed"),
            F.count_if(contains_email(value)).alias("raw_email"),
        )

    column_stats = F.array(
        *(build_column_stats(name) for name, dtype in df.dtypes if dtype == "string")
    )
    return df.agg(column_stats.alias("tallies")).select(F.inline_outer("tallies"))


def measure_reidentification_risk(
    accounts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count, per country, accounts identifiable by quasi-identifiers and those with a reversible email hash."""
    known_hashes = pseudonymise(
        documents.select("email").distinct(), ["email"]
    ).withColumn("is_known", F.lit(True))
    quasi_identifiers = accounts.selectExpr(
        "country", "city", "gender", "left(birthday, 4) AS birth_year", "id", "email"
    )
    equivalence_classes = (
        join_lookup(quasi_identifiers, known_hashes, "email", "left")
        .groupBy("country", "city", "gender", "birth_year")
        .agg(F.count("*").alias("size"), F.count("is_known").alias("reversible"))
    )
    return equivalence_classes.groupBy("country").agg(
        F.expr("sum(size) AS accounts"),
        F.expr("count_if(size = 1) AS unique_accounts"),
        F.expr("sum(if(size < 5, size, 0)) AS accounts_below_5"),
        F.expr("sum(reversible) AS reversible_emails"),
    )


def draw_audit_sample(accounts: DataFrame, salt: str, sample_divisor: int) -> DataFrame:
    """Draw a sample stratified by country: the first 1/`sample_divisor` of accounts by salted hash, rounded up.

    Hashes are uniformly distributed, so their prefixes split even the largest country into evenly sized buckets.
    Per-bucket counts identify the few buckets needed to fill the quota, and only their accounts are ranked.
    """
    hashed = accounts.select(
        "id",
        F.struct("country").alias("stratum"),
        salted_sha256("id", salt).alias("draw"),
    )
    hashed = hashed.withColumn("bucket", F.substring("draw", 1, _SAMPLE_BUCKET_DIGITS))
    within_quota_sql = f"<= (stratum_size + {sample_divisor - 1}) DIV {sample_divisor}"
    candidate_buckets = (
        hashed.groupBy("stratum", "bucket")
        .count()
        .selectExpr(
            "stratum",
            "bucket",
            "sum(count) OVER (PARTITION BY stratum) AS stratum_size",
            "sum(count) OVER (PARTITION BY stratum ORDER BY bucket) - count AS earlier",
        )
        .filter(f"earlier + 1 {within_quota_sql}")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("draw", "id")
    )
    return (
        hashed.join(stage(candidate_buckets), ["stratum", "bucket"])
        .select(
            "id",
            "stratum.country",
            "stratum_size",
            (F.col("earlier") + rank_in_bucket).alias("draw_no"),
        )
        .filter(f"draw_no {within_quota_sql}")
    )


def build_k_anonymous_groups(accounts: DataFrame, min_group_size: int) -> DataFrame:
    """Count accounts in groups of at least `min_group_size`, generalising smaller groups through `RELEASE_LEVELS`.

    The accounts are scanned once. Later levels re-aggregate only the counts of the groups that were too small.
    """
    remaining = accounts.withColumns({"age_band": F.col("age"), "accounts": F.lit(1)})
    released = []
    for level, (width, columns) in enumerate(RELEASE_LEVELS):
        groups = remaining.groupBy(
            band("age_band", width).alias("age_band"), *columns
        ).agg(F.sum("accounts").alias("accounts"))
        if level == 0:
            groups = checkpoint_reliably(groups)
        released.append(
            groups.filter(f"accounts >= {min_group_size}").withColumn(
                "level", F.lit(level)
            )
        )
        remaining = groups.filter(f"accounts < {min_group_size}")
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), released
    )
    return combined.select(
        "level", "gender", "age_band", "country", "state", "city", "accounts"
    )
