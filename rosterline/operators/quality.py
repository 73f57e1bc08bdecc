"""Data quality checks on incoming and stored data: ingestion losses, offset gaps and store reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import age_by_days, parse_date, to_utc_date
from rosterline.functions.json import extract_array_elements
from rosterline.functions.text import is_uuid, salted_sha256, decode_utf8
from rosterline.operators.messages import (
    RESULTS_FIELD,
    leaves,
    parse_envelopes,
    parse_profiles,
)
from rosterline.operators.ordered import last_before, scan_groups
from rosterline.schemas import MESSAGE_KEY, POSITION_COLUMNS, PROFILE_LEAVES

# Count each message once in the `parse_envelopes` output: by its first document, or by its null row if empty.
_MESSAGE_COUNT_SQL = "count_if(coalesce(document_no, 0) = 0) AS messages"
_DOCUMENT_COUNT_SQL = "count(document_no) AS documents"


def compute_ingest_counts(messages: DataFrame, period: Column) -> DataFrame:
    """Count total and invalid messages, documents and profiles per `period` of `msg_time`."""

    def count_profiles_with_null(get_field: Callable[[Column], Column]) -> Column:
        return F.zeroifnull(
            F.sum(
                F.array_size(
                    F.filter("profiles", lambda profile: F.isnull(get_field(profile)))
                )
            )
        )

    envelopes = parse_envelopes(messages, "id", "birthday", keep_empty=True)
    return envelopes.groupBy(period).agg(
        F.expr(_MESSAGE_COUNT_SQL),
        F.expr("count_if(document_no IS NULL) AS empty_messages"),
        F.expr(_DOCUMENT_COUNT_SQL),
        F.expr("count(document_no) - count(profiles) AS malformed_documents"),
        F.expr("count_if(array_size(profiles) = 0) AS empty_documents"),
        F.expr("zeroifnull(sum(array_size(profiles))) AS profiles"),
        count_profiles_with_null(lambda profile: profile["login"]["uuid"]).alias(
            "null_id_profiles"
        ),
        count_profiles_with_null(
            lambda profile: parse_date(profile["dob"]["date"])
        ).alias("bad_birthday_profiles"),
    )


def compute_hourly_quality(messages: DataFrame, alert_threshold: float) -> DataFrame:
    """Compute the fraction of documents that yield no profile per UTC hour, flagging hours above `alert_threshold`."""
    counts = (
        parse_envelopes(messages, keep_empty=True)
        .groupBy(F.window("msg_time", "1 hour"))
        .agg(
            F.expr(_MESSAGE_COUNT_SQL),
            F.expr(_DOCUMENT_COUNT_SQL),
            F.expr(
                "count(document_no) - count_if(array_size(profiles) > 0) AS bad_documents"
            ),
        )
    )
    error_rate = F.try_divide("bad_documents", "documents")
    return counts.select(
        F.col("window.start").alias("hour_start"),
        "messages",
        "documents",
        "bad_documents",
        error_rate.alias("bad_share"),
        F.coalesce(error_rate > alert_threshold, F.lit(False)).alias("is_alert"),
    )


def validate_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per profile, invalid document and empty message, with its log position.

    `reason` explains why the row cannot be loaded into a table keyed by UUID, and `raw_text` holds the raw input.
    Both are null for a valid profile. `fields` must include `id` and are returned as top-level columns.
    """
    items = _validate_documents(messages, fields).selectExpr(
        *MESSAGE_KEY,
        "line_no",
        "reason",
        "raw_text",
        "posexplode_outer(arrays_zip(profiles, profile_texts)) AS (item_no, item)",
    )
    is_rejected = F.isnotnull("item_no") & ~_has_uuid(F.col("item.profiles"))
    rejection_reason = F.when(
        F.isnull("item.profiles.login.uuid"), "missing_id"
    ).otherwise("invalid_id")
    profile_text = F.coalesce("item.profile_texts", F.lit("null"))
    return items.select(
        *POSITION_COLUMNS,
        F.when(is_rejected, rejection_reason)
        .otherwise(F.col("reason"))
        .alias("reason"),
        F.when(is_rejected, profile_text)
        .otherwise(F.col("raw_text"))
        .alias("raw_text"),
        *leaves(*fields, root="item.profiles."),
    )


def _validate_documents(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse envelopes, setting `reason` and `raw_text` if they have no profiles, and `profile_texts` if any is invalid."""
    payload = decode_utf8("msg_value")
    with_blank_payload = messages.withColumn(
        "blank_payload", F.when(F.ltrim(payload, F.lit(" \t\r\n")) == "", payload)
    )
    reason_sql = """CASE WHEN document IS NULL THEN 'empty_message'
                     WHEN profiles IS NULL THEN 'malformed_document'
                     WHEN array_size(profiles) = 0 THEN 'no_profiles' END"""
    profile_texts = extract_array_elements(F.col("document"), RESULTS_FIELD)
    return parse_envelopes(with_blank_payload, *fields, keep_empty=True).withColumns(
        {
            "reason": F.expr(reason_sql),
            "raw_text": F.expr(
                "if(array_size(profiles) > 0, NULL, coalesce(document, blank_payload))"
            ),
            "profile_texts": F.when(
                ~F.forall("profiles", _has_uuid), profile_texts
            ).otherwise(F.array()),
        }
    )


def _has_uuid(profile: Column) -> Column:
    return F.coalesce(is_uuid(profile["login"]["uuid"]), F.lit(False))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages in each partition."""
    offsets = messages.select(*MESSAGE_KEY, "msg_time")
    previous = last_before(F.struct("msg_offset", "msg_time"))
    return (
        scan_groups(offsets, ["msg_partition"], ["msg_offset"], previous=previous)
        .filter("previous.msg_offset + 1 < msg_offset")
        .selectExpr(
            "msg_partition",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous.msg_offset AS missing_count",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def compute_leaf_statistics(archive: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length for each leaf field of nested profiles."""
    paths_sql = ", ".join(f"'{path}'" for path in PROFILE_LEAVES.values())
    values_sql = ", ".join(f"string({path})" for path in PROFILE_LEAVES.values())
    counts = (
        archive.selectExpr(f"posexplode(array({values_sql})) AS (leaf, value)")
        .groupBy("leaf", "value")
        .count()
    )
    # Add zero-count rows so that every leaf field appears in the result even if the archive is empty.
    zero_counts = archive.sparkSession.range(
        0, len(PROFILE_LEAVES), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0L")
    return (
        counts.union(zero_counts)
        .groupBy(F.expr(f"array({paths_sql})[leaf]").alias("field_path"))
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(char_length(value)) AS max_length"),
        )
    )


def check_age_consistency(messages: DataFrame) -> DataFrame:
    """Compare the reported age with the age computed as of the message date, aggregated by nationality."""
    computed_age = age_by_days(parse_date("birthday"), to_utc_date("msg_time"))
    differences = parse_profiles(messages, "nationality", "birthday", "age").select(
        "nationality", (F.col("age").cast("long") - computed_age).alias("difference")
    )
    return differences.groupBy("nationality").agg(
        F.expr("count(*) AS profiles"),
        F.expr("count_if(difference IS NULL) AS not_comparable"),
        F.expr("count_if(difference = 0) AS same_age"),
        F.expr("count_if(difference < 0) AS reported_lower"),
        F.expr("count_if(difference > 0) AS reported_higher"),
        F.expr("avg(abs(difference)) AS mean_abs_difference"),
    )


def reconcile_stores(accounts: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each store's rows per email hash and check whether their nationalities and countries match.

    Uses two aggregations over the union of the stores instead of a join, so frequent emails do not cause skew.
    """
    compared_columns = ("nationality", "country")
    account_rows = accounts.filter("email IS NOT NULL").select(
        F.col("email").alias("email_hash"),
        *compared_columns,
        F.lit(True).alias("is_keyed"),
    )
    document_rows = documents.filter("email IS NOT NULL").select(
        salted_sha256("email"), *compared_columns, F.lit(False)
    )
    status_sql = """CASE WHEN sum(collected) = 0 THEN 'keyed_only' WHEN sum(keyed) = 0 THEN 'collection_only'
                     WHEN every(keyed > 0 AND collected > 0) THEN 'agree' ELSE 'differ' END"""
    return (
        account_rows.union(document_rows)
        .groupBy("email_hash", *compared_columns)
        .agg(
            F.expr("count_if(is_keyed) AS keyed"),
            F.expr("count_if(NOT is_keyed) AS collected"),
        )
        .groupBy("email_hash")
        .agg(
            F.sum("keyed").alias("keyed_rows"),
            F.sum("collected").alias("collection_rows"),
            F.expr(status_sql).alias("status"),
        )
    )
