"""Normalise all profile stores to records with an account id and an email, and apply erasure across them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import parse_object
from rosterline.functions.text import salted_sha256
from rosterline.operators.erasure import (
    apply_message_edits,
    plan_message_edits,
    add_linked_accounts,
)
from rosterline.operators.messages import as_single_documents, leaves, parse_profiles
from rosterline.operators.skew import join_lookup
from rosterline.operators.subjects import flag_subject_rows, prefilter_subject_rows

STORES = (
    "user_profiles",
    "user_collection",
    "profile_archive",
    "collection_dump",
    "profile_messages",
    "api_responses",
)
# Records in these stores have an email but no account id.
_DOCUMENT_STORES = ("user_collection", "collection_dump")


def collect_store_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each record's `store`, `row_key`, `place` (position within the row), `id` and hashed `email`."""
    records = (
        _extract_records(store, df).select(F.lit(store).alias("store"), "*")
        for store, df in tables.items()
    )
    return reduce(DataFrame.union, records)


def resolve_erasure_targets(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Expand `subjects` into erasure targets: subject rows with an `only_documents` flag.

    An email also targets every account that has used it. An account id also targets documents with any of its emails.
    """
    aliases = prefilter_subject_rows(
        records.select("id", "email").filter("id IS NOT NULL AND email IS NOT NULL"),
        subjects,
    )
    requested_ids = subjects.groupBy("id").agg(F.min("request_id").alias("request_id"))
    document_targets = join_lookup(aliases, requested_ids, "id").selectExpr(
        "request_id", "email", "true AS only_documents"
    )
    all_store_targets = add_linked_accounts(subjects, aliases).withColumn(
        "only_documents", F.lit(False)
    )
    return all_store_targets.unionByName(
        document_targets.distinct(), allowMissingColumns=True
    )


def build_erasure_receipt(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the erased record count and smallest `request_id` for each `store` and `row_key` matching `targets`.

    Duplicate records are counted once.
    """
    candidates = prefilter_subject_rows(records, targets)
    is_document = F.col("store").isin(*_DOCUMENT_STORES)
    documents = flag_subject_rows(candidates.filter(is_document), targets, by=["email"])
    account_records = flag_subject_rows(
        candidates.filter(~is_document), targets.filter("NOT only_documents")
    )
    matched = documents.unionByName(account_records).filter("is_named")
    deduplicated = matched.selectExpr(
        "store", "row_key", "request_id", "struct(place, id, email) AS record"
    ).distinct()
    by_row = deduplicated.groupBy("store", "row_key")
    return by_row.agg(
        F.count("*").alias("erased_records"), F.min("request_id").alias("request_id")
    )


def without_erased(store: str, df: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove a store's records that match the erasure `targets`, along with any JSON that cannot be checked."""
    if store not in _DOCUMENT_STORES:
        targets = targets.filter("NOT only_documents")
    if store == "profile_messages":
        remaining = apply_message_edits(df, plan_message_edits(df, targets))
    elif store == "api_responses":
        messages = _responses_to_messages(df)
        edited = apply_message_edits(
            messages, plan_message_edits(messages.distinct(), targets)
        )
        remaining = edited.withColumn("body", F.expr("string(msg_value)")).filter(
            "body != ''"
        )
    else:
        join_keys = ["email"] if store in _DOCUMENT_STORES else ["id", "email"]
        remaining = (
            flag_subject_rows(_extract_identifiers(store, df), targets, by=join_keys)
            .filter("NOT is_named")
            .select("row.*")
        )
    return remaining.select(*df.columns)


def _extract_records(store: str, df: DataFrame) -> DataFrame:
    if store == "profile_messages":
        profiles = parse_profiles(df, "id", "email")
        row_key = "msg_partition || ':' || msg_offset"
    elif store == "api_responses":
        profiles = parse_profiles(_responses_to_messages(df), "id", "email")
        row_key = "string(response_id)"
    else:
        key_sql = f"string(row.{df.columns[0]}) AS row_key"
        return _extract_identifiers(store, df).selectExpr(
            key_sql, "array(0) AS place", "id", "email"
        )
    position = F.array("line_no", "item_no").alias("place")
    return profiles.select(
        F.expr(row_key).alias("row_key"),
        position,
        "id",
        salted_sha256("email").alias("email"),
    )


def _extract_identifiers(store: str, df: DataFrame) -> DataFrame:
    """Return each `row` as a struct with its `id` and hashed `email`, for stores with one record per row."""
    row = F.struct("*").alias("row")
    null_id = F.lit(None).cast("string").alias("id")
    if store == "user_profiles":
        return df.select(row, "id", "email")
    if store == "collection_dump":
        parsed = df.select(
            row,
            F.inline(
                F.array_compact(F.array(parse_object(F.col("doc"), "email STRING")))
            ),
        )
        return parsed.select("row", null_id, salted_sha256("email").alias("email"))
    return df.select(
        row,
        leaves("id")[0] if store == "profile_archive" else null_id,
        salted_sha256("email").alias("email"),
    )


def _responses_to_messages(responses: DataFrame) -> DataFrame:
    """Convert responses to single-document messages. The hash distinguishes different bodies with the same id."""
    keyed_responses = responses.withColumns(
        {"msg_partition": F.hash("body"), "msg_offset": F.col("response_id")}
    )
    return as_single_documents(keyed_responses.withColumnRenamed("body", "msg_value"))
