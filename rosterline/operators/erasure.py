"""Apply erasure requests to the raw data stores: the collection, the archive and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.kernels import edit_payloads
from rosterline.functions.text import salted_sha256, decode_utf8
from rosterline.operators.messages import RESULTS_FIELD, leaves, parse_envelopes
from rosterline.operators.profiles import pseudonymise
from rosterline.operators.skew import join_payloads, join_lookup
from rosterline.operators.subjects import (
    ERASURE,
    get_hashed_requests,
    flag_subject_rows,
    filter_requests_by_kind,
)
from rosterline.schemas import MESSAGE_KEY
from rosterline.workspace import stage

EDIT_COUNT_COLUMNS = ("kept_profiles", "removed_profiles", "dropped_lines")


def erase_documents(
    documents: DataFrame, accounts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Remove documents whose email matches an erasure request, directly or through the requested account id."""
    subjects = filter_requests_by_kind(requests, ERASURE)
    account_emails = accounts.join(
        subjects.select("id").distinct(), "id", "left_semi"
    ).select("email")
    target_hashes = (
        subjects.select(salted_sha256("email").alias("_email_hash"))
        .union(account_emails)
        .distinct()
    )
    hashed_documents = documents.withColumn("_email_hash", salted_sha256("email"))
    return join_lookup(
        hashed_documents, stage(target_hashes), "_email_hash", "left_anti"
    ).drop("_email_hash")


def add_linked_accounts(subjects: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extend the subjects with the id of every account that has used one of their emails. All emails are hashed."""
    requests_by_email = subjects.groupBy("email").agg(
        F.min("request_id").alias("request_id")
    )
    accounts = (
        join_lookup(aliases.dropna(), requests_by_email, "email")
        .select("request_id", "id")
        .distinct()
    )
    return subjects.unionByName(accounts, allowMissingColumns=True)


def erase_archive(
    archive: DataFrame, accounts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Remove archived profiles that match a requested email or belong to an erased account.

    An account is matched by its id, or by any email it has in `accounts` or in an archived profile.
    """
    profiles = archive.select(
        F.struct("*").alias("row"), *leaves("id"), salted_sha256("email").alias("email")
    )
    aliases = profiles.drop("row").union(accounts.select("id", "email"))
    targets = stage(
        add_linked_accounts(get_hashed_requests(requests, ERASURE), aliases)
    )
    return flag_subject_rows(profiles, targets).filter("NOT is_named").select("row.*")


def plan_message_edits(messages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Plan the per-message edits that erase the hashed `subjects`. Only ids and emails are joined, never payloads.

    Returns the `EDIT_COUNT_COLUMNS`, `kept_lines` (the lines that could be parsed and checked) and `removals`
    (pairs of line and item number).
    """
    envelopes = parse_envelopes(messages, "id", "email", keep_empty=True)
    items = envelopes.withColumn("is_checked", F.isnotnull("profiles")).selectExpr(
        *MESSAGE_KEY,
        "line_no",
        "is_checked",
        "posexplode_outer(profiles) AS (item_no, profile)",
    )
    identifiers = items.select("*", *leaves("id", "email", root="profile.")).drop(
        "profile"
    )
    return (
        flag_subject_rows(pseudonymise(identifiers, ["email"]), subjects, costly=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.expr("int(count(item_no) - count_if(is_named)) AS kept_profiles"),
            F.expr("int(count_if(is_named)) AS removed_profiles"),
            F.expr("int(count(line_no) - count_if(is_checked)) AS dropped_lines"),
            F.expr(
                "sort_array(collect_set(if(is_checked, line_no, NULL))) AS kept_lines"
            ),
            F.expr(
                "collect_list(if(is_named, array(line_no, item_no), NULL)) AS removals"
            ),
        )
    )


def apply_message_edits(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits from `plan_message_edits` to the message values and add the `EDIT_COUNT_COLUMNS`."""
    # Only payloads with a profile to remove are sent to the Python UDF.
    edit_udf = F.arrow_udf(edit_payloads, "string")
    edited = edit_udf(
        F.expr("if(removed_profiles > 0, payload, NULL)"),
        "kept_lines",
        "removals",
        F.lit(RESULTS_FIELD),
    )
    retained_lines = F.expr(r"array_join(transform(kept_lines, n -> lines[n]), '\n')")
    return (
        join_payloads(messages, edits, MESSAGE_KEY)
        .withColumn("payload", decode_utf8("msg_value"))
        .withColumn(
            "lines", F.expr(r"if(removed_profiles > 0, NULL, split(payload, '\n'))")
        )
        .withColumn(
            "msg_value",
            F.when(F.isnotnull("payload"), F.coalesce(edited, retained_lines)).cast(
                "binary"
            ),
        )
        .select(*messages.columns, *EDIT_COUNT_COLUMNS)
    )
