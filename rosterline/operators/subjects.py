"""Match privacy requests to data subjects, count their records and measure response times.

A request identifies its subject by account id, raw email or both. The keyed table stores only pseudonymised
emails, so request emails are hashed before matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.dates import micros, to_utc_date, utc_midnight
from rosterline.functions.text import salted_sha256
from rosterline.operators.messages import leaves, parse_profiles
from rosterline.operators.ordered import scan_groups, sum_after, sum_before
from rosterline.operators.profiles import pseudonymise
from rosterline.operators.sieve import BloomFilter
from rosterline.operators.skew import (
    join_many_to_many,
    join_lookup,
    join_lookups,
    will_be_broadcast,
)
from rosterline.workspace import checkpoint_reliably, stage

ACCESS = "access"
ERASURE = "erasure"
OBJECTION = "objection"


def filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return `request_id`, `id` and raw `email` for all requests of the given kind, open or closed."""
    return requests.filter(F.col("kind") == kind).selectExpr(
        "request_id", "profile_id AS id", "email"
    )


def get_hashed_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the output of `filter_requests_by_kind` with emails hashed to match the keyed table."""
    return pseudonymise(filter_requests_by_kind(requests, kind), ["email"])


def flag_subject_rows(
    df: DataFrame,
    subjects: DataFrame,
    *,
    by: Sequence[str] = ("id", "email"),
    costly: bool = False,
) -> DataFrame:
    """Flag rows that match `subjects` on `id` or `email` as `is_named`, and add the lowest matching `request_id`.

    If the rows can only have one of the two identifiers, pass just that one in `by` to save a join.
    """
    lookups = {
        key: subjects.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min("request_id").alias(f"_by_{key}"))
        for key in by
    }
    match_columns = [f"_by_{key}" for key in by]
    min_request_id = reduce(F.least, map(F.col, match_columns))
    return (
        join_lookups(df, lookups, "left", costly=costly)
        .withColumns(
            {"is_named": F.isnotnull(min_request_id), "request_id": min_request_id}
        )
        .drop(*match_columns)
    )


def prefilter_subject_rows(
    df: DataFrame, subjects: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Return a superset of the rows matching `subjects` on `id` or `email`, for joins that only need matches.

    When `subjects` is too large to broadcast, each lookup scans its input twice and shuffles it, so a Bloom
    filter is applied once up front. With `costly`, it is always applied so that `df` is computed only once.
    """
    if will_be_broadcast(subjects) and not costly:
        return df
    bloom_filter = BloomFilter.of(
        subjects.selectExpr("explode(array(id, email)) AS identifier").dropna(),
        "identifier",
    )
    # Fall back to email: some stores have no ids, so a false positive on null would pass all their rows.
    candidates, _ = bloom_filter.split(df, F.coalesce("id", "email"), "email")
    return stage(candidates)


def get_first_request_per_account(
    accounts: DataFrame, requests: DataFrame, kind: str
) -> DataFrame:
    """Return the `id` and lowest `request_id` for each account that matches a request of the given kind."""
    subjects = get_hashed_requests(requests, kind)
    return (
        flag_subject_rows(accounts.select("id", "email"), subjects)
        .filter("is_named")
        .select("id", "request_id")
    )


def match_requests_to_accounts(
    accounts: DataFrame, requests: DataFrame, kind: str, *, costly: bool = False
) -> DataFrame:
    """Match requests of the given kind to accounts, returning `request_id` and the account columns per match.

    Both inputs are scanned several times; set `costly` to scan them once and stage the candidate rows.
    """
    subjects = get_hashed_requests(requests, kind).distinct()
    if costly:
        subjects = stage(subjects)
        accounts = prefilter_subject_rows(accounts, subjects, costly=True)
    by_id = join_lookup(subjects.drop("email").dropna(), accounts, "id")
    with_email = subjects.filter("email IS NOT NULL").withColumnRenamed(
        "id", "_named_id"
    )
    by_email = join_many_to_many(accounts, with_email, "email").filter(
        "NOT id <=> _named_id"
    )
    columns = ("request_id", *accounts.columns)
    return by_id.select(*columns).union(by_email.select(*columns))


def get_unmatched_requests(
    requests: DataFrame, kind: str, matches: DataFrame
) -> DataFrame:
    """Return the distinct requests of the given kind whose `request_id` is not in `matches`."""
    matched_ids = matches.select("request_id").distinct()
    return (
        requests.filter(F.col("kind") == kind)
        .distinct()
        .join(matched_ids, "request_id", "left_anti")
    )


def exclude_subjects(
    accounts: DataFrame, requests: DataFrame, kind: str = ERASURE
) -> DataFrame:
    """Return the accounts that do not match any request of the given kind."""
    subjects = get_hashed_requests(requests, kind)
    unmatched_by_email = join_lookup(
        accounts, subjects.select("email").distinct(), "email", "left_anti"
    )
    return unmatched_by_email.join(
        subjects.select("id").distinct(), "id", "left_anti"
    ).select(*accounts.columns)


def count_subject_records(
    requests: DataFrame,
    accounts: DataFrame,
    documents: DataFrame,
    archive: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Count the data subject's records in each of the four stores, per request.

    Records are pre-aggregated by id, by email and by (id, email) before the join. Each request's total follows
    by inclusion-exclusion: id matches plus email matches, minus matches on both. This avoids join fan-out
    when a subject has many requests or records.
    """
    stores = {
        "keyed_rows": accounts.select("id", "email"),
        "collection_docs": documents.select(
            F.lit(None).cast("string"), salted_sha256("email")
        ),
        "archive_rows": archive.select(*leaves("id"), salted_sha256("email")),
        "topic_profiles": parse_profiles(messages, "id", "email").select(
            "id", salted_sha256("email")
        ),
    }
    records = reduce(
        DataFrame.union,
        (df.withColumn("store", F.lit(name)) for name, df in stores.items()),
    )
    # The join key `term` is null if any identifier it is built from is null.
    id_key = "'i' || id"
    email_key = "'e' || email"
    composite_key = "char_length(id) || ':' || id || email"
    counts = (
        records.selectExpr(
            "store", f"explode(array({id_key}, {email_key}, {composite_key})) AS term"
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*(F.count_if(F.col("store") == name).alias(name) for name in stores))
    )

    subjects = pseudonymise(
        requests.selectExpr("request_id", "profile_id AS id", "email").distinct(),
        ["email"],
    )
    # The collection has no ids, so it is the only store also matched on the account's stored email.
    stored_email_key = "'e' || nullif(stored_email, email)"
    terms = join_lookup(
        subjects, accounts.selectExpr("id", "email AS stored_email"), "id", "left"
    ).selectExpr(
        "request_id",
        f"stack(4, {id_key}, 1, {email_key}, 1, {composite_key}, -1, {stored_email_key}, 0) AS (term, weight)",
    )
    weights = dict.fromkeys(stores, "weight") | {"collection_docs": "1"}
    return (
        join_lookup(terms, counts, "term", "left", costly=True)
        .groupBy("request_id")
        .agg(
            *(
                F.expr(f"coalesce(sum({name} * {weight}), 0) AS {name}")
                for name, weight in weights.items()
            )
        )
    )


def response_times(requests: DataFrame, as_of: date, deadline: timedelta) -> DataFrame:
    """Compute total, open and overdue request counts and the exact median days to close, per month and kind."""
    is_closed = F.expr("coalesce(closed_at >= received_at, false)")
    end_time = F.when(is_closed, F.col("closed_at")).otherwise(utc_midnight(as_of))
    durations = checkpoint_reliably(
        requests.select("request_id", "kind", "received_at", "closed_at")
        .distinct()
        .groupBy(
            F.trunc(to_utc_date("received_at"), "month").alias("received_month"),
            "kind",
            is_closed.alias("is_closed"),
            (F.unix_micros(end_time) - F.unix_micros("received_at")).alias("micros"),
        )
        .count()
    )
    count = F.col("count")
    group_keys = ["received_month", "kind", "is_closed"]
    ranked = scan_groups(
        durations,
        group_keys,
        ["micros"],
        shorter=sum_before(count),
        longer=sum_after(count),
    )
    # The median averages the one or two durations with at most half of the group on either side.
    is_middle = "is_closed AND abs(shorter - longer) <= count"
    return ranked.groupBy("received_month", "kind").agg(
        F.expr("sum(count) AS requests"),
        F.expr("sum(if(is_closed, 0, count)) AS still_open"),
        F.expr(f"sum(if(micros > {micros(deadline)}L, count, 0)) AS overdue"),
        F.expr(
            f"avg(micros) FILTER (WHERE {is_middle}) / {micros(timedelta(days=1))}L AS median_days"
        ),
    )
