"""Identity resolution jobs that find accounts belonging to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators.identity import cluster_accounts, find_linked_accounts
from rosterline.operators.similarity import near_duplicates
from rosterline.operators.subjects import ERASURE, get_first_request_per_account
from rosterline.sources.tables import read_table


def near_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs with the same country and birth date and a name edit distance of at most two."""
    return near_duplicates(read_table(spark, data_dir, "user_profiles"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared emails or phone numbers."""
    return cluster_accounts(read_table(spark, data_dir, "user_profiles"))


def linked_account_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts transitively linked by shared contact details to accounts with an erasure request.

    Each row includes the hop count from the nearest seed account and that account's request ID.
    """
    accounts = read_table(spark, data_dir, "user_profiles")
    seed_accounts = get_first_request_per_account(
        accounts, read_table(spark, data_dir, "subject_requests"), ERASURE
    )
    linked_accounts = find_linked_accounts(
        accounts, seed_accounts.withColumnRenamed("request_id", "origin")
    )
    return linked_accounts.withColumnRenamed("origin", "request_id")
