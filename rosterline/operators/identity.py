"""Identity resolution: link accounts that share an email or a phone number.

The graph's nodes are the *contacts* shared by multiple accounts, and an account with two such contacts forms
an edge between them. A placeholder phone number on a million accounts is therefore a single node, which
avoids a quadratic number of account-to-account edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.graph import connected_components, find_nearest_seeds
from rosterline.operators.skew import join_lookup
from rosterline.workspace import checkpoint_reliably, stage


def find_shared_contacts(accounts: DataFrame) -> DataFrame:
    """Return `id` and contacts `a` and `b` for accounts that share a contact. `a` equals `b` if only one is shared."""
    contacts = accounts.selectExpr(
        "id", "explode(array('e' || email, 'p' || phone)) AS node"
    ).dropna()
    # A 64-bit hash is enough for counting: a collision only retains an unshared contact, which links no accounts.
    contacts = contacts.withColumn("digest", F.xxhash64("node"))
    shared_digests = (
        contacts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    shared_contacts = join_lookup(contacts, shared_digests, "digest", "left_semi")
    return stage(
        shared_contacts.groupBy("id").agg(
            F.min("node").alias("a"), F.max("node").alias("b")
        )
    )


def _build_edges(shared_contacts: DataFrame) -> DataFrame:
    return shared_contacts.filter("a != b").select("a", "b").distinct()


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account's `cluster_id` (the smallest id in its connected component) and `cluster_size`."""
    shared_contacts = find_shared_contacts(accounts)
    components = connected_components(_build_edges(shared_contacts)).withColumnRenamed(
        "node", "a"
    )
    members = stage(
        join_lookup(shared_contacts, components, "a", "left").selectExpr(
            "id", "coalesce(component, a) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        accounts.select("id")
        .join(join_lookup(members, clusters, "component"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def find_linked_accounts(accounts: DataFrame, seed_accounts: DataFrame) -> DataFrame:
    """Return all accounts connected to `seed_accounts` (`id`, `origin`), with `hops` and the nearest `origin`."""
    shared_contacts = find_shared_contacts(accounts)
    account_nodes = shared_contacts.selectExpr(
        "id", "explode(array_distinct(array(a, b))) AS node"
    )
    seed_accounts = checkpoint_reliably(seed_accounts)
    seeds = (
        account_nodes.join(seed_accounts, "id")
        .groupBy("node")
        .agg(F.min("origin").alias("origin"))
    )
    reached = join_lookup(
        account_nodes, find_nearest_seeds(_build_edges(shared_contacts), seeds), "node"
    )
    return (
        reached.selectExpr("id", "hops + 1 AS hops", "origin")
        .union(seed_accounts.selectExpr("id", "0 AS hops", "origin"))
        .groupBy("id")
        .agg(F.min(F.struct("hops", "origin")).alias("nearest"))
        .select("id", "nearest.*")
    )
