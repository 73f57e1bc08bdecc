"""Test graph search and the similarity join against brute-force, all-pairs reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date
from unittest.mock import Mock

import pytest

from rosterline.operators import graph
from rosterline.operators.graph import connected_components, find_nearest_seeds
from rosterline.operators.similarity import find_similar_names
from rosterline.plans import identity
from rosterline.session import EDGES_PER_TASK, configured
from tests.made_up import sha256
from tests.support import to_row_multiset, make_df, records, read_table_rows


def build_account_adjacency(accounts):
    ids_by_contact = defaultdict(list)
    for account, field in itertools.product(accounts, ("email", "phone")):
        if account[field] is not None:
            ids_by_contact[field, account[field]].append(account["id"])
    return build_adjacency(
        pair
        for ids in ids_by_contact.values()
        for pair in itertools.combinations(ids, 2)
    )


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_shortest_path_lengths(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def nearest(adjacency, seeds):
    candidates_by_node = defaultdict(list)
    for seed, origin in seeds:
        for node, hops in compute_shortest_path_lengths(adjacency, seed).items():
            candidates_by_node[node].append((hops, origin))
    return Counter(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_identity_clusters_match_connected_components(spark, data_dir):
    accounts = read_table_rows(data_dir, "user_profiles")
    adjacency = build_account_adjacency(accounts)
    reachable = {
        account["id"]: compute_shortest_path_lengths(adjacency, account["id"])
        for account in accounts
    }
    expected = Counter(
        (account_id, min(members), len(members))
        for account_id, members in reachable.items()
    )
    assert to_row_multiset(identity.identity_clusters(spark, data_dir)) == expected


def test_linked_accounts_are_assigned_nearest_erasure_request(spark, data_dir):
    accounts = read_table_rows(data_dir, "user_profiles")
    seeds = [
        (account["id"], request["request_id"])
        for request in read_table_rows(data_dir, "subject_requests")
        if request["kind"] == "erasure"
        for account in accounts
        if account["id"] == request["profile_id"]
        or account["email"] == sha256(request["email"]) is not None
    ]
    assert to_row_multiset(identity.linked_account_search(spark, data_dir)) == nearest(
        build_account_adjacency(accounts), seeds
    )


@pytest.fixture
def awkward_edges():
    """Return shuffled edges: a long chain of sorted IDs, a star with a tail, a cycle, and IDs that differ only after a NUL."""
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(70)]
    star = (
        [("hub", f"s{n}") for n in range(60)]
        + [("s0", "t0")]
        + [(f"t{n}", f"t{n + 1}") for n in range(20)]
    )
    cycle = [(f"r{n}", f"r{(n + 1) % 8}") for n in range(8)]
    edges = [*chain, *star, *cycle, ("x\0a", "y"), ("x\0b", ""), ("unseeded", "pair")]
    return random.Random(0).sample(edges, len(edges))


def test_connected_components_spanning_multiple_tasks(spark, awkward_edges):
    with configured(spark, {EDGES_PER_TASK: "10"}):
        components = records(
            connected_components(make_df(spark, awkward_edges, "a STRING, b STRING"))
        )
    nodes_by_component = defaultdict(list)
    for row in components:
        nodes_by_component[row["component"]].append(row["node"])
    adjacency = build_adjacency(awkward_edges)
    assert len(components) == len(adjacency)
    for component, nodes in nodes_by_component.items():
        assert sorted(nodes) == sorted(
            compute_shortest_path_lengths(adjacency, component)
        )


def test_search_handles_components_exceeding_task_edge_limit(spark, awkward_edges):
    seeds = [
        ("c020", 9),
        ("c050", 2),
        ("s5", 7),
        ("r0", 4),
        ("r4", 3),
        ("x\0a", 1),
        ("alone", 5),
    ]
    with configured(spark, {EDGES_PER_TASK: "40"}):
        result_df = find_nearest_seeds(
            make_df(spark, awkward_edges, "a STRING, b STRING"),
            make_df(spark, seeds, "node STRING, origin BIGINT"),
        )
    assert to_row_multiset(result_df) == nearest(build_adjacency(awkward_edges), seeds)


def test_long_chain_search_iterates_per_region_not_per_hop(spark, monkeypatch):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(3000)]
    edges = random.Random(0).sample(chain, len(chain))
    seeds = [("c0", 3), ("c400", 1)]
    monkeypatch.setattr(
        graph, "_search_buckets", search_spy := Mock(wraps=graph._search_buckets)
    )
    with configured(spark, {EDGES_PER_TASK: "1000"}):
        result_df = find_nearest_seeds(
            make_df(spark, edges, "a STRING, b STRING"),
            make_df(spark, seeds, "node STRING, origin BIGINT"),
        )
    assert to_row_multiset(result_df) == nearest(build_adjacency(edges), seeds)
    assert search_spy.call_count < 20


def test_shorter_cross_region_path_replaces_initial_path(spark):
    rng = random.Random(0)
    edges = sorted(
        {tuple(f"n{n}" for n in rng.sample(range(150), 2)) for _ in range(300)}
    )
    seeds = [(f"n{n}", rng.randrange(3)) for n in range(6)]
    with configured(
        spark, {EDGES_PER_TASK: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = find_nearest_seeds(
            make_df(spark, edges, "a STRING, b STRING"),
            make_df(spark, seeds, "node STRING, origin BIGINT"),
        )
    assert to_row_multiset(result_df) == nearest(build_adjacency(edges), seeds)


def edit_distance(left, right, max_distance=2):
    """Return the Levenshtein distance, capped at max_distance + 1."""
    prefix_length = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if not left or not right or max_distance == 0:
        return min(len(left) + len(right), max_distance + 1)
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return 1 + min(edit_distance(*pair, max_distance - 1) for pair in suffix_pairs)


def brute_force_near_duplicate_pairs(accounts):
    blocks = defaultdict(list)
    for account in accounts:
        try:
            birth_date = date.fromisoformat(account["birthday"][:10])
        except (TypeError, ValueError):
            continue
        if account["country"] is not None and account["full_name"]:
            blocks[account["country"], birth_date].append(
                (account["id"], account["full_name"])
            )
    pairs = (
        pair
        for block in blocks.values()
        for pair in itertools.combinations(sorted(block), 2)
    )
    pair_distances = (
        (left[0], right[0], edit_distance(left[1], right[1])) for left, right in pairs
    )
    return Counter(pair for pair in pair_distances if pair[2] <= 2)


def test_near_duplicate_accounts_match_brute_force(spark, data_dir):
    assert to_row_multiset(
        identity.near_duplicate_accounts(spark, data_dir)
    ) == brute_force_near_duplicate_pairs(read_table_rows(data_dir, "user_profiles"))


@pytest.mark.parametrize(
    "bucket_rows, segments", [(500, None), (4, None), (10, 4), (10, 7), (10, 10)]
)
def test_bucket_splitting_preserves_matches_for_typos_at_any_position(
    spark, monkeypatch, bucket_rows, segments
):
    if segments:
        # Force the segment count, since only very large buckets would otherwise get this many.
        monkeypatch.setattr(
            "rosterline.operators.similarity._SEGMENTS_FOR_SIZE", str(segments)
        )
    rng, alphabet = random.Random(0), "abcdefg é🌿"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + name[index + rng.randrange(2) :]
            )
        return name

    names, expected = [], Counter()
    for size in (3, 5, 9, 16, 30, 55, 110, 200, 500):
        base_names = [
            "".join(rng.choices(alphabet, k=length))
            for length in (13, 5, 8, 2, 21, 3, 1, 300)
        ]
        block = sorted(
            {add_typos(rng.choice(base_names[: 1 + size // 20])) for _ in range(size)}
            - {""}
        )
        names += [(str(size), date(1900, 1, 1), name) for name in block]
        pair_distances = (
            (str(size), *pair, edit_distance(*pair))
            for pair in itertools.combinations(block, 2)
        )
        expected.update(row for row in pair_distances if row[-1] <= 2)
    result_df = find_similar_names(
        make_df(spark, names, "country STRING, birth_date DATE, name STRING"),
        bucket_rows,
    )
    assert (
        to_row_multiset(
            result_df.select("country", "name", "other_name", "name_distance")
        )
        == expected
    )
