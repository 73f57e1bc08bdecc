import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterline.llm import size_aware
from rosterline.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    apply_random_edits,
    random_text,
    unordered,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set:
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def reference_jaccard_components(
    sets: list[set], threshold_percent: int = 75
) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return label_connected_components(len(sets), edges)


@pytest.mark.parametrize("percent", [51, 75, 90])
@pytest.mark.parametrize("small_share", [0, 0.5, 1])
def test_components_are_independent_of_set_size_boundary(
    monkeypatch, small_share, percent
):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(150), size) for size in (3, 4, 5, 8, 12, 20, 40, 80)]
    variants = {
        frozenset(apply_random_edits(rng, base, rng.randint(0, 12), range(150)))
        for base in base_sets
        for _ in range(25)
    }
    sets = sorted(variants - {frozenset()}, key=sorted)
    counts = Counter(item for items in sets for item in items)
    shared = [
        sorted(
            (item for item in items if counts[item] > 1), key=lambda i: (counts[i], i)
        )
        for items in sets
    ]
    table = pa.table(
        {"node": range(len(sets)), "size": list(map(len, sets)), "shared": shared}
    )
    monkeypatch.setattr(
        size_aware, "cheapest_boundary", lambda lengths: int(small_share * len(lengths))
    )
    edges = size_aware.find_spanning_edges(table, percent).to_pydict()
    assert label_connected_components(
        len(sets), zip(edges["a"], edges["b"])
    ) == reference_jaccard_components(sets, percent)


def test_sets_count_as_small_when_subset_enumeration_is_cheaper_than_scanning():
    assert (
        size_aware.cheapest_boundary(
            [np.full(num_rare, 2) for num_rare in (2, 5, 10, 40, 200)]
        )
        == 3
    )
    assert (
        size_aware.cheapest_boundary([np.full(num_rare, 5000) for num_rare in (5, 10)])
        == 0
    )


def test_components_match_brute_force_when_groups_exceed_block_size(spark):
    rng = random.Random(1)
    vocabulary = words(random_text(rng, 50))
    passage = random_text(rng, 60)
    base_docs = [words(random_text(rng, count)) for count in (7, 9, 20, 60, 150)]
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 6), vocabulary))
        for base in base_docs
        for _ in range(50)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(0, 40))}" for _ in range(60)]
    chain_words = words(random_text(rng, 400))
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    rng.shuffle(texts)
    actual = (
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), block_shingles=400
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in actual] == [len(shingles(text)) for text in texts]
    assert [row.component_id for row in actual] == reference_jaccard_components(
        list(map(shingles, texts))
    )


def make_edge_case_documents() -> list[tuple]:
    long_text = random_text(random.Random(2), 200_000)
    return [
        (1, "a b c d e f g"),
        (2, "A b\tc\x0bd  e\nf G h"),
        (3, "É x"),
        (4, "é x"),
        (5, "é x"),
        (6, None),
        (7, ""),
        (8, " \n"),
        *[(9, "twice")] * 2,
        (9, "é X"),
        (None, "Twice"),
        (None, "alone"),
        (10, long_text),
        (11, f"{long_text} more"),
    ]


def test_assigns_components_to_edge_case_documents(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    )
    assert unordered(
        actual.select("doc_id", "n_shingles", "component_id").collect()
    ) == unordered(
        [
            (1, 3, 1),
            (2, 4, 1),
            (3, 1, 3),
            (4, 1, 4),
            (5, 1, 5),
            (6, 0, 6),
            (7, 0, 7),
            (8, 0, 8),
            (9, 1, 9),
            (9, 1, 9),
        ]
        + [
            (9, 1, 4),
            (None, 1, 9),
            (None, 1, None),
            (10, 199_996, 10),
            (11, 199_997, 10),
        ]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()[:-2])
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, 4, 5, 6, 7, 8, 9, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
