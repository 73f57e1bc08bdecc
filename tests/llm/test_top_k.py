import math
import random

import pytest

from rosterline.llm.corpus import EMBEDDINGS_SCHEMA
from rosterline.llm.top_k import quantise_embeddings, top_k
from tests.llm.corpora import with_conflicting_columns


def run_top_k(spark, rows, k, **kwargs) -> list[tuple]:
    vectors_df = quantise_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    return sorted(
        map(
            tuple,
            top_k(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **kwargs
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "density, scale", [(1.0, 1 / 512), (0.05, 1 / 512), (0.5, 1000.0)]
)
def test_blockwise_ranking_matches_brute_force_including_ties(spark, density, scale):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) * scale * (rng.random() < density) for _ in range(20)])
        for n in range(600)
    ]
    quantised = [[math.floor(256 * x) for x in vector] for _, vector in rows]
    expected = []
    for query_id in range(0, len(rows), 10):
        ranked = sorted(
            (-math.sumprod(quantised[query_id], vector), n)
            for n, vector in enumerate(quantised)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], 1)
        ]
    assert run_top_k(spark, rows, 5, block_rows=50) == expected


def test_edge_case_vectors(spark):
    rows = [
        *[(0, [1.0, 1.0])] * 2,
        (1, [1.0]),
        (2, []),
        *[(3, [-1.0, 0.0, 5.0])] * 2,
        (4, [3e38, 3e38]),
    ]
    rows += [
        (10, None),
        (20, [None, 1.0]),
        (30, [math.nan, 1.0]),
        (40, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    expected_matches = [(4, 2**63 - 1), (1, 65536), (2, 0), (3, -65536), (3, -65536)]
    assert run_top_k(spark, rows, 9) == [
        (0, rank, *match) for rank, match in enumerate(expected_matches, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_result_is_empty_when_query_or_candidate_is_missing(spark, rows):
    assert run_top_k(spark, rows, 5) == []
