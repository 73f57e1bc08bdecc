"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Vectors are sparse: `terms` holds the distinct dimensions and `weights` their integer values. Queries and
candidates are partitioned into blocks of bounded size, and each task scores one block against another. Query blocks
are processed in passes whose results are materialised, so shuffle disk usage does not grow with the query count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.session import get_shuffle_partitions
from rosterline.workspace import short_lived_stages, stage

_MATCH_COLUMNS = ("query_id", "vec_id", "score")
# Number of scores accumulated at a time, small enough to fit in the CPU cache.
_SCORES_PER_TILE = 1 << 18
_MAX_SCORE = 2**63 - 1


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert dense vectors to sparse `vec_id`, `terms` and `weights`, mapping each component x to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    scaled = F.transform(
        "embedding", lambda x: F.floor(_clamp(x.cast("double") * scale))
    )
    dense = embeddings.filter(is_finite).select("vec_id", scaled.alias("dense"))
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "vec_id", terms.alias("terms"), F.array_remove("dense", 0).alias("weights")
    )


def _clamp(value: Column) -> Column:
    return F.greatest(F.least(value, F.lit(2.0**62)), F.lit(-(2.0**62)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return `query_id`, `rank` (one-based), `vec_id` and `score` for up to `k` top candidates per query.

    Both inputs have `vec_id`, `terms` and `weights`; rows with a null in any of them are dropped. A query never
    matches its own id, and ties are broken by the smaller id. Vectors with no common term score 0, and scores are
    clamped to the 64-bit range. Queries are deduplicated by id, keeping the vector that sorts first;
    candidates with duplicate ids are treated as separate rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        df.select("vec_id", "terms", "weights").dropna() for df in (queries, candidates)
    )
    queries = (
        queries.groupBy("vec_id")
        .agg(F.min(F.struct("terms", "weights")).alias("v"))
        .select("vec_id", "v.*")
    )
    with short_lived_stages() as stage_result:
        queries = stage(queries)
        num_query_blocks, num_candidate_blocks = (
            math.ceil(df.count() / block_rows) or 1 for df in (queries, candidates)
        )
        # Use just enough query blocks per pass to keep every task busy.
        blocks_per_pass = min(
            num_query_blocks,
            math.ceil(
                get_shuffle_partitions(queries.sparkSession) / num_candidate_blocks
            ),
        )
        num_passes = math.ceil(num_query_blocks / blocks_per_pass)
        batches = (
            queries.filter(F.pmod(F.hash("vec_id"), F.lit(num_passes)) == index)
            for index in range(num_passes)
        )
        results = [
            stage_result(
                _search_blocks(
                    batch, candidates, k, blocks_per_pass, num_candidate_blocks
                )
            )
            for batch in batches
        ]
    return reduce(DataFrame.union, results)


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_query_blocks: int,
    num_candidate_blocks: int,
) -> DataFrame:
    """Score every query block against every candidate block, then merge the top-k matches for each query."""

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [
            np.empty((len(_MATCH_COLUMNS), 0), np.int64),
            *_top_k_in_block(query_block, candidate_block, k),
        ]
        return pa.table(list(np.hstack(results)), names=_MATCH_COLUMNS)

    block_keys = ("query_block", "candidate_block")
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    queries = queries.withColumns(
        dict(
            zip(
                block_keys,
                (
                    _assign_block(num_query_blocks),
                    _explode_blocks(num_candidate_blocks),
                ),
            )
        )
    )
    candidates = candidates.withColumns(
        dict(
            zip(
                block_keys,
                (
                    _explode_blocks(num_query_blocks),
                    _assign_block(num_candidate_blocks),
                ),
            )
        )
    )
    grouped_queries, grouped_candidates = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in (queries, candidates)
    )
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_block_pair, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_block(num_blocks: int) -> Column:
    """Hash each row to a block, salting with the input partition id to spread heavily duplicated ids."""
    return F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(num_blocks)).cast(
        "int"
    )


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top-k matches as a three-row array of query ids, candidate ids and scores."""
    if not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    postings = _build_postings(candidates)
    score_dtype = _select_score_dtype(queries, candidates)
    tile_rows = max(1, _SCORES_PER_TILE // len(candidate_ids))
    for start in range(0, queries.num_rows, tile_rows):
        tile = queries.slice(start, tile_rows)
        scores = np.zeros((tile.num_rows, len(candidate_ids)), score_dtype)
        for term, (query_rows, query_weights) in _build_postings(tile).items():
            if term in postings:
                _accumulate_scores(
                    scores,
                    query_rows,
                    query_weights.astype(score_dtype),
                    *postings[term],
                )
        if score_dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        for query_id, query_scores in zip(tile["vec_id"].to_numpy(), scores):
            non_self_indices = np.flatnonzero(candidate_ids != query_id)
            top_indices = non_self_indices[
                _top_k_indices(query_scores[non_self_indices], k)
            ]
            yield np.stack(
                [
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    query_scores[top_indices],
                ]
            )


def _build_postings(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index that maps each term to its row indices and weights."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    sort_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[sort_order], return_index=True)
    return {
        term: (rows[indices], weights[indices])
        for term, indices in zip(
            unique_terms.tolist(), np.split(sort_order, starts[1:])
        )
    }


def _select_score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type that can hold any score for these blocks without overflow."""
    bound = pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    for vectors in (queries, candidates):
        bound *= max(
            abs(extreme or 1)
            for extreme in pc.min_max(pc.list_flatten(vectors["weights"]))
            .as_py()
            .values()
        )
    return np.int32 if bound < 2**31 else np.int64 if bound <= _MAX_SCORE else object


def _accumulate_scores(
    scores: np.ndarray,
    query_rows: np.ndarray,
    query_weights: np.ndarray,
    candidate_rows: np.ndarray,
    candidate_weights: np.ndarray,
) -> None:
    """Add one term's weighted postings to the scores of the queries that contain the term."""
    if 8 * len(candidate_rows) < scores.shape[1]:
        scores[np.ix_(query_rows, candidate_rows)] += np.outer(
            query_weights, candidate_weights.astype(scores.dtype)
        )
    else:
        # Scatter a long posting list into a dense vector once, then add it to each query's scores in a single pass.
        dense_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_weights[candidate_rows] = candidate_weights.astype(scores.dtype)
        scores[query_rows] += np.outer(query_weights, dense_weights)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores using a partial sort. Ties are broken by the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
