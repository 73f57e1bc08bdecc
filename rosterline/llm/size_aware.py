"""Size-aware set similarity join (Deng, Tao and Li, 2018) over one task's bounded partition of the sets.

Two similar sets share at least two shingles in their prefixes, which hold their rarest shingles. Small sets
generate candidates by enumerating every two-shingle subset of their prefix. A large set would have too many
subsets, so it scans the posting lists of its prefix for sets that appear at least twice. The size boundary is
chosen to minimise the estimated cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSET_SIZE = 2

# Approximate costs in nanoseconds: per subset enumerated, per subset hit, per large set, and per posting scanned.
_SUBSET_COST = 200
_SUBSET_HIT_COST = 30
_SCAN_COST = 25_000
_SCAN_HIT_COST = 15


class RaggedArray:
    """Variable-length rows stored in one flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self.starts = np.cumsum(lengths) - lengths

    def heads(self, lengths: np.ndarray) -> list[np.ndarray]:
        """Return the prefix of each row, up to the corresponding length."""
        ends = self.starts + np.clip(lengths, 0, self.lengths)
        return [self.values[start:end] for start, end in zip(self.starts, ends)]

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of the given rows and each row's start offset in the result."""
        lengths = self.lengths[rows]
        offsets = np.cumsum(lengths) - lengths
        return (
            self.values[
                np.repeat(self.starts[rows] - offsets, lengths)
                + np.arange(lengths.sum())
            ],
            offsets,
        )


def find_spanning_edges(sets: pa.Table, threshold_pct: int) -> pa.Table:
    """Return edges (a, b) connecting the `node`s of sets with Jaccard similarity of at least `threshold_pct` percent.

    Each row holds a set's `size` and, in `shared`, its shingles that also occur in other sets, rarest first.
    Sets that are already connected or have the same node are not compared, so there are fewer edges than sets.
    """
    sets = sets.sort_by("size")
    sizes = sets["size"].to_numpy()
    nodes = sets["node"].combine_chunks().dictionary_encode()
    shingles = pc.list_flatten(sets["shared"]).combine_chunks().dictionary_encode()
    shared = RaggedArray(
        shingles.indices.to_numpy(),
        pc.list_value_length(sets["shared"]).to_numpy().astype(np.int64),
    )
    node_indices = nodes.indices.to_numpy()
    parents = np.arange(len(nodes.dictionary))
    is_in_set = np.zeros(len(shingles.dictionary), np.int32)

    for row, candidates in _generate_candidates(
        shared, sizes, threshold_pct, len(shingles.dictionary)
    ):
        root = _find_roots(parents, node_indices[[row]])
        candidates = candidates[
            (100 * sizes[candidates] >= threshold_pct * sizes[row])
            & (_find_roots(parents, node_indices[candidates]) != root)
        ]
        if len(candidates):
            row_shingles, (candidate_shingles, offsets) = shared.gather(
                np.array([row])
            )[0], shared.gather(candidates)
            is_in_set[row_shingles] = 1
            overlaps = np.add.reduceat(
                is_in_set[candidate_shingles], offsets, dtype=np.int64
            )
            is_in_set[row_shingles] = 0
            matches = candidates[
                100 * overlaps
                >= threshold_pct * (sizes[row] + sizes[candidates] - overlaps)
            ]
            roots_to_merge = np.append(
                _find_roots(parents, node_indices[matches]), root
            )
            parents[roots_to_merge] = roots_to_merge.min()

    roots = _find_roots(parents, np.arange(len(parents)))
    non_roots = np.flatnonzero(roots != np.arange(len(parents)))
    return pa.table(
        {
            "a": nodes.dictionary.take(non_roots),
            "b": nodes.dictionary.take(roots[non_roots]),
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(roots, ancestors := parents[roots]):
        parents[nodes] = roots = ancestors
    return roots


def _generate_candidates(
    shared: RaggedArray, sizes: np.ndarray, threshold_pct: int, num_shingles: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each set with the earlier (and therefore no larger) sets that share at least two of its prefix shingles."""
    # Minimum overlap required with any smaller set and with any larger set, rounded up.
    min_overlap_smaller = -(-threshold_pct * sizes // 100)
    min_overlap_larger = -(-2 * threshold_pct * sizes // (100 + threshold_pct))
    probe_prefixes = shared.heads(shared.lengths - min_overlap_smaller + SUBSET_SIZE)
    index_prefixes = shared.heads(shared.lengths - min_overlap_larger + SUBSET_SIZE)

    shingle_ids = np.concatenate(index_prefixes)
    row_indices = np.repeat(
        np.arange(len(sizes)), [len(prefix) for prefix in index_prefixes]
    )
    postings = RaggedArray(
        row_indices[np.argsort(shingle_ids, kind="stable")],
        np.bincount(shingle_ids, minlength=num_shingles),
    )
    boundary = cheapest_boundary(
        [postings.lengths[prefix] for prefix in probe_prefixes]
    )
    return chain(
        _find_candidates_by_subsets(
            probe_prefixes[:boundary], index_prefixes[:boundary]
        ),
        _find_candidates_by_scan(probe_prefixes, postings, boundary),
    )


def cheapest_boundary(posting_lengths: Sequence[np.ndarray]) -> int:
    """Return how many sets, in size order, to treat as small, given the lengths of the posting lists each probes."""
    # A subset occurs in no more sets than its first shingle, and each shingle starts one subset per later shingle.
    subset_costs = [
        np.arange(len(lengths))[::-1] @ (_SUBSET_COST + _SUBSET_HIT_COST * lengths)
        for lengths in posting_lengths
    ]
    scan_costs = [
        _SCAN_COST + _SCAN_HIT_COST * lengths.sum() for lengths in posting_lengths
    ]
    return int(np.argmin(np.cumsum([0, *np.subtract(subset_costs, scan_costs)])))


def _find_candidates_by_subsets(
    probe_prefixes: Sequence[np.ndarray], index_prefixes: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    rows_by_subset = defaultdict(list)
    for row, (probe_prefix, index_prefix) in enumerate(
        zip(probe_prefixes, index_prefixes)
    ):
        candidates = set().union(
            *(
                rows_by_subset.get(subset, ())
                for subset in combinations(probe_prefix.tolist(), SUBSET_SIZE)
            )
        )
        if candidates:
            yield row, np.fromiter(candidates, np.int64)
        for subset in combinations(index_prefix.tolist(), SUBSET_SIZE):
            rows_by_subset[subset].append(row)


def _find_candidates_by_scan(
    probe_prefixes: Sequence[np.ndarray], postings: RaggedArray, first: int
) -> Iterator[tuple[int, np.ndarray]]:
    for row in range(first, len(probe_prefixes)):
        entries = postings.gather(probe_prefixes[row])[0]
        earlier_rows, hit_counts = np.unique(entries[entries < row], return_counts=True)
        if len(candidates := earlier_rows[hit_counts >= SUBSET_SIZE]):
            yield row, candidates
