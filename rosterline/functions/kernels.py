"""Python kernels for operations with no built-in Spark expression. Each runs inside a task on bounded input."""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATORS = re.compile(r"[\s,:]*")


def contract_edges(
    batches: Iterable[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its connected component, per chunk of edges (a, b, a_rank, b_rank)."""
    for edges in _iter_chunks(batches, most_edges):
        endpoints = (
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[node_indices], 2)
        roots = rank_order[_union_find(a, b, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "root": nodes.take(roots),
                "rank": ranks[roots],
            }
        )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        pending = (
            batch_table if pending is None else pa.concat_tables([pending, batch_table])
        )
        while pending.num_rows > max_rows:
            yield pending.slice(0, max_rows)
            pending = pending.slice(max_rows)
    if pending is not None:
        yield pending


def _union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorised union-find: repeatedly link each root to a lower neighbouring root, then compress paths."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def search_from_seeds(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Find shortest paths over edges (a, b) from seeds (node, hops, origin), breaking ties by lowest origin."""
    neighbours = defaultdict(list)
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        neighbours[a].append(b)
        neighbours[b].append(a)
    queue = sorted(
        zip(*(seeds[name].to_pylist() for name in ("hops", "origin", "node")))
    )
    visited = {}
    while queue:
        hops, origin, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = node, hops, origin
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    heapq.heappush(queue, (hops + 1, origin, neighbour))
    schema = pa.schema({"node": pa.string(), "hops": pa.int32(), "origin": pa.int64()})
    return (
        pa.table(list(map(list, zip(*visited.values()))), schema=schema)
        if visited
        else schema.empty_table()
    )


def edit_payloads(
    payloads: pa.Array, kept: pa.Array, removals: pa.Array, fields: pa.Array
) -> pa.Array:
    """Apply `edit_lines` to each non-null payload in a batch. Other rows are never converted to Python objects."""
    non_null_mask = payloads.is_valid()
    columns = (
        column.filter(non_null_mask).to_pylist()
        for column in (payloads, kept, removals, fields)
    )
    return pc.replace_with_mask(
        payloads, non_null_mask, pa.array(map(edit_lines, *columns), payloads.type)
    )


def edit_lines(
    payload: str, kept: Iterable[int], removals: Iterable[Sequence[int]], field: str
) -> str:
    """Return the `kept` lines of a payload, dropping the array elements given in `removals` as (line, index) pairs."""
    lines = payload.split("\n")
    indices = defaultdict(list)
    for line_index, element_index in removals:
        indices[line_index].append(element_index)
    return "\n".join(
        remove_array_elements(lines[n], field, indices[n]) if n in indices else lines[n]
        for n in kept
    )


def remove_array_elements(document: str, field: str, indices: Iterable[int]) -> str:
    """Remove the elements at `indices` from an array field of a well-formed JSON object.

    The text is spliced rather than re-encoded, so numbers, escapes and unknown fields stay exactly as written.
    """
    members = _find_value_spans(document, document.index("{"))
    array_spans = [
        value
        for name, value in zip(members[::2], members[1::2])
        if json.loads(document[name]) == field
    ]
    array_span = array_spans[-1]
    drop_indices = set(indices)
    kept = [
        document[span]
        for i, span in enumerate(_find_value_spans(document, array_span.start))
        if i not in drop_indices
    ]
    return (
        f"{document[:array_span.start]}[{', '.join(kept)}]{document[array_span.stop:]}"
    )


def _find_value_spans(text: str, bracket_index: int) -> list[slice]:
    """Return the spans of the keys and values directly inside the object or array that opens at `bracket_index`."""
    decoder, spans = json.JSONDecoder(), []
    start = _SEPARATORS.match(text, bracket_index + 1).end()
    while text[start] not in "]}":
        _, end = decoder.raw_decode(text, start)
        spans.append(slice(start, end))
        start = _SEPARATORS.match(text, end).end()
    return spans
