"""NumPy kernels that run inside Spark tasks, each on one Arrow block of bounded size.

Spark partitions, shuffles and recombines the blocks; see the callers for how they are bounded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are processed in batches of these sizes to keep temporary arrays small.
_NAME_BATCH_SIZE = 4096
_CANDIDATE_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 1024


def _lookup_indices(values: pa.ChunkedArray, names: pa.Array) -> np.ndarray:
    """Return each value's index in ``names``, or ``len(names)`` if it is null or not found."""
    indices = pc.index_in(values, value_set=names, skip_nulls=True)
    return indices.fill_null(len(names)).to_numpy().astype(np.int64)


def _to_dense(entries: pa.Table, rows: pa.Array, columns: pa.Array) -> np.ndarray:
    """Convert (row, column, value) entries to a dense matrix, dropping unknown rows and columns."""
    row, column, value = entries.columns[:3]
    matrix = np.zeros((len(rows) + 1, len(columns) + 1))
    matrix[_lookup_indices(row, rows), _lookup_indices(column, columns)] = (
        value.to_numpy()
    )
    return matrix[:-1, :-1]


def _membership_matrix(sets: pa.ChunkedArray, names: pa.Array) -> np.ndarray:
    """Return a boolean matrix with one row per set, marking which of ``names`` it contains."""
    set_indices = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    flags = np.zeros((len(sets), len(names) + 1), dtype=bool)
    flags[set_indices, _lookup_indices(pc.list_flatten(sets), names)] = True
    return flags[:, :-1]


def _to_sparse(matrix: np.ndarray, rows: pa.Array, columns: pa.Array) -> pa.Table:
    i, j = np.nonzero(matrix)
    return pa.table(
        {"row": rows.take(i), "column": columns.take(j), "value": matrix[i, j]}
    )


def multiply_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
    """Multiply two tiles and return the non-zero entries of the product."""
    rows, inner, columns = map(
        pc.unique, (left["row"], left["column"], right["column"])
    )
    return _to_sparse(
        _to_dense(left, rows, inner) @ _to_dense(right, inner, columns), rows, columns
    )


def _solve_linear_system(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve by recursive block elimination. With no pivoting, unreachable unknowns stay exactly 0."""
    if len(matrix) == 1:
        return right / matrix
    half = len(matrix) // 2
    augmented = np.hstack([matrix[:, half:], right])
    lower_left = matrix[half:, :half]
    upper = _solve_linear_system(matrix[:half, :half], augmented[:half])
    lower_solution = _solve_linear_system(
        *np.hsplit(augmented[half:] - lower_left @ upper, [len(lower_left)])
    )
    upper_right, upper_rhs = np.hsplit(upper, [len(lower_left)])
    return np.vstack([upper_rhs - upper_right @ lower_solution, lower_solution])


def solve_tile(tile: pa.Table, right: pa.Table) -> pa.Table:
    """Solve ``tile @ x = right`` for a square ``tile`` and return the non-zero entries of ``x``."""
    names = pc.unique(tile["row"]).sort()
    columns = pc.unique(right["column"]).sort()
    solution = _solve_linear_system(
        _to_dense(tile, names, names), _to_dense(right, names, columns)
    )
    return _to_sparse(solution, names, columns)


def count_supersets(baskets: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the baskets containing each candidate itemset by ANDing per-module bitmaps."""
    candidate_items = pc.list_flatten(candidates["modules"])
    names = pc.unique(candidate_items)
    bitmaps = np.packbits(_membership_matrix(baskets["modules"], names).T, axis=1)
    item_indices = _lookup_indices(candidate_items, names).reshape(
        len(candidates), -1 if len(candidates) else 1
    )
    counts = [
        np.bitwise_count(np.bitwise_and.reduce(bitmaps[batch], axis=1)).sum(
            axis=1, dtype=np.int64
        )
        for batch in np.array_split(
            item_indices, 1 + len(item_indices) // _CANDIDATE_BATCH_SIZE
        )
    ]
    result = pa.table(
        {"modules": candidates["modules"], "sessions": np.concatenate(counts)}
    )
    return result.filter(pc.greater(result["sessions"], 0))


def _intersection_sizes(
    sets: pa.ChunkedArray, other_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise intersection sizes between ``sets`` and ``other_sets``."""
    names = pc.unique(pc.list_flatten(sets))
    sizes = np.zeros((len(sets), len(other_sets)), dtype=np.float32)
    for start in range(0, len(names), _NAME_BATCH_SIZE):
        batch = names.slice(start, _NAME_BATCH_SIZE)
        left, right = (
            _membership_matrix(side, batch).astype(np.float32)
            for side in (sets, other_sets)
        )
        sizes += left @ right.T
    return sizes


def top_similar_sets(
    queries: pa.Table, block: pa.Table, threshold: float, top_n: int
) -> pa.Table:
    """Return each query company's ``top_n`` peers in the block with Jaccard >= ``threshold``."""
    if len(queries) > _QUERY_BATCH_SIZE:
        halves = queries[: len(queries) // 2], queries[len(queries) // 2 :]
        return pa.concat_tables(
            top_similar_sets(half, block, threshold, top_n) for half in halves
        )

    overlap = _intersection_sizes(queries["modules"], block["modules"])
    query_sizes, peer_sizes = (
        pc.list_value_length(side["modules"]).to_numpy() for side in (queries, block)
    )
    approx_jaccard = overlap / (
        query_sizes.astype(np.float32)[:, None]
        + peer_sizes.astype(np.float32)
        - overlap
    )
    self_indices = _lookup_indices(
        queries["company"], block["company"].combine_chunks()
    )
    approx_jaccard[
        self_indices < len(block), self_indices[self_indices < len(block)]
    ] = -1

    # Single precision is only used to select candidates; their similarity is then computed exactly.
    matched_queries = np.flatnonzero(
        approx_jaccard.max(axis=1, initial=-1) >= np.float32(threshold)
    )
    k = min(top_n, len(block))
    i = np.repeat(matched_queries, k)
    j = np.argpartition(-approx_jaccard[matched_queries], k - 1, axis=1)[:, :k].ravel()
    counts = overlap[i, j].astype(np.int64)
    jaccard = counts / (query_sizes[i] + peer_sizes[j] - counts)
    pairs = {"company": queries["company"].take(i), "peer": block["company"].take(j)}
    result = pa.table({**pairs, "shared_modules": counts, "jaccard": jaccard})
    return result.filter((jaccard >= threshold) & (j != self_indices[i]))


def page_ranks(transitions: pa.Table, iterations: int, damping: float) -> pa.Table:
    """Compute weighted PageRank for all companies in the block at once, one graph per company."""
    companies = pc.unique(transitions["company"])
    names = pc.unique(transitions["from_event"])
    from_idx = _lookup_indices(transitions["from_event"], names)
    to_idx = _lookup_indices(transitions["to_event"], names)
    offsets = _lookup_indices(transitions["company"], companies) * len(names)
    nodes = np.unique(offsets + from_idx)
    graph_ids = nodes // len(names)
    graph_sizes = np.bincount(graph_ids)[graph_ids]

    is_edge = (to_idx != from_idx) & (to_idx < len(names))
    source, target = (
        np.searchsorted(nodes, (offsets + idx)[is_edge]) for idx in (from_idx, to_idx)
    )
    weight = transitions["transitions"].to_numpy()[is_edge]
    out_weight = np.bincount(source, weight, len(nodes))
    transition_prob = weight / out_weight[source]

    score = 1 / graph_sizes
    for _ in range(iterations):
        incoming_mass = np.bincount(target, score[source] * transition_prob, len(nodes))
        dangling_mass = (
            np.bincount(graph_ids, score * (out_weight == 0))[graph_ids] / graph_sizes
        )
        score = (1 - damping) / graph_sizes + damping * (incoming_mass + dangling_mass)
    event_names = names.take(nodes % len(names))
    return pa.table(
        {
            "company": companies.take(graph_ids),
            "event_name": event_names,
            "score": score,
        }
    )


def shorten_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, linking nodes directly to their component's minimum node."""
    for batch in batches:
        names = pc.unique(pa.concat_arrays(batch.columns)).sort()
        high, low = (_lookup_indices(column, names) for column in batch.columns)
        root = np.arange(len(names))
        while (root[high] != root[low]).any():
            endpoint_roots = root[high], root[low]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(names)))
        yield pa.record_batch(
            {"high": names.take(non_roots), "low": names.take(root[non_roots])}
        )
