"""Exact top-k search by inner product, with MaxScore (Turtle and Flood, 1995).

A vector is a row of ``id``, ``terms`` and their integer ``weights``. Candidates are hash
partitioned into shards and queries into blocks. Each task indexes one shard and runs one query
block, and the per-shard results are merged, so no task or broadcast grows with either table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.skew import bucket_count, explode_buckets, hash_bucket
from clickledger.sources.scratch import materialize

# A shard is searched in geometrically growing segments; each raises the next one's score threshold.
FIRST_SEGMENT = 256
SEGMENT_GROWTH = 8
_LONG_LIMIT = 2**63


class Postings(NamedTuple):
    rows: np.ndarray
    weights: np.ndarray
    lowest: int
    highest: int

    def bound(self, weight: int) -> int:
        """Return an upper bound on the term's score contribution, which is 0 where it is absent."""
        return max(0, weight * self.lowest, weight * self.highest)


class Segment:
    """An inverted index over a slice of a shard."""

    def __init__(self, vectors: pa.Table) -> None:
        self.ids = vectors["id"].to_numpy()
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(vectors["terms"].combine_chunks()).to_numpy()[
            order
        ]
        weights = pc.list_flatten(vectors["weights"]).to_numpy()[order]
        unique_terms, starts = np.unique(terms[order], return_index=True)
        posting_lists = zip(
            unique_terms.tolist(),
            np.split(rows, starts[1:]),
            np.split(weights, starts[1:]),
        )
        self.postings = {
            term: Postings(r, w, int(w.min()), int(w.max()))
            for term, r, w in posting_lists
        }

    def reaching(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of rows that score at least ``threshold``."""
        posting_lists = [
            (self.postings[t], w) for t, w in query.items() if w and t in self.postings
        ]
        posting_lists.sort(key=lambda entry: entry[0].bound(entry[1]))
        cumulative_bounds = list(
            accumulate(postings.bound(weight) for postings, weight in posting_lists)
        )
        # Terms whose combined upper bound is below the threshold are non-essential.
        first_essential = bisect_left(cumulative_bounds, threshold)

        # Fall back to Python integers if a partial sum could overflow int64.
        max_abs_score = sum(
            abs(w) * max(-postings.lowest, postings.highest)
            for postings, w in posting_lists
        )
        dtype = np.int64 if max_abs_score < _LONG_LIMIT else object
        scores = np.zeros(len(self.ids), dtype)
        for postings, weight in posting_lists[first_essential:]:
            np.add.at(
                scores,
                postings.rows,
                weight * postings.weights.astype(dtype, copy=False),
            )
        rows = np.arange(len(self.ids))
        for index in reversed(range(first_essential)):
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[index])
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            postings, weight = posting_lists[index]
            positions = np.minimum(
                np.searchsorted(postings.rows, rows), len(postings.rows) - 1
            )
            matched_weights = postings.weights[positions] * (
                postings.rows[positions] == rows
            )
            scores += weight * matched_weights.astype(dtype, copy=False)
        return self.ids[rows[scores >= threshold]], scores[scores >= threshold]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    segments, start, size = [], 0, FIRST_SEGMENT
    while start < shard.num_rows:
        segments.append(Segment(shard.slice(start, size)))
        start, size = start + size, size * SEGMENT_GROWTH

    hits = [np.empty((3, 0), np.int64)]
    for row in queries.to_pylist():
        query = dict(zip(row["terms"], row["weights"]))
        ids = scores = np.empty(0, np.int64)
        for segment in segments:
            threshold = int(scores[-1]) if len(scores) == k else -math.inf
            new_ids, new_scores = segment.reaching(query, threshold)
            mask = (new_ids != row["id"]) | (not exclude_self)
            ids, scores = np.append(ids, new_ids[mask]), np.append(
                scores, new_scores[mask]
            )
            top_indices = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_indices], scores[top_indices]
        if not all(-_LONG_LIMIT <= score < _LONG_LIMIT for score in scores.tolist()):
            raise OverflowError(f"a score of query {row['id']} does not fit 64 bits")
        hits.append(
            np.stack([np.full_like(ids, row["id"]), ids, scores.astype(np.int64)])
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])


def quantize(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors to terms and weights: term ``i`` has weight ``floor(scale * x[i])``.

    A null or non-finite component gets a null weight, which excludes its vector from search.
    A finite component whose weight overflows int64 fails the job.
    """

    def quantize_component(x):
        x = x.cast("double")
        overflow_error = F.raise_error(F.lit("a weight does not fit 64 bits"))
        quantized = F.when(F.abs(x * scale) < float(_LONG_LIMIT), F.floor(x * scale))
        return quantized.when(F.abs(x) < math.inf, overflow_error)

    return embeddings.select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda _, position: position).alias("terms"),
        F.transform(vector_column, quantize_component).alias("weights"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("id").cast("long"),
        *(F.col(c).cast("array<long>") for c in ("terms", "weights")),
    )
    weights_not_null = F.forall("weights", F.isnotnull)
    n_terms = F.size(F.array_distinct(F.array_compact("terms")))
    has_valid_terms = (n_terms == F.size("terms")) & (n_terms == F.size("weights"))
    return materialize(
        vectors.filter(F.col("id").isNotNull() & has_valid_terms & weights_not_null)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, id and score.

    Scores may be zero or negative, and ties go to the smaller id. With ``exclude_self`` a query
    never matches its own id. Duplicate candidates are ranked separately, and queries with the same
    id share one ranking. Vectors with nulls, duplicate terms or mismatched array lengths are
    dropped. Empty vectors score 0, and scores are exact for any length or magnitude. The job fails
    if a score in a shard's top k overflows int64. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_blocks = bucket_count(queries.count(), block_rows)
    n_shards = bucket_count(candidates.count(), shard_rows)
    bucketed_queries = queries.distinct().select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        hash_bucket(n_blocks, "id").alias("block"),
    )
    bucketed_candidates = candidates.select(
        "*",
        hash_bucket(n_shards, "id").alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    hits = (
        bucketed_queries.groupBy("shard", "block")
        .cogroup(bucketed_candidates.groupBy("shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, exclude_self),
            "query_id long, id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
