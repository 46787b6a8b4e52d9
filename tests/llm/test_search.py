import math
import random

import duckdb
import pytest
from pyspark.errors import PySparkException

from clickledger.llm import queries, queries_sql, search

VECTORS = "id long, terms array<long>, weights array<long>"


def reference_top_k(query_vectors, candidates, k):
    rows = []
    for query_id, terms, weights in query_vectors:
        query = dict(zip(terms, weights))
        scored = sorted(
            (-sum(query.get(t, 0) * w for t, w in zip(ts, ws)), candidate_id)
            for candidate_id, ts, ws in candidates
            if candidate_id != query_id
        )
        rows += [
            (query_id, rank, candidate_id, -s)
            for rank, (s, candidate_id) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("lowest", [-3, 0])
def test_sparse_vectors_with_ties_across_shards_and_blocks(spark, monkeypatch, lowest):
    monkeypatch.setattr(search, "FIRST_SEGMENT", 8)
    rng, vectors = random.Random(1), []
    for vector_id in range(600):
        terms = rng.sample(range(30), rng.randrange(8))
        vectors.append((vector_id, terms, [rng.randint(lowest, 3) for _ in terms]))
    queries_df, candidates_df = (
        spark.createDataFrame(v, VECTORS) for v in (vectors[::20], vectors)
    )
    result_df = search.top_k(
        queries_df, candidates_df, k=5, shard_rows=200, block_rows=10
    )
    assert sorted(result_df.collect()) == reference_top_k(vectors[::20], vectors, 5)


def test_top_k_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [-1.0]),
        (1, [-1.0]),
        (2, []),
        (None, [1.0]),
        (4, None),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan]), (7, [-math.inf])]
    embeddings = spark.createDataFrame(rows, "score long, terms array<float>")
    vectors = search.quantize(embeddings, "score", "terms")
    result_df = search.top_k(vectors.filter("id IN (0, 4, 6)"), vectors)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 0),
        (0, 2, 1, -(2**20)),
        (0, 3, 1, -(2**20)),
    ]
    assert search.top_k(vectors, vectors.limit(0)).count() == 0
    assert search.top_k(vectors.limit(0), vectors).count() == 0


def test_large_and_long_vectors_are_scored_exactly(spark):
    query_vectors = [(0, [0, 1], [1024, 1024])]
    candidates = [(1, [0], [3 * 10**6 * 1024]), (2, [0, 1], [2**62, 5 - 2**62])]
    candidates.append((3, list(range(20_000)), [7] * 20_000))
    result_df = search.top_k(
        *(spark.createDataFrame(v, VECTORS) for v in (query_vectors, candidates))
    )
    assert sorted(result_df.collect()) == reference_top_k(query_vectors, candidates, 10)


@pytest.mark.parametrize("component", [1e15, -1e15, 1e30])
def test_int64_overflow_fails_job(spark, component):
    embeddings = spark.createDataFrame(
        [(0, [1.0]), (1, [component])], "id long, x array<float>"
    )
    vectors = search.quantize(embeddings, "id", "x")
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        search.top_k(vectors, vectors).collect()


def test_nearest_vectors_match_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(queries_sql.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(queries.nearest_vectors(spark, sample).collect()) == sorted(expected)
