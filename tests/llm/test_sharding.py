import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickledger.llm import queries, sharding
from clickledger.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    read_texts,
    make_documents_table,
    write_source,
)


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    senders = rng.integers(3, size=5)
    receivers = rng.integers(4, size=6)
    supply = np.bincount(senders, minlength=3)
    capacity = np.bincount(receivers, minlength=4)
    cost = rng.integers(9, size=(3, 4))
    flow = sharding.min_cost_flow(supply, capacity, cost)
    assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= capacity).all()
    assert (flow * cost).sum() == min(
        cost[senders, p].sum() for p in permutations(receivers, 5)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_reshard_moves_only_surplus_rows_and_rewrites_only_affected_files(
    spark, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    paths = [tmp_path / f"old {n}%[x].parquet" for n in range(5)]
    for n, path in enumerate(paths):
        pq.write_table(
            make_documents_table([(600 * n + i, "123456789") for i in range(600)]), path
        )
    uris = [path.as_uri() for path in paths]
    schema = spark.createDataFrame(make_documents_table([])).schema
    manifest = sharding.reshard(
        spark, [uris[:4], uris[4:]], schema, [2, 1, 1], f"{tmp_path}/new"
    )
    rows = sharding.read_shards(manifest, schema).collect()
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    moves = Counter((row.doc_id // 2400, row.shard) for row in rows)
    assert moves == {(0, 0): 1500, (0, 1): 150, (0, 2): 750, (1, 1): 600}
    assert manifest.filter("file LIKE '%/old%'").count() == 3

    files = sharding.shard_files(manifest)
    rerun_manifest = sharding.reshard(
        spark, files, schema, [2, 1, 1], f"{tmp_path}/again"
    )
    assert sorted(rerun_manifest.collect()) == sorted(manifest.collect())


def expected_metadata(rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    return Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    )


def test_table_is_split_into_eight_balanced_shards(spark, sample):
    rows = queries.balanced_shards(spark, sample).collect()
    assert Counter(row[:4] for row in rows) == expected_metadata(
        read_texts(sample).items()
    )
    sizes = [row.size for row in rows]
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(sizes)


def test_edge_case_rows_get_unique_shard_slots(spark, tmp_path):
    rows = queries.balanced_shards(
        spark, write_source(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    assert Counter(row[:4] for row in rows) == expected_metadata(EDGE_CASE_ROWS)
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_ROWS)
