"""Set-similarity search for companies that use nearly the same modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators import kernels
from clickledger.operators.frames import rank_within
from clickledger.operators.skew import bucket_count, join_lookup
from clickledger.sources.scratch import materialize

COMPANIES_PER_BLOCK = 8000
NUM_MINHASHES = 4
BUCKET_KEYS = ["bucket"]
# Prevents floating-point error from rounding up a bound that is exactly an integer.
_EPSILON = 1e-9


def module_sets(usage: DataFrame) -> DataFrame:
    """Return each company's ``modules``, rarest first, and their MinHash ``signature``."""
    usage = materialize(usage)
    with_counts = join_lookup(
        usage, usage.groupBy("event_name").count(), ["event_name"]
    )
    modules = F.sort_array(F.collect_set(F.struct("count", "event_name")))["event_name"]
    signature = F.array(
        *(F.min(F.xxhash64(F.lit(i), "event_name")) for i in range(NUM_MINHASHES))
    )
    sets = with_counts.groupBy("company").agg(
        modules.alias("modules"), signature.alias("signature")
    )
    return materialize(sets)


def _extend_prefix_buckets(df: DataFrame) -> DataFrame:
    """Explode each row into a bucket per module that could be the next one shared with a peer.

    A ``bucket`` identifies the current prefix of rarest shared modules. The next module must come
    after position ``place`` and be followed by enough modules to reach the ``needed`` overlap.
    """
    position = F.col("place")
    max_position = F.size("modules") - F.col("needed") + 1
    return (
        df.filter(position < max_position)
        .withColumn("place", F.explode(F.sequence(position + 1, max_position)))
        .select(
            "company",
            "modules",
            position,
            (F.col("needed") - 1).alias("needed"),
            F.col("bucket").alias("parent"),
            F.xxhash64("bucket", F.element_at("modules", position)).alias("bucket"),
        )
    )


def prefix_buckets(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Bucket both sides so that every query matches each of its peers on ``BUCKET_KEYS``.

    Uses prefix and length filtering: two sets that share k modules share one of the first
    size - k + 1 of each, and similar sets have similar sizes. A size class runs from one power of
    two to the next.
    """
    size = F.size("modules")

    def size_class(num_modules: Column) -> Column:
        return F.length(F.bin(num_modules)) - 1

    def assign_buckets(df: DataFrame, min_overlap: Column) -> DataFrame:
        needed = F.ceil(min_overlap - _EPSILON).cast("int")
        initial_state = {
            "bucket": F.col("size_class").cast("long"),
            "place": F.lit(0),
            "needed": needed,
        }
        return _extend_prefix_buckets(df.withColumns(initial_state))

    min_size = F.ceil(size * threshold - _EPSILON)
    max_size = F.floor(size / threshold + _EPSILON)
    size_classes = F.explode(F.sequence(size_class(min_size), size_class(max_size)))
    min_peer_size = F.greatest(min_size, F.pow(2, F.col("size_class")))
    overlap = (size + min_peer_size) * threshold / (1 + threshold)
    return (
        assign_buckets(queries.withColumn("size_class", size_classes), overlap),
        assign_buckets(
            candidates.withColumn("size_class", size_class(size)), size * threshold
        ),
    )


def _bucket_sizes(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the queries (``visitors``) and candidates (``hosts``) in each bucket.

    ``least_needed`` is the minimum remaining overlap required by any query in the bucket.
    """
    keys = ["parent", *BUCKET_KEYS]
    query_stats = queries.groupBy(keys).agg(
        F.count("*").alias("visitors"), F.min("needed").alias("least_needed")
    )
    return query_stats.join(
        candidates.groupBy(keys).agg(F.count("*").alias("hosts")), keys
    )


def split_oversized_buckets(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recursively split buckets that exceed one block on both sides by extending their prefix.

    The catalog does not grow with the number of companies, so single-module buckets do. Splitting
    never drops a peer, and is applied only where it at least halves the comparisons. It does not
    help companies that each use much of the catalog, since any pair would share several sub-buckets.
    """
    comparisons = F.col("visitors") * F.col("hosts")
    can_extend = F.col("needed") > 0
    oversized = materialize(
        _bucket_sizes(queries.filter(can_extend), candidates)
        .filter(F.least("visitors", "hosts") > COMPANIES_PER_BLOCK)
        .select(*BUCKET_KEYS, "least_needed", comparisons.alias("before"))
    )
    if oversized.isEmpty():
        return queries, candidates

    def split_buckets(buckets: DataFrame) -> list[DataFrame]:
        needed = F.greatest("needed", "least_needed")
        sides = (
            join_lookup(side, buckets, BUCKET_KEYS)
            for side in (queries.filter(can_extend), candidates)
        )
        return [
            _extend_prefix_buckets(side.withColumn("needed", needed)) for side in sides
        ]

    costs = _bucket_sizes(*split_buckets(oversized)).groupBy(
        F.col("parent").alias("bucket")
    )
    costs = oversized.join(
        costs.agg(F.sum(comparisons).alias("after")), BUCKET_KEYS, "left"
    )
    to_split = materialize(costs.filter(2 * F.zeroifnull("after") <= F.col("before")))
    if to_split.isEmpty():
        return queries, candidates
    split_queries, split_candidates = split_oversized_buckets(*split_buckets(to_split))
    unsplit_queries = join_lookup(
        queries.filter(can_extend), to_split, BUCKET_KEYS, "left_anti"
    )
    remaining_queries = queries.filter(~can_extend).unionByName(unsplit_queries)
    # Also keep candidates in their original buckets, for queries that need no further overlap.
    return remaining_queries.unionByName(split_queries), candidates.unionByName(
        split_candidates
    )


def _tiled(queries: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partition both sides of each bucket into blocks, and assign each block pair a ``tile`` ID."""
    query_blocks, candidate_blocks = (
        F.ceil(F.col(side) / COMPANIES_PER_BLOCK) for side in ("visitors", "hosts")
    )
    sizes = _bucket_sizes(queries, candidates)
    shapes = materialize(
        sizes.select(
            *BUCKET_KEYS, query_blocks.alias("down"), candidate_blocks.alias("across")
        )
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            join_lookup(side, shapes, BUCKET_KEYS)
            .withColumn(hash_axis, F.pmod(F.xxhash64("company"), F.col(hash_axis)))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
            .select(
                "company",
                "modules",
                F.xxhash64(*BUCKET_KEYS, "down", "across").alias("tile"),
            )
        )

    return assign_tiles(queries, "down", "across"), assign_tiles(
        candidates, "across", "down"
    )


def similar_companies(
    usage: DataFrame, threshold: float = 0.5, top: int = 5
) -> DataFrame:
    """Find up to ``top`` peers per company whose module sets meet a Jaccard ``threshold``.

    All of a company's qualifying peers are returned, capped at ``top``. They are not necessarily
    the most similar ones, but their metrics are exact.

    The first pass range-partitions companies by MinHash signature and searches within each block.
    It runs in linear time and resolves large clusters of identical or similar companies. Companies
    that still have too few peers are then compared with all companies of a compatible size that
    share one of their rarest modules, or several if a single module is too common.
    """

    def find_peers(*sides: DataFrame) -> DataFrame:
        query_tiles, candidate_tiles = (
            side.toDF(*side.columns).groupBy("tile") for side in sides
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: kernels.top_similar_sets(left, right, threshold, top),
            "company string, peer string, shared_modules long, jaccard double",
        )

    sets = module_sets(usage)
    num_blocks = bucket_count(sets.count(), COMPANIES_PER_BLOCK)
    partitioned_sets = materialize(
        sets.repartitionByRange(num_blocks, "signature", "company").select(
            "company", "modules", F.spark_partition_id().alias("tile")
        )
    )
    peers = find_peers(partitioned_sets, partitioned_sets)
    if num_blocks == 1:
        return peers
    peers = materialize(peers)
    fully_matched = peers.groupBy("company").count().filter(F.col("count") >= top)
    queries = materialize(sets.join(fully_matched, "company", "left_anti"))
    buckets = split_oversized_buckets(*prefix_buckets(queries, sets, threshold))
    all_peers = peers.union(find_peers(*_tiled(*buckets))).distinct()
    return rank_within(all_peers, "company", "jaccard", "peer", top).drop("position")
