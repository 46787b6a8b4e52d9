"""Near-duplicate detection using MinHash LSH and star-graph comparisons of full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each signature band defines a bucket. The smallest id in a bucket is its hub.
3. Each document is compared with the hub it shares the most buckets with. This takes one edge per
   document and connects most of every group.
4. If a bucket still spans several components, documents outside the largest become the centres of
   additional stars, so no link between two documents in a bucket is missed.
5. Pages built from one template can fill a bucket without meeting the similarity threshold. These
   are first re-bucketed by their rarest shingles with an exact prefix filter, and steps 3 and 4
   run on the new buckets.

Stars are partitioned into tiles of bounded size. Each tile returns a spanning forest rather than
all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickledger.llm.batches import slice_batches, select_text_bytes
from clickledger.llm.minhash import BandKeys, verify_star_candidates, shingle_sets
from clickledger.operators.identity import connected_components
from clickledger.operators.skew import broadcast_if_small, join_lookup
from clickledger.sources.scratch import Store, materialize, scratch_tables

# Approximate shingle budget per tile, for centres and leaves separately. Each document adds a
# fixed overhead of _ROW_SHINGLES, which also bounds the number of rows per tile.
TILE_SHINGLES = 250_000
_ROW_SHINGLES = 100
MAX_STAR_CENTRES = 128


def _compute_sketches(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_keys = BandKeys(bands, rows)
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "buckets": band_keys(sets),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = pa.array(
                (s.tobytes() for s in shingle_sets(batch["text"], width)), pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles binary").filter(
        F.length("shingles") > 0
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``hub``, ``doc_id`` and ``n_shingles`` for multi-document buckets."""
    members = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    return _with_hubs(members, F.min("doc_id"))


def _with_hubs(members: DataFrame, hub: Column) -> DataFrame:
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    hubs = members.groupBy("bucket").agg(hub.alias("hub"), is_shared)
    return join_lookup(members, hubs.filter("shared").drop("shared"), ["bucket"])


def _bucket_by_rare_shingles(
    leaves: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Bucket leaves by single shingles so that any two similar leaves of a star share a bucket.

    Starting at their rarest shared shingle, both sets need enough remaining shingles to reach the
    required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    The smallest set in a bucket requires the least overlap, so it sets the threshold and is the hub.
    """
    size = F.col("n_shingles")
    remaining = F.col("left")
    shingle_bytes = F.col("shingles")
    set_columns = ["star", "doc_id", "set", "n_shingles"]
    shingles = store(
        sets.join(leaves.select("star", "doc_id").distinct(), "doc_id")
        .withColumns(
            {
                "set": F.xxhash64(shingle_bytes),
                "n_shingles": F.floor(F.length(shingle_bytes) / 8),
            }
        )
        .withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.length(shingle_bytes), F.lit(8)))
        )
        .select(
            *set_columns,
            F.xxhash64("star", F.substring(shingle_bytes, "at", 8)).alias("bucket"),
        )
    )
    frequency_window = Window.partitionBy(set_columns).orderBy(
        F.desc("count"), "bucket"
    )
    prefixes = store(
        join_lookup(
            shingles, shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * remaining >= percent * size)
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min(size).alias("smallest"))
    can_reach_overlap = (100 + percent) * remaining >= percent * (
        size + F.col("smallest")
    )
    members = join_lookup(prefixes, min_sizes, ["bucket"]).filter(can_reach_overlap)
    smallest_doc = F.min(F.struct(size, "doc_id"))["doc_id"]
    return _with_hubs(members.select("bucket", "doc_id", size), smallest_doc)


def _with_component(df: DataFrame, links: DataFrame, node_col: str) -> DataFrame:
    roots = links.select(F.col("high").alias(node_col), F.col("low").alias("component"))
    joined = join_lookup(df, roots, [node_col], "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _build_hub_stars(members: DataFrame) -> DataFrame:
    """Assign each document as a leaf of the hub it shares the most buckets with."""
    leaves = (
        members.filter(F.col("doc_id") != F.col("hub"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.mode("hub", deterministic=True).alias("star"),
            F.max("n_shingles").alias("size"),
        )
    )
    endpoints = F.array(
        F.struct(F.col("doc_id"), F.lit(False).alias("is_centre")),
        F.struct(F.col("star").alias("doc_id"), F.lit(True).alias("is_centre")),
    )
    return (
        leaves.select("star", "size", F.inline(endpoints))
        .groupBy("star", "doc_id", "is_centre")
        .agg(F.max("size").alias("n_shingles"))
        .withColumn("component", F.col("doc_id"))
    )


def _build_residual_stars(
    members: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Build stars covering every pair within a bucket that ``links`` does not yet connect.

    A group's buckets overlap heavily. Buckets whose members have the same minimum hub are merged
    to avoid shuffling a document once per band.
    """
    min_hubs = members.groupBy("doc_id").agg(F.min("hub").alias("home"))
    members = members.join(
        broadcast_if_small(_with_component(min_hubs, links, "doc_id")), "doc_id"
    )
    spans_components = F.min("component") < F.max("component")
    buckets = members.groupBy("bucket").agg(
        F.min("home").alias("star"), spans_components.alias("mixed")
    )
    leaves = join_lookup(members, buckets.filter("mixed").drop("mixed"), ["bucket"])
    leaves = store(
        leaves.select("star", "doc_id", "n_shingles", "component").distinct()
    )
    largest_components = (
        leaves.groupBy("star", "component")
        .count()
        .groupBy("star")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    centres = join_lookup(
        leaves, largest_components, ["star", "component"], "left_anti"
    )
    return leaves.withColumn("is_centre", F.lit(False)).unionByName(
        centres.withColumn("is_centre", F.lit(True))
    )


def _confirmed(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``high`` to ``low`` links between the components of similar centres and leaves."""
    is_centre = F.col("is_centre")

    def count_blocks(side: Column) -> Column:
        shingles = F.sum(F.when(side, F.col("n_shingles") + _ROW_SHINGLES))
        return F.least(F.ceil(shingles / TILE_SHINGLES), F.count_if(side))

    def assign_blocks(side: Column, count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col(count_col)))
        return F.explode(
            F.when(side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    block_counts = stars.groupBy("star").agg(
        count_blocks(is_centre).alias("centre_blocks"),
        count_blocks(~is_centre).alias("leaf_blocks"),
    )
    tile_keys = ["star", "centre_block", "leaf_block"]
    return (
        sets.join(
            join_lookup(stars, block_counts, ["star"]).hint("shuffle_hash"), "doc_id"
        )
        .withColumn("centre_block", assign_blocks(is_centre, "centre_blocks"))
        .withColumn("leaf_block", assign_blocks(~is_centre, "leaf_blocks"))
        .select(*tile_keys, "is_centre", "component", "shingles")
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: verify_star_candidates(tile, percent), "high long, low long"
        )
    )


def _link_similar_documents(
    members: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return links that connect every pair of similar documents sharing a bucket."""
    links = connected_components(
        _confirmed(store(_build_hub_stars(members)), sets, percent)
    )
    stars = store(_build_residual_stars(members, links, store))
    centre_counts = stars.filter("is_centre").groupBy("star").count()
    large_star_ids = materialize(
        centre_counts.filter(F.col("count") > MAX_STAR_CENTRES).select("star")
    )
    if large_star_ids.isEmpty():
        return links.union(_confirmed(stars, sets, percent))

    large_stars, small_stars = (
        join_lookup(stars, large_star_ids, ["star"], how)
        for how in ("inner", "left_anti")
    )
    members = store(_bucket_by_rare_shingles(large_stars, sets, percent, store))
    links = connected_components(
        links.union(_confirmed(store(_build_hub_stars(members)), sets, percent))
    )
    rebucketed_stars = store(_build_residual_stars(members, links, store))
    return links.union(_confirmed(small_stars, sets, percent)).union(
        _confirmed(rebucketed_stars, sets, percent)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 48,
    rows: int = 7,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the smallest id in the connected component, and that document
    is kept. There are no false positives. With the default bands, LSH misses about 1 in 80,000
    pairs at exactly 80% similarity, and 1 in 100 million at 85%.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id
    are also never linked, and are kept. Rows with the same id get the same component and ``kept``
    flag. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_text_bytes(docs)
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, shingle_words, bands, rows))
        duplicate_digests = (
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("last"))
            .filter(F.col("low") < F.col("last"))
        )
        doc_digests = sketches.select("digest", F.col("doc_id").alias("high"))
        duplicates = join_lookup(doc_digests, duplicate_digests, ["digest"]).filter(
            F.col("high") > F.col("low")
        )
        duplicates = store(
            duplicates.select("digest", F.col("high").alias("doc_id"), "low")
        )
        unique_sketches = sketches.join(
            broadcast_if_small(duplicates), ["digest", "doc_id"], "left_anti"
        )
        members = store(
            _find_shared_buckets(unique_sketches.filter(F.col("doc_id").isNotNull()))
        )

        candidates = broadcast_if_small(members.select("doc_id").distinct())
        sets = store(
            _compute_shingle_sets(
                texts.join(candidates, "doc_id", "left_semi"), shingle_words
            )
        )
        links = _link_similar_documents(members, sets, percent, store).union(
            duplicates.select("doc_id", "low")
        )
        links = connected_components(links)

        groups = _with_component(
            sketches.select("doc_id", "n_shingles"), links, "doc_id"
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        groups = groups.withColumnRenamed("component", "component_id")
        return materialize(groups.withColumn("kept", is_canonical))


def _get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return originals of rows with removed lines: same id, and containing the row's last line."""
    lines = F.split("text", "\n")
    last_line_hash = F.xxhash64(F.try_element_at(F.array_remove(lines, ""), F.lit(-1)))
    doc_hashes = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), last_line_hash.alias("line")
    )
    return (
        originals.select("doc_id", "text")
        .join(broadcast_if_small(doc_hashes), "doc_id")
        .filter(F.xxhash64("text") != F.col("digest"))
        .filter(F.exists(lines, lambda line: F.xxhash64(line) == F.col("line")))
        .select("doc_id", "text")
    )


def drop_near_duplicates(
    docs: DataFrame, originals: DataFrame | None = None, **options: int
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns.

    Line deduplication can leave too little text to detect a near duplicate. Pass the rows from
    before that step as ``originals`` to also drop documents whose original text is a near duplicate.
    """
    texts = docs.select("doc_id", "text")
    if originals is not None:
        texts = texts.union(_get_original_texts(docs, originals))
    duplicate_ids = (
        near_duplicate_groups(texts, **options).filter(~F.col("kept")).select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
