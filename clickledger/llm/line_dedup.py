"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-case terms. Identical lines are deduplicated, and each distinct
line gets a SimHash of 16 blocks. Two lines are linked if

* they share a bucket, defined by any two consecutive blocks among those that have votes,
* their 128-bit fingerprints (eight bits per block) are within Hamming distance ``max_bits``, and
* their term-level edit similarity, 1 - distance / longer length, is at least ``percent``.

Only the first occurrence in each connected component is kept, by ``doc_id`` and then line number.

By the pigeonhole principle, lines that differ in fewer than half of their blocks share a bucket;
other similar lines usually do. Every link within a bucket is found, regardless of bucket size:

1. Each line is compared with the bucket's hub, and with its neighbours when the bucket is sorted by
   the rest of the fingerprint, as in Charikar, "Similarity Estimation Techniques from Rounding
   Algorithms" (2002). This fully covers the smallest buckets and merges a large cluster of near
   duplicates into one group.
2. Lines still in different groups go through an exact search: all pairs in buckets of up to
   ``ALL_PAIRS_MAX_LINES``, and a prefix filter on terms in larger ones. Common words cause more
   collisions between unrelated lines as a corpus grows, so both searches first prune lines that
   provably have no match, using fingerprints and term trigrams respectively.

Lines of up to ``SHORT_TERMS`` terms also go through the prefix filter, since a few edits can change
all their buckets. Two lines that both go through it can be linked without sharing a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm.expressions import (
    TERM_CHARACTER,
    let,
    row_key,
    extract_terms,
    unique_column_name,
)
from clickledger.llm.line_crowds import (
    across_groups,
    max_edit_distance,
    index_match_candidates,
    find_match_candidates,
    materialize_in_parts,
)
from clickledger.llm.repeated_rows import drop_duplicate_rows
from clickledger.llm.simhash import BLOCK_BITS, NUM_BLOCKS, NO_VOTES, line_fingerprints
from clickledger.operators.identity import connected_components
from clickledger.operators.skew import (
    MAX_HOT_KEYS,
    broadcast_if_small,
    bucket_count,
    hash_bucket,
    join_lookup,
)
from clickledger.sources.scratch import Store, materialize, scratch_tables

MAX_HAMMING_DISTANCE = 24
MIN_SIMILARITY_PERCENT = 80
NEIGHBOURS = 2
ALL_PAIRS_MAX_LINES = 128
SHORT_TERMS = 20
# Longer encoded lines are not replicated to every bin; their pairs are verified in a later step.
_MAX_INLINE_TERMS = 256
_PIECE_TERMS = 1024
# A bucket is hot, and split across tasks, if it has at least _HOT_IN_SAMPLE sampled lines.
_SAMPLE_ONE_IN = 1024
_HOT_IN_SAMPLE = 64
# Buckets and term n-grams dominate disk usage, so large inputs are processed in parts.
_MAX_PARTS = 4
_LINES_PER_PART = 250_000
_LINES_PER_TASK = 50_000
_FINGERPRINT_HALVES = ("front", "back")
_BITS_PER_EDIT = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as its result is stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _with_fingerprint_halves(lines: DataFrame) -> DataFrame:
    """Add each line's 128-bit fingerprint as two long columns, ``front`` and ``back``."""

    def pack_half(start: int) -> Column:
        low_bytes = (
            F.greatest(F.col("blocks")[start + n], F.lit(0)).bitwiseAND(255)
            for n in range(8)
        )
        return reduce(
            lambda acc, byte: F.shiftleft(acc.cast("long"), 8).bitwiseOR(byte),
            low_bytes,
        )

    return lines.withColumns(
        {"front": pack_half(0), "back": pack_half(NUM_BLOCKS // 2)}
    )


def _rotate_fingerprint_half(half: str, other_half: str) -> Column:
    """Return one half of the fingerprint after rotating it to start at the bucket's block."""
    block_index = f"shiftright(bucket, {2 * BLOCK_BITS})"
    high = f"if({block_index} < 8, {half}, {other_half})"
    low = f"if({block_index} < 8, {other_half}, {half})"
    shift = f"{block_index} % 8 * 8"
    carry_bits = f"shiftrightunsigned(shiftrightunsigned({low}, 1), 63 - {shift})"
    return F.expr(f"shiftleft({high}, {shift}) | {carry_bits}")


def _line(*extra_fields: Column) -> Column:
    return F.struct("key", "n_terms", *_FINGERPRINT_HALVES, *extra_fields).alias("line")


def _explode_buckets(lines: DataFrame) -> DataFrame:
    """Return one row per line and bucket."""
    next_block = F.col("voted")[(F.col("place") + 1) % F.size("voted")]
    return (
        _with_fingerprint_halves(lines)
        .withColumn("voted", F.array_remove("blocks", NO_VOTES))
        .select("*", F.posexplode_outer("voted").alias("place", "block"))
        .select(
            (F.shiftleft("block", BLOCK_BITS) + next_block % 2**BLOCK_BITS).alias(
                "bucket"
            ),
            *_FINGERPRINT_HALVES,
            "key",
            "n_terms",
            "copies",
            "first.doc.id",
        )
    )


def _split_hot_buckets(lines: DataFrame) -> DataFrame:
    """Return bucket members with a ``slice``: the bucket id, or a negative id within a hot bucket.

    Hot buckets are split by the next two blocks. A sub-bucket that is still too large holds very
    similar lines and is salted. The salt varies by bucket, which keeps those lines connected.
    """
    sample = _explode_buckets(lines.filter(F.col("key") % _SAMPLE_ONE_IN == 0))
    sub_bucket = F.hash(
        "bucket", F.shiftright(_rotate_fingerprint_half(*_FINGERPRINT_HALVES), 32)
    )

    def find_hot_keys(key: Column, *names: str) -> DataFrame:
        sizes = (
            sample.groupBy(key)
            .count()
            .filter(F.col("count") >= _HOT_IN_SAMPLE)
            .toDF(*names)
        )
        return materialize(
            sizes.orderBy(F.desc(names[1]), names[0]).limit(MAX_HOT_KEYS)
        )

    hot_buckets = find_hot_keys(F.col("bucket"), "bucket", "size")
    if hot_buckets.isEmpty():
        return _explode_buckets(lines).withColumn("slice", F.col("bucket").cast("long"))
    salt = F.pmod(F.xxhash64("key", "bucket"), F.ceil(F.col("crowd") / _HOT_IN_SAMPLE))
    slice_id = F.bitwise_not(
        F.shiftrightunsigned(F.xxhash64("bucket", sub_bucket, salt), 1)
    )
    return (
        _explode_buckets(lines)
        .join(F.broadcast(hot_buckets), "bucket", "left")
        .join(
            F.broadcast(find_hot_keys(sub_bucket, "finer", "crowd")),
            sub_bucket == F.col("finer"),
            "left",
        )
        .withColumn(
            "slice",
            F.when(F.col("size").isNotNull(), slice_id).otherwise(F.col("bucket")),
        )
        .drop("size", "finer", "crowd")
    )


def _is_oversized_slice() -> Column:
    return (F.col("size") > ALL_PAIRS_MAX_LINES) | (F.col("slice") < 0)


def _filter_candidates(members: DataFrame, max_bits: int, percent: int) -> DataFrame:
    """Keep members of oversized slices and members with a similar fingerprint in their bucket.

    Few rows pass, and only those need sorting and neighbour lookups. Exploding the peers runs in
    generated code, whereas ``exists`` would interpret its predicate for each peer.
    """
    line = F.col("line")
    peer = F.col("peer")
    slice_window = Window.partitionBy("slice")
    is_match = _is_near(line, peer, max_bits, percent) & (line["key"] != peer["key"])
    return (
        members.withColumn("size", F.count("*").over(slice_window))
        .filter("size > 1 OR slice < 0")
        .withColumn("line", _line())
        .withColumn(
            "peers",
            F.collect_list(F.when(~_is_oversized_slice(), line)).over(slice_window),
        )
        .withColumn("peer", F.explode_outer("peers"))
        .filter(peer.isNull() | is_match)
        .select(*members.columns, "size")
        .distinct()
    )


def generate_comparisons(
    lines: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    percent: int = MIN_SIMILARITY_PERCENT,
    parts: int = 1,
) -> DataFrame:
    """Pair each candidate ``line`` with its bucket's hub and its sorted neighbours, as ``other``.

    The hub is the most likely original: the line with the most copies, with ties going to the
    earliest. A candidate may have more matches if its bucket is oversized or has more candidate
    pairs than this pass covers. In that case one of its rows carries its ``slice`` and the slice's
    ``size``, so that ``_find_remaining_pairs`` can find the rest. For the hub, that row is a
    self-pair.

    Slices are hash-partitioned into ``parts``, identified by the ``part`` column.
    """
    sorted_window = Window.partitionBy("slice").orderBy("left", "right", "key")
    full_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hub = F.max_by("line", F.struct("copies", F.bitwise_not("id"), "key")).over(
        full_window
    )
    neighbours = {
        f"before{n}": F.lag("line", n).over(sorted_window)
        for n in range(1, NEIGHBOURS + 1)
    }
    may_have_more_pairs = _is_oversized_slice() | (F.col("candidates") > NEIGHBOURS + 1)
    needs_search = (F.col("turn") == 0) & may_have_more_pairs
    return (
        _filter_candidates(_split_hot_buckets(lines), max_bits, percent)
        .withColumns(
            {
                "left": _rotate_fingerprint_half("front", "back"),
                "right": _rotate_fingerprint_half("back", "front"),
            }
        )
        .withColumn("line", _line())
        .withColumns(
            {"hub": hub, "candidates": F.count("*").over(full_window), **neighbours}
        )
        .select("*", F.posexplode(F.array("hub", *neighbours)).alias("turn", "other"))
        .filter(needs_search | F.expr("line.key != other.key"))
        .withColumn("part", hash_bucket(parts, "slice"))
        .withColumns(
            {name: F.when(needs_search, F.col(name)) for name in ("slice", "size")}
        )
        .select("line", "other", "slice", "size", "part")
    )


def _max_pair_edits(line: Column, other: Column, percent: int) -> Column:
    return max_edit_distance(F.greatest(line["n_terms"], other["n_terms"]), percent)


def _is_near(line: Column, other: Column, max_bits: int, percent: int) -> Column:
    """Check that a pair's length difference and Hamming distance are within the allowed bounds."""
    max_edits = _max_pair_edits(line, other, percent)
    front, back = (
        F.bit_count(line[half].bitwiseXOR(other[half])) for half in _FINGERPRINT_HALVES
    )
    is_similar_length = F.abs(line["n_terms"] - other["n_terms"]) <= max_edits
    return (
        (front + back <= max_bits)
        & is_similar_length
        & (front + back <= max_edits * _BITS_PER_EDIT)
    )


def _distinct_pairs(df: DataFrame, *keys: str) -> DataFrame:
    pairs = df.select(F.greatest(*keys).alias("high"), F.least(*keys).alias("low"))
    return pairs.filter("high != low").distinct()


def _find_connected_groups(links: DataFrame) -> DataFrame:
    """Map each linked ``key`` to its ``group``, the smallest key in its connected component."""
    key = F.explode(F.array("high", "low")).alias("key")
    return links.select(key, F.col("low").alias("group")).distinct()


def _find_remaining_pairs(
    lines: DataFrame,
    members: DataFrame,
    prefix_filter_lines: DataFrame,
    links: DataFrame,
    max_bits: int,
    percent: int,
    store: Store,
    parts: int,
) -> DataFrame:
    """Return all candidate pairs that could still merge two groups formed by ``links``.

    Pairs come from the ``members`` of small buckets or from the encoded ``prefix_filter_lines``.
    """
    groups = broadcast_if_small(store(_find_connected_groups(links)))

    def with_group(df: DataFrame) -> DataFrame:
        return df.join(groups, "key", "left")

    prefix_filter_lines = store(with_group(prefix_filter_lines))
    if parts > 1:
        # Each part recomputes these lines' n-grams, so scale the part count by their share of lines.
        parts = bucket_count(parts * prefix_filter_lines.count(), lines.count())
    candidates = store(
        find_match_candidates(prefix_filter_lines, percent, store, parts)
    )
    by_bucket = members.filter(~_is_oversized_slice()).select(
        F.col("slice").alias("bin"), "key"
    )
    by_ngram = index_match_candidates(candidates, percent, store, parts)
    bin_index = with_group(by_ngram.unionByName(by_bucket, allowMissingColumns=True))
    bin_index = store(bin_index.withColumn("group", F.coalesce("group", "key")))
    inline_encodings = candidates.select("key", F.col("line").alias("spelled"))
    inline_encodings = inline_encodings.filter(F.length("spelled") <= _MAX_INLINE_TERMS)
    line_features = (
        _with_fingerprint_halves(
            lines.join(
                broadcast_if_small(store(bin_index.select("key").distinct())), "key"
            )
        )
        .join(inline_encodings.hint("merge"), "key", "left")
        .select("key", _line(F.col("spelled")))
    )
    pair = F.col("line"), F.col("other")
    encodings = (side["spelled"] for side in pair)
    max_edits = _max_pair_edits(*pair, percent).cast("int")
    is_similar = F.call_function("levenshtein", *encodings, max_edits) >= 0
    is_candidate = _is_near(*pair, max_bits, percent) & F.coalesce(
        is_similar, F.lit(True)
    )
    return _distinct_pairs(
        across_groups(bin_index, line_features, is_candidate, store),
        "line.key",
        "other.key",
    )


def _group_line_numbers_by_doc(lines: DataFrame) -> DataFrame:
    """Collect, per ``doc``, the ``numbers`` of the lines whose ``first`` occurrence is in it.

    A task rarely holds two lines of one document, so repartition first to skip map-side aggregation.
    """
    return (
        lines.select("first.doc.*", "first.number")
        .repartition("digest", "id")
        .groupBy("digest", "id")
        .agg(F.collect_list("number").alias("numbers"))
        .select(F.struct("id", "digest").alias("doc"), "numbers")
    )


def _spellings(docs: DataFrame, target_lines: DataFrame, store: Store) -> DataFrame:
    """Encode ``target_lines`` with one character per term, so that edit distance counts terms."""
    line_numbers = broadcast_if_small(store(_group_line_numbers_by_doc(target_lines)))
    matched_docs = docs.select(row_key().alias("doc"), "text").join(line_numbers, "doc")
    # Hash each term to one of the 2**20 code points above the Basic Multilingual Plane.
    code_points = F.transform(
        "terms", lambda term: F.lpad(F.hex(F.pmod(F.hash(term), 2**20) + 2**16), 8, "0")
    )
    encoded = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda number: lines[number])

    return (
        matched_docs.select(
            F.explode(let(F.split("text", "\n"), select_lines)).alias("line")
        )
        .select(extract_terms(F.col("line")).alias("terms"))
        .select(F.xxhash64("terms").alias("key"), encoded.alias("line"))
    )


def _verify_pairs(
    pairs: DataFrame, encoded_lines: DataFrame, percent: int
) -> DataFrame:
    """Keep pairs that meet the similarity threshold. Hubs are in many pairs and may be hot keys."""
    encoded_pairs = pairs
    for side in ("high", "low"):
        counts = pairs.select(F.col(side).alias("key"), F.lit(1).alias("count"))
        keyed_pairs = encoded_pairs.withColumn("key", F.col(side))
        encoded_pairs = join_lookup(keyed_pairs, encoded_lines, ["key"], counts=counts)
        encoded_pairs = encoded_pairs.withColumnRenamed("line", f"{side}_line")
    lines = F.col("high_line"), F.col("low_line")
    max_length = F.greatest(*map(F.length, lines)).cast("long")
    max_edits = (max_length * (100 - percent) / 100).cast("int")

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + F.levenshtein(
            *(F.substring(line, start, _PIECE_TERMS) for line in lines)
        )

    # Exact edit distance takes quadratic time. The sum of per-chunk distances is an upper bound.
    upper_bound = F.aggregate(
        F.sequence(F.lit(1), max_length, F.lit(_PIECE_TERMS)),
        F.lit(0),
        add_chunk_distance,
    )
    passes_bound_check = (max_length > _PIECE_TERMS) & (upper_bound <= max_edits)
    passes_exact_check = F.call_function("levenshtein", *lines, max_edits) >= 0
    return encoded_pairs.filter(passes_bound_check | passes_exact_check).select(
        "high", "low"
    )


def _link_near_duplicates(
    docs: DataFrame,
    lines: DataFrame,
    max_bits: int,
    percent: int,
    store: Store,
    tasks: int,
    parts: int,
) -> DataFrame:
    """Link each near-duplicate line's key to the smallest key in its connected component.

    Only the step that reads the texts keeps its partition count; the rest coalesce to ``tasks``.
    """
    is_near = _is_near(F.col("line"), F.col("other"), max_bits, percent)
    near_key = F.when(is_near, F.col("other.key")).alias("near")

    def store_coalesced(df: DataFrame) -> DataFrame:
        return store(df.coalesce(tasks))

    comparisons = generate_comparisons(lines, max_bits, percent, parts)
    comparisons = comparisons.select("line.key", near_key, "slice", "size", "part")
    comparisons = materialize_in_parts(
        comparisons.dropna(how="all", subset=["near", "slice"]), parts, store_coalesced
    )
    endpoints = comparisons.select(
        F.explode(F.array("key", "near")).alias("key"), "slice", "size"
    )
    is_oversized = (F.count_if(_is_oversized_slice()) > 0).alias("crowded")
    candidate_keys = broadcast_if_small(
        store_coalesced(endpoints.dropna(subset="key").groupBy("key").agg(is_oversized))
    )
    needs_encoding = f"crowded IS NOT NULL OR n_terms <= {SHORT_TERMS}"
    encoded_lines = store(
        _spellings(
            docs,
            lines.join(candidate_keys, "key", "left").filter(needs_encoding),
            store_coalesced,
        )
    )
    needs_prefix_filter = f"crowded OR length(line) <= {SHORT_TERMS}"
    prefix_filter_lines = (
        encoded_lines.join(candidate_keys, "key", "left")
        .filter(needs_prefix_filter)
        .drop("crowded")
    )

    def verify(pairs: DataFrame) -> DataFrame:
        keys = store_coalesced(
            pairs.select(F.explode(F.array("high", "low")).alias("key")).distinct()
        )
        return _verify_pairs(
            pairs,
            store_coalesced(encoded_lines.join(broadcast_if_small(keys), "key")),
            percent,
        )

    initial_pairs = store_coalesced(_distinct_pairs(comparisons, "key", "near"))
    links = connected_components(verify(initial_pairs), tasks)
    remaining_pairs = _find_remaining_pairs(
        lines,
        comparisons,
        prefix_filter_lines,
        links,
        max_bits,
        percent,
        store_coalesced,
        parts,
    )
    new_links = store_coalesced(
        verify(
            store_coalesced(
                remaining_pairs.join(initial_pairs, ["high", "low"], "left_anti")
            )
        )
    )
    return (
        links
        if new_links.isEmpty()
        else connected_components(links.unionByName(new_links), tasks)
    )


def _choose_num_tasks(spark: SparkSession, n_lines: int) -> int:
    """Choose a task count for ``n_lines`` distinct lines, as a multiple of the cluster's cores.

    The search writes dozens of mostly small tables. With one task and one file per shuffle
    partition, overhead would far exceed the time spent processing rows.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * bucket_count(n_lines, cores * _LINES_PER_TASK)


def _find_first_occurrences(docs: DataFrame, max_bits: int, percent: int) -> DataFrame:
    """Return, per ``doc``, the ``numbers`` of lines that occur first in their duplicate group."""
    spark = docs.sparkSession
    with scratch_tables(spark) as store, _eager_shuffle_cleanup(spark):
        lines = store(line_fingerprints(docs))
        n_lines = lines.count()
        distinct_docs = drop_duplicate_rows(docs)
        tasks = _choose_num_tasks(spark, n_lines)
        parts = min(_MAX_PARTS, bucket_count(n_lines, _LINES_PER_PART))
        links = _link_near_duplicates(
            distinct_docs, lines, max_bits, percent, store, tasks, parts
        )
        groups = broadcast_if_small(_find_connected_groups(links).coalesce(tasks))
        first_per_group = (
            lines.join(groups, "key")
            .groupBy("group")
            .agg(F.min("first").alias("first"))
        )
        first_occurrences = (
            lines.join(groups, "key", "left_anti")
            .select("first")
            .union(first_per_group.select("first"))
        )
        return materialize(
            _group_line_numbers_by_doc(first_occurrences).coalesce(tasks)
        )


def dedup_lines(
    docs: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``, keeping all rows.

    Lines are split on line feeds. Lines without terms, such as blank lines and horizontal rules,
    are always kept. A null text stays null and has no lines. Null ids sort first, different texts
    with the same id are separate documents, and exact duplicate rows get the same result. Other
    columns pass through, but existing ``n_lines`` and ``n_removed`` columns are overwritten. Lines
    are never truncated for comparison, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100: {percent}")
    temp_col = unique_column_name(docs.columns, "first")
    first_occurrences = _find_first_occurrences(
        docs.select("doc_id", "text"), max_bits, percent
    )
    first_occurrences = broadcast_if_small(first_occurrences).select(
        F.struct("doc", "numbers").alias(temp_col)
    )

    def filter_lines(lines: Column) -> Column:
        termless_numbers = F.transform(
            lines, lambda line, number: F.when(~line.rlike(TERM_CHARACTER), number)
        )
        line_numbers = F.array_union(
            F.coalesce(F.col(temp_col)["numbers"], F.array()), termless_numbers
        )
        retained_lines = F.transform(
            F.sort_array(F.array_compact(line_numbers)), lambda number: lines[number]
        )
        return F.struct(F.size(lines).alias("n_lines"), retained_lines.alias("kept"))

    n_lines = F.col(temp_col)["n_lines"]
    retained_lines = F.col(temp_col)["kept"]
    return (
        docs.join(first_occurrences, row_key() == F.col(temp_col)["doc"], "left")
        .withColumn(temp_col, let(F.split("text", "\n"), filter_lines))
        .withColumns(
            {
                "text": F.array_join(retained_lines, "\n"),
                "n_lines": F.greatest(n_lines, F.lit(0)).cast("long"),
                "n_removed": F.greatest(
                    n_lines - F.size(retained_lines), F.lit(0)
                ).cast("long"),
            }
        )
        .drop(temp_col)
    )
