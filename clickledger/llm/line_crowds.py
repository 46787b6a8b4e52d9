"""Similarity join that finds all near-duplicate lines without an all-pairs comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import broadcast_if_small, fits_broadcast, hash_bucket
from clickledger.sources.scratch import Store

TILE_LINES = 256
# In an encoded line, each term is a single character of this many bytes.
_TERM_BYTES = 4
_BOUNDARY_MARKER = chr(2**16)
_NGRAM_SIZE = 3


def max_edit_distance(n_terms: Column, similarity_pct: int) -> Column:
    """Return the edit distance allowed between two lines, the longer of which has ``n_terms``."""
    return F.floor(n_terms.cast("long") * (100 - similarity_pct) / 100)


def materialize_in_parts(df: DataFrame, parts: int, store: Store) -> DataFrame:
    """Materialize ``df`` one ``part`` at a time and union the results.

    When that column is derived from a shuffle key, Spark pushes the filter below the shuffle,
    so each pass only needs disk space for its own part.
    """
    # A scalar literal would be inlined in the generated code, forcing a recompile for each part.
    conditions = (
        F.array_contains(F.lit([part]), F.col("part")) for part in range(parts)
    )
    stored = (store(df.filter(condition).drop("part")) for condition in conditions)
    return reduce(lambda acc, part_df: acc.union(part_df), stored)


def _grams(spellings: DataFrame, width: int) -> DataFrame:
    """Explode each ``line`` into n-grams of ``width`` terms.

    Each row has the n-gram's hash (``bin``), its offset (``place``) and the line's ``n_terms``.
    """
    length = F.col("n_terms")
    ngram = F.substring("line", F.col("place") * _TERM_BYTES + 1, width * _TERM_BYTES)
    return (
        spellings.withColumns(
            {"n_terms": F.length("line"), "line": F.col("line").cast("binary")}
        )
        .filter(length >= width)
        .withColumn("n_grams", length - width + 1)
        .withColumn("place", F.explode_outer(F.sequence(F.lit(0), length - width)))
        .withColumn("bin", F.xxhash64(ngram))
        .drop("line")
    )


def _max_missing_ngrams(n_terms: Column, width: int, similarity_pct: int) -> Column:
    """Return the maximum number of a line's n-grams that can be missing from a similar line.

    An edit destroys at most ``width`` n-grams. A longer match may allow more edits, but each of
    its extra terms is an insertion, which destroys one n-gram fewer.
    """
    bounds = (
        width * max_edit_distance(n_terms + extra, similarity_pct) - extra
        for extra in range(width + 1)
    )
    return F.greatest(*bounds)


def _prepare_join_side(stored: DataFrame) -> tuple[DataFrame, bool]:
    """Broadcast ``stored`` if it fits, without rematerializing. Return ``(df, is_broadcast)``."""
    is_small = fits_broadcast(stored)
    return F.broadcast(stored) if is_small else stored, is_small


def _build_prefixes(
    ngrams: DataFrame,
    is_shared: Column,
    width: int,
    similarity_pct: int,
    store: Store,
    parts: int,
) -> DataFrame:
    """Build a ``prefix`` for each ``key`` whose unshared n-grams fit within its edit budget.

    The prefix holds the rarest shared n-grams, one more than the remaining budget can destroy, so
    the rarest n-gram common to two similar lines is in both prefixes. A line is flagged ``loose``
    if its edit budget can destroy all of its n-grams.
    """
    counts = ngrams.groupBy("bin").agg(
        is_shared.alias("is_shared"), F.count("*").alias("count")
    )
    counts = counts.filter("is_shared").drop("is_shared")
    counts = materialize_in_parts(
        counts.withColumn("part", hash_bucket(parts, "bin")), parts, store
    )
    counts, is_broadcast = _prepare_join_side(counts)
    parts = 1 if is_broadcast else parts
    has_count = F.col("count").isNotNull()
    n_grams = F.col("n_grams")
    max_missing = _max_missing_ngrams(F.col("n_terms"), width, similarity_pct)
    remaining_budget = (max_missing - (n_grams - F.size("shared"))).cast("int")
    prefix = F.array_distinct(
        F.slice(F.sort_array("shared")["bin"], 1, remaining_budget + 1)
    )
    # Drop unshared n-grams, but keep the first of a ``loose`` line, which may have no shared ones.
    prefixes = (
        ngrams.join(counts, "bin", "left")
        .filter(has_count | ((F.col("place") == 0) & (max_missing >= n_grams)))
        .groupBy("key")
        .agg(
            F.max("n_terms").alias("n_terms"),
            F.max("n_grams").alias("n_grams"),
            F.collect_list(F.when(has_count, F.struct("count", "bin"))).alias("shared"),
        )
        .filter(remaining_budget >= 0)
        .select("key", prefix.alias("prefix"), (max_missing >= n_grams).alias("loose"))
    )
    return materialize_in_parts(
        prefixes.withColumn("part", hash_bucket(parts, "key")), parts, store
    )


def _index_prefixes(prefixes: DataFrame, *other_columns: str) -> DataFrame:
    """Index each ``key`` by every ``bin`` in its prefix, with any preceding bin as ``rarer``."""

    def build_entry(ngram: Column, position: Column) -> Column:
        return F.struct(
            ngram.alias("bin"), F.get("prefix", position - 1).alias("rarer")
        )

    return prefixes.select(
        "key", *other_columns, F.inline(F.transform("prefix", build_entry))
    )


def find_match_candidates(
    spellings: DataFrame, similarity_pct: int, store: Store, parts: int = 1
) -> DataFrame:
    """Return the encoded lines that may match one in another ``group``, each with its ``prefix``.

    A trigram found in no other group must be destroyed by an edit to reach such a match, so lines
    with more of these than their edit budget allows are pruned. This needs only counts, not pairs,
    and excludes both lines that merely share common words and groups that are already complete.
    The same counts rank the shared trigrams, so indexing does not need to extract them again.

    A singleton line may have a null ``group``, which halves the shuffle size of its trigrams.
    Trigrams are counted in ``parts`` passes.
    """
    # Pad both ends so that the first two and last two terms also form trigrams.
    padded = spellings.withColumn(
        "line", F.concat(F.lit(_BOUNDARY_MARKER), "line", F.lit(_BOUNDARY_MARKER))
    )
    ngrams = _grams(padded, _NGRAM_SIZE).withColumn("n_terms", F.col("n_terms") - 2)
    is_shared_with_singleton = F.count("*") > F.greatest(F.count("group"), F.lit(1))
    is_shared = is_shared_with_singleton | (F.min("group") != F.max("group"))
    prefixes, _ = _prepare_join_side(
        _build_prefixes(ngrams, is_shared, _NGRAM_SIZE, similarity_pct, store, parts)
    )
    return spellings.join(prefixes, "key").withColumn(
        "group", F.coalesce("group", "key")
    )


def index_by_rarest_ngrams(
    spellings: DataFrame, similarity_pct: int, store: Store, parts: int = 1
) -> DataFrame:
    """Index each ``key`` by its encoded ``line`` so that any two similar lines share a ``bin``.

    Implements the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in
    Data Cleaning" (2006), over term bigrams. An edit destroys at most two, so the rarest bigram
    common to two similar lines is among the first few of both. Boilerplate sorts last.
    Below 75 percent similarity, matching lines may share no bigram, so unigrams are used instead.
    Each row also includes the line's next ``rarer`` bin, if any.
    """
    width = 2 if similarity_pct >= 75 else 1
    ngrams = _grams(spellings, width)
    return _index_prefixes(
        _build_prefixes(ngrams, F.count("*") > 1, width, similarity_pct, store, parts)
    )


def _find_multi_group_bins(index_df: DataFrame) -> DataFrame:
    """Return each ``bin`` that spans multiple groups, with its ``largest`` group and tile counts.

    ``row`` is the tile count for lines outside that group, and ``column`` the count for all lines.
    """
    return (
        index_df.groupBy("bin", "group")
        .count()
        .groupBy("bin")
        .agg(
            F.max_by("group", "count").alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_LINES).alias("row"),
            F.ceil(F.sum("count") / TILE_LINES).alias("column"),
        )
        .filter(F.col("row") > 0)
    )


def index_match_candidates(
    candidates: DataFrame, similarity_pct: int, store: Store, parts: int = 1
) -> DataFrame:
    """Index ``find_match_candidates`` output so similar lines in different groups share a ``bin``.

    Each line is indexed by the trigrams in its prefix. A bin with up to ``TILE_LINES`` lines outside
    its largest group generates at most that many pairs per line. Larger bins indicate boilerplate
    and are dropped. Their lines, along with the ``loose`` ones, are reindexed with
    ``index_by_rarest_ngrams``, which needs a smaller portion of each line.
    """
    # The trigram of a single-term line covers the whole line, so no other line shares it.
    index_df = store(_index_prefixes(candidates.filter(F.length("line") > 1), "group"))
    oversized_bins = store(
        _find_multi_group_bins(index_df).filter(F.col("row") > 1).select("bin")
    )
    index_df = index_df.drop("group")
    loose_keys = candidates.filter("loose").select("key")
    if oversized_bins.isEmpty() and loose_keys.isEmpty():
        return index_df
    oversized_bins = broadcast_if_small(oversized_bins)
    fallback_keys = store(
        index_df.join(oversized_bins, "bin", "left_semi")
        .select("key")
        .union(loose_keys)
        .distinct()
    )
    fallback_lines = store(
        candidates.join(broadcast_if_small(fallback_keys), "key").select("key", "line")
    )
    fallback_index = index_by_rarest_ngrams(
        fallback_lines, similarity_pct, store, parts
    )
    return index_df.join(oversized_bins, "bin", "left_anti").unionByName(fallback_index)


def across_groups(
    index_df: DataFrame, lines: DataFrame, predicate: Column, store: Store
) -> DataFrame:
    """Return cross-group (``line``, ``other``) pairs that share a ``bin`` and satisfy ``predicate``.

    A bin's largest group is never self-joined, so a cluster of known near-duplicates generates no
    pairs. The remaining lines are joined to the whole bin in tiles of about ``TILE_LINES`` per side,
    and pairs are filtered within each tile. Pairs with the same ``rarer`` bin are deferred to it.
    """
    bins = store(_find_multi_group_bins(index_df))
    binned_lines = store(
        index_df.join(bins.hint("merge"), "bin").join(lines.hint("merge"), "key")
    )

    def assign_tiles(salt_col: str, replica_col: str) -> DataFrame:
        salted = binned_lines.withColumn(salt_col, F.pmod("key", salt_col)).drop("key")
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    left_df = (
        assign_tiles("row", "column")
        .filter(F.col("group") != F.col("largest"))
        .drop("largest")
    )
    renames = {"line": "other", "group": "other_group", "rarer": "other_rarer"}
    right_df = assign_tiles("column", "row").withColumnsRenamed(renames)
    is_canonical_pair = F.expr("other_group = largest OR other_group < `group`")
    is_first_shared_bin = F.expr("(rarer = other_rarer) IS NOT TRUE")
    return (
        left_df.join(right_df.hint("merge"), ["bin", "row", "column"])
        .filter(is_canonical_pair & is_first_shared_bin & predicate)
        .select("line", "other")
    )
