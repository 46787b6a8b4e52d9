"""Flag documents whose text statistics are outliers in their group, in native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.expressions import let
from clickledger.llm.outliers import (
    chi_square_quantile,
    robust_estimates,
    with_distance,
)
from clickledger.operators.skew import join_lookup
from clickledger.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]++"
_WINDOW = 3
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW))
        )
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW))
        )

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW), build_ngram)
    )
    return F.when(
        F.size(words) > _WINDOW, let(let(ngrams, find_repeat_starts), count_covered)
    ).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``STATISTICS`` of each full text."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    statistics = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count(text, F.lit("[#*$%&|<>]")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _count_repeated_words(words),
        F.regexp_count(text, F.lit(r"\p{Lu}")),
    )
    keys = ["doc_id", "lang", "source"]
    return (
        docs.select(*keys, F.coalesce(text, F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .select(
            *keys,
            *(s.cast("long").alias(name) for name, s in zip(STATISTICS, statistics)),
        )
    )


def _quality_features() -> list[Column]:
    """Build length-independent ratios, log- or sqrt-transformed to be closer to normal.

    Each is scaled by a baseline spread that is tolerated even in a group with zero variance.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return [
        F.log1p(ratio("word_chars", "n_words")) / 0.07,
        F.sqrt(ratio("n_symbols", "word_chars")) / 0.03,
        F.sqrt(ratio("n_capitals", "word_chars")) / 0.05,
        F.sqrt(ratio("n_dup_lines", "n_words")) / 0.06,
        F.sqrt(ratio("n_repeat_words", "n_words")) / 0.2,
    ]


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.999,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    repeated, fails the base rules and has a null distance. The rest are kept unless their robust
    Mahalanobis distance exceeds the ``confidence`` quantile for a normal population. Texts are
    compared within their language and source, falling back to language alone if that group has
    fewer than ``min_group_size`` passing texts.

    A null text has no words. A null language or source is treated as a regular value. Ids are not
    used, so rows with null ids and duplicate rows are each evaluated and counted in their group.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    features = _quality_features()
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    stats = materialize(text_statistics(docs)).select(
        "doc_id",
        *STATISTICS,
        failed.alias("base_failed"),
        F.array(*features).alias("features"),
        F.xxhash64(F.to_json(F.struct("lang", "source")), F.lit("source")).alias("own"),
        F.xxhash64(F.to_json(F.struct("lang"))).alias("language"),
    )
    passed = ~F.col("base_failed")
    group_sizes = stats.filter(passed).groupBy("own").count()
    stats = join_lookup(
        stats, group_sizes.filter(F.col("count") >= min_group_size), ["own"], "left"
    )
    source_group = F.when(F.col("count").isNotNull(), F.col("own"))

    groups = F.explode(F.array_compact(F.array(source_group, "language"))).alias(
        "group"
    )
    estimates = robust_estimates(
        stats.filter(passed).select(groups, "features"), len(features)
    )
    stats = stats.withColumn("group", F.coalesce(source_group, "language"))
    threshold = chi_square_quantile(confidence, len(features))
    return with_distance(stats, estimates, len(features)).select(
        "doc_id",
        *STATISTICS[:-1],
        "base_failed",
        (passed & (F.col("distance") <= threshold)).alias("kept"),
        F.when(passed, F.round(F.sqrt("distance"), 6)).alias("distance"),
        STATISTICS[-1],
    )
