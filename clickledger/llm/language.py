"""Word-based language identification with character n-gram backoff.

Follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word seen in any language is scored by its log frequency in each. An out-of-vocabulary (OOV)
word gets the mean score of its longest n-grams seen in any language. A language that lacks a known
word or n-gram gets a floor score below all observed frequencies.

The tables store each score as a ``gain`` over that floor, so missing entries need no row. Gains
are integer millionths, which makes sums and ties independent of the partitioning.

The model is trained on every labelled text and stays distributed. Only its most frequent words
are broadcast; they cover most of a text map-side, and the remaining words are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import slice_batches, select_text_bytes
from clickledger.llm.letter_runs import (
    BagsOfWords,
    first_occurrence_indices,
    count_letter_runs,
)
from clickledger.operators.skew import join_lookup
from clickledger.sources.scratch import (
    materialize,
    resolve_output_folder,
    scratch_tables,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
GAIN_SCALE = 1_000_000
# The floor is the frequency of this pseudocount in the language with the most words.
SMOOTHING_COUNT = 0.1
# Cap the number of gains and the bytes per word to limit the broadcast to about 30 MB.
BROADCAST_GAINS = 700_000
_BROADCAST_WORD_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """Lookup tables with columns ``word`` or ``gram``, ``language`` and ``gain``.

    ``language`` is an index into ``languages``, which is sorted by descending word count.
    """

    languages: tuple[str, ...]
    words: DataFrame
    grams: DataFrame
    longest_gram: int


def _extract_words(texts: pa.Array) -> BagsOfWords:
    """Tokenize texts into lowercase words, each a letter followed by any letters and marks."""
    runs = count_letter_runs(texts)
    lowercased = pc.utf8_lower(runs.names.cast(pa.string()))
    normalized = pc.replace_substring_regex(
        lowercased, r"^\P{L}+|[^\p{L}\p{M}]\P{L}*", " "
    )
    tokens = pc.split_pattern(normalized, " ")
    is_word = pc.not_equal(tokens.flatten(), "")
    run_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

    offsets = np.searchsorted(run_indices, np.arange(len(tokens) + 1))
    sizes = np.diff(offsets)[runs.codes]
    shifts = np.repeat(offsets[runs.codes] - (np.cumsum(sizes) - sizes), sizes)
    rows = np.repeat(runs.rows, sizes)
    counts = np.repeat(runs.counts, sizes)
    return BagsOfWords(
        tokens.flatten().filter(is_word), rows, shifts + np.arange(len(shifts)), counts
    )


def _select_valid_utf8(docs: DataFrame, *other_columns: str) -> DataFrame:
    return select_text_bytes(
        docs.withColumn("text", F.make_valid_utf8("text")), *other_columns
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags, _ = _extract_words(batch["text"]).pooled(
                first_occurrence_indices(batch["lang"])
            )
            columns = [
                batch["lang"].take(bags.rows),
                bags.names.take(bags.codes),
                bags.counts,
            ]
            yield pa.record_batch(columns, names=["lang", "word", "count"])

    return (
        _select_valid_utf8(docs.filter(F.col("lang").isNotNull()), "lang")
        .mapInArrow(count_batch_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )


def _explode_ngrams(words: DataFrame, max_ngram_size: int) -> DataFrame:
    """Explode each space-padded word into one row per character ``gram``, with its length ``n``."""
    n, length = F.col("n"), F.length("padded")
    return (
        words.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" ")))
        # Split long words into arrays: indexing is O(n) in a string but O(1) in an array.
        .withColumn(
            "characters", F.when(F.octet_length("word") > 256, F.split("padded", ""))
        )
        .withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_ngram_size), length)))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), length - n + 1)))
        .select(
            *words.columns,
            n,
            F.coalesce(
                F.array_join(F.slice("characters", "start", n), ""),
                F.substring("padded", "start", n),
            ).alias("gram"),
        )
        .filter(F.col("gram") != " ")
    )


def _with_gains(counts: DataFrame) -> DataFrame:
    """Add a ``gain`` from each ``count`` relative to the total for its ``language`` and ``n``."""
    totals = materialize(
        counts.groupBy("n", "language").agg(F.sum("count").alias("total"))
    )
    totals = totals.join(totals.groupBy("n").agg(F.max("total").alias("largest")), "n")
    gain = F.log(F.col("count") / F.col("total") * F.col("largest")) - math.log(
        SMOOTHING_COUNT
    )
    return join_lookup(counts, totals, ["n", "language"]).select(
        *counts.columns, F.floor(gain * GAIN_SCALE).cast("int").alias("gain")
    )


def fit_language_model(
    docs: DataFrame, max_ngram_size: int = 4, destination: str | None = None
) -> LanguageModel:
    """Fit word and n-gram tables on all texts with a ``lang`` and write them to ``destination``.

    Texts are neither truncated nor deduplicated. Languages whose texts have no letters are omitted.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, destination)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    with scratch_tables(spark) as store:
        counts = store(_count_words(docs))
        language_totals = counts.groupBy("lang").agg(F.sum("count").alias("size"))
        top_languages = language_totals.orderBy(F.desc("size"), "lang").take(
            MAX_LANGUAGES + 1
        )
        if len(top_languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = [row.lang for row in top_languages]
        position = F.array_position(
            F.lit(languages).cast("array<string>"), F.col("lang")
        )
        words = counts.select(
            "word", (position - 1).cast("int").alias("language"), "count"
        )
        ngrams = _explode_ngrams(words, max_ngram_size).groupBy("gram", "n", "language")
        ngrams = store(ngrams.agg(F.sum("count").alias("count")))
        return LanguageModel(
            tuple(languages),
            write_and_reload(
                _with_gains(words.withColumn("n", F.lit(0))).drop("n"), "words"
            ),
            write_and_reload(_with_gains(ngrams).drop("n", "count"), "grams"),
            max_ngram_size,
        )


def _collect_common_words(model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Collect the most frequent words and their language-by-word gain matrix to the driver."""
    n_languages = max(len(model.languages), 1)
    gains_by_language = F.collect_list(F.struct("language", "gain")).alias("gains")
    entries = (
        model.words.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"), gains_by_language)
        .orderBy(F.desc("count"), "word")
        .limit(BROADCAST_GAINS // n_languages)
        .select("word", F.inline("gains"))
        .toArrow()
    )
    words = entries["word"].combine_chunks().dictionary_encode()
    gains = np.zeros((n_languages, len(words.dictionary)), np.int32)
    gains[entries["language"].to_numpy(), words.indices.to_numpy()] = entries[
        "gain"
    ].to_numpy()
    return words.dictionary, gains


def _score_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each ``row``, sum the common words' ``gains`` by language and list the ``rare`` words."""
    common_words = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, gains = common_words.value
        for batch in slice_batches(batches):
            bags, n_rows = _extract_words(batch["text"]), batch.num_rows
            indices = (
                pc.index_in(bags.names, words).fill_null(-1).to_numpy()[bags.codes]
            )
            is_common = indices >= 0
            rows, counts, indices = (
                bags.rows[is_common],
                bags.counts[is_common],
                indices[is_common],
            )
            sums = np.stack(
                [
                    np.bincount(rows, counts * lang_gains[indices], n_rows)
                    for lang_gains in gains
                ],
                axis=1,
            )
            rare = pa.StructArray.from_arrays(
                [bags.names.take(bags.codes[~is_common]), bags.counts[~is_common]],
                ["word", "count"],
            )
            offsets = np.arange(n_rows + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.bincount(bags.rows, bags.counts, n_rows).astype(
                        np.int64
                    ),
                    "gains": pa.ListArray.from_arrays(
                        offsets * len(gains), sums.astype(np.int64).ravel()
                    ),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(bags.rows[~is_common], offsets).astype(
                            np.int32
                        ),
                        rare,
                    ),
                }
            )

    schema = "doc_id long, n_words long, gains array<long>, rare array<struct<word string, count long>>"
    return (
        _select_valid_utf8(docs)
        .mapInArrow(score_batches, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )


def _score_with_ngram_backoff(oov_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each word's mean gain per language over its longest known n-grams."""
    # Sentinel language -1 has a gain of 1 for every known n-gram, so its sum is their count.
    sentinel_rows = model.grams.select("gram", F.lit(-1), F.lit(1)).distinct()
    # Repartition by word first so the much larger aggregations below need no extra shuffle.
    oov_words = oov_words.withColumn("id", F.xxhash64("word")).repartition("id")
    ngrams = _explode_ngrams(oov_words, model.longest_gram)
    sums = (
        join_lookup(ngrams.drop("word"), model.grams.union(sentinel_rows), ["gram"])
        .groupBy("id", "n", "language")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("n", "language", "gain")).alias("sums"),
            F.max(F.when(F.col("language") < 0, F.struct("n", "gain"))).alias("known"),
        )
    )
    return (
        sums.select("id", "known", F.inline("sums"))
        .filter((F.col("n") == F.col("known.n")) & (F.col("language") >= 0))
        .select("id", "language", F.expr("int(gain div known.gain)").alias("gain"))
    )


def _score_rare_words(rare: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``row``, ``language`` and ``gain`` for words outside the broadcast vocabulary."""
    word_id = F.xxhash64("word").alias("id")
    joined = materialize(
        rare.select("word").distinct().join(model.words, "word", "left")
    )
    is_known = F.col("language").isNotNull()
    gains = joined.filter(is_known).select(word_id, "language", "gain")
    gains = gains.union(
        _score_with_ngram_backoff(joined.filter(~is_known).select("word"), model)
    )
    scored = join_lookup(rare.select("row", "count", word_id), gains, ["id"])
    return scored.select(
        "row", "language", (F.col("count") * F.col("gain")).alias("gain")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1, and ``n_words`` for each row.

    Only ``text`` is scored, without truncation. The score is the likelihood of an average word,
    normalized across languages, so mixed-language texts score low. Ties go to the language with
    the most training words, which is therefore also the prediction for an unknown script.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Rows with null or duplicate ids are scored independently, other
    columns are ignored, and empty input returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        partial_scores = store(_score_common_words(docs, model))
        totals = (
            partial_scores.select(
                "row", F.posexplode("gains").alias("language", "gain")
            )
            .union(
                _score_rare_words(partial_scores.select("row", F.inline("rare")), model)
            )
            .groupBy("row", "language")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_list(F.struct("language", "gain")))[
                    "gain"
                ].alias("gains")
            )
        )
        max_gain = F.col("best")
        n_words = F.col("n_words")
        labels = F.lit(list(model.languages)).cast("array<string>")
        prediction = F.when(
            n_words > 0,
            F.get(labels, (F.array_position("gains", max_gain) - 1).cast("int")),
        )
        ratios = F.transform(
            "gains", lambda gain: F.exp((gain - max_gain) / n_words / GAIN_SCALE)
        )
        normalizer = F.aggregate(ratios, F.lit(0.0), lambda total, ratio: total + ratio)
        return materialize(
            partial_scores.select("row", "doc_id", "n_words")
            .join(totals.withColumn("best", F.array_max("gains")), "row")
            .select(
                "doc_id",
                F.coalesce(prediction, F.lit(UNDETERMINED)).alias("lang_pred"),
                F.when(prediction.isNotNull(), 1 / normalizer)
                .otherwise(0.0)
                .alias("score"),
                n_words,
            )
        )
