"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

Each (language, source) group has a smoothed relative frequency ``p`` for every vocabulary term,
stored as an integer scaled by 10**9. The divergence of two groups is their triangular
discrimination, the sum of ``(p - q)**2 // (p + q)`` over all terms. Integer arithmetic keeps the
results deterministic.

The group x group x term computation is block-partitioned along all three axes, as in 3D matrix
multiplication (Agarwal et al., 1995). A group's slice of a term block is replicated to every cell
that needs it, a task computes one cell, and the partial results are summed along the term axis.
Task size is therefore independent of the number of sources and the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.batches import slice_batches, select_text_bytes
from clickledger.llm.letter_runs import first_occurrence_indices, count_letter_runs
from clickledger.operators.skew import materialize_lookup, join_lookup
from clickledger.sources.scratch import materialize, scratch_tables

SCALE = 10**9
PRIOR_COUNT = 2
_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_block", "high_block", "term_block"]


def _count_terms(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per group."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            groups = batch.select(_GROUP_KEYS)
            bags, doc_freqs = count_letter_runs(batch["text"]).pooled(
                first_occurrence_indices(*groups.columns)
            )
            columns = [bags.names.take(bags.codes), bags.counts, doc_freqs]
            names = [*_GROUP_KEYS, "term", "count", "documents"]
            yield pa.record_batch(
                [*groups.take(bags.rows).columns, *columns], names=names
            )

    return (
        select_text_bytes(docs, *_GROUP_KEYS)
        .mapInArrow(
            count_batch_terms,
            "lang string, source string, term binary, count long, documents long",
        )
        .groupBy(*_GROUP_KEYS, F.col("term").cast("string").alias("term"))
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _smoothed_share(count_expr: str, total_expr: str) -> Column:
    """Return the scaled, additively smoothed relative frequency, which is at least 1.

    The product is computed as a decimal because it can overflow 64 bits.
    """
    scaled = f"{SCALE} * CAST({count_expr} + {PRIOR_COUNT} AS DECIMAL(20))"
    return F.expr(
        f"1 + {scaled} div greatest({total_expr} + {PRIOR_COUNT} * n_terms, 1)"
    )


def _num_blocks(count_col: str, block_size: int) -> Column:
    return F.greatest(F.ceil(F.col(count_col) / block_size), F.lit(1))


def _explode_block_ids(num_blocks_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _compute_cell_divergences(cell: pa.Table) -> pa.Table:
    """Compute the partial divergence over one term block for each pair of groups in the cell."""
    # Sort so that each pair has the same (source, item) order in every term block.
    cell = cell.sort_by("source")
    sparse_shares = cell["shares"].combine_chunks()
    term_indices, values = (
        field.to_numpy() for field in sparse_shares.flatten().flatten()
    )
    shares = np.repeat(
        cell["absent"].to_numpy()[:, None], cell["width"][0].as_py(), axis=1
    )
    shares[pc.list_parent_indices(sparse_shares).to_numpy(), term_indices] = values

    block = cell["block"].to_numpy()
    low = cell["low_block"][0].as_py()
    high = cell["high_block"][0].as_py()
    candidates = np.flatnonzero(block == high)
    pairs = [np.empty((3, 0), np.int64)]
    for left_row in np.flatnonzero(block == low):
        right_rows = candidates[candidates > left_row] if low == high else candidates
        p, q = shares[left_row], shares[right_rows]
        divergences = ((p - q) ** 2 // (p + q)).sum(axis=1)
        pairs.append(
            np.stack([np.full_like(right_rows, left_row), right_rows, divergences])
        )
    left_rows, right_rows, values = np.hstack(pairs)
    result = (
        cell.select(_GROUP_KEYS)
        .take(left_rows)
        .append_column("item", cell["source"].take(right_rows))
    )
    return result.append_column("value", pa.array(values))


def _compute_pairwise_divergences(
    shares: DataFrame, groups: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the divergence (``value``) of each ``source``, ``item`` pair within a language."""
    block_widths = vocabulary.groupBy("lang", "term_block").agg(
        F.count("*").alias("width")
    )
    sparse_shares = shares.groupBy(*_GROUP_KEYS, "term_block").agg(
        F.collect_list(F.struct("place", "p")).alias("shares")
    )
    group_slices = groups.withColumn("term_block", _explode_block_ids("term_blocks"))
    block = F.pmod(F.xxhash64("source"), "group_blocks")
    other_block = F.col("other")
    unique_pairs = (
        join_lookup(group_slices, block_widths, ["lang", "term_block"], "left")
        .join(sparse_shares, [*_GROUP_KEYS, "term_block"], "left")
        .withColumn("other", _explode_block_ids("group_blocks"))
        .select(
            *_GROUP_KEYS,
            block.alias("block"),
            F.least(block, other_block).alias("low_block"),
            F.greatest(block, other_block).alias("high_block"),
            "term_block",
            F.zeroifnull("width").alias("width"),
            _smoothed_share("0", "total").alias("absent"),
            "shares",
        )
        .groupBy(_CELL_KEYS)
        .applyInArrow(
            _compute_cell_divergences,
            "lang string, source string, item string, value long",
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )
    swapped_pair = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")
    )
    return unique_pairs.select(
        "lang", F.inline(F.array(F.struct("source", "item"), swapped_pair)), "value"
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    groups_per_block: int = 128,
    terms_per_block: int = 2048,
) -> DataFrame:
    """Rank each source's pairwise divergences and most overrepresented terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part "pair"
    rank all other sources in the language by their divergence from this source. Rows with part
    "term" list the ``top_terms`` most overrepresented terms relative to the language as a whole.
    Ties are broken by ascending ``item``. A term is a sequence of ASCII letters and non-ASCII
    characters, with A-Z lowercased. A language's vocabulary consists of the terms that occur in at
    least ``min_documents`` of its documents.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. A group with no
    vocabulary terms gets a uniform distribution, and all divergences are 0 if the vocabulary is
    empty. Texts are never truncated, and rows are not deduplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    docs = docs.select("doc_id", "text", *_GROUP_KEYS).fillna("", _GROUP_KEYS)
    with scratch_tables(docs.sparkSession) as write_scratch:
        term_counts = write_scratch(_count_terms(docs))
        frequent_terms = write_scratch(
            term_counts.groupBy("lang", "term")
            .agg(
                F.sum("count").alias("lang_count"),
                F.sum("documents").alias("documents"),
            )
            .filter(F.col("documents") >= min_documents)
        )
        groups = write_scratch(docs.select(_GROUP_KEYS).distinct())
        vocab_stats = frequent_terms.groupBy("lang").agg(
            F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")
        )
        lang_stats = materialize_lookup(
            groups.groupBy("lang")
            .agg(F.count("*").alias("n_groups"))
            .join(vocab_stats, "lang", "left")
            .fillna(0)
            .withColumn("group_blocks", _num_blocks("n_groups", groups_per_block))
            .withColumn("term_blocks", _num_blocks("n_terms", terms_per_block))
        )

        term_index = (
            F.row_number().over(
                Window.partitionBy("lang", "term_block").orderBy("term")
            )
            - 1
        )
        vocabulary = materialize_lookup(
            join_lookup(frequent_terms, lang_stats, ["lang"])
            .withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
            .withColumns(
                {"place": term_index, "q": _smoothed_share("lang_count", "lang_total")}
            )
            .select("lang", "term", "term_block", "place", "q")
        )
        vocab_counts = write_scratch(
            join_lookup(term_counts.drop("documents"), vocabulary, ["lang", "term"])
        )
        group_totals = vocab_counts.groupBy(_GROUP_KEYS).agg(
            F.sum("count").alias("total")
        )
        groups = groups.join(group_totals, _GROUP_KEYS, "left").fillna(0)
        groups = materialize_lookup(join_lookup(groups, lang_stats, ["lang"]))
        shares = join_lookup(vocab_counts, groups, _GROUP_KEYS).withColumn(
            "p", _smoothed_share("count", "total")
        )

        overrepresented = shares.filter("p > q").withColumns(
            {"item": F.col("term"), "value": F.expr("(p - q) * (p - q) div (p + q)")}
        )
        ranked_terms = _rank_items(overrepresented, "term").filter(
            F.col("rank") <= top_terms
        )
        ranked_pairs = _rank_items(
            _compute_pairwise_divergences(shares, groups, vocabulary), "pair"
        )
        return materialize(ranked_pairs.union(ranked_terms))
