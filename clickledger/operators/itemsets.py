"""Frequent itemset mining for pairs and triples of modules used in the same session.

Uses a level-wise (Apriori) search: an itemset is counted only if all its subsets are frequent.
MLlib's FP-growth has no limit on itemset size, so a few long sessions would make it enumerate
every subset of their modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators import kernels
from clickledger.operators.matrices import SparseMatrix
from clickledger.operators.skew import (
    bucket_count,
    explode_buckets,
    hash_bucket,
    join_lookup,
)
from clickledger.sources.scratch import materialize

BASKETS_PER_BLOCK = 65_536
ITEM_COLUMNS = ("module_a", "module_b", "module_c")


def frequent_itemsets(baskets: DataFrame, inverse_min_support: int = 500) -> DataFrame:
    """Return pairs and triples with support >= 1 / ``inverse_min_support``, in two or more baskets.

    ``lift`` is an itemset's support divided by the support expected if modules were independent.
    """
    baskets = materialize(
        baskets.select(F.monotonically_increasing_id().alias("id"), "modules")
    )
    total = baskets.count()
    is_frequent = (F.col("sessions") * inverse_min_support >= total) & (
        F.col("sessions") >= 2
    )

    items = baskets.select(
        "id", F.size("modules").alias("size"), F.explode("modules").alias("m")
    )
    frequent_items = materialize(
        items.groupBy("m").agg(F.count("*").alias("sessions")).filter(is_frequent)
    )
    entries = join_lookup(
        items.filter(F.col("size") >= 2), frequent_items, ["m"], "left_semi"
    ).select(
        F.col("id").alias("row"), F.col("m").alias("column"), F.lit(1.0).alias("value")
    )
    basket_matrix = SparseMatrix(entries, total, frequent_items.count())
    pairs = materialize(_pair_counts(basket_matrix).filter(is_frequent))
    triples = _triple_counts(baskets, pairs, total).filter(is_frequent)

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    expected_support = F.lit(1.0)
    for item_col in ITEM_COLUMNS:
        supports = frequent_items.select(
            F.col("m").alias(item_col), F.col("sessions") / total
        )
        itemsets = itemsets.join(
            supports.toDF(item_col, f"{item_col}_support"), item_col, "left"
        )
        expected_support *= F.coalesce(f"{item_col}_support", F.lit(1.0))
    support = F.col("sessions") / total
    return itemsets.select(
        *ITEM_COLUMNS,
        "sessions",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _pair_counts(basket_matrix: SparseMatrix) -> DataFrame:
    cooccurrences = (basket_matrix.transposed() @ basket_matrix).entries.filter(
        F.col("row") < F.col("column")
    )
    counts = cooccurrences.select("row", "column", F.col("value").cast("long"))
    return counts.toDF("module_a", "module_b", "sessions")


def _triple_counts(baskets: DataFrame, pairs: DataFrame, total: int) -> DataFrame:
    a, b, c = ITEM_COLUMNS
    edges = pairs.select(a, b)
    num_blocks = bucket_count(total, BASKETS_PER_BLOCK)
    candidates = (
        edges.join(edges.toDF(b, c), b)
        .join(edges.toDF(a, c), [a, c], "left_semi")
        .select(
            F.array(*ITEM_COLUMNS).alias("modules"),
            explode_buckets(num_blocks).alias("block"),
        )
    )
    return (
        baskets.filter(F.size("modules") >= 3)
        .select("modules", hash_bucket(num_blocks, "id").alias("block"))
        .groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(kernels.count_supersets, "modules array<string>, sessions long")
        .groupBy(
            *(
                F.col("modules")[i].alias(item_col)
                for i, item_col in enumerate(ITEM_COLUMNS)
            )
        )
        .agg(F.sum("sessions").alias("sessions"))
    )
