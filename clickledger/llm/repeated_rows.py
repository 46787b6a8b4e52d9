"""Deduplicate rows without shuffling the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickledger.operators.skew import broadcast_if_small


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Only rows with a duplicate ``doc_id`` are shuffled."""
    dup_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    dup_ids = broadcast_if_small(dup_ids)
    same_id = docs["doc_id"].eqNullSafe(dup_ids["doc_id"])
    return docs.join(dup_ids, same_id, "left_anti").union(
        docs.join(dup_ids, same_id, "left_semi").distinct()
    )
