"""Pipeline from raw documents to packed training tokens: filter, deduplicate, sanitise and pack.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet and
read back, so losing an executor only requires recomputing part of one stage.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All but the last return doc_id, text, lang, source and n_chars, and drop any other column.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.line_dedup import dedup_lines
from clickledger.llm.near_duplicates import drop_near_duplicates
from clickledger.llm.packing import pack_documents
from clickledger.llm.queries import (
    BYTE_TOKENIZER,
    MIN_QUALITY,
    learned_quality,
    read_table,
)
from clickledger.llm.repeated_rows import drop_duplicate_rows
from clickledger.llm.sanitise import sanitise
from clickledger.sources import files
from clickledger.sources.scratch import resolve_output_folder


def _to_documents(docs: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below ``MIN_QUALITY``.

    Null text is treated as empty and duplicate rows score the same. Without labels, all are kept.
    """
    return _to_documents(
        docs.filter(learned_quality(spark, docs, sf_dir) >= MIN_QUALITY)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that are left with only whitespace as a result.

    Null and empty texts pass through unchanged, and exact duplicate rows all keep the same lines.
    """
    is_blank_after_dedup = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    return _to_documents(dedup_lines(docs).filter(~is_blank_after_dedup))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows, then keep the smallest id in each near-duplicate cluster.

    A text that had lines removed is also compared using its original in ``documents``, so fragments
    of near-duplicates are dropped too. Rows with a null id or no words are never near-duplicates.
    """
    distinct_docs = drop_duplicate_rows(_to_documents(docs))
    return drop_near_duplicates(
        distinct_docs, originals=read_table(spark, sf_dir, "documents")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it. Null texts and duplicate rows are preserved."""
    return _to_documents(sanitise(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and position.

    Null text becomes a single EOS token, long texts span sequences, and every row is packed as is.
    """
    return pack_documents(docs, BYTE_TOKENIZER)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("packing", pack_tokens),
]


def _resolve_stage_folder(spark: SparkSession, first: str) -> str:
    """Return the first completed or unused attempt folder among ``first``, ``first.2``, ..."""
    attempt_paths = (
        f"{first}.{attempt}" if attempt > 1 else first for attempt in count(1)
    )
    return next(
        path
        for path in attempt_paths
        if not files.exists(spark, path) or files.exists(spark, f"{path}/_SUCCESS")
    )


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``<destination>/<stage name>``.

    Runs are resumable: completed stages are skipped, and an interrupted stage is rerun in a new
    folder next to its partial output. A destination must therefore be used for only one corpus.
    """
    folder = resolve_output_folder(spark, destination)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_folder(spark, f"{folder}/{name}")
        if not files.exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
