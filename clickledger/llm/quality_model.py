"""Train a text quality classifier on labelled documents and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import (
    flatten_binary,
    release_memory,
    slice_batches,
    select_text_bytes,
)
from clickledger.llm.byte_network import CHUNK_SIZE, ByteNetwork, chunk_text, train
from clickledger.operators.skew import bucket_count
from clickledger.sources.scratch import materialize

TRAINING_SAMPLES = 25_600
CHUNKS_PER_SAMPLE = 4


def _chunk_texts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_binary(texts)
    return [chunk_text(text) for text in np.split(data, offsets[1:-1])]


def sample_chunks(chunks: np.ndarray, n_samples: int, doc_id: int) -> np.ndarray:
    """Draw ``n_samples`` random sets of distinct chunks, kept small to limit overfitting."""
    rng = np.random.default_rng(doc_id % 2**64)
    size = min(CHUNKS_PER_SAMPLE, len(chunks))
    return chunks[
        np.stack(
            [rng.choice(len(chunks), size, replace=False) for _ in range(n_samples)]
        )
    ]


def _collect_training_samples(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each training sample's chunks and its document's label to the driver."""
    docs = select_text_bytes(docs)
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = materialize(
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_docs)
    )
    samples_per_doc = bucket_count(TRAINING_SAMPLES, max(sampled_labels.count(), 1))

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = zip(_chunk_texts(batch["text"]), batch["doc_id"].to_pylist())
            chunks = pa.array(
                sample_chunks(text, samples_per_doc, doc_id).tobytes()
                for text, doc_id in texts
            )
            yield batch.select(["doc_id", "quality"]).append_column("chunks", chunks)

    samples = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(sample_batches, "doc_id long, quality double, chunks binary")
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
    )
    rows = sorted(samples.collect())
    arrays = (
        np.frombuffer(row.chunks, np.uint16).reshape(samples_per_doc, -1, CHUNK_SIZE)
        for row in rows
    )
    return list(chain(*arrays)), np.repeat(
        [row.quality for row in rows], samples_per_doc
    )


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4096
) -> ByteNetwork:
    """Train on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Uses the ``max_docs`` such documents with the lowest id hash. Training chunks are sampled from
    the full texts on the executors, so about 30 MB is collected regardless of text length. Other
    label values are ignored, and multiple labels for one id are averaged. With no labels or no
    documents, the network scores every text 0.5. Training is deterministic for the same input
    rows.
    """
    network = train(*_collect_training_samples(docs, labels, max_docs))
    release_memory()
    return network


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, using all its bytes as the only input.

    A null text is scored as an empty string, which is a single chunk of padding.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = [
            network.probabilities(_chunk_texts(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]).round(9))

    # Mark the UDF nondeterministic so that a filter on the score does not run inference twice.
    return score.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))
