"""Tests for the operators' memory usage in the driver process."""

import os
import re
import weakref
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickledger.llm import batches, packing, quality_model, queries, tokens
from tests.llm.corpus import make_documents_df, generate_text


def test_packing_builds_tokenizer_only_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()

    def from_str(spec):
        if os.getpid() == driver_pid:
            raise MemoryError("a tokenizer was built outside a task")
        return Tokenizer.from_str(spec)

    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_str=from_str))
    docs = make_documents_df(spark, [(7, generate_text("packed", 10))])
    segments = packing.pack_documents(docs, queries.BYTE_TOKENIZER)
    assert [segment.doc_id for segment in segments.collect()] == [7]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
@pytest.mark.parametrize("added", [[], ["<first>", "<second>"]])
def test_max_token_id_matches_tokenizer_vocab(name, added):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer(name))
    tokenizer.add_special_tokens(added)
    assert tokens.max_token_id(tokenizer.to_str()) == max(
        tokenizer.get_vocab().values()
    )


def test_training_samples_are_released_after_fitting(spark, monkeypatch):
    sample_refs, alive_at_release = [], []

    def release_memory():
        alive_at_release.append(sum(ref() is not None for ref in sample_refs))

    def train(chunks, labels):
        sample_refs.extend(map(weakref.ref, chunks))

    monkeypatch.setattr(quality_model, "release_memory", release_memory)
    monkeypatch.setattr(quality_model, "train", train)
    labels = spark.range(4).selectExpr("id doc_id", "id % 2 quality")
    docs = make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(4)])
    quality_model.fit_quality_network(docs, labels)
    assert len(sample_refs) == quality_model.TRAINING_SAMPLES and alive_at_release == [
        0
    ]


def test_release_memory_reduces_rss_and_preserves_arrow_pool():
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    pool_backend = pa.default_memory_pool().backend_name
    buffers = [os.urandom(40_000) for _ in range(1000)]
    rss_before = get_rss_mb()
    buffers = buffers[99::100]
    batches.release_memory()
    assert (
        get_rss_mb() < rss_before - 25
        and pa.default_memory_pool().backend_name == pool_backend
    )
