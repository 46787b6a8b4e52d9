import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import byte_network, queries
from clickledger.llm.byte_network import ByteNetwork, chunk_text
from clickledger.llm.quality_model import (
    sample_chunks,
    fit_quality_network,
    quality_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_source,
)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 250])
def test_chunks_cover_every_convolution_window(length):
    def get_windows(symbols):
        return {
            tuple(symbols[i : i + byte_network.KERNEL_SIZE])
            for i in range(len(symbols) - 4)
        }

    text = np.arange(length, dtype=np.uint8)
    assert get_windows(text) <= set().union(*map(get_windows, chunk_text(text)))


def test_training_can_sample_every_chunk_of_long_text():
    chunks = np.arange(500, dtype=np.uint16)[:, None]
    assert set(sample_chunks(chunks, 3000, doc_id=-7).ravel()) == set(range(500))


def test_probabilities_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    net = ByteNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in byte_network.init_network(rng))
    )

    def encode_chunk(chunk):
        windows = (
            chunk[i : i + byte_network.KERNEL_SIZE] for i in range(len(chunk) - 4)
        )
        conv_outputs = [
            sum(net.embedding[s] @ f for s, f in zip(window, net.filters))
            for window in windows
        ]
        activations = np.tanh(np.max(conv_outputs, axis=0) + net.filter_bias)
        return np.maximum(activations @ net.hidden + net.hidden_bias, 0)

    documents = [chunk_text(rng.integers(256, size=n)) for n in (0, 90, 5000)]
    for chunks, actual in zip(documents, net.probabilities(documents)):
        chunk_features = [encode_chunk(chunk) for chunk in chunks]
        pooled = np.append(
            np.max(chunk_features, axis=0), np.mean(chunk_features, axis=0)
        )
        assert actual == pytest.approx(
            1 / (1 + np.exp(-pooled @ net.output - net.output_bias[0]))
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = byte_network.init_network(rng)
    network = ByteNetwork(*(w + rng.normal(0, 0.1, w.shape) for w in initial_weights))
    documents = [chunk_text(rng.integers(256, size=n)) for n in (200, 700, 130)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, step):
        p = network._replace(**{name: getattr(network, name) + step}).probabilities(
            documents
        )
        return -np.mean(np.log(np.where(labels, p, 1 - p)))

    for name, gradient in zip(network._fields, network.gradient(documents, labels)):
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-3)


def test_predicts_held_out_labels(spark, large_sample):
    labels = queries.read_table(spark, large_sample, "labels")
    held_out = (
        queries.quality_scores(spark, large_sample)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    ids = [
        i
        for (i,) in spark.range(200)
        .toDF("doc_id")
        .filter(queries.is_held_out())
        .collect()
    ]
    source = write_source(
        tmp_path, [(i, generate_text(i, 20)) for i in ids], [(i, 0, 0) for i in ids]
    )
    assert {row.score for row in queries.quality_scores(spark, source).collect()} == {
        0.5
    }


def test_scoring_handles_edge_case_rows_and_depends_only_on_full_text(spark):
    rows = [
        (100 + i, generate_text(i, 60) if i % 2 else "### $$$ " * 30) for i in range(40)
    ]
    rows += [
        (200, generate_text(0, 5000)),
        (201, generate_text(0, 5000) + " ### $$$" * 30),
    ]
    labels = [(100 + i, i % 2) for i in range(40)]
    labels += [(0, 1), (50, 1), (50, 0), (None, 1), (1, None)]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + rows)
    network = fit_quality_network(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = docs.select("doc_id", quality_score(F.col("text"), network)).collect()
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert (
        scores[0] == scores[1]
        and scores[201] < scores[200]
        and scores[100] < 0.1 < scores[101]
    )
