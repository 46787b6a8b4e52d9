"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer. The resulting features are max- and mean-pooled
across chunks to predict one probability per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_SIZE = 128
# The overlap exceeds the kernel size, so every convolution window fits within some chunk.
STRIDE = 120
KERNEL_SIZE = 5
EMBEDDING_DIM = 12
NUM_FILTERS = 32
HIDDEN_DIM = 32
# Padding symbol for texts shorter than one chunk.
PAD_ID = 256
CHUNK_BATCH_SIZE = 32
BATCH_SIZE = 32


def chunk_text(text: np.ndarray) -> np.ndarray:
    """Split bytes into overlapping rows of ``CHUNK_SIZE`` symbols, padding short texts.

    The last chunk is aligned with the end of the text.
    """
    symbols = np.full(max(len(text), CHUNK_SIZE), PAD_ID, np.uint16)
    symbols[: len(text)] = text
    last_start = len(symbols) - CHUNK_SIZE
    return sliding_window_view(symbols, CHUNK_SIZE)[
        np.append(np.arange(0, last_start, STRIDE), last_start)
    ]


def _convolve(taps: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution output with shape (positions, chunks, filters)."""
    symbols = chunks.T.astype(np.intp, order="C")
    num_positions = CHUNK_SIZE - KERNEL_SIZE + 1
    conv_out = taps[0].take(symbols[:num_positions], axis=0)
    for tap in range(1, KERNEL_SIZE):
        conv_out += taps[tap].take(symbols[tap : tap + num_positions], axis=0)
    return conv_out


class ByteNetwork(NamedTuple):
    """Network weights. Methods take each document as the chunks returned by ``chunk_text``."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        chunks = np.concatenate(documents)
        taps = self.embedding @ self.filters
        conv_max = [
            _convolve(taps, chunks[start : start + CHUNK_BATCH_SIZE]).max(axis=0)
            for start in range(0, len(chunks), CHUNK_BATCH_SIZE)
        ]
        return self.combine(
            np.concatenate(conv_max), np.array([len(d) for d in documents])
        )[-1]

    def combine(
        self, conv_max: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the layers after the convolution, given the number of chunks in each document."""
        doc_offsets = np.cumsum(chunk_counts) - chunk_counts
        conv_features = np.tanh(conv_max.astype(np.float64) + self.filter_bias)
        hidden_out = np.maximum(conv_features @ self.hidden + self.hidden_bias, 0)
        mean_pooled = np.add.reduceat(hidden_out, doc_offsets) / chunk_counts[:, None]
        pooled = np.hstack([np.maximum.reduceat(hidden_out, doc_offsets), mean_pooled])
        logits = pooled @ self.output + self.output_bias
        return conv_features, hidden_out, pooled, 0.5 + 0.5 * np.tanh(logits / 2)

    def gradient(
        self, documents: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as the weights."""
        chunks = np.concatenate(documents)
        chunk_counts = np.array([len(d) for d in documents])
        conv_out = _convolve(self.embedding @ self.filters, chunks)
        conv_max = conv_out.max(axis=0)
        conv_features, hidden_out, pooled, probability = self.combine(
            conv_max, chunk_counts
        )

        doc_index = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        d_logit = (probability - labels) / len(labels)
        d_pooled = np.outer(d_logit, self.output)[doc_index]
        is_max = hidden_out == pooled[doc_index, :HIDDEN_DIM]
        ties = np.add.reduceat(
            is_max, np.cumsum(chunk_counts) - chunk_counts, dtype=int
        )[doc_index]
        d_hidden = (hidden_out > 0) * (
            d_pooled[:, :HIDDEN_DIM] * is_max / ties
            + d_pooled[:, HIDDEN_DIM:] / chunk_counts[doc_index, None]
        )
        d_conv_max = (d_hidden @ self.hidden.T) * (1 - conv_features**2)

        max_positions = (conv_out == conv_max).argmax(axis=0)
        d_taps = np.zeros((KERNEL_SIZE, PAD_ID + 1, NUM_FILTERS))
        for tap in range(KERNEL_SIZE):
            symbols = np.take_along_axis(chunks, max_positions + tap, axis=1)
            np.add.at(d_taps[tap], (symbols, np.arange(NUM_FILTERS)), d_conv_max)
        return [
            (d_taps @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embedding.T @ d_taps,
            d_conv_max.sum(axis=0),
            conv_features.T @ d_hidden,
            d_hidden.sum(axis=0),
            pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        ]


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialize random weights with a zeroed output layer, so every text initially scores 0.5."""
    weights = (
        rng.normal(0, 0.5, (PAD_ID + 1, EMBEDDING_DIM)),
        rng.normal(
            0,
            (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5,
            (KERNEL_SIZE, EMBEDDING_DIM, NUM_FILTERS),
        ),
        np.full(NUM_FILTERS, -1.0),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
        np.zeros(HIDDEN_DIM),
        np.zeros(2 * HIDDEN_DIM),
        np.zeros(1),
    )
    return ByteNetwork(*(w.astype(np.float32) for w in weights))


def train(
    samples: Sequence[np.ndarray],
    labels: np.ndarray,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam for one shuffled epoch. Each sample is a few chunks from one document."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    order = rng.permutation(len(samples))
    first_moments, second_moments = (
        [np.zeros(w.shape) for w in network] for _ in range(2)
    )
    steps = len(samples) // BATCH_SIZE
    for step, indices in enumerate(
        order[: steps * BATCH_SIZE].reshape(steps, BATCH_SIZE), start=1
    ):
        gradients = network.gradient([samples[i] for i in indices], labels[indices])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
