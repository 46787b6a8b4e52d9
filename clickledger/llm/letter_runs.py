"""Vectorized tokenization of text batches into letter runs, with no Python object per run."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickledger.llm.batches import unflatten_binary, flatten_binary

# Byte lookup table that lowercases A-Z, maps ASCII non-letters to 0 and preserves other bytes.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


class BagsOfWords(NamedTuple):
    """Sparse token counts, sorted by row.

    Row ``rows[i]`` contains ``counts[i]`` occurrences of the token ``names[codes[i]]``.
    """

    names: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def pooled(self, group_ids: np.ndarray) -> tuple[BagsOfWords, np.ndarray]:
        """Return one bag per row group and the number of entries merged into each output entry."""
        vocab_size = max(len(self.names), 1)
        keys = group_ids[self.rows].astype(np.int64) * vocab_size + self.codes
        keys, inverse, entry_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        counts = np.bincount(inverse, self.counts).astype(np.int64)
        return (
            BagsOfWords(self.names, *np.divmod(keys, vocab_size), counts),
            entry_counts,
        )


def count_letter_runs(texts: pa.Array) -> BagsOfWords:
    """Count each text's runs of ASCII letters and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_binary(texts)
    case_folded = _CASE_FOLD_TABLE[data]
    in_run = case_folded != 0
    is_start = np.append(True, ~in_run)
    is_start[offsets] = True
    is_start = is_start[:-1] & in_run
    letters = case_folded[in_run]
    runs = unflatten_binary(
        letters, np.append(np.flatnonzero(is_start[in_run]), len(letters))
    ).dictionary_encode()

    runs_per_row = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    vocab_size = max(len(runs.dictionary), 1)
    keys = (
        np.repeat(np.arange(len(texts)) * vocab_size, runs_per_row)
        + runs.indices.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    return BagsOfWords(runs.dictionary, *np.divmod(keys, vocab_size), counts)


def first_occurrence_indices(*columns: pa.Array) -> np.ndarray:
    """Map each row to the index of the first identical row. Columns must not contain nulls."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        keys = keys * len(column) + column.dictionary_encode().indices.to_numpy()
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first_indices[inverse]
