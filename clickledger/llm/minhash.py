"""Shingling, one-permutation MinHash signatures and exact Jaccard checks for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from clickledger.llm.batches import unflatten_binary, flatten_binary

# Odd constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _combine_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix one more element into each sequence's running hash."""
    state = state * _GOLDEN_RATIO_64 + value
    state = (state ^ (state >> np.uint64(30))) * _MIX_MULTIPLIER
    return state ^ (state >> np.uint64(27))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``width`` words has one shingle, and a text with no words has none.
    """
    data, offsets = flatten_binary(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(True, ~is_word_byte)
    is_boundary[offsets] = True
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_boundary[:-1][is_word_byte]), len(word_bytes)
    )
    words = unflatten_binary(word_bytes, word_offsets).dictionary_encode()
    vocab_hashes = [
        xxh3_64_intdigest(word.lower()) for word in words.dictionary.to_pylist()
    ]
    word_hashes = np.array(vocab_hashes, np.uint64)[words.indices.to_numpy()]

    text_starts = np.searchsorted(
        np.flatnonzero(is_boundary[:-1] & is_word_byte), offsets[1:-1]
    )
    for sequence in np.split(word_hashes, text_starts):
        window_size = max(1, min(width, len(sequence)))
        shingles = np.zeros(len(sequence) - window_size + 1, np.uint64)
        for shift in range(window_size):
            shingles = _combine_hashes(
                shingles, sequence[shift : shift + len(shingles)]
            )
        shingles.sort()
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


class BandKeys:
    """LSH band keys from one-permutation hashing with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, and each bin keeps its minimum shingle hash. An empty bin
    probes the others in its own random order and copies the first non-empty one.
    """

    def __init__(self, bands: int, rows: int) -> None:
        self._rows, self._bins = rows, bands * rows
        bins = np.arange(self._bins)
        probe_rank = (
            np.random.RandomState(0).rand(self._bins, self._bins).argsort(axis=0) + 1
        )
        probe_rank[bins, bins] = 0
        # Entry [donor, bin] sorts by probe rank; modulo the bin count, it gives the donor index.
        self._probes = (probe_rank * self._bins + bins[:, None]).astype(np.int32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(32)
        bin_ids = ((shingles >> half_bits) * np.uint64(self._bins) >> half_bits).astype(
            np.intp
        )
        counts = np.bincount(bin_ids, minlength=self._bins)
        donors = self._probes[counts > 0].min(axis=0) % self._bins
        return shingles[(np.cumsum(counts) - counts)[donors]]

    def __call__(self, sets: list[np.ndarray]) -> pa.Array:
        """Return one key per band for each shingle set, or an empty list for an empty set."""
        bands = self._bins // self._rows
        signatures = np.array([self.signature(s) for s in sets if len(s)], np.uint64)
        keys = np.arange(bands, dtype=np.uint64)
        for row in signatures.reshape(-1, self._rows, bands).swapaxes(0, 1):
            keys = _combine_hashes(keys, row)
        offsets = np.cumsum(
            [0, *(bands if len(s) else 0 for s in sets)], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def verify_star_candidates(tile: pa.Table, percent: int) -> pa.Table:
    """Compare each centre in a tile with the tile's leaves by exact Jaccard similarity.

    Rows with the same ``component`` are already connected. Returns one link for each component
    merged into a smaller id, pointing to the smallest reachable id, regardless of row order.
    """
    tile = tile.sort_by("is_centre")
    data, offsets = flatten_binary(tile["shingles"].combine_chunks())
    offsets //= 8
    unique_shingles, codes = np.unique(data.view(np.uint64), return_inverse=True)
    sizes = np.diff(offsets)
    initial_labels = tile["component"].to_numpy()
    n_leaves = int((~tile["is_centre"].to_numpy()).sum())

    labels = initial_labels.copy()
    in_centre = np.zeros(len(unique_shingles), np.int32)
    for centre in range(n_leaves, len(sizes)):
        is_unlinked = labels[:n_leaves] != labels[centre]
        if not is_unlinked.any():
            continue
        centre_codes = codes[offsets[centre] : offsets[centre + 1]]
        in_centre[centre_codes] = 1
        overlap = np.add.reduceat(
            in_centre.take(codes[: offsets[n_leaves]]), offsets[:n_leaves]
        )
        in_centre[centre_codes] = 0
        is_similar = 100 * overlap >= percent * (
            sizes[:n_leaves] + sizes[centre] - overlap
        )
        merged_labels = np.union1d(
            labels[:n_leaves][is_unlinked & is_similar], labels[centre]
        )
        labels[np.isin(labels, merged_labels)] = merged_labels[0]
    links = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table(list(links), names=["high", "low"])
