"""Batch tokenization that encodes each distinct word once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, as in token files.
Decode them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm.batches import to_bytes_list, unflatten_binary, flatten_binary

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
_MAX_CHUNKS = 256


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file as text, resolving relative paths against ``$TOKENIZER_DIR``.

    It must describe a byte-level BPE whose tokens never extend from a word into the following
    whitespace or punctuation. Only the submitting machine needs the file.
    """
    text = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    spec = json.loads(text)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if spec["model"]["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE")
    if last_step["add_prefix_space"] or spec["model"].get("dropout"):
        raise ValueError(
            f"{path} uses a prefix space or dropout, which are not supported"
        )
    return text


def max_token_id(tokenizer_json: str) -> int:
    """Return an upper bound on token ids without building a tokenizer, which takes tens of MB."""
    spec = json.loads(tokenizer_json)
    vocabulary = spec["model"]["vocab"]
    # Added tokens missing from the vocabulary get consecutive ids after it.
    n_added = sum(
        token["content"] not in vocabulary for token in spec.get("added_tokens", [])
    )
    return max([len(vocabulary) - 1, *vocabulary.values()]) + n_added


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find offsets no token spans: before whitespace, or between a letter and a period or comma."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A) | (data == 0x09))
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    # Do not split whitespace runs. Non-ASCII whitespace is C2 xx, or three bytes led by E1 to E3.
    spaces = spaces[
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    preceding_byte = data[np.maximum(punctuation - 1, 0)]
    return np.append(
        spaces, punctuation[(preceding_byte >= ord("a")) & (preceding_byte <= ord("z"))]
    )


class WordwiseEncoder:
    """Splits texts at word boundaries and calls ``encode_word`` only on cache misses."""

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word
        self._known = self._encoded(pa.array([], pa.binary()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(texts)
        bounds = np.sort(
            np.concatenate([offsets, _find_word_boundaries(data)]), kind="stable"
        )
        words = unflatten_binary(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_binary(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_binary(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _encoded(self, words: pa.Array) -> pa.Table:
        encoded = (
            self._encode_word(word.decode(errors="replace"))
            for word in to_bytes_list(words)
        )
        packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]
        return pa.table({"word": words, "ids": pa.array(packed, pa.binary())})

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, cached in Arrow at a fifth of a dict's size."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._encoded(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        # Frequent words appear early, so a full cache loses little by rejecting new entries.
        if len(new_entries) and len(self._known) < WORD_CACHE_SIZE:
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))
