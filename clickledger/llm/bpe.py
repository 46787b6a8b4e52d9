"""Byte-pair encoding (BPE) using dynamic programming over word prefixes, plus decoding.

A token sequence is a valid BPE encoding if and only if all adjacent tokens are compatible: no
merge across their boundary takes priority over the merges that form them. Each prefix of a word
therefore has a unique last token: the only one ending there that is compatible with the last
token of the preceding prefix. An Aho-Corasick automaton finds the tokens that are suffixes of
each prefix, and backtracking from the end of the word recovers the encoding, all in linear time.

Normalization and pre-tokenization are delegated to the ``tokenizers`` library, as configured in
the tokenizer file. The library's merge and decode implementations are not used.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.batches import (
    flatten_binary,
    cache_per_worker,
    slice_batches,
    select_text_bytes,
)
from clickledger.llm.tokens import ID_TYPE, WordwiseEncoder, read_tokenizer

PAIR_CACHE_SIZE = 2**17
# Offset added to a symbol's code point to mark the end of a word.
_WORD_END = 0x1000


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE symbols to byte values.

    Printable, non-space bytes keep their code point. The rest are numbered from 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class PrefixTable:
    """Encodes single words with the vocabulary and merges of a BPE model."""

    def __init__(self, model: dict) -> None:
        if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("subword prefixes and ignored merges are not supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_mark = _WORD_END if suffix else 0
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._origin: dict[int, tuple[int, int, int]] = {}
        token_symbols: dict[int, str] = {}
        for symbol in _build_symbol_to_byte_map():
            token_symbols[vocabulary[symbol]] = symbol
            token_symbols[vocabulary[symbol + suffix]] = chr(
                ord(symbol) + self._end_mark
            )
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (vocabulary[name] for name in (*parts, "".join(parts)))
            # Skip unreachable merges, which are always preempted by a higher-priority merge.
            if (
                left in token_symbols
                and right in token_symbols
                and self._compatible(left, right)
            ):
                self._merge_rank[left, right] = rank
                self._origin[token] = (rank, left, right)
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._suffixes = ahocorasick.Automaton()
        for token, symbols in token_symbols.items():
            self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()
        self._fits = lru_cache(PAIR_CACHE_SIZE)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Undoes their merges in reverse order, checking for an earlier merge across the boundary.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin.get(left, (-1, left, left))
            right_rank, right_head, _ = self._origin.get(right, (-1, right, right))
            if left_rank == right_rank == -1:
                return True
            # Merges of equal rank are applied left to right.
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            else:
                rank_limit, right = right_rank + 1, right_head
        return False

    def encode(self, word: str) -> list[int]:
        word = word[:-1] + chr(ord(word[-1]) + self._end_mark)
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._suffixes.iter(word):
            if last_tokens[end] is None:
                token, length = match
                if length > end or self._fits(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]


class Codec:
    """Encodes and decodes Arrow arrays according to a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._table = PrefixTable(spec["model"])
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encode = WordwiseEncoder(self._encode)

        # If no decoder is configured, the raw token strings are joined with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        symbol_to_byte = _build_symbol_to_byte_map()
        token_bytes = {
            token: (
                bytes(map(symbol_to_byte.get, name))
                if spec["decoder"]
                else name.encode()
            )
            for name, token in spec["model"]["vocab"].items()
            if name not in self._special
        } | {token: name.encode() for name, token in self._special.items()}
        self._spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)]
        )

    def _encode(self, text: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._table.encode(word)
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(ids)
        tokens = self._spellings.take(data.view(ID_TYPE))
        token_lists = pa.LargeListArray.from_arrays(offsets // ID_TYPE.itemsize, tokens)
        texts = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: str, decode: bool = False
) -> DataFrame:
    """Tokenize each document without a shuffle, returning ``doc_id``, ``ids`` and ``n_tokens``.

    Null text is treated as empty and produces no tokens. Special tokens are not added, but any
    that appear in the text are mapped to their IDs. Null document IDs and duplicate rows are
    preserved. Texts and words are never truncated, other columns are ignored, and empty input
    returns no rows. If ``decode`` is set, the same task also decodes the IDs into a ``decoded``
    column containing the text as a model would see it.
    """
    get_codec = cache_per_worker(docs.sparkSession, read_tokenizer(tokenizer), Codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = get_codec().encode(batch["text"])
            decoded = {"decoded": get_codec().decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return (
        select_text_bytes(docs)
        .mapInArrow(encode_batches, schema)
        .withColumn("n_tokens", n_tokens)
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and invalid UTF-8 decodes to replacement characters.
    """
    get_codec = cache_per_worker(encoded.sparkSession, read_tokenizer(tokenizer), Codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    input_df = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), ids)
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
