"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full context windows and one remainder. Packing is planned on the
histogram of piece lengths, which has one row per length regardless of corpus size. Pieces are
then numbered within each length, and that number determines their position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.batches import (
    unflatten_binary,
    flatten_binary,
    cache_per_worker,
    slice_batches,
    select_text_bytes,
)
from clickledger.llm.tokens import (
    ID_TYPE,
    WordwiseEncoder,
    max_token_id,
    read_tokenizer,
)
from clickledger.operators.skew import bucket_count, hash_bucket
from clickledger.sources.scratch import materialize

# Pieces of each length are numbered in hash slices, so a common length does not become a hot key.
MIN_SLICES = 256
PIECES_PER_SLICE = 20_000
# Tokenising uses about 25 bytes of working memory per byte of text.
TOKENISE_BATCH_SIZE = 2**20


class PlacementRun(NamedTuple):
    """Placement of the pieces numbered ``first`` to ``end`` - 1 within one length.

    Positions are global token offsets across all sequences. Starting at ``position``, pieces are
    placed in contiguous groups of ``abreast``, one group every ``stride`` tokens.
    """

    length: int
    first: int
    end: int
    position: int
    abreast: int
    stride: int


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the count of each ``available`` length that gives the largest sum <= ``target``.

    Uses a bitset in which bit ``n`` is set if the lengths so far can sum to ``n``. Long pieces
    are tried first, which saves the short ones for filling gaps in later windows.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length in filter(available.get, range(target, 0, -1)):
        history.append((length, reachable))
        remaining = min(available[length], target // length)
        multiplier = 1
        while remaining:
            reachable |= (reachable << multiplier * length) & mask
            remaining -= multiplier
            multiplier = min(2 * multiplier, remaining)
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[PlacementRun]:
    """Fill a window starting with the longest remaining piece, repeating each pattern if possible.

    Pieces from patterns that waste more than ``max_slack`` tokens are concatenated after all the
    others. Each pattern reduces the count of one of its lengths to below half and below
    ``capacity``, so the plan size is bounded by the capacity alone.
    """
    remaining = +Counter(histogram)
    placed = Counter()
    deferred = Counter()
    runs, position = [], 0

    def add_run(
        length: int, count: int, start: int, group_size: int, stride: int
    ) -> None:
        runs.append(
            PlacementRun(
                length,
                placed[length],
                placed[length] + count,
                start,
                group_size,
                stride,
            )
        )
        placed[length] += count

    for longest in sorted(remaining, reverse=True):
        while remaining[longest]:
            remaining[longest] -= 1
            pattern = solve_subset_sum(remaining, capacity - longest) + Counter(
                [longest]
            )
            remaining[longest] += 1
            n_windows = min(
                remaining[length] // count for length, count in pattern.items()
            )
            used = {length: count * n_windows for length, count in pattern.items()}
            remaining.subtract(used)
            if capacity - sum(pattern.elements()) > max_slack:
                deferred.update(used)
                continue
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                add_run(length, used[length], position + offset, count, capacity)
                offset += length * count
            position += n_windows * capacity
    for length, count in sorted(deferred.items(), reverse=True):
        add_run(length, count, position, 1, length)
        position += length * count
    return runs


def _build_library_encoder(tokenizer_json: str) -> WordwiseEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordwiseEncoder(
        lambda word: tokenizer.encode(word, add_special_tokens=False).ids
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, capacity: int, eos_id: int, dtype: np.dtype
) -> DataFrame:
    """Tokenise each text to ``dtype`` ids, append ``eos_id``, and split every ``capacity`` ids."""
    get_encoder = cache_per_worker(
        docs.sparkSession, tokenizer_json, _build_library_encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=TOKENISE_BATCH_SIZE):
            data, offsets = flatten_binary(get_encoder()(batch["text"]))
            offsets //= ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE).astype(dtype), offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            row_idx = np.repeat(np.arange(len(doc_tokens)), n_pieces)
            start = (
                np.arange(len(row_idx)) - (np.cumsum(n_pieces) - n_pieces)[row_idx]
            ) * capacity
            length = np.minimum(doc_tokens[row_idx] - start, capacity)
            pieces = unflatten_binary(
                ids.view(np.uint8), np.append(0, np.cumsum(length)) * dtype.itemsize
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row_idx),
                    start,
                    length,
                    doc_tokens[row_idx],
                    pieces,
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_text_bytes(docs).mapInArrow(tokenize_batches, schema)


def _number_within_length(pieces: DataFrame, total: int) -> DataFrame:
    """Add a zero-based ``number`` within each length, determined only by the row values."""
    n_slices = max(MIN_SLICES, bucket_count(total, PIECES_PER_SLICE))
    pieces = pieces.withColumn("slice", hash_bucket(n_slices, "doc_id", "start"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts = pieces.groupBy("length", "slice").count()
    offsets = counts.select(
        "length", "slice", (running_count - F.col("count")).alias("earlier")
    )
    window = Window.partitionBy("length", "slice").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    number = F.col("earlier") + F.row_number().over(window) - 1
    joined = pieces.join(offsets.hint("shuffle_hash"), ["length", "slice"])
    return joined.withColumn("number", number)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _assign_to_sequences(
    pieces: DataFrame, capacity: int, max_slack: int, id_width: int
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Token ids are ``id_width`` bytes each."""
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_windows(histogram, capacity, max_slack), np.int64)
    runs = pieces.sparkSession.createDataFrame(
        pa.table(
            list(plan.reshape(-1, len(PlacementRun._fields)).T),
            names=PlacementRun._fields,
        )
    )
    index = F.col("number") - F.col("first")
    length = F.col("length")
    group = _int_div(index, F.col("abreast"))
    slot = index % F.col("abreast")
    placed = (
        _number_within_length(pieces, sum(histogram.values()))
        .join(F.broadcast(runs), "length")
        .filter((index >= 0) & (F.col("number") < F.col("end")))
        .withColumn(
            "position", F.col("position") + group * F.col("stride") + slot * length
        )
    )

    head_length = F.least(length, capacity - F.col("position") % capacity)
    splits = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), head_length.alias("take")),
        F.struct(head_length.alias("skip"), (length - head_length).alias("take")),
    )
    skip, take = F.col("skip"), F.col("take")
    return (
        placed.select("*", F.inline(splits))
        .filter(take > 0)
        .select(
            "doc_id",
            (F.col("start") + skip).alias("start"),
            take.alias("length"),
            F.substring("ids", skip * id_width + 1, take * id_width).alias("ids"),
            "doc_tokens",
            _int_div(F.col("position") + skip, capacity).alias("sequence_id"),
            ((F.col("position") + skip) % capacity).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_slack: int = 32,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    Every token belongs to exactly one piece. Sequences are numbered from 0, and all but the last
    have at most ``max_slack`` unused positions. To guarantee this, a remainder may be split once
    more; ``max_slack=capacity`` disables that. A null or empty text yields only ``eos_id``. Rows
    with null or duplicate ids are packed normally, and a long text spans as many sequences as it
    needs. Other columns are ignored, and empty input returns no rows. The result is independent
    of input partitioning.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    # Store and shuffle ids in the smallest integer type that fits the vocabulary.
    dtype = np.min_scalar_type(max(eos_id, max_token_id(tokenizer_json)))

    @F.arrow_udf("binary")
    def upcast_ids(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(ids)
        upcast = data.view(dtype).astype(ID_TYPE)
        return unflatten_binary(
            upcast.view(np.uint8), offsets // dtype.itemsize * ID_TYPE.itemsize
        )

    pieces = _tokenize_and_split(docs, tokenizer_json, capacity, eos_id, dtype)
    return _assign_to_sequences(pieces, capacity, max_slack, dtype.itemsize).withColumn(
        "ids", upcast_ids("ids")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, plus its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
