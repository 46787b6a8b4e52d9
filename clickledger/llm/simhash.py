"""Compute a SimHash for every distinct line of a corpus using only built-in Spark functions.

The projection is sparse: a term's hash selects one of 16 blocks, and the term votes only on the 13
bits of that block. Replacing a term therefore changes at most two blocks, whereas in a dense
SimHash it may flip a bit in each. As a result, near-duplicates share identical blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.expressions import row_key, extract_terms
from clickledger.llm.repeated_rows import drop_duplicate_rows

NUM_BLOCKS = 16
BLOCK_BITS = 13
NO_VOTES = -1

# A hash's top four bits select its block. Each sentinel is a block's lowest hash as a signed long.
_BLOCK_SENTINELS = [
    (block if block < NUM_BLOCKS // 2 else block - NUM_BLOCKS) << 60
    for block in range(NUM_BLOCKS)
]
# A hash has seven 9-bit lanes. The two low bits of each lane are votes, except bit 0 of the hash.
_LANES = 7
_LANE_BITS = 9
_LANE_ONES = sum(1 << _LANE_BITS * lane for lane in range(_LANES))
# More votes than this would overflow a lane.
_MAX_VOTES_PER_LANE = 255

_BLOCK_HASH_COLUMNS = [f"voters{block}" for block in range(NUM_BLOCKS)]
_BITWISE_BLOCKS_SQL = f"""
transform(
    array({", ".join(_BLOCK_HASH_COLUMNS)}),
    (voters, block) -> if(size(voters) = 0, {NO_VOTES}, aggregate(
        sequence({BLOCK_BITS}, 1), block,
        (bits, bit) -> 2 * bits + int(size(voters) < 2 * size(filter(
            voters, v -> getbit(v, int(bit % {_LANES} * {_LANE_BITS} + bit div {_LANES})) = 1))))))
"""


def _with_block_hashes(lines: DataFrame) -> DataFrame:
    """Add each block's distinct term hashes by slicing the sorted hashes between sentinels."""
    sentinels = [f"{sentinel}L" for sentinel in _BLOCK_SENTINELS]
    hashes = f"array_union(transform(terms, term -> xxhash64(term)), array({', '.join(sentinels)}))"
    positions = {
        f"fence{n}": f"int(array_position(hashes, {sentinel}))"
        for n, sentinel in enumerate(sentinels)
    }

    def slice_block_hashes(block: int) -> Column:
        is_last = _BLOCK_SENTINELS[block] == max(_BLOCK_SENTINELS)
        end = "size(hashes)" if is_last else f"fence{(block + 1) % NUM_BLOCKS} - 1"
        return F.expr(f"slice(hashes, fence{block} + 1, {end} - fence{block})")

    return (
        lines.withColumn("hashes", F.sort_array(F.expr(hashes)))
        .withColumns({name: F.expr(position) for name, position in positions.items()})
        .withColumns(
            {
                name: slice_block_hashes(block)
                for block, name in enumerate(_BLOCK_HASH_COLUMNS)
            }
        )
    )


def _fingerprint_block(block: int) -> Column:
    """Pack the block index, followed by the majority-vote bits of its terms, into an integer.

    One or two hashes reduce to a bitwise AND. Otherwise votes are summed in lanes, biased so that a
    majority carries into the top bit. The modulo packs those bits, as 2**9 % (2**9 - 2) == 2.
    """
    hash_column = _BLOCK_HASH_COLUMNS[block]
    size = f"size({_BLOCK_HASH_COLUMNS[block]})"
    bias = f"({_MAX_VOTES_PER_LANE} - shiftright({size}, 1)) * {_LANE_ONES}"

    def build_majority_sql(vote_template: str) -> str:
        unanimous_bits = vote_template.format(
            f"{hash_column}[0] & {hash_column}[{size} - 1]"
        )
        add_votes = (
            f"(votes, v) -> votes + ({vote_template.format('v')} & {_LANE_ONES})"
        )
        carry_bits = f"shiftright(aggregate({hash_column}, {bias}, {add_votes}), 8)"
        return f"(if({size} <= 2, {unanimous_bits}, {carry_bits}) & {_LANE_ONES}) % {2**_LANE_BITS - 2}"

    low_bits = build_majority_sql("{}")
    high_bits = build_majority_sql("shiftright({}, 1)")
    bits = f"shiftright(shiftleft({high_bits}, {_LANES}) | ({low_bits}), 1)"
    return F.expr(f"if({size} = 0, {NO_VOTES}, int({block << BLOCK_BITS} | {bits}))")


def line_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint lines, returning one row per distinct non-empty term sequence.

    Columns are ``key`` (the sequence's hash), ``n_terms``, ``copies`` (the occurrence count),
    ``first`` (``doc`` and line ``number`` of the first occurrence) and ``blocks`` (the fingerprint
    array). Each distinct term votes once. Votes are counted within each line's row, so only
    finished fingerprints are shuffled.
    """
    docs = drop_duplicate_rows(docs.select("doc_id", "text"))
    lines = (
        docs.select(row_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(F.col("line") != "")
        .withColumn("terms", extract_terms(F.col("line")))
        .withColumns({"key": F.xxhash64("terms"), "n_terms": F.size("terms")})
    )
    fits_lanes = F.greatest(*map(F.size, _BLOCK_HASH_COLUMNS)) <= _MAX_VOTES_PER_LANE
    blocks = F.when(fits_lanes, F.array(*map(_fingerprint_block, range(NUM_BLOCKS))))
    return (
        _with_block_hashes(lines)
        .withColumn("blocks", blocks.otherwise(F.expr(_BITWISE_BLOCKS_SQL)))
        .groupBy("key")
        .agg(
            F.max("n_terms").alias("n_terms"),
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "number")).alias("first"),
            F.any_value("blocks").alias("blocks"),
        )
        .filter(F.col("n_terms") > 0)
    )
