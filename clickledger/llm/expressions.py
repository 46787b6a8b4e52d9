"""Column expressions shared by the operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a sequence of Unicode letters, marks and digits.
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM = TERM_CHARACTER + "+"


def extract_terms(text: Column) -> Column:
    """Extract the lowercased terms from ``text``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate the expression on every use inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def scan_array(
    values: Column,
    initial: Column,
    merge: Callable[[Column, Column], Column],
    block_sizes: Sequence[int] = (4096, 64),
) -> Column:
    """Compute a prefix scan over an array, such as a running total.

    Returns ``initial`` followed by the result of ``merge`` after each value. Appending copies the
    whole array, so results are accumulated in nested blocks to limit copying.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    if not block_sizes:
        return F.aggregate(values, F.array(initial), append_result)
    size, *inner_sizes = block_sizes

    def append_block(acc: Column, block_index: Column) -> Column:
        block = F.slice(values, block_index * size + 1, size)
        last_result = F.element_at(acc, -1)
        block_results = let(
            block, lambda x: scan_array(x, last_result, merge, inner_sizes)
        )
        return F.concat(acc, F.slice(block_results, 2, size))

    block_indices = F.sequence(F.lit(0), (F.size(values) / size).cast("int"))
    return F.aggregate(block_indices, F.array(initial), append_block)


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, since IDs may be null or non-unique."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))


def unique_column_name(columns: list[str], name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name
