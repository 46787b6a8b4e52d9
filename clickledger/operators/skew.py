"""Joins and cumulative sums that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from clickledger.sources.scratch import is_materialized, materialize

BROADCAST_BYTES = 32 * 2**20
SLICE_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_IS_SMALL: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size: 8 bytes per row and per column, plus variable-width value lengths."""
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return sum(lengths, F.lit(8 * (1 + len(df.columns))).cast("long"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold.

    The scan stops once the fixed-width size of the rows alone exceeds the threshold.
    """
    limited = df.coalesce(1).limit(BROADCAST_BYTES // (8 * (1 + len(df.columns))) + 1)
    return (
        limited.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= BROADCAST_BYTES


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df``, observing its size on write, and cache whether it can be broadcast."""
    if not is_materialized(df):
        observation = Observation()
        df = materialize(
            df.observe(observation, F.sum(_estimate_row_bytes(df)).alias("bytes"))
        )
        _IS_SMALL[df] = (observation.get["bytes"] or 0) <= BROADCAST_BYTES
    elif df not in _IS_SMALL:
        _IS_SMALL[df] = fits_broadcast(df)
    return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, so use this only for join keys without skew.
    """
    df = materialize_lookup(df)
    return F.broadcast(df) if _IS_SMALL[df] else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, handling key skew in ``facts``.

    Per-company lookups grow with the customer base, so the lookup is measured first. A small
    lookup is broadcast, which avoids shuffling ``facts``. A large one uses a shuffle join with the
    hot keys of ``facts`` salted. Pass only the required columns of ``facts``. To avoid an extra
    scan, pass as ``counts`` any aggregate with the join keys and a row ``count``.

    Disable ``broadcast`` when ``facts`` is barely larger than the lookup, as collecting the
    lookup on the driver then costs more than the shuffle it avoids.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if broadcast:
        lookup = materialize_lookup(lookup)
        if _IS_SMALL[lookup]:
            return facts.join(F.broadcast(lookup), list(join_keys), how)
    if counts is None:
        counts = facts.select(*join_keys, F.lit(1).alias("count"))
    return _salted_join(facts, lookup, list(join_keys), how, counts, broadcast)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    counts: DataFrame,
    broadcast: bool,
) -> DataFrame:
    """Join with each hot key salted into buckets of about ``SLICE_ROWS`` rows.

    Lookup rows are replicated for every salt value. Only the ``MAX_HOT_KEYS`` most frequent keys
    are salted, which bounds the hot-key broadcast. Any other key holds less than 1/10,000 of the
    rows and is joined unsalted. The salt is a row hash rather than a random number, so
    partitioning is deterministic across task retries. Identical rows therefore share a salt,
    and any resulting skew is left to Spark's adaptive skew join.
    """
    hot_keys = (
        counts.groupBy(join_keys)
        .agg(F.ceil(F.sum("count") / SLICE_ROWS).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    num_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    # Hash only atomic columns: the order of a collected array can change on task retry.
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*atomic_cols), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if not broadcast:
        replicated_lookup = replicated_lookup.hint("merge")
    return salted_facts.join(replicated_lookup, [*join_keys, "_slice"], how).drop(
        "_slice"
    )


def count_below(
    histogram: DataFrame, keys: Sequence[str], value: str, bucket: Column
) -> DataFrame:
    """Add ``below``, the number of rows in the same group with a lower ``value``.

    ``histogram`` has one row per group and value, with its ``count``. A plain window would sort
    a whole group in one task. Instead, values are sorted within each ``bucket``, and only the
    bucket totals go to a single task. ``bucket`` must be non-decreasing in ``value``.
    """
    histogram = materialize(histogram).withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]

    def sum_preceding_counts(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        total = F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    offsets = (
        histogram.groupBy(bucket_keys)
        .agg(F.sum("count").alias("count"))
        .select(*bucket_keys, sum_preceding_counts(keys, "_bucket").alias("_offset"))
    )
    return (
        histogram.join(offsets, bucket_keys)
        .withColumn(
            "below", F.col("_offset") + sum_preceding_counts(bucket_keys, value)
        )
        .drop("_bucket", "_offset")
    )


def hash_bucket(buckets: int, *columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic bucket number from 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def explode_buckets(buckets: int) -> Column:
    """Return a generator column that replicates each row once per bucket."""
    return F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))


def bucket_count(num_items: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``num_items``, with a minimum of one."""
    return max(1, -(-num_items // bucket_size))
