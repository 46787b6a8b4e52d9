"""Multiplication and linear solves for sparse matrices in coordinate format (row, column, value).

Counting co-occurrences with a self-join would emit every module pair for every company. Tiled
multiplication computes the same sums while shuffling only matrix entries, never pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickledger.operators import kernels
from clickledger.operators.skew import bucket_count, explode_buckets, hash_bucket
from clickledger.sources.scratch import materialize

TILE_SIDE = 4096


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix: its entries (at most one per cell) and distinct row and column counts."""

    entries: DataFrame
    rows: int
    columns: int

    @classmethod
    def of(cls, df: DataFrame, row: str, column: str) -> SparseMatrix:
        """Build a binary matrix from a materialized DataFrame of distinct pairs."""
        entries = df.select(row, column, F.lit(1.0))
        # The shape only determines the number of tiles, so approximate counts are sufficient.
        shape = df.agg(
            F.approx_count_distinct(row), F.approx_count_distinct(column)
        ).first()
        return cls(entries.toDF("row", "column", "value"), *shape)

    def transposed(self) -> SparseMatrix:
        entries = self.entries.select("column", "row", "value").toDF(
            "row", "column", "value"
        )
        return SparseMatrix(entries, self.columns, self.rows)

    def with_diagonal(self, value: float) -> SparseMatrix:
        """Return a copy with every existing diagonal entry set to ``value``."""
        new_value = F.when(F.col("row") == F.col("column"), value).otherwise(
            F.col("value")
        )
        return SparseMatrix(
            self.entries.withColumn("value", new_value), self.rows, self.columns
        )

    def plus(self, entries: DataFrame) -> SparseMatrix:
        """Return the element-wise sum of this matrix and the given (row, column, value) entries."""
        by_cell = self.entries.union(entries).groupBy("row", "column")
        return replace(self, entries=by_cell.agg(F.sum("value").alias("value")))

    def solve(self, right: SparseMatrix) -> SparseMatrix:
        """Solve ``self @ x = right`` for ``x`` using tiled Gauss-Jordan elimination.

        The matrix must not require pivoting: it must be positive definite or diagonally dominant.
        Each step eliminates one tile of columns, so the inverse is never stored.
        """
        num_tiles = bucket_count(self.rows, TILE_SIDE)
        remaining = self
        if num_tiles == 1:
            return self._solve_tile(right)
        for tile in range(num_tiles):
            in_row, in_column = (
                hash_bucket(num_tiles, axis) == tile for axis in ("row", "column")
            )
            remaining = remaining._stored()
            right = right._stored()
            panel = remaining._where(in_column)
            right = panel._eliminate(right, in_row)
            if tile + 1 < num_tiles:
                remaining = panel._eliminate(remaining._where(~in_column), in_row)
        return right

    def _eliminate(self, other: SparseMatrix, is_pivot: Column) -> SparseMatrix:
        """Apply to ``other`` the row operations that reduce this column panel to unit vectors."""
        solved = self._where(is_pivot)._solve_tile(other._where(is_pivot))._stored()
        factors = self.entries.filter(~is_pivot).withColumn("value", -F.col("value"))
        updates = replace(self, entries=factors) @ solved
        return other._where(~is_pivot).plus(solved.entries.union(updates.entries))

    def _solve_tile(self, right: SparseMatrix) -> SparseMatrix:
        """Solve a single-tile system by replicating it to each tile of ``right``."""
        column_tiles = bucket_count(right.columns, TILE_SIDE)
        replicated = self._tiled(across=explode_buckets(column_tiles))
        cogrouped = replicated.cogroup(
            right._tiled(across=hash_bucket(column_tiles, "column"))
        )
        schema = right.entries.schema.toNullable()
        return replace(
            right, entries=cogrouped.applyInArrow(kernels.solve_tile, schema)
        )

    def _where(self, condition: Column) -> SparseMatrix:
        return replace(self, entries=self.entries.filter(condition))

    def _stored(self) -> SparseMatrix:
        return replace(self, entries=materialize(self.entries))

    def _tiled(self, **place: Column) -> GroupedData:
        entry_columns = {name: F.col(name) for name in ("row", "column", "value")}
        columns = (
            column.alias(name) for name, column in (entry_columns | place).items()
        )
        return self.entries.select(*columns).groupBy(*place)

    def __matmul__(self, other: SparseMatrix) -> SparseMatrix:
        """Multiply tiles and sum the partial products. Tile size is bounded at any density."""
        dims = (self.rows, max(self.columns, other.rows), other.columns)
        row_tiles, inner_tiles, column_tiles = (
            bucket_count(dim, TILE_SIDE) for dim in dims
        )
        left = self._tiled(
            down=hash_bucket(row_tiles, "row"),
            inner=hash_bucket(inner_tiles, "column"),
            across=explode_buckets(column_tiles),
        )
        right = other._tiled(
            down=explode_buckets(row_tiles),
            inner=hash_bucket(inner_tiles, "row"),
            across=hash_bucket(column_tiles, "column"),
        )
        row_type = dict(self.entries.dtypes)["row"]
        column_type = dict(other.entries.dtypes)["column"]
        schema = f"`row` {row_type}, `column` {column_type}, value double"
        entries = left.cogroup(right).applyInArrow(kernels.multiply_tiles, schema)
        if inner_tiles > 1:
            entries = entries.groupBy("row", "column").agg(
                F.sum("value").alias("value")
            )
        return SparseMatrix(entries, self.rows, other.columns)
