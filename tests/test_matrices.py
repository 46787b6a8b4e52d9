"""Test the tiled linear system solver against NumPy."""

import numpy as np
import pytest

from clickledger.operators import matrices
from clickledger.operators.matrices import SparseMatrix
from tests.helpers import make_df


def to_sparse_matrix(spark, dense):
    entries = [(int(i), int(j), dense[i, j]) for i, j in np.argwhere(dense)]
    return SparseMatrix(
        make_df(spark, entries, "`row` int, `column` int, value double"), *dense.shape
    )


@pytest.mark.parametrize(("tile_side", "width"), [(matrices.TILE_SIDE, 1), (4, 6)])
def test_solve_matches_numpy_and_preserves_exact_zeros(
    spark, monkeypatch, tile_side, width
):
    monkeypatch.setattr(matrices, "TILE_SIDE", tile_side)
    rng = np.random.default_rng(1)
    coefficients = np.eye(10) - rng.random((10, 10)) / 11
    rhs = rng.random((10, width))
    # The last three unknowns depend only on each other and have a zero right-hand side.
    coefficients[7:, :7] = rhs[7:] = 0

    actual = (
        to_sparse_matrix(spark, coefficients)
        .solve(to_sparse_matrix(spark, rhs))
        .entries.collect()
    )
    expected = dict(np.ndenumerate(np.linalg.solve(coefficients, rhs)[:7]))
    assert len(actual) == len(expected)
    assert {(i, j): value for i, j, value in actual} == pytest.approx(
        expected, rel=1e-12
    )
