import numpy as np
import pytest

from hourbook.learning.shard_solver import _ExampleBlock


def make_block_and_matrix(size, vocabulary):
    """Build a block and its dense matrix, where each example has feature 0 and 12 other random features."""
    rng = np.random.default_rng(1)
    matrix = np.zeros((size, vocabulary + 1), np.float32)
    for example in matrix:
        example[[0, *(1 + rng.choice(vocabulary, 12, replace=False))]] = (
            0.5 + rng.random(13)
        )
    row_indices, col_indices = matrix.nonzero()
    block = _ExampleBlock(
        row_indices + 7,
        col_indices,
        matrix[row_indices, col_indices],
        np.ones((vocabulary + 1, 2, 1), np.float32),
    )
    assert sorted(block.inputs) == sorted(set(col_indices))
    return block, matrix[:, block.inputs]


def test_large_block_omits_most_zeros():
    block, matrix = make_block_and_matrix(110, 20_000)
    assert sum(part.size for part in block.matrix()) < matrix.size / 4


@pytest.mark.parametrize(
    ("size", "vocabulary"), [(1, 50), (20, 500), (48, 12), (110, 900), (110, 20_000)]
)
def test_block_multiplication_matches_dense_matrix(size, vocabulary):
    (block, matrix), rng = make_block_and_matrix(
        size, vocabulary
    ), np.random.default_rng(2)
    duals, weights = (rng.random((dim, 2, 3), np.float32) for dim in matrix.shape)
    assert np.allclose(block.matrix().scores(weights), np.tensordot(matrix, weights, 1))
    assert np.allclose(block.matrix().forces(duals), np.tensordot(matrix.T, duals, 1))
    assert np.allclose(block.step_size[:, 0, 0], 1.5 / (matrix @ matrix.T).sum(axis=1))
