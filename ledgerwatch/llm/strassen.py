"""Exact integer inner products between two sets of vectors, using Strassen's recursive matrix multiplication."""

import numpy as np

# Multiply directly when any dimension is smaller than twice this size.
LEAF_SIZE = 16


def _zero_pad(vectors: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, n_rows - len(vectors)), (0, width - vectors.shape[1])))


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def _strassen_multiply(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return a @ b
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = _strassen_multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_multiply(a21 + a22, b11, depth - 1)
    m3 = _strassen_multiply(a11, b12 - b22, depth - 1)
    m4 = _strassen_multiply(a22, b21 - b11, depth - 1)
    m5 = _strassen_multiply(a11 + a12, b22, depth - 1)
    m6 = _strassen_multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Return the inner product of each int64 row of ``left`` with each row of ``right``. Shorter rows are zero-padded.

    All dimensions are zero-padded so that they halve evenly at every recursion level. Arithmetic wraps around and is
    exact modulo 2**64, so any result that fits in int64 is correct even if an intermediate value overflows.
    """
    width = max(left.shape[1], right.shape[1])
    depth = max((min(len(left), len(right), width) // leaf_size).bit_length() - 1, 0)
    n_left, n_right, width = (
        dim + -dim % 2**depth for dim in (len(left), len(right), width)
    )
    return _strassen_multiply(
        _zero_pad(left, n_left, width), _zero_pad(right, n_right, width).T, depth
    )[: len(left), : len(right)]
