"""PCA and truncated SVD for tall-and-skinny matrices stored as DataFrames.

The rows stay distributed. Spark aggregates a small matrix whose size depends only on the width, and the driver
decomposes it. Each component's sign is fixed by its largest-magnitude entry, so refitting gives the same features.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.batches import (
    matrix_to_arrow,
    arrow_to_matrix,
    map_vectors,
    rowwise_matmul,
    sum_batches,
)

# Eigenvalues below this fraction of the largest are treated as rounding error and do not count towards the rank.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """A linear projection onto the orthonormal columns of `directions`, applied after subtracting `centre`."""

    directions: np.ndarray
    centre: np.ndarray | float = 0.0

    def of(self, vector: Column) -> Column:
        """Project a dense vector column."""
        return map_vectors(
            vector,
            len(self.directions),
            lambda rows: rowwise_matmul(rows - self.centre, self.directions),
        )

    def of_sparse(self, entries: Column) -> Column:
        """Project a sparse vector column, given as arrays of `(index, weight)` structs, without centring."""

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return matrix_to_arrow(
                _sparse_dense_matmul(*_to_coo(vectors), self.directions, len(vectors))
            )

        return project(entries)


@dataclass(frozen=True)
class Moments:
    """The row count, column sums and Gram matrix (the sum of the rows' outer products)."""

    count: float
    sums: np.ndarray
    products: np.ndarray

    def truncated_svd(self, n_components: int) -> Projection:
        """Return the top right singular vectors of the uncentred data, zero-padded beyond the matrix rank."""
        _, directions = _nonzero_eigenpairs(self.products)
        return Projection(_pad_or_truncate(directions, n_components))

    def principal_components(self, variance_ratio: float) -> Projection:
        """Return the fewest top components explaining over `variance_ratio` of the variance; none for constant data."""
        mean = self.sums / max(self.count, 1)
        variances, directions = _nonzero_eigenpairs(
            self.products - np.outer(self.sums, mean)
        )
        n_components = (
            np.count_nonzero(np.cumsum(variances) <= variance_ratio * variances.sum())
            + 1
        )
        return Projection(directions[:, :n_components], mean)


def compute_moments(df: DataFrame, widths: Mapping[str, int]) -> dict[str, Moments]:
    """Compute the `Moments` of several array columns in one pass. `widths` maps column names to array lengths."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.hstack(
            [
                np.ones((len(batch), 1)),
                *[arrow_to_matrix(batch[name], widths[name]) for name in widths],
            ]
        )
        return rows.T @ rows

    size = 1 + sum(widths.values())
    gram = sum_batches(df.select(*widths), compute_gram_matrix, (size, size))
    moments, start = {}, 1
    for name, width in widths.items():
        col_slice = slice(start, start + width)
        moments[name] = Moments(
            gram[0, 0], gram[0, col_slice], gram[col_slice, col_slice]
        )
        start += width
    return moments


def sparse_truncated_svd(
    df: DataFrame,
    entries: Column,
    width: int,
    n_components: int,
    *,
    tolerance: float = 0.002,
    seed: int = 0
) -> Projection:
    """Compute the top right singular vectors of `entries`, arrays of `(index, weight)` structs in a materialized table.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass over the data refines
    `3 * n_components` vectors, until the relative increase in captured energy is within `tolerance`.
    This takes only a few passes, whereas the Lanczos method used by MLlib's SVD takes one per matrix-vector product.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (width, min(3 * n_components, width))
    )
    matrix_df = df.select(entries)
    energy = 0.0
    while True:
        basis = np.linalg.qr(basis).Q
        gram_product = _gram_product(matrix_df, basis)
        eigenvalues, rotation = _nonzero_eigenpairs(basis.T @ gram_product)
        directions, basis = basis @ rotation, gram_product
        previous_energy = energy
        energy = eigenvalues[:n_components].sum()
        if energy - previous_energy <= tolerance * energy:
            return Projection(
                _pad_or_truncate(_normalize_signs(directions), n_components)
            )


def _gram_product(matrix_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ basis` without materializing the Gram matrix `A.T @ A`."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows, columns, values = _to_coo(batch[0])
        projected = _sparse_dense_matmul(rows, columns, values, basis, len(batch))
        return _sparse_dense_matmul(columns, rows, values, projected, len(basis))

    return sum_batches(matrix_df, multiply_batch, basis.shape)


def _to_coo(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: row indices, column indices and values."""
    entries = vectors.flatten()
    columns = entries.field("index").to_numpy().astype(np.intp)
    values = entries.field("weight").to_numpy()
    return vectors.value_parent_indices().to_numpy(), columns, values


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    product = np.empty((dense.shape[1], n_rows))
    for i, dense_column in enumerate(np.ascontiguousarray(dense.T)):
        product[i] = np.bincount(rows, values * dense_column[columns], n_rows)
    return product.T


def _nonzero_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero eigenvalues in descending order and their unit eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    nonzero_indices = np.flatnonzero(
        eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0.0)
    )[::-1]
    return eigenvalues[nonzero_indices], _normalize_signs(
        eigenvectors[:, nonzero_indices]
    )


def _normalize_signs(directions: np.ndarray) -> np.ndarray:
    should_flip = directions.max(axis=0, initial=0.0) < -directions.min(
        axis=0, initial=0.0
    )
    return np.where(should_flip, -directions, directions)


def _pad_or_truncate(directions: np.ndarray, n_components: int) -> np.ndarray:
    truncated = directions[:, :n_components]
    return np.pad(truncated, [(0, 0), (0, n_components - truncated.shape[1])])
