"""Extract the leading common factors of returns with a truncated SVD of the ticker-by-date matrix.

The matrix stays distributed. The driver holds only a basis with one row per date, whose size is bounded by the
number of dates and by `basis_cells`, not by the number of tickers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, posexplode

from tickerloom.models.vectors import Block, map_blocks

_MAX_BASIS_CELLS = 1_000_000
_OVERSAMPLING = 8
_RESIDUAL_TOLERANCE = 1e-8
_MAX_ITERATIONS = 500


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `A.T @ A @ basis` and the column sums of A in one pass, where `vectors` holds the rows of A."""

    def compute_partial_sums(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(calendar), basis.shape[1] + 1))
        for _, days, matrix in blocks:
            day_indices = np.searchsorted(calendar, days)
            sums[day_indices, :-1] += matrix.T @ (matrix @ basis[day_indices])
            sums[day_indices, -1] += matrix.sum(axis=0)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    cells = (
        map_blocks(vectors, compute_partial_sums, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((len(calendar), basis.shape[1] + 1))
    sums.flat[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return sums[:, :-1], sums[:, -1]


def _top_singular_vectors(
    vectors: DataFrame, calendar: np.ndarray, n_factors: int, basis_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading right singular vectors and their squared singular values by subspace iteration.

    A basis with one column per date is exact after one pass. A smaller basis is refined until the residual is within
    tolerance.
    """
    subspace_dim = min(
        len(calendar), max(basis_cells // len(calendar), n_factors + _OVERSAMPLING)
    )
    product = np.random.default_rng(0).standard_normal((len(calendar), subspace_dim))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product, column_sums = _multiply_gram_matrix(vectors, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:n_factors]
        eigenvectors = eigenvectors[:, ::-1][:, :n_factors]
        components = basis @ eigenvectors
        if (
            np.linalg.norm(product @ eigenvectors - components * eigenvalues)
            <= _RESIDUAL_TOLERANCE * eigenvalues[0]
        ):
            return components * np.where(
                column_sums @ components < 0, -1.0, 1.0
            ), np.maximum(eigenvalues, 0.0)
    raise ArithmeticError(
        f"The factors did not converge in {_MAX_ITERATIONS} passes; allow a larger basis."
    )


def return_factors(
    vectors: DataFrame, n_factors: int = 3, basis_cells: int = _MAX_BASIS_CELLS
) -> DataFrame:
    """Compute each ticker's `loading` on the leading factors and each factor's explained variance ratio.

    Factors are numbered from 1, with signs chosen so that each factor's loadings have a non-negative sum.
    """
    start_counts = (
        vectors.select(posexplode("days"))
        .groupBy("col")
        .agg(count_if(col("pos") == 0))
        .toArrow()
    )
    calendar = np.sort(start_counts.column(0).to_numpy())
    n_tickers = start_counts.column(1).to_numpy().sum()
    components, eigenvalues = (
        _top_singular_vectors(vectors, calendar, n_factors, basis_cells)
        if n_tickers
        else (None, None)
    )

    def compute_loadings(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for tickers, days, matrix in blocks:
            loadings = matrix @ components[np.searchsorted(calendar, days)]
            for index, eigenvalue in enumerate(eigenvalues):
                factor = np.full(len(tickers), index + 1, np.int32)
                share = np.full(len(tickers), eigenvalue / n_tickers)
                yield pa.record_batch(
                    {
                        "ticker": tickers,
                        "factor": factor,
                        "loading": loadings[:, index],
                        "variance_share": share,
                    }
                )

    return map_blocks(
        vectors,
        compute_loadings,
        "ticker STRING, factor INT, loading DOUBLE, variance_share DOUBLE",
    )
