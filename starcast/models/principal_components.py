"""The leading principal components of a sparse matrix with any number of rows and columns.

The method is LOBPCG (Knyazev, SIAM Journal on Scientific Computing 23(2), 2001), a subspace iteration that picks the
best directions from the span of the current ones, the previous ones and their residuals. Each iteration multiplies
the matrix by a small block of vectors. The vectors are stored as arrays in a table with one row per matrix column, and
only their fixed-size Gram matrix is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, concat, expr, lit, xxhash64

from starcast.functions.numeric import partial_gram, times_matrix
from starcast.operators.joins import RepeatedLookups, fits_broadcast
from starcast.sources.scratch import IterationState, materialize

# Extra directions beyond the requested components widen the eigenvalue gap on which convergence depends.
_OVERSAMPLING_DIMS = 13
_LINEAR_DEPENDENCE_TOLERANCE = 1e-9


def _weighted_sums(vector_col: str, block_size: int) -> Column:
    return expr(
        f"array({', '.join(f'sum(value * {vector_col}[{i}])' for i in range(block_size))})"
    )


def _row_scores(
    matrix: RepeatedLookups,
    vectors: DataFrame,
    block_size: int,
    score_state: IterationState,
) -> DataFrame:
    """Multiply the matrix by the ``fresh`` vectors, returning ``row, score``.

    The vectors are broadcast when small enough, so row scores are computed and consumed in the same task.
    """
    score = _weighted_sums("fresh", block_size).alias("score")
    if fits_broadcast(vectors):
        return (
            matrix.by("row")
            .join(broadcast(vectors), "column", "left")
            .groupBy("row")
            .agg(score)
        )
    return score_state.advance(
        matrix.lookup(vectors, "column").groupBy("row").agg(score)
    )


def _gram_matrix(state: DataFrame) -> np.ndarray:
    """Return the Gram matrix of the basis vectors, their images and the column totals, in that order."""
    rows = state.select(concat("basis", "image", array("total")).alias("row"))
    gram_entries = (
        rows.mapInArrow(partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    products = gram_entries.toArrow().sort_by("cell").column(1).to_numpy()
    return products.reshape(round(len(products) ** 0.5), -1)


def _ritz_pairs(
    basis_gram: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the basis coefficients of their unit-norm Ritz vectors."""
    norms = np.sqrt(np.diag(basis_gram))
    norms[norms == 0] = np.inf
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        basis_gram / np.outer(norms, norms)
    )
    is_independent = gram_eigenvalues > _LINEAR_DEPENDENCE_TOLERANCE
    orthonormal = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        orthonormal.T @ (scatter + scatter.T) @ orthonormal / 2
    )
    return eigenvalues[::-1], orthonormal @ eigenvectors[:, ::-1]


def principal_components(
    entries: DataFrame,
    n_rows: int,
    k: int,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> tuple[DataFrame, list[float | None]]:
    """Return ``column, loadings`` for up to ``k`` components, and each component's explained variance ratio.

    The ratios are None if the matrix has no variance. ``entries`` is a materialized table ``row, column, value`` of a
    matrix with ``n_rows`` rows; missing entries are zero.
    """
    sums = F.sum("value").alias("total"), F.sum(col("value") ** 2).alias("squares")
    column_stats = materialize(entries.groupBy("column").agg(*sums))
    n_columns, sum_squares, sum_squared_totals = column_stats.selectExpr(
        "count(*)", "sum(squares)", "sum(total * total)"
    ).first()
    if not n_columns:
        return (
            column_stats.select(
                "column", array().cast("array<double>").alias("loadings")
            ),
            [],
        )
    k, block_size = min(k, n_columns), min(k + _OVERSAMPLING_DIMS, n_columns)
    initial_vectors = array(
        *(xxhash64(lit(i), "column") / 2.0**63 for i in range(block_size))
    )
    empty_array = array().cast("array<double>")
    state = column_stats.withColumns(
        {"basis": empty_array, "image": empty_array, "fresh": initial_vectors}
    )
    basis_state = IterationState()
    score_state = IterationState()
    n_retained = 0

    with RepeatedLookups(entries, "row", "column") as matrix:
        for _ in range(max_iterations):
            scored_entries = matrix.lookup(
                _row_scores(
                    matrix, state.select("column", "fresh"), block_size, score_state
                ),
                "row",
            )
            images = scored_entries.groupBy("column").agg(
                _weighted_sums("score", block_size).alias("fresh_image")
            )
            expanded_cols = {
                "basis": concat("basis", "fresh"),
                "image": concat("image", "fresh_image"),
            }
            state = basis_state.advance(
                state.join(images, "column")
                .withColumns(expanded_cols)
                .select("column", "total", *expanded_cols)
            )

            gram, basis_size = _gram_matrix(state), n_retained + block_size
            basis_gram, totals = gram[:basis_size, :basis_size], gram[:basis_size, -1]
            ritz_values, ritz_coeffs = _ritz_pairs(
                basis_gram,
                gram[:basis_size, basis_size:-1] - np.outer(totals, totals) / n_rows,
            )
            residual_norms = np.sqrt(np.diag(basis_gram)[n_retained : n_retained + k])
            if (
                n_retained
                and residual_norms.max()
                <= tolerance * ritz_values[0] + 1e-14 * sum_squares
            ):
                variance = sum_squares - sum_squared_totals / n_rows
                variance_ratios = [
                    max(value, 0) / variance if variance > 1e-12 * sum_squares else None
                    for value in ritz_values[:k]
                ]
                return (
                    state.select("column", F.slice("basis", 1, k).alias("loadings")),
                    variance_ratios,
                )

            leading, trailing = ritz_coeffs[:, :block_size], ritz_coeffs[:, block_size:]
            retained_coeffs = np.hstack(
                [
                    leading,
                    trailing @ np.linalg.qr(trailing.T @ basis_gram[:, :block_size])[0],
                ]
            )
            residual_coeffs = np.vstack(
                [
                    -leading * ritz_values[:block_size],
                    leading,
                    -(totals @ leading) / n_rows,
                ]
            )
            projected_cols = {
                "fresh": times_matrix(
                    concat("basis", "image", array("total")), residual_coeffs
                ),
                "basis": times_matrix(col("basis"), retained_coeffs),
                "image": times_matrix(col("image"), retained_coeffs),
            }
            state, n_retained = (
                basis_state.advance(state.withColumns(projected_cols)),
                retained_coeffs.shape[1],
            )
    raise RuntimeError(
        f"the components did not settle within {max_iterations} iterations"
    )
