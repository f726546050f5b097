"""Quantization, exact scoring and top-k ranking for integer-valued vectors.

Components are stored as doubles, which can represent the floor of any double exactly. Scores are 64-bit integers. A
score that overflows is clipped to the highest or lowest value, and raises an error only if it appears in the results.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, lit, raise_error, transform, when

from starcast.functions.columns import ColumnOrName, as_column

# Scores are clipped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = 2**63 - 2

# Sentinel for an empty top-k entry, lower than any valid score.
NO_SCORE = -SCORE_LIMIT - 1

_MAX_EXACT_DOUBLE = 2.0**53


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``, regardless of magnitude.

    Returns null if the vector is null or contains null, NaN or infinity.
    """

    def scale_and_floor(x: Column) -> Column:
        return when(
            F.abs(scale * x) < _MAX_EXACT_DOUBLE, floor(scale * x).cast("double")
        ).otherwise(scale * x)

    vector = as_column(vector).cast("array<double>")
    return when(
        forall(vector, lambda x: F.abs(x) < math.inf),
        transform(vector, scale_and_floor),
    )


def drop_incomplete_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Select the integer ``key_cols`` and ``vector``, dropping rows with a null key, vector or component."""
    typed_df = df.select(
        *(col(key).cast("bigint") for key in key_cols),
        col("vector").cast("array<double>"),
    )
    return typed_df.dropna(subset=list(key_cols)).filter(
        forall("vector", lambda x: x.isNotNull())
    )


def as_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is greater."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _magnitude_bound(matrix: np.ndarray) -> np.ndarray:
    """Return a per-row bound on the partial sums of a dot product or squared distance with any row no larger."""
    return matrix.shape[1] * np.square(2.0 * np.abs(matrix).max(axis=1))


def _score_as_integers(
    score: Callable[..., np.ndarray], *matrices: np.ndarray
) -> np.ndarray:
    if all(_magnitude_bound(matrix).max() < SCORE_LIMIT / 2 for matrix in matrices):
        return score(*(matrix.astype(np.int64) for matrix in matrices))
    return np.clip(
        score(*map(np.frompyfunc(int, 1, 1), matrices)), -SCORE_LIMIT, SCORE_LIMIT
    )


def exactly(
    score: Callable[..., np.ndarray], queries: np.ndarray, *sides: np.ndarray
) -> np.ndarray:
    """Compute ``score(*sides, queries)`` without rounding error: one row per query, one column per row of ``sides``.

    Floating-point multiplication is much faster, so only the rows and columns of vectors large enough to lose precision
    are recomputed with integers.
    """
    with np.errstate(invalid="ignore", over="ignore"):
        scores = score(*sides, queries).astype(np.int64)
        if (is_large := _magnitude_bound(queries) >= _MAX_EXACT_DOUBLE).any():
            scores[is_large] = _score_as_integers(score, *sides, queries[is_large])
        if (
            is_large := _magnitude_bound(np.hstack(sides) if sides[1:] else sides[0])
            >= _MAX_EXACT_DOUBLE
        ).any():
            scores[:, is_large] = _score_as_integers(
                score, *(side[is_large] for side in sides), queries
            )
    return scores


def _score_as_doubles(
    score: Callable[..., np.ndarray], queries: np.ndarray, *sides: np.ndarray
) -> np.ndarray:
    return score(*sides, queries).astype(np.int64)


def select_exact_scorer(*matrices: np.ndarray) -> Callable[..., np.ndarray]:
    """Return an exact scorer for vectors no larger than these, skipping the checks in ``exactly`` if doubles suffice."""
    return (
        _score_as_doubles
        if all(
            _magnitude_bound(matrix).max() < _MAX_EXACT_DOUBLE for matrix in matrices
        )
        else exactly
    )


def assert_no_overflow(score: str) -> Column:
    """Return the ``score`` column, raising an error at execution time if a value was clipped."""
    overflow_error = raise_error(
        lit(
            "a score among the results does not fit 64 bits; quantize with a smaller scale"
        )
    )
    return (
        when(F.abs(score) < SCORE_LIMIT, col(score))
        .otherwise(overflow_error)
        .alias(score)
    )


class TopKAccumulator:
    """Track the top ``k`` ``scores`` and ``ids`` for each query, best first. Ties go to the smaller id.

    A candidate must beat its query's threshold (``floor_scores``). This starts as the kth best result from other
    shards, if given, and becomes the local kth best once ``k`` results have been found.
    """

    def __init__(
        self,
        n_queries: int,
        k: int,
        thresholds: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.scores = np.full((n_queries, k), NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.floor_scores, self._floor_ids = map(
            np.array, thresholds or (self.scores[:, -1], self.ids[:, -1])
        )

    def admits(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the candidates that beat their query's threshold."""
        thresholds = self.floor_scores[queries]
        return (scores > thresholds) | (
            (scores == thresholds)
            & (ids < self._floor_ids[queries])
            & (scores != NO_SCORE)
        )

    def rivals(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the score matrix entries that beat their query's threshold, as three rows: query, score and id."""
        rows, columns = np.divmod(
            np.flatnonzero(scores >= self.floor_scores[queries, None]), len(ids)
        )
        candidates = np.array([queries[rows], scores[rows, columns], ids[columns]])
        return candidates[:, self.admits(*candidates)]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the current top k and update the thresholds."""
        updated = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.append(queries, updated.repeat(k))
        scores = np.append(scores, self.scores[updated])
        ids = np.append(ids, self.ids[updated])
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_indices], ids[top_indices]
        full = updated[self.scores[updated, -1] != NO_SCORE]
        self.floor_scores[full], self._floor_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )
