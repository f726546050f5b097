"""Alternating least squares for movie and user effects.

A single pass attributes the leniency of a movie's raters to the movie itself. Alternating between the two
effects removes that bias, and never increases the penalised squared error.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, nullifzero, sqrt

from starcast.models.bias import (
    DEFAULT_LAMBDA,
    MOVIE_USER_KEYS,
    BiasModel,
    count_and_mean,
)
from starcast.operators.rows import union_with_label, filter_rated
from starcast.operators.stripes import BlockedMatrix
from starcast.sources.scratch import IterationState
from starcast.sources.tables import create_local_df

_SPLITS = ("train", "test")


def _residual_squares_sql(name: str, effect: str) -> str:
    """Return SQL for the residual sum of squares of split ``name`` after subtracting ``effect`` from each rating."""
    return f"sum({name}_squares - {effect} * (2 * {name}_sum - {name}_n * {effect}))"


def _fit_movie_effects(
    ratings: BlockedMatrix,
    users: DataFrame,
    mu: float,
    lam: float,
    state: IterationState,
) -> DataFrame:
    """Fit movie effects, holding each user's ``user_effect`` fixed."""

    def compute_terms(entries: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        residuals = entries["rating"] - mu - entries["user_effect"]
        yield from (
            ~entries["tested"],
            np.where(entries["tested"] | np.isnan(residuals), 0, residuals),
        )

    user_effects = users.select("user_id", "stripes", "user_effect")
    sums = ratings.fit(
        "movie_id", user_effects, compute_terms, list, ["n", "total"], state.advance
    )
    return sums.filter("n > 0").selectExpr(
        "movie_id", "stripes", "bigint(n) AS n", f"total / (n + {lam}D) AS value"
    )


def _fit_user_effects(
    ratings: BlockedMatrix,
    movies: DataFrame,
    mu: float,
    lam: float,
    state: IterationState,
) -> DataFrame:
    """Fit user effects, with each split's count, sum and sum of squares of the residuals after movie effects."""

    def compute_terms(entries: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        for split_mask in ~entries["tested"], entries["tested"]:
            valid_mask = split_mask & ~np.isnan(entries["value"])
            residuals = np.where(
                valid_mask, entries["rating"] - mu - entries["value"], 0
            )
            yield from (valid_mask, residuals, residuals * residuals)

    stat_cols = [
        f"{split}_{stat}" for split in _SPLITS for stat in ("n", "sum", "squares")
    ]
    users = ratings.fit(
        "user_id", movies.drop("n"), compute_terms, list, stat_cols, state.advance
    ).filter("train_n > 0")
    return users.withColumn("user_effect", col("train_sum") / (col("train_n") + lam))


def _fit_metrics(lam: float, movie_penalty: Column) -> list[Column]:
    sse = {
        split: greatest(expr(_residual_squares_sql(split, "user_effect")), lit(0.0))
        for split in _SPLITS
    }
    penalty = (
        expr("coalesce(sum(user_effect * user_effect), 0)") + movie_penalty
    ) * lam
    rmse_cols = [
        sqrt(sse[split] / nullifzero(F.sum(f"{split}_n"))).alias(f"{split}_rmse")
        for split in _SPLITS
    ]
    return [(sse["train"] + penalty).alias("objective"), *rmse_cols]


def fit_alternating(
    train: DataFrame, test: DataFrame, iterations: int = 10, lam: float = DEFAULT_LAMBDA
) -> tuple[BiasModel, DataFrame]:
    """Return the model after ``iterations`` and the training history: ``iteration, objective, train_rmse, test_rmse``.

    Test rows with users or movies unseen in training are excluded. Test errors are aggregated as extra sums in the
    user step, so evaluating an iteration needs no additional pass.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    n, mu = count_and_mean(train)
    columns = [*MOVIE_USER_KEYS, "rating"]
    rows = filter_rated(
        union_with_label(
            "tested", {False: train.select(columns), True: test.select(columns)}
        )
    )
    history = []
    movie_state = IterationState()
    user_state = IterationState()
    with BlockedMatrix(rows, rows.count(), MOVIE_USER_KEYS) as ratings:
        users = ratings.levels("user_id").withColumn("user_effect", lit(0.0))
        for iteration in range(1, iterations + 1):
            movies = _fit_movie_effects(ratings, users, mu or 0.0, lam, movie_state)
            users = _fit_user_effects(ratings, movies, mu or 0.0, lam, user_state)
            movie_penalty = movies.selectExpr(
                "coalesce(sum(value * value), 0)"
            ).scalar()
            history.append(
                (iteration, *users.agg(*_fit_metrics(lam, movie_penalty)).first())
            )
    users = users.selectExpr("user_id", "bigint(train_n) AS n", "user_effect AS value")
    effects = {"movie_id": movies.drop("stripes"), "user_id": users}
    schema = "iteration int, objective double, train_rmse double, test_rmse double"
    return BiasModel(n, mu, lam, effects), create_local_df(
        train.sparkSession, history, schema
    )
