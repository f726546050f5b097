"""Tests that pruned top-k searches match brute-force scoring of every user-movie pair."""

import numpy as np
import pandas as pd
import pytest

from starcast.models.bias import fit_effects
from starcast.models.charts import recommend_unrated
from starcast.operators.rows import filter_rated
from starcast.sources import tables
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_tuples


def brute_force_top_k(users, movies, rated_pairs, score_fn, k):
    recommendations = []
    for user in users:
        ranked = sorted(
            (-score_fn(user, movie), movie)
            for movie in movies
            if (user, movie) not in rated_pairs
        )
        recommendations += [
            (user, rank, movie, -neg_score)
            for rank, (neg_score, movie) in enumerate(ranked[:k], start=1)
        ]
    return recommendations


def brute_force_personalized_top_k(model, ratings_df, movies_df, k):
    user_params, movie_params = (
        {row[0]: row[1:] for row in collect_tuples(df)}
        for df in (model.users, model.movies)
    )
    cold_start_params = (0.0, [0.0] * model.rank)

    def score(user, movie):
        (user_effect, user_factors), (movie_effect, movie_factors) = user_params.get(
            user, cold_start_params
        ), movie_params.get(movie, cold_start_params)
        return (
            model.mu
            + user_effect
            + movie_effect
            + float(np.dot(user_factors, movie_factors))
        )

    rated_pairs = set(collect_tuples(ratings_df.select("user_id", "movie_id")))
    return brute_force_top_k(
        {user for user, _ in rated_pairs},
        [row[0] for row in collect_tuples(movies_df)],
        rated_pairs,
        score,
        k,
    )


@pytest.mark.parametrize("head", [2, 15, 1_000])
def test_recommendations_are_independent_of_candidate_pool_size(
    spark, small_data, head
):
    ratings_df = filter_rated(tables.ratings(spark, small_data))
    model = fit_effects(ratings_df)
    movie_effects, user_effects = (
        {key: value for key, _, value in collect_tuples(df)}
        for df in model.effects.values()
    )
    rated_pairs = set(collect_tuples(ratings_df.select("user_id", "movie_id")))
    expected = brute_force_top_k(
        user_effects,
        movie_effects,
        rated_pairs,
        lambda user, movie: model.mu + movie_effects[movie] + user_effects[user],
        10,
    )
    assert_same_rows(recommend_unrated(model, ratings_df, head=head), expected)
