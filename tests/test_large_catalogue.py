"""Tests that shuffle volume per rating stays low when the movies table is too large to broadcast."""

from starcast.models.bias import FULL_MODEL_KEYS, fit_effects
from starcast.models.five_effects import Recommender
from starcast.operators.features import with_model_keys
from tests.helpers import assert_same_rows, count_bytes_shuffled, count_rows_shuffled

N_RATINGS, N_MOVIES = 200_000, 5_000


def make_skewed_ratings_df(spark, start=0, n_rows=N_RATINGS):
    """Build skewed ratings where user 0 has a fifth of the rows and a tenth of the movies have over half."""
    movie_expr = f"bigint({N_MOVIES} * pow(pmod(xxhash64(id), 100000) / 100000, 5))"
    return spark.range(start, start + n_rows, numPartitions=4).selectExpr(
        "if(id % 5 = 0, 0, id % 1999) AS user_id",
        f"{movie_expr} AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2D AS rating",
        "id % 1999 * 86400 AS ts",
    )


def make_movies_df(spark):
    return spark.range(N_MOVIES - 100).selectExpr(
        "id AS movie_id", "concat('Drama|', id % 30) AS genres"
    )


def test_five_effect_fit_shuffles_compressed_ratings(shuffling_spark):
    ratings_df = make_skewed_ratings_df(shuffling_spark)
    movies_df = make_movies_df(shuffling_spark)
    recommenders = []
    assert (
        count_bytes_shuffled(
            shuffling_spark,
            lambda: recommenders.append(Recommender.fit(ratings_df, movies_df)),
        )
        < 20 * N_RATINGS
    )
    reference_model = fit_effects(
        with_model_keys(ratings_df, movies_df, recommenders[0].bins), FULL_MODEL_KEYS
    )
    assert_same_rows(recommenders[0].model.levels(), reference_model.levels())


def test_scoring_reshuffles_only_long_tail_movie_ratings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    ratings_df = make_skewed_ratings_df(session)
    movies_df = make_movies_df(session)
    recommender = Recommender.fit(
        ratings_df.filter("movie_id % 50 != 1 AND user_id % 7 != 1"), movies_df
    )
    model = recommender.model
    scored_df = recommender.score(ratings_df, movies_df)
    reference_df = model.with_effects(
        with_model_keys(ratings_df, movies_df, recommender.bins, unseen="flag")
    )
    expected = reference_df.select(
        *ratings_df.columns, model.prediction(), model.prediction(fill_missing=True)
    ).toArrow()
    assert (
        N_RATINGS
        < count_rows_shuffled(session, lambda: assert_same_rows(scored_df, expected))
        < 1.5 * N_RATINGS
    )
