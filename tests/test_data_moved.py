"""Tests that shuffle and scratch volume do not grow with the number of lambdas or effects, or with string length."""

import numpy as np

from starcast.models import tags
from starcast.models.bias import fit_effects
from starcast.models.five_effects import Recommender
from starcast.operators.features import with_model_keys
from tests.helpers import assert_same_rows, count_bytes_shuffled, track_scratch_tables

N_RATINGS = 40_000
N_USERS = 1_000
N_MOVIES = 4_000


def make_ratings_df(spark, user=f"id % {N_USERS}"):
    """Build ratings where, by default, each user's rows fall on one day and are spread across partitions."""
    movie_expr = f"pmod(xxhash64(id), {N_MOVIES})"
    rating_expr = "(1 + pmod(hash(id), 10)) / 2D"
    columns = (
        f"{user} AS user_id",
        f"{movie_expr} AS movie_id",
        f"{rating_expr} AS rating",
        f"id % {N_USERS} * 86400 AS ts",
    )
    return spark.range(N_RATINGS, numPartitions=4).selectExpr(*columns)


def make_movies_df(spark, genres_expr="concat('Drama|', id % 3)"):
    return spark.range(N_MOVIES).selectExpr(
        "id AS movie_id", f"{genres_expr} AS genres"
    )


def test_fit_does_not_shuffle_a_value_per_rating_per_lambda(shuffling_spark):
    ratings_df = make_ratings_df(shuffling_spark)
    movies_df = make_movies_df(shuffling_spark)

    def measure_shuffle_bytes(lams):
        return count_bytes_shuffled(
            shuffling_spark,
            lambda: Recommender.fit_several(ratings_df, movies_df, lams),
        )

    assert (
        measure_shuffle_bytes([1.0, 2.0, 3.0, 4.0, 5.0]) - measure_shuffle_bytes([5.0])
        < 8 * N_RATINGS
    )


def max_shuffled_double_columns(table):
    """Return the maximum number of double columns in any shuffle of the DataFrame's physical plan."""

    def max_in_subtree(node):
        children = node.children()
        n_doubles = (
            node.schema().toDDL().count("DOUBLE")
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                n_doubles,
                *(max_in_subtree(children.apply(i)) for i in range(children.size())),
            ]
        )

    return max_in_subtree(table._jdf.queryExecution().executedPlan().initialPlan())


def test_scoring_shuffles_effects_as_one_summed_column(shuffling_spark):
    ratings_df = make_ratings_df(shuffling_spark)
    movies_df = make_movies_df(shuffling_spark)
    assert (
        max_shuffled_double_columns(
            Recommender.fit(ratings_df, movies_df).score(ratings_df, movies_df)
        )
        == 2
    )


def reference_rmse(train, test, lam_movie, lam_user):
    """Return the number of scored test rows and their RMSE, computed in pandas."""

    def fit_effect(key, residuals, lam):
        groups = residuals.groupby(train[key])
        return groups.sum() / (groups.size() + lam)

    mu = train.rating.mean()
    movie_effects = fit_effect("movie_id", train.rating - mu, lam_movie)
    user_effects = fit_effect(
        "user_id", train.rating - mu - train.movie_id.map(movie_effects), lam_user
    )
    errors = (
        test.rating
        - mu
        - test.movie_id.map(movie_effects)
        - test.user_id.map(user_effects)
    ).dropna()
    return len(errors), np.sqrt((errors**2).mean())


def test_taste_factors_do_not_materialize_user_scores(spark, monkeypatch):
    n_users = 10_000
    scratch_tables = track_scratch_tables(monkeypatch)
    ratings_df = make_ratings_df(spark, f"id % {n_users}")
    movies_df = make_movies_df(spark, "string(id % 20)")
    n_user_tag_pairs = (
        ratings_df.selectExpr("user_id", "movie_id % 20").distinct().count()
    )
    assert tags.fit_taste_factors(ratings_df, movies_df).count() == 3 * 20
    assert sum(n_rows for _, n_rows in scratch_tables) < 2 * (
        n_user_tag_pairs + n_users
    )


def test_taste_factors_merge_hot_user_partial_aggregates_per_tag(spark):
    ratings_df = make_ratings_df(spark, "if(id % 50 > 0, 0, id % 1100)")
    ratings_pdf = ratings_df.selectExpr(
        "user_id", "movie_id % 4 AS tag", "rating"
    ).toPandas()
    user_tag_means = ratings_pdf.pivot_table("rating", "user_id", "tag")
    variances = np.linalg.eigvalsh(
        user_tag_means.sub(ratings_pdf.groupby("user_id").rating.mean(), axis=0)
        .fillna(0)
        .cov()
    )
    factors_df = tags.fit_taste_factors(
        ratings_df, make_movies_df(spark, "string(id % 4)")
    )
    expected = [(factor, variances[-factor] / variances.sum()) for factor in (1, 2, 3)]
    assert_same_rows(factors_df.select("factor", "variance_share").distinct(), expected)


def test_fit_shuffles_genre_strings_per_movie_not_per_rating(spark):
    def measure_shuffle_bytes(genres_expr):
        return count_bytes_shuffled(
            spark,
            lambda: Recommender.fit(
                make_ratings_df(spark), make_movies_df(spark, genres_expr)
            ),
        )

    assert (
        measure_shuffle_bytes("sha2(string(id % 500), 512)")
        - measure_shuffle_bytes("string(id % 500)")
        < 20 * N_RATINGS
    )


def test_summed_effects_preserve_nulls_for_unseen_keys(shuffling_spark):
    ratings_df = make_ratings_df(shuffling_spark)
    movies_df = make_movies_df(shuffling_spark)
    recommender = Recommender.fit(
        ratings_df.where("movie_id % 50 > 0 AND user_id % 7 > 0"), movies_df
    )
    model = recommender.model
    scored_df = recommender.score(ratings_df, movies_df)
    reference_df = model.with_effects(
        with_model_keys(ratings_df, movies_df, recommender.bins, unseen="flag")
    )
    prediction_cols = model.prediction(), model.prediction(fill_missing=True)
    assert_same_rows(
        scored_df, reference_df.select(*ratings_df.columns, *prediction_cols)
    )
    assert 0 < scored_df.where("pred IS NULL").count() < N_RATINGS
    assert max_shuffled_double_columns(scored_df) == 2


def test_broadcast_effects_are_joined_after_shuffle_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    ratings_df = make_ratings_df(session, user="id div 2").selectExpr(
        "*", "ts % 7 AS bin"
    )
    scored_df = fit_effects(ratings_df, ["bin", "user_id"]).with_effects(ratings_df)
    assert scored_df.columns == [*ratings_df.columns, "bin_effect", "user_effect"]
    assert max_shuffled_double_columns(scored_df) == 1
