"""Tests that blocked matrix fits match join-and-aggregate results and shuffle little more than the fitted values."""

import numpy as np
from pyspark.sql.functions import expr

from starcast.models.alternating import fit_alternating
from starcast.models.bias import MOVIE_USER_KEYS
from starcast.operators.profile import rating_totals
from starcast.operators.stripes import BlockedMatrix, aggregate_cells
from tests.helpers import assert_same_rows, count_bytes_shuffled

N_RATINGS = 120_000


def make_edge_case_cells(spark, n_rows):
    user_expr = "CASE id % 4 WHEN 0 THEN 7 ELSE nullif(id % 91, 5) END AS user_id"
    return spark.range(n_rows, numPartitions=2).selectExpr(
        user_expr, "nullif(id % 53, 2) << 40 AS movie_id", "id / 8 AS rating"
    )


def make_sparse_ratings(spark):
    columns = (
        "id % 12000 AS user_id",
        "pmod(xxhash64(id), 12000) AS movie_id",
        "double(1 + pmod(hash(id), 5)) rating",
    )
    return spark.range(N_RATINGS, numPartitions=2).selectExpr(*columns)


def test_fitted_sums_match_join_with_skewed_null_and_missing_keys(spark):
    cells = make_edge_case_cells(spark, 6_000)
    users = spark.range(80).selectExpr("id AS user_id", "id / 4 AS weight")
    by_movie = (
        cells.join(users, "user_id", "left")
        .groupBy("movie_id")
        .agg(expr("sum(rating * weight) AS weight"))
    )
    by_user = (
        cells.join(by_movie, "movie_id", "left")
        .groupBy("user_id")
        .agg(expr("sqrt(sum(rating * weight))"))
    )

    def compute_terms(batch):
        return [np.nan_to_num(batch["rating"] * batch["weight"])]

    with BlockedMatrix(cells, 6_000, MOVIE_USER_KEYS, stripe_cells=1_200) as matrix:
        movies = matrix.fit(
            "movie_id",
            matrix.levels("user_id").join(users, "user_id"),
            compute_terms,
            list,
            ["weight"],
        )
        assert_same_rows(movies.drop("stripes"), by_movie)
        assert_same_rows(
            matrix.fit("user_id", movies, compute_terms, np.sqrt, ["root"]).drop(
                "stripes"
            ),
            by_user,
        )


def test_aggregate_cells_matches_group_by_and_two_joins(spark):
    ratings = make_edge_case_cells(spark, N_RATINGS)
    users = spark.range(80).selectExpr("id AS user_id", "id / 4 AS of_user")
    movies = spark.range(50).selectExpr("id << 40 AS movie_id", "id / 2 AS of_movie")
    expected = (
        rating_totals(ratings, *MOVIE_USER_KEYS)
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
    )
    cells = aggregate_cells(
        ratings, N_RATINGS, "rating", {"movie_id": movies, "user_id": users}
    )
    assert_same_rows(cells.fillna(-1), expected.select(cells.columns).fillna(-1))


def test_fit_alternating_does_not_shuffle_partial_sums(spark):
    ratings = make_sparse_ratings(spark)
    assert (
        count_bytes_shuffled(
            spark, lambda: fit_alternating(ratings, ratings.limit(0), iterations=2)
        )
        < 25 * N_RATINGS
    )
