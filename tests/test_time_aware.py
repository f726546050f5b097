"""Tests for the intermediate tables and join count of the time-aware recommender."""

from starcast.models.time_aware import fit_time_aware
from tests.helpers import get_physical_plan, track_scratch_tables


def test_fit_does_not_materialize_ratings_and_predict_joins_once_per_key(
    spark, monkeypatch
):
    columns = (
        "id % 50 AS user_id",
        "id % 37 AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )
    ratings = spark.range(1_000, numPartitions=2).selectExpr(
        *columns, "id * 40000 AS ts"
    )
    movies = spark.range(37).selectExpr(
        "id AS movie_id", "concat('Drama|', id % 3) AS genres"
    )
    scratch_tables = track_scratch_tables(monkeypatch)
    model = fit_time_aware(ratings, movies)
    assert not [
        columns
        for columns, _ in scratch_tables
        if {"user_id", "movie_id"} <= set(columns)
    ]
    predictions = model.predict(ratings, movies)
    assert get_physical_plan(predictions).count("Join type:") == 3
    assert predictions.filter("pred IS NOT NULL").count() == 1_000
