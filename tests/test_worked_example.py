"""Tests on twenty synthetic ratings with hand-computed features, effects and errors."""

import pytest
from pytest import approx

from starcast.models.bias import FULL_MODEL_KEYS, fit_effects
from starcast.models.five_effects import fit_five_effects
from starcast.operators import genres, profile
from starcast.operators.features import FeatureSpace, daily_activity_summary
from starcast.sources.tables import (
    MOVIE_SCHEMA,
    RATING_COLUMNS,
    RATING_SCHEMA,
    create_local_df,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.made_up import MOVIES

# user_id, movie_id, rating, ts, role, and the expected bin and day_count
ROWS = [
    (1, 1, 5.0, 946684800, "train", 1, 3),
    (1, 2, 4.0, 946727999, "train", 1, 3),
    (1, 3, 3.0, 946728000, "train", 1, 1),
    (2, 1, 4.0, 952736400, "train", 1, 2),
    (2, 2, 3.5, 952740000, "train", 1, 2),
    (2, 4, 2.0, 952776000, "train", 2, 2),
    (3, 1, 4.5, 958780800, "train", 2, 3),
    (3, 3, 1.0, 958780860, "train", 2, 3),
    (3, 5, 3.0, 958780920, "train", 2, 3),
    (4, 2, 5.0, 958867200, "train", 3, 2),
    (4, 4, 0.5, 958867800, "train", 3, 2),
    (4, 6, 4.0, 978307200, "train", 6, 2),
    (1, 4, 3.0, 946685400, "test", 1, 3),
    (2, 3, 2.5, 952819200, "test", 2, 2),
    (3, 2, 4.0, 958867200, "test", 3, 1),
    (4, 1, 5.0, 978307260, "test", 6, 2),
    (1, 5, 4.0, 952732800, "validation", 1, 1),
    (2, 5, 3.0, 958780800, "validation", 2, 2),
    (2, 6, 3.5, 958780860, "validation", 2, 2),
    (3, 4, 1.5, 955324800, "validation", None, 1),
]
TOLERANCE = 1e-6


def make_ratings_df(spark, *roles):
    return create_local_df(
        spark, [row[:4] for row in ROWS if row[4] in roles], RATING_SCHEMA
    )


@pytest.fixture(scope="module")
def movies(spark):
    return create_local_df(spark, MOVIES[:6], MOVIE_SCHEMA)


@pytest.fixture(scope="module")
def dev(spark):
    return make_ratings_df(spark, "train", "test")


@pytest.fixture(scope="module")
def space(dev):
    return FeatureSpace.fit(dev)


@pytest.fixture(scope="module")
def models(spark, movies, space):
    return fit_five_effects(make_ratings_df(spark, "train"), movies, space, [0.0, 5.0])


def test_profile(dev, movies):
    movie_totals = profile.rated_movie_totals(dev, movies)
    counts = profile.count_distinct(dev, movie_totals)
    assert dict(collect_tuples(counts)) == {
        "users": 4,
        "movies": 6,
        "genres": 5,
        "timestamps": 15,
    }
    measures = profile.rating_measures(profile.rating_totals(dev, "rating"))
    assert_same_rows(
        measures,
        [("mean", 16, 3.375), ("median", 16, 3.75), ("skewness", 16, -0.628720)],
        TOLERANCE,
    )
    assert dict(
        collect_tuples(profile.titles_per_release_year(movie_totals))
    ) == dict.fromkeys([1915, 1988, 1995, 2006, None], 1)
    assert_same_rows(
        daily_activity_summary(dev), [(8, 2.0, 0.621227, 0.422295, 0.0)], TOLERANCE
    )


def test_genres(dev, movies):
    movie_totals = profile.rated_movie_totals(dev, movies)
    genres_by_movie = {movie_id: genre_string for movie_id, _, genre_string in MOVIES}
    expected_top = [
        (genres_by_movie[movie_id], n)
        for movie_id, n in [(2, 5), (1, 4), (4, 3), (3, 3), (5, 1)]
    ]
    assert (
        collect_tuples(genres.top_genres(movie_totals).select("genres", "n"))
        == expected_top
    )
    index = genres.genre_index(movie_totals).select(
        "genre_index", "genres", "first_tag_id"
    )
    assert_same_rows(
        index,
        zip(
            [1, 2, 3, 4, 5], map(genres_by_movie.get, [4, 5, 1, 3, 2]), [1, 2, 2, 2, 3]
        ),
    )


def test_features(spark, dev, movies, space):
    assert (space.rating.mean, space.rating.sd) == approx(
        (3.375, 1.360147), abs=TOLERANCE
    )
    validation = make_ratings_df(spark, "validation")
    features = space.development_features(dev, movies).unionByName(
        space.validation_features(validation, movies)
    )
    assert_same_rows(
        features.select(*RATING_COLUMNS, "bin", "day_count"),
        [row[:4] + row[5:] for row in ROWS],
    )


def test_compute_mode_assigns_bin_to_unseen_day(spark, movies, space):
    features = space.validation_features(
        make_ratings_df(spark, "validation"), movies, unseen="compute"
    )
    assert features.filter("user_id = 3").first()["bin"] == 2


def test_movie_effects(models, space):
    unregularized = [0.888384, 0.643313, -0.949652, -1.501063, -0.214438, 0.520777]
    regularized = [0.333144, 0.241242, -0.271329, -0.428875, -0.035740, 0.086796]
    for model, expected in zip(models, (unregularized, regularized)):
        standardized_effects = model.effects["movie_id"].select(
            "movie_id", space.rating.scale("value")
        )
        assert_same_rows(standardized_effects, enumerate(expected, start=1), TOLERANCE)


def test_fit_effects_matches_fit_five_effects(spark, movies, space, models):
    general_model = fit_effects(
        space.development_features(make_ratings_df(spark, "train"), movies),
        FULL_MODEL_KEYS,
        lam=5.0,
    )
    assert_same_rows(general_model.levels(), models[1].levels())
