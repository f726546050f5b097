"""Tests that stratified splits are exact and reproducible, and that the published datasets are valid."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx
from starcast.operators.features import FEATURE_COLUMNS, FeatureSpace
from starcast.operators.rows import filter_complete
from starcast.plans import preparation
from starcast.plans.preparation_sql import (
    MODEL_FEATURES,
    TIME_BINS,
    VALIDATION_FEATURES,
)
from starcast.sources import tables
from starcast.sources.editions import is_published
from tests.helpers import (
    assert_matches_sql,
    collect_dicts,
    collect_tuples,
    write_data_dir,
)
from tests.made_up import MOVIES, make_constant_dataset
from tests.runs import parametrize_jobs


def assert_exact_quotas(rows, is_sampled, fraction):
    edges = np.unique(
        np.quantile([row["rating"] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:-1]
    strata = [int(np.searchsorted(edges, row["rating"])) for row in rows]
    sampled_counts = Counter(
        stratum for stratum, row in zip(strata, rows) if is_sampled(row)
    )
    assert sampled_counts == {
        stratum: math.ceil(n * fraction) for stratum, n in Counter(strata).items()
    }


def make_known_ids_predicate(rows):
    user_ids = {row["user_id"] for row in rows}
    movie_ids = {row["movie_id"] for row in rows}
    return lambda row: row["user_id"] in user_ids and row["movie_id"] in movie_ids


@pytest.fixture(scope="module")
def log(spark):
    """Return 30,000 ratings, a third of which are duplicates of a single row."""
    columns = [
        "number % 50 AS user_id",
        "(number div 7 % 10 + 1) / 2D AS rating",
        "number AS ts",
    ]
    return (
        spark.range(30_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS number")
        .selectExpr(*columns)
    )


@parametrize_jobs(preparation.split_dev_validation, on=["small", "odd", "flat"])
def test_split_dev_validation(run):
    enriched_sql = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id) WHERE rating IS NOT NULL"
    assert_matches_sql(
        run.rows.drop_columns(["drawn", "role"]), run.data_dir, enriched_sql
    )

    rows = collect_dicts(run.rows)
    assert_exact_quotas(rows, lambda row: row["drawn"], Fraction(1, 10))
    has_known_ids = make_known_ids_predicate([row for row in rows if not row["drawn"]])
    assert all(
        row["role"] == ("validation" if row["drawn"] and has_known_ids(row) else "dev")
        for row in rows
    )
    stored_counts = {
        role: run.edition.read(role).count() for role in ("dev", "validation")
    }
    assert stored_counts == Counter(row["role"] for row in rows)


@parametrize_jobs(preparation.prepare_train_test, on=["small", "odd", "flat"])
def test_prepare_train_test(run):
    assert_matches_sql(run.rows.drop_columns("role"), run.data_dir, MODEL_FEATURES)

    rows = collect_dicts(run.rows)
    edition = run.edition
    assert_exact_quotas(rows, lambda row: row["role"] != "train", Fraction(1, 5))
    has_known_ids = make_known_ids_predicate(
        [row for row in rows if row["role"] == "train"]
    )
    assert all(has_known_ids(row) == (row["role"] != "dropped") for row in rows)
    assert_matches_sql(
        edition.read("time_bins").drop("epoch_day"), run.data_dir, TIME_BINS
    )


@parametrize_jobs(preparation.prepare_train_test, on=["odd"])
def test_saved_bins_and_scalers_apply_to_new_ratings(run):
    probe = filter_complete(tables.probe_ratings(run.spark, run.data_dir))
    movies = tables.movies(run.spark, run.data_dir)
    features = FeatureSpace.load(run.edition).validation_features(probe, movies)
    assert_matches_sql(
        features.select(*probe.columns, *FEATURE_COLUMNS),
        run.data_dir,
        VALIDATION_FEATURES,
    )


def test_cold_start_rows_are_reassigned_to_dev_or_dropped(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, ratings=[(i, i, 3.0, i) for i in range(20)])
    roles = preparation.split_dev_validation(spark, data_dir).select("drawn", "role")
    assert Counter(collect_tuples(roles)) == {(False, "dev"): 18, (True, "dev"): 2}
    rows = collect_dicts(preparation.prepare_train_test(spark, data_dir))
    assert Counter(row["role"] for row in rows) == {"train": 16, "dropped": 4}


@pytest.mark.parametrize(
    "job", [preparation.split_dev_validation, preparation.prepare_train_test]
)
def test_splits_with_mismatched_row_counts_are_not_published(spark, tmp_path, job):
    data_dir = write_data_dir(
        tmp_path / "data",
        ratings=make_constant_dataset()["ratings"],
        movies=MOVIES[:1] * 2,
    )
    assert tables.movies(spark, data_dir).count() == 2
    with pytest.raises(preparation.OutputValidationError, match="do not add up"):
        job(spark, data_dir, str(tmp_path / "sets"))
    assert not is_published(spark, str(tmp_path / "sets"))
