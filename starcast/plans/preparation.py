"""Jobs that split the rating log and build the features used to fit and evaluate models.

10% of the log is held out as the final *validation* set. Features are computed on the remaining *development* set,
which is then split into *train* and *test*.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from starcast.operators import features, splits
from starcast.operators.features import FeatureSpace, Scaler
from starcast.operators.profile import with_movie_details
from starcast.operators.rows import filter_complete, union_with_label, filter_rated
from starcast.operators.splits import Holdout
from starcast.sources import archive, tables
from starcast.sources.editions import Edition, publish
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import (
    resolve_output_folder,
    scratch_scope,
    run_concurrently,
)

VALIDATION_FRACTION, VALIDATION_SEED = 0.1, 1
TEST_FRACTION, TEST_SEED = 0.2, 755

# Name of the column that flags ratings with exact duplicates in the rating log.
REPEATED = "repeated"

_MODEL_COLUMNS = (*tables.RATING_COLUMNS, *features.FEATURE_COLUMNS)
_MEAN_Z_TOLERANCE = 1e-6


class OutputValidationError(RuntimeError):
    """Raised when a job's output fails validation and is therefore not published."""


def _sample_validation_set(
    ratings: DataFrame, seed: int = VALIDATION_SEED, mark: str | None = None
) -> Holdout:
    """Sample the validation set and assign each row a ``role``, moving sampled cold-start rows back to development."""
    holdout = splits.draw_holdout(ratings, VALIDATION_FRACTION, seed, mark=mark)
    role = when(expr("drawn AND known"), "validation").otherwise("dev")
    return replace(holdout, rows=holdout.rows.withColumn("role", role).drop("known"))


def _union_with_roles(dfs_by_role: dict[str, DataFrame]) -> DataFrame:
    df = union_with_label("role", dfs_by_role)
    return df.select(*df.columns[1:], "role")


def write_dev_and_validation(
    edition: Edition,
    ratings: DataFrame,
    movies: DataFrame | None,
    seed: int = VALIDATION_SEED,
    flag_duplicates: bool = False,
) -> dict[str, DataFrame]:
    """Sample the validation set, write ``dev`` and ``validation``, then read them back and validate them.

    ``movies`` can be None if the ratings already have title and genres. ``flag_duplicates`` adds the ``REPEATED``
    column, which makes later splits cheaper.
    """
    holdout = _sample_validation_set(
        ratings, seed, REPEATED if flag_duplicates else None
    )
    enriched_df = (
        holdout.rows
        if movies is None
        else with_movie_details(holdout.rows, movies, holdout.hot_keys)
    )
    columns = [
        *tables.RATING_COLUMNS,
        "title",
        "genres",
        "drawn",
        *([REPEATED] if flag_duplicates else []),
        "role",
    ]
    stored = edition.write_parts(
        enriched_df.select(columns), "role", ["dev", "validation"]
    )

    counts = splits.id_counts(
        union_with_label("role", stored), col("role") == "validation"
    )
    agg_exprs = (
        "coalesce(sum(n_held + n_kept) FILTER (WHERE place = 0), 0)",
        "count_if(n_kept = 0)",
    )
    n_stored, n_cold_start_ids = counts.selectExpr(*agg_exprs).first()
    if n_stored != holdout.n:
        raise OutputValidationError(
            f"{n_stored} development and validation rows do not add up to the input's {holdout.n}"
        )
    if n_cold_start_ids:
        raise OutputValidationError(
            f"validation has {n_cold_start_ids} users and movies that development lacks"
        )
    return stored


def write_train_and_test(
    edition: Edition, dev: DataFrame, movies: DataFrame | None, seed: int = TEST_SEED
) -> dict[str, DataFrame]:
    """Sample the test set and write the ``train``, ``test`` and ``dropped`` feature tables and their ``FeatureSpace``.

    Features are fitted on all of ``dev``. ``dropped`` holds the sampled rows whose user or movie is not in train.
    The row count observed during the write is reconciled with the count from the separate feature-fitting pass.
    ``movies`` can be None if the ratings already have genres. The ``REPEATED`` column is used if present.
    """
    duplicate_col = REPEATED if REPEATED in dev.columns else None
    detail_cols = ["genres"] if movies is None else []
    sample_holdout = partial(
        splits.draw_holdout,
        dev,
        TEST_FRACTION,
        seed,
        mark=duplicate_col,
        details=detail_cols,
    )
    fit_features = partial(FeatureSpace.fit, dev, partial(edition.write, "user_days"))
    feature_space, holdout = run_concurrently(
        edition.spark, [fit_features, sample_holdout]
    )
    role = (
        when(~col("drawn"), "train")
        .when(col("known"), "test")
        .otherwise("dropped")
        .alias("role")
    )
    features_df = feature_space.development_features(
        holdout.rows, movies, holdout.hot_keys
    ).select(*_MODEL_COLUMNS, role)
    write_splits = partial(
        edition.write_parts, by="role", names=["train", "test", "dropped"]
    )
    write_with_metrics = partial(
        store_and_observe, features_df, ["count(*)", "avg(rating_z)"], write_splits
    )
    (stored, (n_stored, mean_z)), _ = run_concurrently(
        edition.spark,
        [write_with_metrics, partial(edition.write_all, feature_space.tables())],
    )

    if n_stored != feature_space.rating.n:
        raise OutputValidationError(
            f"{n_stored} train, test and dropped rows do not add up to the input's {feature_space.rating.n}"
        )
    if mean_z is not None and not abs(mean_z) <= _MEAN_Z_TOLERANCE:
        raise OutputValidationError(
            f"the standardised ratings have mean {mean_z} instead of zero"
        )
    return stored


def split_dev_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the development and validation sets, and return their rows labelled by ``role``."""
    ratings = filter_rated(tables.ratings(spark, data_dir))
    with publish(
        spark, resolve_output_folder(spark, output, "dev-validation")
    ) as edition, scratch_scope(spark):
        return _union_with_roles(
            write_dev_and_validation(edition, ratings, tables.movies(spark, data_dir))
        )


def prepare_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the rating log as train and test feature tables, and return their rows labelled by ``role``."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    with publish(
        spark, resolve_output_folder(spark, output, "train-test")
    ) as edition, scratch_scope(spark):
        return _union_with_roles(
            write_train_and_test(edition, ratings, tables.movies(spark, data_dir))
        )


def archive_to_data_folder(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str | None = None
) -> DataFrame:
    """Convert an archive's two text files into a published edition that other jobs can use as their data folder.

    The development set is written as ``ratings`` and the validation set as ``probe_ratings``, so held-out rows never
    leak into profiling or training. Returns the row count of each table.
    """
    ratings, movie_lines, quarantine = archive.read_archive(
        *archive.read_archive_lines(spark, ratings_path, movies_path)
    )
    split_df = _sample_validation_set(ratings).rows
    dev, validation = (
        split_df.filter(col("role") == role).select(ratings.columns)
        for role in ("dev", "validation")
    )
    movies, conflicts = archive.deduplicate_movies(movie_lines)
    quarantine = quarantine.unionByName(conflicts)
    output_tables = {
        "ratings": dev,
        "probe_ratings": validation,
        "movies": movies,
        "quarantine": quarantine,
    }
    with publish(spark, resolve_output_folder(spark, output, "data")) as edition:
        stored = edition.write_all(
            {f"{name}.parquet": table for name, table in output_tables.items()}
        )
    row_counts = {
        name: table.agg(count("*").alias("n"))
        for name, table in zip(output_tables, stored.values())
    }
    return union_with_label("table_name", row_counts)


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the probe ratings as the validation set, moving its cold-start rows to development."""
    return splits.repair_holdout(
        tables.ratings(spark, data_dir), tables.probe_ratings(spark, data_dir)
    )


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the probe ratings whose user and movie both occur in the rating log."""
    return splits.drop_cold_start(
        tables.probe_ratings(spark, data_dir), tables.ratings(spark, data_dir)
    )


def time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every day with a rating to its ten-week bin."""
    return features.time_bins(
        features.with_rating_day(filter_complete(tables.ratings(spark, data_dir)))
    ).drop("epoch_day")


def standardize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating log and the probe ratings to z-scores, using the log's mean and standard deviation."""
    ratings = tables.ratings(spark, data_dir)
    combined_df = union_with_label(
        "source",
        {"ratings": ratings, "probe_ratings": tables.probe_ratings(spark, data_dir)},
    )
    return features.standardize(combined_df, scaler=Scaler.fit(ratings))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the whole rating log, without splitting or storing it."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    movies = tables.movies(spark, data_dir)
    return (
        FeatureSpace.fit(ratings)
        .development_features(ratings, movies)
        .select(*_MODEL_COLUMNS)
    )


def validation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the probe set, using the time bins and frequency scaler fitted on the rating log."""
    feature_space = FeatureSpace.fit(filter_complete(tables.ratings(spark, data_dir)))
    probe = filter_complete(tables.probe_ratings(spark, data_dir))
    return feature_space.validation_features(
        probe, tables.movies(spark, data_dir)
    ).select(*_MODEL_COLUMNS)


def user_drift_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift feature for each user-day: its damped, signed distance from the user's mean rating day."""
    user_days = features.user_days(filter_complete(tables.ratings(spark, data_dir)))
    return features.with_drift(user_days.withColumnRenamed("day_count", "n"))
