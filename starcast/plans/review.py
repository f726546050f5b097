"""Data profiling jobs for the ratings table: distinct counts, summary statistics, and movie and user averages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.functions.columns import double
from starcast.functions.time import calendar_field, time_bin
from starcast.operators import bitmaps, core, profile
from starcast.operators.features import USER_DAY_KEY, with_rating_day
from starcast.operators.genres import top_genres
from starcast.operators.histograms import histogram
from starcast.operators.quantiles import approximate_percentiles, distribution_markers
from starcast.operators.rows import filter_complete, union_with_label, filter_rated
from starcast.operators.sketches import estimate_distinct
from starcast.sources import tables
from starcast.sources.editions import Edition
from starcast.sources.results import write_results
from starcast.sources.scratch import (
    materialize,
    materialize_all,
    resolve_output_folder,
    run_concurrently,
)
from starcast.sources.stages import Stages

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Minimum number of ratings per factor level for its mean to be considered reliable.
MIN_SUPPORT = {"bin": 50, "user": 100, "frequency": 5, "genres": 1_000}


def _to_report_rows(table: DataFrame, item_col: str, value: Column) -> DataFrame:
    return table.select(
        col(item_col).cast("string").alias("item"), "n", value.alias("value")
    )


def dataset_review_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the complete ratings, write one table per report section, and return the union of all sections."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    by_movie, by_month = materialize_all(
        profile.rated_movie_totals(ratings, tables.movies(spark, data_dir)),
        profile.rating_totals(
            ratings, calendar_field("year"), calendar_field("month"), "rating"
        ),
    )
    mean = col("avg_rating")
    sections = {
        "distinct": (profile.count_distinct(ratings, by_movie), "item", double(None)),
        "measure": (profile.rating_measures(by_month), "measure", col("value")),
        "top_genres": (top_genres(by_movie), "genres", mean),
        "year": (profile.rollup_averages(by_month, "year"), "year", mean),
        "month": (profile.rollup_averages(by_month, "month"), "month", mean),
        "release_year": (profile.release_year_averages(by_movie), "release_year", mean),
    }
    section_dfs = {name: table for name, (table, _, _) in sections.items()}
    written_dfs = write_results(
        section_dfs, resolve_output_folder(spark, output, "review")
    )
    report = {
        name: _to_report_rows(written_dfs[name], item_col, value)
        for name, (_, item_col, value) in sections.items()
    }
    return union_with_label("section", report)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, movies, genre combinations and timestamps over all ratings rows in a single scan."""
    bitmaps_df = materialize(
        bitmaps.to_bitmaps(tables.ratings(spark, data_dir), bitmaps.LOG_ITEMS)
    )
    return bitmaps.log_variety(bitmaps_df, tables.movies(spark, data_dir))


def _load_yearly_bitmaps(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Load the persisted yearly bitmaps of the ratings and the feed, rescanning a table only if its files changed."""
    stages = Stages(spark, resolve_output_folder(spark, output, "bitmaps"))
    readers = {"ratings": tables.ratings, "rating_feed": tables.rating_feed}

    def run_bitmap_stage(name: str) -> Edition:
        with_year_df = readers[name](spark, data_dir).select(
            "*", calendar_field("year")
        )
        write = partial(
            Edition.write,
            name=name,
            table=bitmaps.to_bitmaps(with_year_df, bitmaps.LOG_ITEMS, ["year"]),
        )
        return stages.run(name, write, inputs=[tables.location(data_dir, name)])

    run_concurrently(spark, [partial(run_bitmap_stage, name) for name in readers])
    edition = stages.publish()
    return union_with_label("batch", {name: edition.read(name) for name in readers})


def merged_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute exact ``distinct_counts`` over the ratings and the feed, without rescanning ratings as the feed grows."""
    bitmaps_df = bitmaps.merge(_load_yearly_bitmaps(spark, data_dir, output))
    return bitmaps.log_variety(bitmaps_df, tables.movies(spark, data_dir))


def audience_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count yearly users and movies in the ratings and feed: total, new, retained from the prior year, cumulative."""
    bitmaps_df = _load_yearly_bitmaps(spark, data_dir, output).filter(
        "item != 'timestamps' AND year IS NOT NULL"
    )
    return bitmaps.turnover(bitmaps.merge(bitmaps_df, ["year"]), "year")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``distinct_counts`` to about one percent without shuffling users or timestamps."""
    ratings = tables.ratings(spark, data_dir)
    movie_totals = profile.rated_movie_totals(ratings, tables.movies(spark, data_dir))
    return estimate_distinct(profile.select_countable_items(ratings, movie_totals))


def rating_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and skewness of the ratings."""
    return profile.rating_measures(
        profile.rating_totals(filter_rated(tables.ratings(spark, data_dir)), "rating")
    )


def movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each rated movie."""
    return profile.rating_averages(
        filter_rated(tables.ratings(spark, data_dir)), "movie_id"
    )


def active_user_averages(
    spark: SparkSession, data_dir: str, min_ratings: int = profile.ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Return the rating count and mean rating for each user with at least ``min_ratings`` ratings."""
    return profile.rating_averages(
        filter_rated(tables.ratings(spark, data_dir)),
        "user_id",
        min_ratings=min_ratings,
    )


def _load_subject_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.subject_averages(filter_rated(tables.ratings(spark, data_dir)))


def average_rating_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute histograms of the mean rating per movie and per active user."""
    return histogram(
        materialize(_load_subject_averages(spark, data_dir)),
        "avg_rating",
        bins,
        ["subject"],
    )


def average_rating_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median used to annotate each histogram in ``average_rating_histograms``."""
    return distribution_markers(
        materialize(_load_subject_averages(spark, data_dir)), "avg_rating", ["subject"]
    )


def approx_average_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the mean rating per movie and per active user."""
    return approximate_percentiles(
        _load_subject_averages(spark, data_dir), "avg_rating", PERCENTILES, ["subject"]
    )


def supported_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each time bin, user, daily frequency and genre combination meeting ``MIN_SUPPORT``."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    user_days = materialize(
        profile.rating_totals(with_rating_day(ratings), *USER_DAY_KEY)
    )
    totals_by_factor = {
        "bin": user_days.withColumn(
            "level", time_bin("epoch_day", user_days.agg(F.min("epoch_day")).scalar())
        ),
        "user": user_days.withColumn("level", col("user_id")),
        "frequency": user_days.withColumn("level", col("n")),
        "genres": profile.rated_movie_totals(
            ratings, tables.movies(spark, data_dir)
        ).withColumn("level", col("genres")),
    }
    averages = {
        factor: profile.rollup_averages(totals, "level")
        .filter(col("n") >= MIN_SUPPORT[factor])
        .withColumn("level", col("level").cast("string"))
        for factor, totals in totals_by_factor.items()
    }
    return union_with_label("factor", averages)


def supported_average_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of ``supported_averages`` for each factor."""
    return histogram(
        materialize(supported_averages(spark, data_dir)), "avg_rating", bins, ["factor"]
    )


def supported_core(
    spark: SparkSession, data_dir: str, min_movies: int = 10, min_users: int = 10
) -> DataFrame:
    """Return the k-core: the largest set of users and movies in which each has enough distinct movies or users."""
    return core.compute_k_core(
        filter_rated(tables.ratings(spark, data_dir)), min_movies, min_users
    )
