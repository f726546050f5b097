"""Counts, means and other summary statistics for the ratings table.

A *totals* table has a row count ``n`` and a rating sum ``total``. Totals are additive, so ratings are pre-aggregated
to one row per movie before joining the movies table, and several reports can share one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile,
    timestamp_seconds,
    try_divide,
    when,
)

from starcast.functions.columns import ColumnOrName, has_distinct_values
from starcast.functions.text import release_year
from starcast.functions.time import CALENDAR_FIELDS, calendar_field
from starcast.operators.bitmaps import set_sizes, to_bitmaps
from starcast.operators.joins import HotKeys, lookup
from starcast.operators.rows import union_with_label
from starcast.sources.scratch import materialize

# Number of ratings at which a user is considered active.
ACTIVE_USER_THRESHOLD = 100


def with_movie_details(
    ratings: DataFrame, movies: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join the movie columns onto each rating; they are null for unmatched movies."""
    return lookup(ratings, movies, "movie_id", hot_keys=hot_keys)


def with_genres(
    ratings: DataFrame, movies: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join only the ``genres`` column onto each rating."""
    return lookup(
        ratings, movies.select("movie_id", "genres"), "movie_id", hot_keys=hot_keys
    )


def encode_genres(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode ``genres`` as a ``combination`` ID; return the encoded movies and the materialized mapping.

    An integer is cheaper than a string to shuffle with every rating. Nulls are preserved, and IDs differ between runs.
    """
    combinations = movies.select("genres").dropna().distinct()
    combinations = materialize(
        combinations.withColumn("combination", monotonically_increasing_id())
    )
    return (
        lookup(movies, combinations, "genres", null_safe=False).drop("genres"),
        combinations,
    )


def with_calendar(ratings: DataFrame) -> DataFrame:
    """Add ``ts`` as the timestamp column ``time``, along with its UTC ``year, month, mday, wday, hour``."""
    return ratings.select(
        "*",
        timestamp_seconds("ts").alias("time"),
        *map(calendar_field, CALENDAR_FIELDS)
    )


def rating_totals(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the row count and rating sum per group: ``keys, n, total``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def rated_movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute totals for each movie in ``ratings`` and left join the movie columns."""
    return rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")


def rollup_averages(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll totals up to a coarser grain and compute the mean rating: ``keys, n, avg_rating``."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def rating_averages(
    ratings: DataFrame, *keys: ColumnOrName, min_ratings: int = 1
) -> DataFrame:
    """Compute the count and mean rating of each group with at least ``min_ratings`` rows: ``keys, n, avg_rating``."""
    averages = ratings.groupBy(*keys).agg(
        count("*").alias("n"), avg("rating").alias("avg_rating")
    )
    return averages.filter(col("n") >= min_ratings)


def calendar_averages(ratings: DataFrame, *fields: str) -> DataFrame:
    """Compute ``rating_averages`` grouped by UTC calendar fields, such as ``"wday", "hour"``."""
    return rating_averages(ratings, *map(calendar_field, fields))


def subject_averages(
    ratings: DataFrame, min_user_ratings: int = ACTIVE_USER_THRESHOLD
) -> DataFrame:
    """Compute the mean rating of each movie and each active user: ``subject, avg_rating``."""
    averages = {
        "movie": rating_averages(ratings, "movie_id"),
        "user": rating_averages(ratings, "user_id", min_ratings=min_user_ratings),
    }
    return union_with_label(
        "subject",
        {subject: df.select("avg_rating") for subject, df in averages.items()},
    )


def release_year_averages(movie_totals: DataFrame) -> DataFrame:
    """Roll ``rated_movie_totals`` up by the release year in the title: ``release_year, n, avg_rating``."""
    return rollup_averages(movie_totals, release_year().alias("release_year"))


def titles_per_release_year(movie_totals: DataFrame) -> DataFrame:
    """Count distinct titles per release year in ``rated_movie_totals``; movies with identical titles count once."""
    titles = movie_totals.select("title").distinct()
    return titles.groupBy(release_year().alias("release_year")).agg(
        count("*").alias("n")
    )


def select_countable_items(
    ratings: DataFrame, movie_totals: DataFrame
) -> dict[str, DataFrame]:
    """Return users, movies, genres and timestamps as single-column DataFrames for distinct counting."""
    return {
        "users": ratings.select("user_id"),
        "movies": movie_totals.select("movie_id"),
        "genres": movie_totals.select("genres"),
        "timestamps": ratings.select("ts"),
    }


def count_distinct(ratings: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Compute exact distinct counts, including null, for ``select_countable_items`` in one extra scan: ``item, n``."""
    bitmap_columns = {"users": "user_id", "timestamps": "ts"}
    distinct_dfs = {
        "movies": movie_totals,
        "genres": movie_totals.select("genres").distinct(),
    }
    counts = union_with_label(
        "item",
        {item: df.agg(count("*").alias("n")) for item, df in distinct_dfs.items()},
    )
    return set_sizes(to_bitmaps(ratings, bitmap_columns), list(bitmap_columns)).union(
        counts
    )


def rating_measures(totals: DataFrame) -> DataFrame:
    """Compute the mean, interpolated median and skewness from totals keyed by ``rating``: ``measure, n, value``.

    The rating scale has only ten values, so all three are derived from a frequency table. Skewness is the third
    central moment divided by the cubed sample standard deviation.
    """
    rating, n = col("rating"), col("n")
    rating_counts = totals.groupBy("rating").agg(F.sum("n").alias("n"))
    counts_with_mean = lookup(
        rating_counts,
        rating_counts.agg((F.sum(rating * n) / F.sum(n)).alias("mean")),
        (),
    )
    deviation = rating - col("mean")
    variance = try_divide(F.sum(n * deviation**2), F.sum(n) - 1)
    skewness = try_divide(F.sum(n * deviation**3) / F.sum(n), variance**1.5)
    measures = counts_with_mean.agg(
        coalesce(F.sum(n), lit(0)).alias("n"),
        F.max("mean").alias("mean"),
        percentile(rating, 0.5, n).alias("median"),
        when(has_distinct_values(rating), skewness).alias("skewness"),
    )
    return measures.unpivot(
        "n", ["mean", "median", "skewness"], "measure", "value"
    ).select("measure", "n", "value")
