"""Profiles of genre combinations and their tags.

Most take ``movie_totals``, the output of ``profile.rated_movie_totals``, so that genre strings are processed once
per movie rather than once per rating.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    row_number,
)

from starcast.functions.columns import MAX_RATING
from starcast.functions.text import distinct_tags, first_tag, tag_count
from starcast.functions.time import calendar_field
from starcast.operators.histograms import histogram_2d
from starcast.operators.joins import HotKeys, lookup, materialize_unless_small
from starcast.operators.profile import (
    ACTIVE_USER_THRESHOLD,
    rollup_averages,
    rated_movie_totals,
    rating_averages,
)
from starcast.operators.rows import filter_complete, union_with_label
from starcast.sources.scratch import materialize

USER_HEATMAP_BINS = 120
WELL_RATED_THRESHOLD = 3.0


def top_genres(movie_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most rated combinations, breaking ties alphabetically: ``genres, n, avg_rating, n_tags``."""
    most_rated = (
        rollup_averages(movie_totals, "genres")
        .orderBy(desc("n"), asc_nulls_last("genres"))
        .limit(k)
    )
    return most_rated.withColumn("n_tags", tag_count())


def ratings_per_tag_count(movie_totals: DataFrame) -> DataFrame:
    """Count ratings by the movie's number of tags: ``n_tags, n``."""
    return movie_totals.groupBy(tag_count().alias("n_tags")).agg(F.sum("n").alias("n"))


def tag_profile(movie_totals: DataFrame) -> DataFrame:
    """Return each tag's movie count, rating count and mean rating. A rating counts toward every tag of its movie."""
    return (
        movie_totals.withColumn("tag", explode(distinct_tags()))
        .groupBy("tag")
        .agg(
            count("*").alias("n_movies"),
            F.sum("n").alias("n"),
            expr("sum(total) / sum(n) AS avg_rating"),
        )
    )


def _distinct_genre_combinations(df: DataFrame) -> DataFrame:
    return (
        df.select("genres")
        .distinct()
        .withColumns({"n_tags": tag_count(), "first_tag": first_tag()})
    )


def genre_families(df: DataFrame) -> DataFrame:
    """Count distinct genre combinations by first tag: ``first_tag_id, first_tag, n, min_index, max_index``.

    Families are numbered alphabetically, nulls last, and each is assigned a range of ``genre_index``. The
    unpartitioned window processes only one row per tag.
    """
    tag_window = Window.orderBy(asc_nulls_last("first_tag"))
    last_index = F.sum("n").over(tag_window)
    return (
        _distinct_genre_combinations(df)
        .groupBy("first_tag")
        .agg(count("*").alias("n"))
        .select(
            row_number().over(tag_window).alias("first_tag_id"),
            "first_tag",
            "n",
            (last_index - col("n") + 1).cast("int").alias("min_index"),
            last_index.cast("int").alias("max_index"),
        )
    )


def genre_index(df: DataFrame) -> DataFrame:
    """Assign a 1-based index to each combination: ``genre_index, genres, n_tags, first_tag, first_tag_id``.

    Ordering by first tag, tag count and genre string keeps related combinations adjacent on a chart axis. Each
    family is ranked in its own window partition and offset by the start of its index range.
    """
    rank_in_family = row_number().over(
        Window.partitionBy("first_tag").orderBy("n_tags", "genres")
    )
    return lookup(
        _distinct_genre_combinations(df),
        materialize_unless_small(genre_families(df)),
        "first_tag",
    ).select(
        (col("min_index") + rank_in_family - 1).alias("genre_index"),
        "genres",
        "n_tags",
        "first_tag",
        "first_tag_id",
    )


def with_genre_index(df: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genre_index``, computed over all rated movies, to ``df``, a subset of ``ratings``."""
    rated_movies = materialize(
        rated_movie_totals(ratings, movies).select("movie_id", "genres")
    )
    index = genre_index(rated_movies).select("genres", "genre_index")
    indexed_movies = lookup(
        rated_movies, index, "genres", sized_like=rated_movies
    ).drop("genres")
    return lookup(
        df,
        indexed_movies,
        "movie_id",
        sized_like=rated_movies,
        hot_keys=HotKeys(ratings),
    )


def active_user_genre_counts(
    ratings: DataFrame,
    movies: DataFrame,
    threshold: int = ACTIVE_USER_THRESHOLD,
    top_rating: float = MAX_RATING,
) -> DataFrame:
    """Count rows per combination for users with more than ``threshold`` rows: ``user_id, genre_index, n, n_top``.

    ``n`` counts all of a user's rows for a combination and ``n_top`` counts those rated ``top_rating``.
    """
    active_users = materialize_unless_small(
        ratings.groupBy("user_id")
        .count()
        .filter(col("count") > threshold)
        .select("user_id")
    )
    return (
        with_genre_index(
            lookup(ratings, active_users, "user_id", "left_semi"), ratings, movies
        )
        .groupBy("user_id", "genre_index")
        .agg(
            count("*").alias("n"), count_if(col("rating") == top_rating).alias("n_top")
        )
    )


def user_heatmap(user_genres: DataFrame) -> DataFrame:
    """Build a two-panel heatmap from ``active_user_genre_counts``: all rows, and those with a top rating."""
    pairs = materialize(user_genres.select("user_id", "genre_index", "n_top"))
    points = union_with_label(
        "panel", {"all": pairs, "five_star": pairs.filter("n_top > 0")}
    )
    return histogram_2d(points, "genre_index", "user_id", USER_HEATMAP_BINS, ["panel"])


def well_rated_genres_by_month(
    ratings: DataFrame, movies: DataFrame, min_average: float = WELL_RATED_THRESHOLD
) -> DataFrame:
    """Return the combinations that average at least ``min_average`` in a calendar month, pooled across years.

    The index covers all rated movies, including those with only incomplete rows, so that it matches
    ``genre_index``. Columns are ``month, genre_index, n, avg_rating``.
    """
    indexed = with_genre_index(filter_complete(ratings), ratings, movies)
    return rating_averages(indexed, calendar_field("month"), "genre_index").filter(
        col("avg_rating") >= min_average
    )
