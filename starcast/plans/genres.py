"""Jobs that analyze genre ratings by user and over time.

Count-only jobs use every row. Averages require a non-null rating, and time-based jobs also a non-null timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.columns import MAX_RATING
from starcast.operators import genres
from starcast.operators.histograms import histogram_2d
from starcast.operators.profile import rated_movie_totals
from starcast.operators.rows import filter_complete, filter_rated
from starcast.operators.sketches import tag_audience
from starcast.sources import tables
from starcast.sources.editions import publish
from starcast.sources.scratch import materialize, resolve_output_folder


def _load_rated_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_movie_totals(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def top_genres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the ``k`` genre combinations with the most ratings."""
    ratings = filter_rated(tables.ratings(spark, data_dir))
    return genres.top_genres(
        rated_movie_totals(ratings, tables.movies(spark, data_dir)), k
    )


def genre_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign an index to each rated genre combination and publish the mapping as ``genre_index`` for other jobs."""
    combinations = materialize(
        _load_rated_movie_totals(spark, data_dir).select("genres").distinct()
    )
    with publish(
        spark, resolve_output_folder(spark, output, "genre-index")
    ) as snapshot:
        return snapshot.write("genre_index", genres.genre_index(combinations))


def genre_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rated genre combinations per first tag, with each group's ``genre_index`` range."""
    return genres.genre_families(_load_rated_movie_totals(spark, data_dir))


def top_ratings_by_tag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count five-star ratings by the movie's number of tags."""
    five_star_ratings = tables.ratings(spark, data_dir).filter(
        col("rating") == MAX_RATING
    )
    return genres.ratings_per_tag_count(
        rated_movie_totals(five_star_ratings, tables.movies(spark, data_dir))
    )


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and mean rating for each tag."""
    return genres.tag_profile(
        rated_movie_totals(
            filter_rated(tables.ratings(spark, data_dir)),
            tables.movies(spark, data_dir),
        )
    )


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each tag, per year and overall."""
    return tag_audience(
        filter_complete(tables.ratings(spark, data_dir)), tables.movies(spark, data_dir)
    )


def _load_active_user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.active_user_genre_counts(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per user and genre combination, for users with more than 100 rows."""
    return _load_active_user_genre_counts(spark, data_dir).drop("n_top")


def user_genre_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count five-star ratings per user and genre combination, for users with more than 100 rows in total."""
    return (
        _load_active_user_genre_counts(spark, data_dir)
        .filter("n_top > 0")
        .selectExpr("user_id", "genre_index", "n_top AS n")
    )


def user_genre_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmaps of active users by genre combination, for all ratings and for five-star ratings."""
    return genres.user_heatmap(_load_active_user_genre_counts(spark, data_dir)).drop(
        "x_lower", "y_lower"
    )


def genres_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each calendar month, list the genre combinations that average at least three stars."""
    return genres.well_rated_genres_by_month(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def genre_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of ``genres_by_month`` to show any seasonality in well-rated genres."""
    points = materialize(genres_by_month(spark, data_dir))
    return histogram_2d(points, "month", "genre_index").drop("x_lower", "y_lower")
