"""Time-based rating aggregates. Calendar fields are in UTC; averages use rows with a non-null rating and timestamp."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.time import calendar_field
from starcast.operators import features, profile
from starcast.operators.histograms import histogram_2d
from starcast.operators.rows import filter_complete, union_with_label, filter_rated
from starcast.sources import tables
from starcast.sources.scratch import materialize


def _load_calendar_averages(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return profile.calendar_averages(
        filter_complete(tables.ratings(spark, data_dir)), *fields
    )


def rating_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a timestamp column and its calendar fields to every row of the ratings table."""
    return profile.with_calendar(tables.ratings(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per year."""
    return _load_calendar_averages(spark, data_dir, "year")


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per calendar month, across all years."""
    return _load_calendar_averages(spark, data_dir, "month")


def ratings_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per day of the month."""
    return _load_calendar_averages(spark, data_dir, "mday")


def ratings_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per weekday and hour."""
    return _load_calendar_averages(spark, data_dir, "wday", "hour")


def ratings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per hour of the day."""
    return _load_calendar_averages(spark, data_dir, "hour").drop("avg_rating")


def rating_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per year and rating value, which shows when half-star ratings were introduced."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    return profile.rating_totals(ratings, calendar_field("year"), "rating").drop(
        "total"
    )


def year_rating_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of ratings by year and rating value."""
    return histogram_2d(
        materialize(rating_mix_by_year(spark, data_dir)), "year", "rating", weight="n"
    )


def month_average_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heatmap of mean rating by month, binned over the range of the means so small differences show."""
    return histogram_2d(
        materialize(ratings_by_month(spark, data_dir)),
        "month",
        "avg_rating",
        discrete=["month"],
    )


def day_of_month_average_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heatmap of mean rating by day of the month, binned as in ``month_average_heatmap``."""
    return histogram_2d(
        materialize(ratings_by_day_of_month(spark, data_dir)),
        "mday",
        "avg_rating",
        discrete=["mday"],
    )


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie release year, including ratings with a null timestamp."""
    ratings = filter_rated(tables.ratings(spark, data_dir))
    return profile.release_year_averages(
        profile.rated_movie_totals(ratings, tables.movies(spark, data_dir))
    )


def titles_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles in the ratings table per release year."""
    movie_totals = profile.rated_movie_totals(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )
    return profile.titles_per_release_year(movie_totals)


def user_daily_activity(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Count ratings per user and day, with the standardised log-frequency feature; optionally filter to one user."""
    activity = features.daily_activity(filter_complete(tables.ratings(spark, data_dir)))
    return activity if user_id is None else activity.filter(activity.user_id == user_id)


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rating counts per user and day, for both the ratings table and the probe (holdout) set."""
    sources = {
        "ratings": tables.ratings(spark, data_dir),
        "probe_ratings": tables.probe_ratings(spark, data_dir),
    }
    return union_with_label(
        "source",
        {
            name: features.daily_activity_summary(filter_complete(df))
            for name, df in sources.items()
        },
    )
