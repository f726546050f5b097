"""Correlations, trends and normality tests for ratings over time.

These run on aggregates, such as years or hours of the week, and weight every group equally regardless of its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.functions.time import calendar_field
from starcast.operators import statistics
from starcast.operators.profile import (
    calendar_averages,
    rollup_averages,
    rated_movie_totals,
    rating_averages,
    with_genres,
)
from starcast.operators.rhythms import (
    WEEK_FIELDS,
    normality_by_grain,
    week_points,
    week_trends,
)
from starcast.operators.rows import (
    filter_complete,
    union_with_label,
    add_placeholder_rows,
)
from starcast.sources import tables
from starcast.sources.scratch import materialize

MIN_TREND_YEARS = 3


def _load_complete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete(tables.ratings(spark, data_dir))


def _load_weekday_hour_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_averages(_load_complete_ratings(spark, data_dir), *WEEK_FIELDS)


def year_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between year and yearly mean rating."""
    by_year = calendar_averages(_load_complete_ratings(spark, data_dir), "year")
    return statistics.pearson(by_year, "year", "avg_rating").withColumnRenamed(
        "n", "n_years"
    )


def year_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of year, mean rating and rating count."""
    by_year = calendar_averages(_load_complete_ratings(spark, data_dir), "year")
    return statistics.correlation_matrix(by_year, ["year", "avg_rating", "n"])


def rating_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and test a linear trend in yearly rating counts, with and without the partial first and last years."""
    by_year = materialize(
        calendar_averages(_load_complete_ratings(spark, data_dir), "year")
    )
    min_year, max_year = (
        by_year.agg(agg_fn("year")).scalar() for agg_fn in (F.min, F.max)
    )
    spans = {
        "all_years": by_year,
        "inner_years": by_year.filter(
            (col("year") > min_year) & (col("year") < max_year)
        ),
    }
    return statistics.linear_trend(
        add_placeholder_rows(union_with_label("span", spans), "span", list(spans)),
        "year",
        "n",
        ["span"],
    )


def popularity_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rating count with mean rating at the movie, genre combination and month grains."""
    ratings = _load_complete_ratings(spark, data_dir)
    by_movie = rated_movie_totals(ratings, tables.movies(spark, data_dir))
    averages_by_grain = {
        "movie": rollup_averages(by_movie, "movie_id"),
        "genres": rollup_averages(by_movie, "genres"),
        "month": calendar_averages(ratings, "month"),
    }
    correlations = {
        grain: statistics.pearson(df, "n", "avg_rating")
        for grain, df in averages_by_grain.items()
    }
    return union_with_label("grain", correlations).withColumnRenamed("n", "n_groups")


def weekday_hour_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of weekday, hour, mean rating and rating count at the hour-of-week grain."""
    return statistics.correlation_matrix(
        _load_weekday_hour_averages(spark, data_dir), [*WEEK_FIELDS, "avg_rating", "n"]
    )


def weekday_hour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and test separate linear regressions of mean rating on weekday and on hour."""
    return week_trends(_load_weekday_hour_averages(spark, data_dir))


def weekday_hour_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 95% confidence bands for the regression lines in ``weekday_hour_trends``."""
    return statistics.trend_band(
        materialize(week_points(_load_weekday_hour_averages(spark, data_dir))),
        "x",
        "avg_rating",
        by=["predictor"],
    )


def movie_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and test a linear trend in each movie's yearly mean rating, to find movies whose ratings rise or fall."""
    by_movie_year = rating_averages(
        _load_complete_ratings(spark, data_dir), "movie_id", calendar_field("year")
    )
    trends = statistics.linear_trend(
        by_movie_year, "year", "avg_rating", ["movie_id"]
    ).filter(col("n") >= MIN_TREND_YEARS)
    return trends.selectExpr("movie_id", "n AS n_years", "slope", "r", "p_value")


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rating counts and mean ratings for normality at the year and hour-of-week grains."""
    by_year = calendar_averages(_load_complete_ratings(spark, data_dir), "year")
    return normality_by_grain(
        {"year": by_year, "weekday_hour": _load_weekday_hour_averages(spark, data_dir)}
    )


def genre_normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each genre combination's monthly mean ratings for normality."""
    ratings = with_genres(
        _load_complete_ratings(spark, data_dir), tables.movies(spark, data_dir)
    )
    by_genre_month = rating_averages(
        ratings, "genres", calendar_field("year"), calendar_field("month")
    )
    samples = materialize(by_genre_month.select("genres", "avg_rating"))
    return statistics.normality_test(samples, ["avg_rating"], ["genres"]).drop("column")
