"""Data quality checks for the rating log and movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from starcast.functions.text import release_year


def audit_inputs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count nulls, duplicates, unknown or unrated movies and titles without a year, returning ``check_name, n``.

    The log is scanned once and rolled up from distinct rows to user-movie pairs to movies. Partial aggregation before
    each shuffle prevents duplicates and hot pairs from skewing a single task.
    """
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count("*").alias("n")
    )
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        expr("sum(n) AS `rows`"),
        expr("sum(if(rating IS NULL, n, 0)) AS null_rating"),
        expr("sum(if(ts IS NULL, n, 0)) AS null_ts"),
        expr("sum(n - 1) AS exact_copies"),
    )
    row_checks = ["rows", "null_rating", "null_ts", "exact_copies"]
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *(F.sum(check).alias(check) for check in row_checks),
        count_if(col("rows") > 1).alias("repeated_pairs")
    )
    movie_flags = movies.select("movie_id", release_year().isNull().alias("undated"))
    checks = {
        **{check: F.sum(check) for check in (*row_checks, "repeated_pairs")},
        "unknown_movie": F.sum(when(isnull("undated"), col("rows"))),
        "unrated_movies": count_if(isnull("rows")),
        "undated_titles": count_if("undated"),
    }
    counts = movie_counts.join(movie_flags, "movie_id", "full").agg(
        *(coalesce(count, lit(0)).alias(check) for check, count in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "n")
