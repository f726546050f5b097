"""Approximate distinct counts using HyperLogLog sketches, which shuffle kilobytes per group instead of raw values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from starcast.functions.columns import row_hash
from starcast.functions.text import distinct_tags
from starcast.functions.time import calendar_field
from starcast.operators.profile import with_genres
from starcast.operators.rows import union_with_label

# 2^14 registers give a standard error of 0.8%.
PRECISION = 14


def estimate_distinct(
    items: Mapping[str, DataFrame], precision: int = PRECISION
) -> DataFrame:
    """Estimate the number of distinct rows in each DataFrame: ``item, estimate``.

    Rows are hashed first because the sketch ignores nulls and empty strings.
    """

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        sketch = hll_sketch_agg(row_hash(*df.columns), precision)
        return df.agg(hll_sketch_estimate(sketch).alias("estimate"))

    return union_with_label(
        "item", {item: estimate_cardinality(df) for item, df in items.items()}
    )


def tag_audience(
    ratings: DataFrame, movies: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Count ratings and estimate distinct users per tag, by year and overall (null year): ``tag, year, n, n_users``.

    Each rating is added to a single sketch, keyed by genre combination and year. Per-tag and overall estimates are
    unions of those sketches, so individual ratings are never exploded by tag.
    """
    return (
        with_genres(ratings, movies)
        .groupBy("genres", calendar_field("year"))
        .agg(count("*").alias("n"), hll_sketch_agg("user_id", precision).alias("users"))
        .withColumn("tag", explode(distinct_tags()))
        .withColumn("year", explode(array("year", lit(None))))
        .groupBy("tag", "year")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
        )
    )
