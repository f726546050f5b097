"""Mergeable quantile sketches of non-negative values, stored as plain DataFrames.

A sketch counts values in buckets of geometrically growing width (DDSketch: Masson, Rim and Lee, VLDB 2019), with one
``bucket, n`` row per bucket. Its quantiles have a fixed relative error and its size is independent of the row count.
Merging sums the counts, so the result is deterministic regardless of order or partitioning. Spark's KLL sketches are
randomised, so thresholds derived from them would vary between runs.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, isnotnull, lit, ln, when

RELATIVE_ERROR = 0.01
# Smaller values, including zero, are clamped to this value.
MIN_INDEXABLE_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Build one sketch of the non-null values per group. Counts are partially aggregated before the shuffle."""
    bucket = ceil(
        ln(greatest(value_col, lit(MIN_INDEXABLE_VALUE))) / math.log(_GAMMA)
    ).alias("bucket")
    return (
        df.filter(isnotnull(value_col)).groupBy(*by, bucket).agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``by`` keys, to roll up finer groups or combine unioned batches."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per named entry in ``probabilities``.

    Each quantile is the smallest bucket value whose cumulative fraction is at least the given probability.
    """
    group_window = Window.partitionBy(*by)
    cdf = sketches.withColumn(
        "share",
        F.sum("n").over(group_window.orderBy("bucket")) / F.sum("n").over(group_window),
    )
    bucket_value = 2 * F.pow(_GAMMA, "bucket") / (1 + _GAMMA)
    estimates = (
        F.min(when(col("share") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return cdf.groupBy(*by).agg(F.sum("n").alias("n"), *estimates)
