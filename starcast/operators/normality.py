"""Distributed Anderson-Darling normality test and normal Q-Q plot, for samples of any size.

With the n values standardized and sorted in ascending order, and F the standard normal CDF::

    a2 = -n - sum((2 i - 1) ln F(z_i) + (2 (n - i) + 1) ln F(-z_i)) / n

Each term depends only on a value and its rank, and the terms of tied values have a closed-form sum. Ties are
therefore counted first, the distinct values are ranked in parallel, and their terms are summed. No sample is ever
collected to the driver or into a single task.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)

from starcast.functions.columns import sample_stddev
from starcast.functions.numeric import normal_log_cdf
from starcast.operators.joins import lookup
from starcast.operators.rows import with_running_total
from starcast.sources.scratch import materialize_all

MIN_VALUES = 8

# Values with a smaller standard deviation differ only by floating-point error.
MIN_DEVIATION = 1e-9

# From D'Agostino and Stephens, "Goodness-of-Fit Techniques" (1986), for estimated mean and variance: the 5% critical
# value of the adjusted statistic, and a piecewise quadratic giving ln(1 - p), or ln(p) in the last two ranges.
CRITICAL_VALUE = 0.752
_P_VALUE_CURVES = (
    (0.2, -13.436, 101.14, -223.73),
    (0.34, -8.318, 42.796, -59.938),
    (0.6, 0.9177, -4.279, -1.38),
    (150.0, 1.2937, -5.709, 0.0186),
)


def _p_value(adjusted_a2: Column) -> Column:
    branches = []
    for i, (upper_bound, constant, linear, quadratic) in enumerate(_P_VALUE_CURVES):
        curve = exp(constant + adjusted_a2 * (linear + adjusted_a2 * quadratic))
        branches.append(when(adjusted_a2 < upper_bound, 1 - curve if i < 2 else curve))
    return coalesce(*branches, adjusted_a2 * 0)


def _moments_and_ranks(
    df: DataFrame, column: str, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``by, n, mean, sd`` for all segments, and ``value, tied, last_rank`` rows for the testable ones."""
    values = df.select(*by, col(column).cast("double").alias("value"))
    moment_aggs = count("value"), avg("value"), sample_stddev("value")
    moments, value_counts = materialize_all(
        values.groupBy(*by).agg(*moment_aggs).toDF(*by, "n", "mean", "sd"),
        values.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(count("*").alias("tied")),
    )
    testable = moments.filter((col("n") >= MIN_VALUES) & (col("sd") >= MIN_DEVIATION))
    return moments, lookup(
        with_running_total(value_counts, "tied", ["value"], "last_rank", by),
        testable,
        by,
        "inner",
    )


def anderson_darling(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Test each segment for normality, with estimated mean and variance: ``by, n, a2, p_value, rejected``.

    ``a2`` is the unadjusted statistic, and ``rejected`` is the result at the 5% significance level. Nulls are
    skipped, ties are kept, and extreme outliers are not clipped. Segments with fewer than ``MIN_VALUES`` values or
    near-zero variance get only ``n``, with nulls for the results.
    """
    moments, ranked = _moments_and_ranks(df, column, by)
    z = expr("(value - mean) / sd")
    midrank_weight = expr("(2 * last_rank - tied) / n")
    term = -col("tied") * (
        1
        + midrank_weight * normal_log_cdf(z)
        + (2 - midrank_weight) * normal_log_cdf(-z)
    )
    terms = ranked.select(*by, term.alias("term")).unionByName(
        moments, allowMissingColumns=True
    )
    adjusted_a2 = expr("a2 * (1 + 0.75D / n + 2.25D / pow(n, 2))")
    return (
        terms.groupBy(*by)
        .agg(F.max("n").alias("n"), F.sum("term").alias("a2"))
        .withColumn("adjusted", when(isnotnull("a2"), adjusted_a2))
        .withColumns(
            {
                "p_value": _p_value(col("adjusted")),
                "rejected": col("adjusted") > CRITICAL_VALUE,
            }
        )
        .drop("adjusted")
    )


def normal_quantiles(
    df: DataFrame, column: str, by: Sequence[str] = (), n_intervals: int = 100
) -> DataFrame:
    """Compute normal Q-Q plot points for each segment: ``by, p, n, observed, expected, departure``.

    Normality tests reject nearly every large sample, so this shows whether the center or a tail deviates, and by how
    much. There is one row per cut point between ``n_intervals`` equal-probability intervals. ``observed`` is the value
    at rank ceil(p n), ``expected`` is the normal quantile, and ``departure`` is their difference in standard
    deviations. Segments that cannot be tested are omitted.
    """
    if n_intervals < 2:
        raise ValueError("a quantile lies between at least two parts")
    _, ranked = _moments_and_ranks(df, column, by)
    first_cut = expr(f"(last_rank - tied) * {n_intervals} div n + 1")
    last_cut = expr(f"least(last_rank * {n_intervals} div n, {n_intervals - 1})")
    cut_points = ranked.filter(first_cut <= last_cut).withColumn(
        "cut", explode(sequence(first_cut, last_cut))
    )
    z = element_at(
        lit([NormalDist().inv_cdf(cut / n_intervals) for cut in range(1, n_intervals)]),
        col("cut").cast("int"),
    )
    return cut_points.select(
        *by,
        (col("cut") / n_intervals).alias("p"),
        "n",
        col("value").alias("observed"),
        (col("mean") + z * col("sd")).alias("expected"),
        (expr("(value - mean) / sd") - z).alias("departure"),
    )
