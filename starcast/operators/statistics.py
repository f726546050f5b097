"""Correlations, linear trends and normality tests, computed over a whole DataFrame or grouped by the ``by`` columns.

Each is a plain aggregation. A statistic that is undefined for a group is null instead of raising an error.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regr_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from starcast.functions.columns import has_distinct_values
from starcast.functions.numeric import (
    SHAPIRO_MAX_N,
    critical_value,
    shapiro_wilk_test,
    two_sided_p_value,
)
from starcast.operators.joins import lookup, materialize_unless_small

# A fit whose fraction of unexplained variance is below this is treated as perfect, allowing for floating-point error.
_PERFECT_FIT_TOLERANCE = 1e-12


def _mask_incomplete_pairs(x: str, y: str) -> tuple[Column, Column]:
    """Cast both columns to double, setting each to null wherever the other is null."""
    is_complete = isnotnull(x) & isnotnull(y)
    return when(is_complete, col(x).cast("double")), when(
        is_complete, col(y).cast("double")
    )


def correlation(x: str, y: str) -> Column:
    """Aggregate complete pairs to Pearson's r. Null if either column is constant, where ``corr`` would raise."""
    xs, ys = _mask_incomplete_pairs(x, y)
    r = try_divide(covar_pop(xs, ys), sqrt(var_pop(xs) * var_pop(ys)))
    return when(
        has_distinct_values(xs) & has_distinct_values(ys),
        greatest(lit(-1.0), least(lit(1.0), r)),
    )


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of complete pairs and their Pearson correlation: ``by, n, r``."""
    return df.groupBy(*by).agg(
        regr_count(y, x).alias("n"), correlation(x, y).alias("r")
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation of every ordered pair of ``columns`` in a single aggregation: ``by, x, y, r``."""
    upper_triangle = {
        frozenset(pair): correlation(*pair)
        for pair in combinations_with_replacement(columns, 2)
    }
    entries = [
        struct(
            lit(x).alias("x"),
            lit(y).alias("y"),
            upper_triangle[frozenset((x, y))].alias("r"),
        )
        for x, y in product(columns, repeat=2)
    ]
    return (
        df.groupBy(*by)
        .agg(array(*entries).alias("entries"))
        .select(*by, inline("entries"))
    )


def _fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    xs, ys = _mask_incomplete_pairs(x, y)
    slope = when(
        has_distinct_values(ys), try_divide(covar_pop(xs, ys), var_pop(xs))
    ).otherwise(0.0)
    return df.groupBy(*by).agg(
        count(xs).alias("n"),
        avg(xs).alias("mean_x"),
        avg(ys).alias("mean_y"),
        var_pop(xs).alias("variance_x"),
        var_pop(ys).alias("variance_y"),
        when(has_distinct_values(xs), slope).alias("slope"),
        correlation(x, y).alias("r"),
    )


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` by least squares, with a two-sided t-test: ``by, n, slope, intercept, r, t, p_value``.

    The fit requires non-constant ``x``, ``r`` also requires non-constant ``y``, and the test requires three points.
    A perfect fit has a null ``t`` and a p-value of 0.
    """
    dof = col("n") - 2
    unexplained_fraction = expr("1 - r * r")
    is_perfect_fit = unexplained_fraction < _PERFECT_FIT_TOLERANCE
    t = when(
        (dof > 0) & ~is_perfect_fit,
        col("r") * sqrt(try_divide(dof, unexplained_fraction)),
    )
    p_value = when((dof > 0) & is_perfect_fit, 0.0).otherwise(two_sided_p_value(t, dof))
    intercept = expr("mean_y - slope * mean_x")
    return _fit_lines(df, x, y, by).select(
        *by,
        "n",
        "slope",
        intercept.alias("intercept"),
        "r",
        t.alias("t"),
        p_value.alias("p_value")
    )


def trend_band(
    df: DataFrame,
    x: str,
    y: str,
    confidence_level: float = 0.95,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the least-squares fit and its confidence band at each distinct ``x``: ``by, x, fit, lower, upper``."""
    if not 0 < confidence_level < 1:
        raise ValueError("the confidence level must lie between 0 and 1")
    std_error_at_mean = expr(
        "sqrt(try_divide(variance_y * coalesce(1 - r * r, 0), n - 2))"
    )
    margin_at_mean = (
        critical_value(lit(confidence_level), col("n") - 2) * std_error_at_mean
    )
    fitted_lines = _fit_lines(df, x, y, by).withColumn("margin_at_mean", margin_at_mean)

    x_values = df.dropna(subset=[x, y]).select(*by, col(x).alias("x")).distinct()
    fit = expr("mean_y + slope * (x - mean_x)")
    margin = expr(
        "margin_at_mean * sqrt(1 + try_divide(pow(x - mean_x, 2), variance_x))"
    )
    return lookup(x_values, materialize_unless_small(fitted_lines), by).select(
        *by,
        "x",
        fit.alias("fit"),
        (fit - margin).alias("lower"),
        (fit + margin).alias("upper")
    )


def normality_test(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run the Shapiro-Wilk test on each of ``columns`` per group: ``by, column, n, w, p_value``.

    The test is defined for 3 to 5000 values that are not all equal; other samples report only ``n``. Samples are
    counted first, so an oversized one is never collected into an array. The input is scanned twice.
    """
    keys = [*by, "column"]
    numeric_df = df.select(
        *by, *(col(column).cast("double").alias(column) for column in columns)
    )
    values = numeric_df.unpivot(list(by), list(columns), "column", "_value")
    sample_sizes = materialize_unless_small(
        values.groupBy(*keys).agg(count("_value").alias("n"))
    )
    sample = collect_list(when(col("n") <= SHAPIRO_MAX_N, col("_value")))
    return (
        lookup(values, sample_sizes, keys)
        .groupBy(*keys, "n")
        .agg(sort_array(sample).alias("sample"))
        .select(*keys, "n", shapiro_wilk_test("sample").alias("test"))
        .select(*keys, "n", "test.*")
    )
