"""Histograms and heatmaps as DataFrames.

Both scan their input twice, once for the axis ranges and once for the counts, so pass a materialized DataFrame.
Bins are right-closed and numbered from 1. Rows with a null coordinate are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from starcast.operators.joins import join_on, lookup, materialize_unless_small

# A value that exceeds an edge by at most this fraction of the bin width is treated as lying on the edge.
_EDGE_TOLERANCE = 1e-8


def _bin_number(value: Column, origin: Column, width: Column) -> Column:
    """Return the 1-based bin number of a value, which is always 1 if ``width`` is zero."""
    return greatest(
        lit(1), ceil(try_divide(value - origin, width) - _EDGE_TOLERANCE)
    ).cast("int")


def _origin(min_value: Column, width: Column, phase: float) -> Column:
    """Return the largest edge at or below ``min_value`` on a grid offset from zero by ``phase`` bin widths."""
    offset = width * phase
    return coalesce(
        offset + floor(try_divide(min_value - offset, width)) * width, min_value
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    resolution: float = 0.0,
) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins, including empty ones: ``by, bin, lower, upper, n``.

    Bins are centered on multiples of their width, which is the range divided by ``bins - 1``. A group whose range
    is at most ``resolution`` is treated as constant and gets a single zero-width bin.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    values = df.select(*by, col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    value_range = F.max("value") - F.min("value")
    step = when(value_range > resolution, value_range / (bins - 1)).otherwise(0.0)
    axes = values.groupBy(*by).agg(
        step.alias("width"), _origin(F.min("value"), step, 0.5).alias("origin")
    )
    axes = materialize_unless_small(axes.filter("origin IS NOT NULL"))

    origin, width = col("origin"), col("width")
    counts = (
        lookup(values, axes, by)
        .groupBy(*by, _bin_number(col("value"), origin, width).alias("bin"))
        .count()
    )
    all_bins = axes.withColumn(
        "bin", explode(sequence(lit(1), when(width > 0, bins).otherwise(1)))
    )
    lower = origin + (col("bin") - 1) * width
    return join_on(all_bins, counts, [*by, "bin"]).select(
        *by,
        "bin",
        lower.alias("lower"),
        (lower + width).alias("upper"),
        coalesce("count", lit(0)).alias("n"),
    )


def histogram_2d(
    df: DataFrame,
    x: str,
    y: str,
    bins: int = 30,
    by: Sequence[str] = (),
    discrete: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows in the non-empty cells of a grid: ``by, x_bin, y_bin, x_lower, x_upper, y_lower, y_upper, n``.

    The bin width is the axis range divided by ``bins``, with edges at multiples of that width. Integer columns
    listed in ``discrete`` instead get one bin centered on each integer, starting at the minimum. Rows are weighted
    by the ``weight`` column if one is given.
    """
    axes = {"x": x, "y": y}
    coordinates = [
        col(column).cast("double").alias(axis) for axis, column in axes.items()
    ]
    points = df.select(
        *by, *coordinates, (col(weight) if weight else lit(1)).alias("n")
    )
    points = points.filter("x IS NOT NULL AND y IS NOT NULL")

    grid_aggs, cell_cols, edge_cols = [], [], []
    for axis, column in axes.items():
        step, phase = (
            (lit(1.0), 0.5)
            if column in discrete
            else ((F.max(axis) - F.min(axis)) / bins, 0.0)
        )
        grid_aggs += [
            step.alias(f"{axis}_width"),
            _origin(F.min(axis), step, phase).alias(f"{axis}_origin"),
        ]
        origin = col(f"{axis}_origin")
        width = col(f"{axis}_width")
        bin_number = col(f"{axis}_bin")
        cell_cols += [
            origin,
            width,
            _bin_number(col(axis), origin, width).alias(f"{axis}_bin"),
        ]
        edge_cols += [(origin + (bin_number - 1) * width).alias(f"{axis}_lower")]
        edge_cols += [(origin + bin_number * width).alias(f"{axis}_upper")]
    joined = lookup(
        points, materialize_unless_small(points.groupBy(*by).agg(*grid_aggs)), by
    )
    return (
        joined.groupBy(*by, *cell_cols)
        .agg(F.sum("n").alias("n"))
        .select(*by, "x_bin", "y_bin", *edge_cols, "n")
    )
