"""Poisson bootstrap: compute thousands of resamples of a table's sampling units in a single pass.

When n of n units are sampled with replacement, each unit's count is approximately Poisson with mean 1 (Chamandy et
al., "Estimating Uncertainty for Massive Data Streams", 2012). Here the count is derived from a hash of the unit and
the replicate, so tasks need no coordination, retries are deterministic, and each task emits only one row of sums per
replicate.

Conditional on their total, Poisson counts have exactly the distribution of sampling with replacement. Replicates whose
total is far from n are therefore dropped. This only affects tables with a few dozen units, where those replicates
would overstate the variance.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile,
    stddev_samp,
    when,
    xxhash64,
    zeroifnull,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLICATES = 4_000
SIZE_TOLERANCE = 0.25

_CELLS_PER_BATCH = 1 << 17

# Standard errors at or below this threshold are treated as floating-point noise.
_ZERO_SPREAD_TOLERANCE = 1e-12

# The Poisson(1) CDF, truncated where it reaches 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

# The increment and (shift, multiplier) rounds of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def poisson_weights(hashes: np.ndarray, replicates: int) -> np.ndarray:
    """Return a row of bootstrap weights per 64-bit unit hash: 1 in column 0, then a Poisson(1) draw per replicate."""
    state = hashes.view(np.uint64)[:, None] + np.arange(
        replicates + 1, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_INCREMENT)
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    weights = np.searchsorted(_POISSON_CDF, state / 2.0**64).astype(np.float64)
    weights[:, 0] = 1
    return weights


def _weighted_sums(
    names: list[str], replicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(names), replicates + 1))
    chunk_size = max(1, _CELLS_PER_BATCH // replicates)
    for batch in batches:
        hashes = batch["hash"].to_numpy()
        values = np.array([batch[name].to_numpy() for name in names])
        for start in range(0, len(hashes), chunk_size):
            sums += values[:, start : start + chunk_size] @ poisson_weights(
                hashes[start : start + chunk_size], replicates
            )
    yield pa.record_batch(
        {
            "replicate": np.arange(replicates + 1, dtype=np.int32),
            **dict(zip(names, sums)),
        }
    )


def bootstrap_sums(
    df: DataFrame,
    unit_col: str,
    columns: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = 1,
) -> DataFrame:
    """Return ``replicate, n_units`` and the sum of each of ``columns`` for every bootstrap resample of ``df``.

    ``df`` must have one row per ``unit_col`` value. Replicate 0 is the original sample. Nulls count as zero, and empty
    input produces all-zero sums.
    """
    if replicates < 2:
        raise ValueError("a spread needs at least two replicates")
    metrics = {
        "n_units": lit(1.0),
        **{name: zeroifnull(col(name).cast("double")) for name in columns},
    }
    schema = ", ".join(["replicate int", *(f"`{name}` double" for name in metrics)])
    hashed = df.select(xxhash64(lit(seed), unit_col), *metrics.values()).toDF(
        "hash", *metrics
    )
    partial_sums = hashed.mapInArrow(
        partial(_weighted_sums, list(metrics), replicates), schema
    )
    sums = partial_sums.groupBy("replicate").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    # The unpartitioned window is safe: it holds one row per replicate regardless of input size.
    sample_size = expr("max(if(replicate = 0, n_units, NULL)) OVER ()")
    within_tolerance = (
        F.abs(col("n_units") - sample_size) <= SIZE_TOLERANCE * sample_size
    )
    return sums.withColumn("_near", within_tolerance).filter("_near").drop("_near")


def simultaneous_intervals(
    statistics: DataFrame, by: Sequence[str], is_tested: Column, level: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals and p-values, returning ``by, value, se, lower, upper, p_value, p_family``.

    ``statistics`` holds ``replicate, by, value`` rows computed from the same resamples. ``lower`` and ``upper`` form a
    percentile interval, and ``p_value`` tests a single statistic against zero. ``p_family`` corrects for multiple
    comparisons with the max-T method: it measures how often the largest standardized deviation among the ``is_tested``
    statistics is at least as extreme as the observed value (Westfall and Young, "Resampling-Based Multiple Testing",
    1993). Unlike the Bonferroni correction, it does not over-penalize correlated statistics. Both p-values are null
    for a statistic that is untested or has zero variance.

    Each window partition holds one row per replicate or per statistic, regardless of the resampled table's size.
    """
    if not 0 < level < 1:
        raise ValueError("the confidence level must lie between 0 and 1")
    statistic_window = Window.partitionBy(*by)
    resampled = when(col("replicate") > 0, col("value"))
    observed = expr("max(if(replicate = 0, value, NULL))").over(statistic_window)
    se = stddev_samp(resampled).over(statistic_window)
    scale = when(is_tested & (col("se") > _ZERO_SPREAD_TOLERANCE), col("se"))
    standardized = (
        statistics.withColumns({"drawn": resampled, "actual": observed, "se": se})
        .withColumns(
            {
                "needed": F.abs("actual") / scale,
                "strayed": expr("abs(drawn - actual)") / scale,
            }
        )
        .withColumn("farthest", F.max("strayed").over(Window.partitionBy("replicate")))
    )

    def empirical_p_value(deviation_col: str) -> Column:
        is_as_extreme = (col(deviation_col) >= col("needed")).cast("int")
        return (1 + F.sum(is_as_extreme)) / (1 + F.count(is_as_extreme))

    return standardized.groupBy(*by).agg(
        F.max("actual").alias("value"),
        F.max("se").alias("se"),
        percentile("drawn", (1 - level) / 2).alias("lower"),
        percentile("drawn", (1 + level) / 2).alias("upper"),
        empirical_p_value("strayed").alias("p_value"),
        empirical_p_value("farthest").alias("p_family"),
    )
