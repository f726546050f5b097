"""Filter, union, rank and repeat rows without sending an entire group to a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
)

from starcast.functions.columns import ColumnOrName
from starcast.operators.joins import (
    join_on,
    materialize_unless_small,
    get_shuffle_partitions,
)
from starcast.sources.scratch import materialize

MAX_REPEATS_PER_TASK = 10_000


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating."""
    return ratings.filter("rating IS NOT NULL")


def filter_complete(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating and timestamp."""
    return ratings.filter("rating IS NOT NULL AND ts IS NOT NULL")


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()),
    )


def add_placeholder_rows(
    df: DataFrame, label_col: str, segments: Sequence
) -> DataFrame:
    """Add a row of nulls to each segment so that grouping by ``label_col`` also reports empty segments."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(segments))).alias(label_col)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def top_k(
    df: DataFrame, k: int, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle for ``k`` up to ``windowGroupLimitThreshold`` (1000), so a
    group's task receives at most ``k`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global, 1-based row number. ``order_by`` must define a total order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes, one row each,
    are shuffled to a single task to compute the partition offsets.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last_id")).alias("_shift"),
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, expr("_id + _shift").alias(name)
    )


def with_running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[str],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight_col`` within each group. ``order_by`` must define a total order.

    Groups are range-partitioned. Each task computes a local running sum, offset by the total of preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy(*by, "_range").agg(F.sum(weight_col).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_range")) - col(
        "_total"
    )
    offsets = materialize_unless_small(
        totals.select(*by, "_range", offset.alias("_start"))
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    return join_on(partitioned, offsets, [*by, "_range"]).select(
        *df.columns, (col("_start") + local_sum).alias(name)
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    name: str,
    per_task: int = MAX_REPEATS_PER_TASK,
    max_count: int | None = None,
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 1-based repeat index as the column ``name``.

    A row with more than ``per_task`` repeats is first split into index ranges, which are shuffled across tasks.
    Range size grows with the square root of the count, limiting both the size and the number of ranges.
    Finding such rows takes a second pass, which is skipped if the known ``max_count`` is at most ``per_task``.
    """
    count = col(count_col)
    one = lit(1).cast("bigint")
    range_size = greatest(one * per_task, ceil(sqrt(count)))
    unsplit_df = df.filter(count.between(1, per_task)).withColumns(
        {"_from": one, "_to": count}
    )
    split_df = (
        df.filter(count > per_task)
        .withColumn("_from", explode(sequence(one, count, range_size)))
        .withColumn("_to", least(count, col("_from") + range_size - 1))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_from")
    )
    ranges = (
        unsplit_df
        if max_count is not None and max_count <= per_task
        else unsplit_df.unionByName(split_df)
    )
    return ranges.withColumn(name, explode(sequence("_from", "_to"))).drop(
        "_from", "_to"
    )
