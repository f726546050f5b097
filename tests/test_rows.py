"""Tests for ranking, numbering and repeating rows."""

from pyspark.sql.functions import col, desc, spark_partition_id

from starcast.operators.rows import with_global_row_number, repeat_rows, top_k
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("parity", col("id") % 2),
        2,
        ["parity"],
        [desc("id")],
    )
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_global_row_number(
        session.range(1_000).withColumn("score", col("id") % 7),
        [desc("score"), "id"],
        "place",
    )
    sorted_ids = sorted(range(1_000), key=lambda row_id: (-(row_id % 7), row_id))
    assert_same_rows(
        numbered_df,
        [
            (row_id, row_id % 7, row_number)
            for row_number, row_id in enumerate(sorted_ids, start=1)
        ],
    )


def test_repeat_rows_splits_large_counts_across_tasks(spark):
    repeat_counts = {"none": 0, "one": 1, "full": 10, "over": 11, "many": 205}
    repeated_df = repeat_rows(
        create_local_df(spark, repeat_counts.items(), "name string, times bigint"),
        "times",
        "copy",
        per_task=10,
    )
    assert_same_rows(
        repeated_df,
        [
            (name, n, copy_index)
            for name, n in repeat_counts.items()
            for copy_index in range(1, n + 1)
        ],
    )
    assert (
        len(
            set(
                collect_tuples(
                    repeated_df.filter("name = 'many'").select(spark_partition_id())
                )
            )
        )
        > 1
    )
