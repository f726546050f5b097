"""Tests that bucketed joins with ``Lots`` match a regular join and spread hot keys across buckets."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators.joins import BucketPartitioner, HotKeys
from starcast.operators.lots import Lots
from tests.helpers import assert_same_rows, count_rows_shuffled, collect_tuples


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bucketed_join_matches_left_join_and_colocates_non_hot_users(spark, kind):
    user_expr = (
        f"{kind}(if(id % 3 = 0, 1, nullif(id % 1001, 5)) * 5000000000) AS user_id"
    )
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", user_expr, f"{kind}(if(id % 2 = 0, 7, nullif(id % 503, 9))) AS movie_id"
    )
    lookup_df = spark.range(450).selectExpr(
        f"{kind}(nullif(id % 400, 11)) AS movie_id", "nullif(id, 13) AS label"
    )
    hot_keys = HotKeys(df, "movie_id", "user_id")
    movie_partitioner, user_partitioner = (
        BucketPartitioner([key], hot_keys.hashes(key), 5)
        for key in ("movie_id", "user_id")
    )
    buckets = Lots.of_join(df, lookup_df, movie_partitioner, user_partitioner, "label")
    joined_df = buckets.apply(
        lambda bucket: bucket.to_batches(), f"id bigint, user_id {kind}, label bigint"
    )
    assert_same_rows(joined_df, df.join(lookup_df, "movie_id", "left").drop("movie_id"))
    assignments_pdf = joined_df.withColumn("lot", spark_partition_id()).toPandas()
    assert assignments_pdf.groupby(
        "user_id"
    ).lot.nunique().value_counts().to_dict() == {1: 999, 5: 1}
    assert assignments_pdf.lot.value_counts().max() < 1.2 * len(assignments_pdf) / 5
    assert (
        max(
            n
            for _, n in collect_tuples(
                df.select(movie_partitioner.lot(df).alias("lot")).groupBy("lot").count()
            )
        )
        < 7_200
    )


def test_bucketed_join_handles_empty_buckets_on_either_side(spark):
    df = spark.range(3).selectExpr("id AS user_id", "id AS movie_id")
    lookup_df = spark.range(2, 5).selectExpr("id AS movie_id", "id * 10 AS label")
    buckets = Lots.of_join(
        df,
        lookup_df,
        BucketPartitioner(["movie_id"], [], 16),
        BucketPartitioner(["user_id"], [], 2),
        "label",
    )
    joined_df = buckets.apply(
        lambda bucket: bucket.to_batches(), "user_id bigint, label bigint"
    )
    assert_same_rows(joined_df, [(0, None), (1, None), (2, 20)])


def test_detects_keys_exceeding_bucket_size_without_shuffling_totals(spark):
    totals_df = spark.range(10_000).selectExpr(
        "id AS movie_id", "if(id < 3, 500, 1) AS n"
    )
    hot_keys = HotKeys(totals_df, unique="movie_id", weight="n", most=400)
    assert count_rows_shuffled(spark, lambda: hot_keys.hashes("movie_id")) < 1_000
    assert len(hot_keys.hashes("movie_id")) == 3
    assert HotKeys(totals_df, unique="movie_id", weight="n").hashes("movie_id") == []
