"""Tests that ``lookup`` returns the same rows with broadcast and salted shuffle joins, and mitigates key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from starcast.operators.joins import (
    HotKeys,
    RepeatedLookups,
    fits_broadcast,
    lookup,
    materialize_unless_small,
)
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples

N_ROWS = 30_000
LABELS = {None: "null", **{key: f"label {key}" for key in range(0, 500, 2)}}


def get_skewed_key(row_id: int) -> int | None:
    return {0: 0, 1: None}.get(row_id % 3, row_id % 1_000)


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_col = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 2 THEN id % 1000 END").alias("key")
    return spark.range(N_ROWS, numPartitions=4).select("id", key_col)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_dict_lookup(request, session, how):
    spark = request.getfixturevalue(session)
    joined_df = lookup(
        make_skewed_df(spark),
        create_local_df(spark, LABELS.items(), "key int, label string"),
        "key",
        how,
    )
    left_join_rows = [
        (row_id, get_skewed_key(row_id), LABELS.get(get_skewed_key(row_id)))
        for row_id in range(N_ROWS)
    ]
    expected = {
        "left": left_join_rows,
        "inner": [row for row in left_join_rows if row[2]],
        "left_semi": [row[:2] for row in left_join_rows if row[2]],
        "left_anti": [row[:2] for row in left_join_rows if not row[2]],
    }
    assert_same_rows(joined_df, expected[how])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (session == "spark")


@pytest.mark.parametrize(
    "make_rows",
    [
        lambda spark: spark.range(N_ROWS, numPartitions=1)
        .selectExpr("id", "0 AS key")
        .checkpoint(),
        lambda spark: spark.range(N_ROWS, numPartitions=40)
        .selectExpr("0 AS key")
        .checkpoint(),
        lambda spark: materialize(
            spark.range(N_ROWS, numPartitions=1).selectExpr("0 AS key")
        ).filter("key >= 0"),
    ],
    ids=[
        "different rows in one partition",
        "copies in many partitions",
        "copies in one file",
    ],
)
def test_hot_key_is_salted_across_partitions(spark, make_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = make_rows(session)
    joined_df = lookup(
        df, create_local_df(session, LABELS.items(), "key int, label string"), "key"
    )
    partition_sizes = [
        n
        for _, n in collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(count("label"))
        )
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 2


@pytest.mark.parametrize("key", ["key", "id"], ids=["hot keys", "no hot keys"])
def test_repeated_lookups_shuffle_only_lookup_table(shuffling_spark, key):
    df = materialize(make_skewed_df(shuffling_spark).filter("key IS NOT NULL"))
    with RepeatedLookups(df) as lookups:
        for factor in (2, 3):
            lookup_df = materialize(
                shuffling_spark.range(700).selectExpr(
                    f"id AS {key}", f"id * {factor} AS value"
                )
            )
            joined_df = lookups.lookup(lookup_df, key)
            assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
            assert_same_rows(joined_df, lookup(df, lookup_df, key))


def test_lookup_supports_struct_hot_keys(shuffling_spark):
    df = make_skewed_df(shuffling_spark).selectExpr(
        "struct(key, 1 AS never_null) AS key"
    )
    assert lookup(df, materialize(df.distinct()), "key", "inner").count() == N_ROWS


def test_only_frequent_keys_are_hot(spark):
    assert len(HotKeys(make_skewed_df(spark)).hashes(["key"])) == 2
    assert HotKeys(make_skewed_df(spark)).hashes(["id"]) == []


def test_small_aggregate_fits_broadcast_after_materialization(spark):
    aggregated_df = spark.range(5_000_000).groupBy((col("id") % 3).alias("key")).count()
    assert not fits_broadcast(aggregated_df)
    assert fits_broadcast(materialize_unless_small(aggregated_df))


def test_single_row_lookup_avoids_join(spark):
    df = spark.range(3)
    joined_df = lookup(df, df.agg(F.max("id").alias("largest")), ())
    assert collect_tuples(joined_df) == [(0, 2), (1, 2), (2, 2)]
    assert "Join" not in get_physical_plan(joined_df)
