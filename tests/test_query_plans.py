"""Tests for physical plan properties that affect performance at scale."""

import re

from starcast.models.bias import Residuals
from starcast.plans import genres, ingest, modelling, review, timeline, tuning
from starcast.sources import tables
from tests.helpers import get_physical_plan
from tests.runs import parametrize_jobs


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(genres.top_ratings_by_tag_count(spark, small_data))
    assert "EqualTo(rating,5.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan


def test_grouped_average_uses_one_scan_one_shuffle_and_partial_aggregation(
    spark, small_data
):
    for job in (
        review.movie_averages,
        review.active_user_averages,
        timeline.ratings_by_weekday_hour,
    ):
        plan = get_physical_plan(job(spark, small_data))
        assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)
        assert "partial_avg" in plan


def test_parsing_does_not_shuffle(spark, small_data):
    assert (
        count(
            "Exchange", get_physical_plan(ingest.parse_rating_lines(spark, small_data))
        )
        == 0
    )


def test_audit_scans_each_table_once(spark, small_data):
    assert (
        count(
            "Scan parquet",
            get_physical_plan(ingest.rating_input_audit(spark, small_data)),
        )
        == 2
    )


def test_movies_are_not_broadcast_above_threshold(spark, shuffling_spark, small_data):
    assert (
        count(
            "BroadcastExchange",
            get_physical_plan(ingest.enrich_ratings(spark, small_data)),
        )
        == 1
    )
    assert (
        count(
            "BroadcastExchange",
            get_physical_plan(ingest.enrich_ratings(shuffling_spark, small_data)),
        )
        == 0
    )


def test_lambda_sweep_scans_ratings_once(shuffling_spark, small_data):
    assert (
        get_physical_plan(tuning.lambda_sweep(shuffling_spark, small_data)).count(
            "/ratings.parquet"
        )
        == 1
    )


@parametrize_jobs(modelling.user_fit_report, on=["odd"])
def test_scoring_joins_ratings_twice(run):
    initial_plan = run.plan.split("== Initial Plan ==")[1].split("\n\n")[0]
    assert initial_plan.count("Join") == 2


def test_subtracting_large_effect_uses_shuffled_hash_join_without_sort(
    shuffling_spark, odd_data
):
    residuals = Residuals.of(tables.ratings(shuffling_spark, odd_data), 3.5, [5.0])
    plan = get_physical_plan(
        residuals.minus(residuals.fit("movie_id"), "movie_id").cells
    )
    assert (count("ShuffledHashJoin", plan), count("Sort", plan)) == (1, 0)
