"""Tests that the review builds calendar tables from small aggregates and handles null and out-of-range values."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.functions.time import MAX_TIMESTAMP_EXCLUSIVE
from starcast.operators.profile import calendar_averages, rating_measures, rating_totals
from starcast.operators.study_review import StudyReview
from starcast.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    track_scratch_tables,
    collect_tuples,
)


@pytest.fixture(scope="module")
def dev(shuffling_spark):
    """Return synthetic ratings: two in each of 5,000 hours (ten after year 9999), with some null IDs and strings."""
    df = (
        shuffling_spark.range(10_000)
        .selectExpr("id div 2 AS number")
        .selectExpr(
            "if(number < 200, 1, nullif(number % 500, 0)) AS user_id",
            "nullif(number % 11, 0) AS movie_id",
            "(number % 10 + 1) / 2D AS rating",
            f"if(number < 10, {MAX_TIMESTAMP_EXCLUSIVE}, 0) + number * 7 * 3600 AS ts",
            "'Film (' || (1990 + nullif(number % 11, 0)) || ')' AS title",
            "'Genre ' || nullif(number % 11, 0) AS genres",
        )
    )
    return materialize(df)


def test_tables_use_only_small_aggregates_and_active_users(dev, monkeypatch):
    scratch_tables = track_scratch_tables(monkeypatch)
    review = StudyReview.of(dev, dev.filter("ts < 0"))
    tables = review.tables()
    valid_ts_df = dev.filter(col("ts") < MAX_TIMESTAMP_EXCLUSIVE)
    assert max(n for _, n in scratch_tables) <= 500

    for name, fields in {
        "year": ["year"],
        "month": ["month"],
        "day_of_month": ["mday"],
    }.items():
        assert_same_rows(tables[name], calendar_averages(valid_ts_df, *fields))
    assert_same_rows(
        tables["weekday_hour"], calendar_averages(valid_ts_df, "wday", "hour")
    )
    assert_same_rows(tables["measure"], rating_measures(rating_totals(dev, "rating")))
    assert tables["rating_mix_by_year"].agg(F.sum("n")).first()[0] == 9_980
    assert_same_rows(
        tables["user_genre_heatmap"].groupBy("panel").sum("n"),
        [("all", 11), ("five_star", 11)],
    )


def test_comparison_scans_each_aggregate_once_and_counts_all_rows_per_section(dev):
    comparison = StudyReview.of(dev, dev.filter("rating = 5")).comparison()
    assert get_physical_plan(comparison).count("Location:") == 3

    rows = collect_tuples(comparison)
    section_counts = Counter()
    for section, _, n, n_dev, *_ in rows:
        section_counts.update({(section, "all"): n, (section, "dev"): n_dev})
    assert Counter(section_counts.values()) == {11_000: 10, 10_000: 10}
    null_counts = {section: n for section, item, n, *_ in rows if item is None}
    assert null_counts.keys() == {
        "user",
        "movie",
        "genres",
        "release_year",
        "year",
        "month",
        "mday",
        "wday",
        "hour",
    }
    assert null_counts["year"] == null_counts["hour"] == 22
