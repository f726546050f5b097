"""Tests for exact distinct counts computed with bitmaps."""

import random
from starcast.plans import review, review_sql
from starcast.sources import tables
from starcast.sources.editions import get_latest_edition
from tests.helpers import (
    assert_matches_sql,
    count_rows_read,
    collect_tuples,
    write_data_dir,
    write_rows,
)
from tests.made_up import make_edge_case_dataset

BOUNDARY_VALUES = [None, 0, 1, 63, 64, -1, -64, -65, 2**32, 2**63 - 1, -(2**63)]


def test_distinct_counts_scan_ratings_once(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, ratings=[(i % 700, i % 90, 3.0, i) for i in range(20_000)]
    )
    counts = []
    assert (
        count_rows_read(
            spark,
            lambda: counts.extend(
                collect_tuples(review.distinct_counts(spark, data_dir))
            ),
        )
        < 1.1 * 20_000
    )
    assert dict(counts) == {
        "users": 700,
        "movies": 90,
        "genres": 1,
        "timestamps": 20_000,
    }


def test_appended_feed_is_merged_with_stored_rating_bitmaps(spark, tmp_path):
    dataset = make_edge_case_dataset()
    output_dir = str(tmp_path / "sets")
    data_dir = write_data_dir(
        tmp_path / "data", **dataset | {"rating_feed": dataset["rating_feed"][:20]}
    )
    initial_counts = dict(
        collect_tuples(review.merged_distinct_counts(spark, data_dir, output_dir))
    )
    write_rows(
        tmp_path / "data" / "rating_feed.parquet", "rating_feed", dataset["rating_feed"]
    )
    updated_df = review.merged_distinct_counts(spark, data_dir, output_dir)
    assert get_latest_edition(spark, output_dir).notes["stages"]["reused"] == [
        "ratings"
    ]
    assert_matches_sql(updated_df, data_dir, review_sql.MERGED_DISTINCT_COUNTS)
    assert dict(collect_tuples(updated_df))["timestamps"] > initial_counts["timestamps"]
