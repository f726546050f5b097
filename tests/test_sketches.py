"""Tests comparing approximate distinct counts with exact counts."""

from pytest import approx

from starcast.plans.genres import approx_tag_audience
from starcast.plans.genres_sql import EXACT_TAG_AUDIENCE
from starcast.plans.review import approx_distinct_counts
from starcast.plans.review_sql import DISTINCT_COUNTS
from tests.helpers import run_sql, collect_tuples
from tests.runs import parametrize_jobs


@parametrize_jobs(approx_distinct_counts, on=["medium", "odd", "empty"])
def test_approx_distinct_counts_are_within_tolerance(run):
    assert dict(collect_tuples(run.rows)) == approx(
        dict(collect_tuples(run_sql(run.data_dir, DISTINCT_COUNTS))), rel=0.03
    )


@parametrize_jobs(approx_tag_audience, on=["medium", "odd"])
def test_approx_tag_audience_is_within_tolerance(run):
    exact_counts = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(run.data_dir, EXACT_TAG_AUDIENCE))
    }
    assert len(run.rows) == len(exact_counts)
    assert {row[:3]: row[3] for row in collect_tuples(run.rows)} == approx(
        exact_counts, rel=0.03
    )
