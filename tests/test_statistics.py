"""Check correlations, linear trends and normality tests against hand-computed values and NumPy."""

import math
from collections import defaultdict

import numpy as np
import pytest
from starcast.operators.statistics import (
    linear_trend,
    normality_test,
    pearson,
    trend_band,
)
from starcast.plans import trends
from starcast.plans.shared_sql import COMPLETE_ROWS
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, run_sql, collect_tuples
from tests.runs import parametrize_jobs

SEGMENTS = {
    "ordinary": [
        (1, 2.0),
        (2, 4.0),
        (3, 5.0),
        (4, 4.0),
        (5, 5.0),
        (9, None),
        (None, 9.0),
    ],
    "perfect": [(2001, 0.3), (2002, 0.2), (2004, 0.0)],
    "level": [(1, 0.1), (2, 0.1), (3, 0.1)],
    "upright": [(1, 1.0), (1, 2.0), (1, 3.0)],
    "two": [(1, 1.0), (2, 3.0)],
}


@pytest.fixture(scope="module")
def points(spark):
    rows = [(name, *point) for name, segment in SEGMENTS.items() for point in segment]
    return create_local_df(spark, rows, "name string, x int, y double")


def aggregate_by_segment(data_dir, segment, select_exprs, group_by):
    """Map each segment to an array with one row of ``select_exprs`` per group of complete ratings."""
    groups = defaultdict(list)
    for name, *row in collect_tuples(
        run_sql(
            data_dir,
            f"SELECT {segment}, {select_exprs} FROM {COMPLETE_ROWS} GROUP BY 1, {group_by}",
        )
    ):
        groups[name].append(row)
    return {name: np.array(rows, dtype=float) for name, rows in groups.items()}


def aggregate_by_weekday_hour(data_dir):
    """Return the predictor values and mean rating for each (weekday, hour) group."""
    wday, hour, means = aggregate_by_segment(
        data_dir, "0", "wday, hour, avg(rating)", "wday, hour"
    )[0].T
    return {"wday": wday, "hour": hour}, means


def test_pearson_is_null_when_either_column_is_constant(points):
    expected = [("ordinary", 5, 0.774597), ("perfect", 3, -1.0), ("two", 2, 1.0)]
    expected += [("level", 3, None), ("upright", 3, None)]
    assert_same_rows(pearson(points, "x", "y", ["name"]), expected, 1e-6)


def test_linear_trend_handles_regular_and_degenerate_segments(points):
    expected = [
        ("ordinary", 5, 0.6, 2.2, 0.774597, 2.121320, 0.124027),
        ("perfect", 3, -0.1, 200.4, -1.0, None, 0.0),
        ("level", 3, 0.0, 0.1, None, None, None),
        ("upright", 3, None, None, None, None, None),
        ("two", 2, 2.0, -1.0, 1.0, None, None),
    ]
    assert_same_rows(linear_trend(points, "x", "y", ["name"]), expected, 1e-6)


def test_trend_band_handles_regular_and_degenerate_segments(points):
    band = trend_band(points, "x", "y", by=["name"]).filter(
        "x = if(name = 'ordinary', 3, 1) OR x = 2001"
    )
    expected = [
        ("ordinary", 3, 4.0, 4 - 1.272979, 4 + 1.272979),
        ("perfect", 2001, 0.3, 0.3, 0.3),
        ("level", 1, 0.1, 0.1, 0.1),
        ("upright", 1, None, None, None),
        ("two", 1, 1.0, None, None),
    ]
    assert_same_rows(band, expected, 1e-6)


def test_trend_band_without_grouping_columns(points):
    band = trend_band(points.filter("name = 'ordinary'"), "x", "y").filter("x = 3")
    assert_same_rows(band, [(3, 4.0, 4 - 1.272979, 4 + 1.272979)], 1e-6)


def test_normality_test_returns_only_count_for_oversized_sample(spark):
    df = spark.range(5_001).selectExpr(
        "id AS too_many", "if(id < 20, id + 1, NULL) AS twenty"
    )
    expected = [("too_many", 5_001, None, None), ("twenty", 20, 0.960375, 0.551372)]
    assert_same_rows(normality_test(df, df.columns), expected, 1e-6)


@parametrize_jobs(trends.weekday_hour_trends, on=["empty"])
def test_empty_input_returns_both_trend_rows(run):
    assert [row[1:] for row in collect_tuples(run.rows)] == [(0, *[None] * 5)] * 2


@parametrize_jobs(trends.normality_tests, on=["empty"])
def test_empty_input_returns_all_four_normality_rows(run):
    assert [row[2:] for row in collect_tuples(run.rows)] == [(0, None, None)] * 4
