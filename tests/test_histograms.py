"""Tests for ungrouped 1D and 2D histograms. Grouped variants are checked against SQL in the job tests."""

import pytest

from starcast.operators.histograms import histogram, histogram_2d
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows


def column(spark, values):
    return create_local_df(spark, [[value] for value in values], "x double")


def test_bins_are_right_closed_and_include_empty_bins(spark):
    histogram_df = histogram(
        column(spark, [1.0, 2.0, 2.5, 3.0, 5.0, None]), "x", bins=5
    )
    assert_same_rows(
        histogram_df,
        [
            (bin_index, bin_index - 0.5, bin_index + 0.5, n)
            for bin_index, n in enumerate([1, 2, 1, 0, 1], start=1)
        ],
    )


def test_constant_column_has_one_bin(spark):
    assert_same_rows(
        histogram(column(spark, [-2.0, -2.0]), "x", bins=50), [(1, -2.0, -2.0, 2)]
    )


def test_all_null_column_has_no_bins(spark):
    assert histogram(column(spark, [None]), "x", bins=50).isEmpty()


def test_rejects_single_bin(spark):
    with pytest.raises(ValueError, match="two bins"):
        histogram(column(spark, [1.0]), "x", bins=1)


def test_histogram_2d_with_discrete_axis_and_weights(spark):
    rows = [(3, 0.0, 1), (3, 5.0, 2), (6, 5.1, 4), (6, 10.0, 8), (None, 1.0, 16)]
    points_df = create_local_df(spark, rows, "month int, height double, times bigint")
    histogram_df = histogram_2d(
        points_df, "month", "height", bins=2, discrete=["month"], weight="times"
    )
    assert_same_rows(
        histogram_df, [(1, 1, 2.5, 3.5, 0.0, 5.0, 3), (4, 2, 5.5, 6.5, 5.0, 10.0, 12)]
    )
