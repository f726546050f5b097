"""Tests that limit how many times jobs scan the ratings, including scratch tables, when nothing can be broadcast."""

import pytest

from starcast.plans import modelling, preparation
from starcast.sources import tables
from tests.helpers import count_rows_read


@pytest.mark.parametrize(
    "job, most",
    [
        (preparation.split_dev_validation, 6.5),
        (preparation.prepare_train_test, 7),
        (modelling.effect_ladder, 7),
    ],
)
def test_ratings_scan_count_is_bounded(shuffling_spark, medium_data, job, most):
    n_rows_read = count_rows_read(
        shuffling_spark, lambda: job(shuffling_spark, medium_data).toArrow()
    )
    assert (
        1 <= n_rows_read / tables.ratings(shuffling_spark, medium_data).count() <= most
    )
