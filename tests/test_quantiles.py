"""Tests comparing approximate quantiles with exact ranks."""

import math

import numpy as np
import pytest
from pytest import approx
from starcast.plans.review import approx_average_quantiles
from starcast.plans.review_sql import SUBJECT_AVERAGES
from starcast.sources.tables import create_local_df
from tests.helpers import run_sql, collect_tuples
from tests.runs import parametrize_jobs

PROBABILITIES = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


@parametrize_jobs(approx_average_quantiles, on=["medium", "odd"])
def test_approx_percentile_rank_error_is_within_half_percent(run):
    averages = collect_tuples(run_sql(run.data_dir, SUBJECT_AVERAGES))
    estimates = collect_tuples(run.rows)
    assert len(estimates) == 14
    for subject, percentile, n, estimate in estimates:
        values = sorted(value for name, value in averages if name == subject)
        min_rank = math.floor(n * (percentile - 0.5) / 100)
        max_rank = math.ceil(n * (percentile + 0.5) / 100)
        assert n == len(values)
        assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
