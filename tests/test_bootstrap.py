"""Tests comparing the single-pass Poisson bootstrap with a NumPy reference that resamples with replacement."""

import numpy as np
import pytest
from pytest import approx
from starcast.operators.bootstrap import poisson_weights
from starcast.plans import modelling
from starcast.plans.modelling_sql import TRIAL_ERRORS
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_dicts, run_sql, collect_tuples
from tests.runs import parametrize_jobs


def compute_gains(weights, user_sums):
    """Return the RMSE reduction per step for each row of weights.

    Each row of ``user_sums`` holds a user's row count followed by their sum of squared errors at each step.
    """
    totals = weights @ user_sums
    return -np.diff(np.sqrt(totals[:, 1:] / totals[:, :1]))


def summary(weights, user_sums):
    resampled_gains = compute_gains(weights, user_sums)
    stats = compute_gains(np.ones((1, len(user_sums))), user_sums)[
        0
    ], resampled_gains.std(axis=0, ddof=1)
    return np.column_stack(
        [
            np.arange(len(stats[0])) + 1,
            *stats,
            *np.quantile(resampled_gains, [0.025, 0.975], axis=0),
        ]
    )


def assert_matches_reference_bootstrap(intervals, user_sums):
    weights = np.random.default_rng(0).multinomial(
        len(user_sums), np.full(len(user_sums), 1 / len(user_sums)), 20_000
    )
    actual = np.array(sorted(collect_tuples(intervals)))
    expected = summary(weights, user_sums)
    assert actual[:, :2] == approx(expected[:, :2], abs=1e-9)
    assert actual[:, 2] == approx(expected[:, 2], rel=0.1, abs=1e-12)
    assert np.all(
        np.abs(actual[:, 3:] - expected[:, 3:]) <= 0.35 * expected[:, 2:3] + 1e-12
    )


def make_synthetic_users(spark, n_users):
    rng = np.random.default_rng(n_users)
    row_counts = np.append(rng.integers(1, 30, n_users - 1), 7 * n_users)
    user_sums = np.column_stack(
        [
            row_counts,
            row_counts[:, None] * rng.uniform(0.5, 1, (n_users, 3)).cumprod(axis=1),
        ]
    )
    schema = (
        "user_id bigint, n double, squares_0 double, squares_1 double, squares_2 double"
    )
    return (
        create_local_df(
            spark,
            [(user_id, *values) for user_id, values in enumerate(user_sums.tolist())],
            schema,
        ),
        user_sums,
    )


def test_weights_are_independent_poisson_counts():
    weights = poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 500), 2_000
    )
    assert np.all(weights[:, 0] == 1)
    frequencies = np.bincount(weights[:, 1:].astype(int).ravel())[:4] / 1e6
    assert frequencies == approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.002)
    assert weights[:, 1:].sum(axis=0).var() == approx(500, rel=0.1)


@parametrize_jobs(modelling.effect_gain_intervals, on=["small", "odd", "flat"])
def test_gain_intervals_match_reference_user_bootstrap(run):
    squared_error_exprs = ", ".join(
        f"sum(error_{n_effects} * error_{n_effects})" for n_effects in range(6)
    )
    user_sums = run_sql(
        run.data_dir,
        f"SELECT count(*), {squared_error_exprs} FROM ({TRIAL_ERRORS.format(lam=5)}) GROUP BY user_id",
    )
    assert_matches_reference_bootstrap(
        run.rows, np.array(sorted(collect_tuples(user_sums)))
    )


@parametrize_jobs(modelling.effect_gain_intervals, on=["empty"])
def test_gain_intervals_are_null_for_empty_test_set(run):
    assert_same_rows(
        run.rows, [(n_effects, None, None, None, None) for n_effects in range(1, 6)]
    )


@parametrize_jobs(
    modelling.effect_ladder_intervals, on=["small", "odd", "flat", "empty"]
)
def test_interval_point_estimates_match_reference_rmse(run):
    metrics = {
        (row["figure"], row["model"], row["n_effects"]): row["value"]
        for row in collect_dicts(run.rows)
    }
    rmse_exprs = ", ".join(
        f"sqrt(avg(error_{n_effects} * error_{n_effects}))" for n_effects in range(6)
    )
    assert len(metrics) == 26
    for model, lam in {"plain": 0, "regularized": 5}.items():
        rmse_by_step = [
            metrics["error", "mean", 0],
            *(metrics["error", model, n_effects] for n_effects in range(1, 6)),
        ]
        assert_same_rows(
            [rmse_by_step],
            run_sql(
                run.data_dir,
                f"SELECT {rmse_exprs} FROM ({TRIAL_ERRORS.format(lam=lam)})",
            ),
        )
