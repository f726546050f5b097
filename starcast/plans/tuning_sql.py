"""DuckDB SQL reference queries for the ``tuning`` jobs. These refit the model from scratch for every trial."""

from starcast.plans.shared_sql import COMPLETE_ROWS, RATED_ROWS, RATED_PROBE_ROWS

_SHARED_LAMBDA_GRID = (
    "(SELECT step / 4 AS lam_movie, step / 4 AS lam_user FROM range(41) steps(step))"
)
_SEPARATE_LAMBDA_GRID = "(SELECT (step // 11)::INT AS lam_movie, (step % 11)::INT AS lam_user FROM range(121) steps(step))"


def _refit_and_score_sql(param_grid: str, train: str, test: str) -> str:
    """Build CTEs ending in ``scored``: each test row with its ``mu`` and effects, per lambda pair and ``trial``."""
    return f"""
WITH settings AS {param_grid},
train AS (SELECT *, avg(rating) OVER (PARTITION BY trial) AS mu FROM ({train})),
movie AS (SELECT trial, lam_movie, movie_id, sum(rating - mu) / (count(*) + lam_movie) AS movie_effect
          FROM (SELECT *, unnest((SELECT list(DISTINCT lam_movie) FROM settings)) AS lam_movie FROM train)
          GROUP BY trial, lam_movie, movie_id),
person AS (SELECT trial, lam_movie, lam_user, user_id,
                  sum(rating - mu - movie_effect) / (count(*) + lam_user) AS user_effect
           FROM train JOIN movie USING (trial, movie_id) JOIN settings USING (lam_movie)
           GROUP BY trial, lam_movie, lam_user, user_id),
scored AS (SELECT * FROM (SELECT *, unnest((SELECT list(s) FROM settings s), recursive := true) FROM ({test}))
           JOIN (SELECT DISTINCT trial, mu FROM train) USING (trial)
           LEFT JOIN movie USING (trial, lam_movie, movie_id)
           LEFT JOIN person USING (trial, lam_movie, lam_user, user_id))
"""


def _pooled_rmse_sql(param_grid: str, train: str, test: str) -> str:
    return f"""{_refit_and_score_sql(param_grid, train, test)}
SELECT lam_movie, lam_user, count(movie_effect + user_effect) AS n_scored,
       sqrt(avg(pow(rating - mu - movie_effect - user_effect, 2))) AS rmse_stars
FROM settings LEFT JOIN scored USING (lam_movie, lam_user) GROUP BY ALL
"""


def _probe_rmse_sql(param_grid: str) -> str:
    return _pooled_rmse_sql(
        param_grid,
        *(
            f"SELECT *, 0 AS trial FROM {relation}"
            for relation in (RATED_ROWS, RATED_PROBE_ROWS)
        ),
    )


LAMBDA_SWEEP = f"""
SELECT lam_movie AS lam, rmse_stars,
       rmse_stars / (SELECT nullif(stddev_samp(rating), 0) FROM (FROM ratings UNION ALL FROM probe_ratings)) AS rmse_z
FROM ({_probe_rmse_sql(_SHARED_LAMBDA_GRID)})
"""

BEST_LAMBDA = f"""
SELECT lam, rmse_stars, max(rmse_stars) FILTER (lam = 5) OVER () AS rmse_default
FROM ({LAMBDA_SWEEP}) WHERE rmse_stars IS NOT NULL ORDER BY round(rmse_stars, 12), lam LIMIT 1
"""

PER_EFFECT_LAMBDA_GRID = (
    f"SELECT * EXCLUDE (n_scored) FROM ({_probe_rmse_sql(_SEPARATE_LAMBDA_GRID)})"
)

_COMPLETE_ROWS = f"(SELECT user_id, movie_id, rating, ts, year FROM {COMPLETE_ROWS})"

_CV_TRAIN_ROWS = f"SELECT * FROM (SELECT *, unnest(range(5)) AS trial FROM {_COMPLETE_ROWS}) WHERE ts % 5 != trial"

CROSS_VALIDATED_LAMBDA = f"""
SELECT lam_movie AS lam, n_scored, rmse_stars
FROM ({_pooled_rmse_sql(_SHARED_LAMBDA_GRID, _CV_TRAIN_ROWS, f"SELECT *, ts % 5 AS trial FROM {_COMPLETE_ROWS}")})
"""

_BACKTEST_TRAIN_ROWS = f"SELECT * FROM {_COMPLETE_ROWS} JOIN (SELECT DISTINCT year AS trial FROM {_COMPLETE_ROWS}) ON year < trial"

YEARLY_BACKTEST = f"""
{_refit_and_score_sql("(SELECT 5 AS lam_movie, 5 AS lam_user)", _BACKTEST_TRAIN_ROWS, f"SELECT *, year AS trial FROM {_COMPLETE_ROWS}")}
SELECT year, count(*) AS n, count(movie_effect + user_effect) AS n_known, sqrt(avg(pow(rating - mu, 2))) AS rmse_mean,
       sqrt(avg(pow(rating - mu - coalesce(movie_effect, 0) - coalesce(user_effect, 0), 2))) AS rmse_model
FROM scored GROUP BY year
"""
