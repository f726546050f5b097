"""DuckDB SQL reference queries for the ``refinements`` jobs that have a closed form."""

from starcast.plans.shared_sql import (
    COMPLETE_ROWS,
    CENTERED_RATING,
    KNOWN_PROBE_ROWS,
    RATED_ROWS,
    TWO_EFFECTS,
    fit_effects_ctes,
    model_keys_sql,
    levels,
)

USER_DRIFT_EFFECTS = f"""
WITH {fit_effects_ctes(COMPLETE_ROWS, CENTERED_RATING, 5, TWO_EFFECTS)},
drifts AS (SELECT *, sign(d) * pow(abs(d), 0.4) AS drift
           FROM (SELECT *, epoch_day - avg(epoch_day) OVER (PARTITION BY user_id) AS d FROM fit_2))
SELECT user_id, n, value AS user_effect, sum(residual * drift) / (sum(drift * drift) + 5) AS alpha
FROM drifts JOIN fit_user ON user_id = level GROUP BY ALL
"""

MOVIE_TIME_BIN_EFFECTS = f"""
WITH {fit_effects_ctes(model_keys_sql(), CENTERED_RATING, 5, {"movie": "movie_id"})}
SELECT movie_id, bin, count(*) AS n, value AS movie_effect, sum(residual) / (count(*) + 5) AS bin_effect
FROM fit_1 JOIN fit_movie ON movie_id = level GROUP BY ALL
"""

_RATINGS_WITH_ERA = (
    f"(SELECT *, if(year < 2003, 'whole', 'half') AS era FROM {model_keys_sql()})"
)

HALF_STAR_ERA_EFFECTS = f"""
WITH {fit_effects_ctes(_RATINGS_WITH_ERA, CENTERED_RATING, 5, {"movie": "movie_id", "era": "era", "bin": "bin"})} {levels(["era", "bin"])}
"""


def _alternating_step_sql(step: int) -> str:
    def squared_errors_sql(table: str) -> str:
        return f"""(SELECT pow(d - m.value - u.value, 2) AS square
 FROM {table} JOIN movie_{step} m USING (movie_id) JOIN user_{step} u USING (user_id))"""

    return f"""
movie_{step} AS MATERIALIZED (SELECT movie_id, sum(d - value) / (count(*) + 5) AS value
                              FROM train JOIN user_{step - 1} USING (user_id) GROUP BY 1),
user_{step} AS MATERIALIZED (SELECT user_id, sum(d - value) / (count(*) + 5) AS value
                             FROM train JOIN movie_{step} USING (movie_id) GROUP BY 1),
figures_{step} AS (
SELECT {step} AS round,
       coalesce(sum(square) + 5 * (SELECT sum(value * value) FROM (FROM movie_{step} UNION ALL FROM user_{step})), 0)
           AS objective,
       sqrt(avg(square)) AS train_rmse, (SELECT sqrt(avg(square)) FROM {squared_errors_sql("test")}) AS test_rmse
FROM {squared_errors_sql("train")})"""


ALTERNATING_BIAS_FIT = f"""
WITH train AS MATERIALIZED (SELECT *, {CENTERED_RATING} AS d FROM {RATED_ROWS}),
test AS MATERIALIZED (SELECT *, rating - (SELECT avg(rating) FROM train) AS d FROM {KNOWN_PROBE_ROWS}),
user_0 AS (SELECT DISTINCT user_id, 0 AS value FROM train),
{",".join(map(_alternating_step_sql, range(1, 11)))}
{" UNION ALL ".join(f"SELECT * FROM figures_{step}" for step in range(1, 11))}
"""
