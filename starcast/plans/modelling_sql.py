"""DuckDB SQL reference queries for the ``modelling`` jobs."""

from statistics import NormalDist

from starcast.plans.shared_sql import (
    FIVE_EFFECTS,
    CENTERED_RATING,
    KNOWN_PROBE_ROWS,
    RATED_ROWS,
    RATED_PROBE_ROWS,
    TWO_EFFECTS,
    complete_rows_sql,
    fit_effects_ctes,
    histogram_sql,
    model_keys_sql,
    levels,
    with_effects,
)

_EFFECT_COLUMNS = [f"{name}_effect" for name in FIVE_EFFECTS]

# Days absent from the training data get the sentinel bin -1, which matches no fitted level.
_PROBE_WITH_MODEL_KEYS = f"""(
SELECT p.* REPLACE (if(seen.epoch_day IS NULL, -1, seen.bin) AS bin)
FROM {model_keys_sql(complete_rows_sql("probe_ratings"))} p
LEFT JOIN (SELECT DISTINCT epoch_day, bin FROM fit_0) seen ON p.epoch_day = seen.epoch_day
)"""

MEAN_BASELINE = f"""
WITH train AS (SELECT count(*) AS n, avg(rating) AS mu FROM {RATED_ROWS})
SELECT (SELECT n FROM train) AS n_train, count(*) AS n_test, (SELECT mu FROM train) AS mu,
       sqrt(avg(pow(rating - (SELECT mu FROM train), 2))) AS rmse_stars
FROM {KNOWN_PROBE_ROWS}
"""

FIT_PLAIN_EFFECTS = f"WITH {fit_effects_ctes(model_keys_sql(), 'z', 0, FIVE_EFFECTS)} {levels(list(FIVE_EFFECTS))}"

EFFECT_HISTOGRAMS = histogram_sql(
    f"SELECT effect, value AS x FROM ({FIT_PLAIN_EFFECTS})", "effect", 35, "slot"
)

TRAIN_BIAS_MODEL = f"""
WITH {fit_effects_ctes(model_keys_sql(), "z", 5, FIVE_EFFECTS)} {levels(list(FIVE_EFFECTS))}
UNION ALL SELECT 'scaler', 'mean', count(*), avg(rating) FROM fit_0
UNION ALL SELECT 'scaler', 'sd', count(*), stddev_samp(rating) FROM fit_0
"""

SHRINKAGE_COMPARISON = f"""
WITH {fit_effects_ctes(model_keys_sql(), "z", 0, FIVE_EFFECTS, "plain")}, {fit_effects_ctes(model_keys_sql(), "z", 5, FIVE_EFFECTS)}
SELECT p.effect, p.level, p.n, sqrt(p.n) AS sqrt_n, p.value AS original, r.value AS regularized
FROM ({levels(["movie", "user", "genres"], "plain")}) p
JOIN ({levels(["movie", "user", "genres"])}) r ON p.effect = r.effect AND p.level IS NOT DISTINCT FROM r.level
"""

PREDICT_RATINGS = f"""
WITH {fit_effects_ctes(model_keys_sql(), CENTERED_RATING, 5, FIVE_EFFECTS)}
SELECT user_id, movie_id, rating, ts, (SELECT avg(rating) FROM fit_0) + {" + ".join(_EFFECT_COLUMNS)} AS pred,
       (SELECT avg(rating) FROM fit_0) + list_sum([0, {", ".join(_EFFECT_COLUMNS)}]) AS pred_filled
FROM {with_effects(_PROBE_WITH_MODEL_KEYS, FIVE_EFFECTS)}
"""

USER_FIT_REPORT = f"""
WITH {fit_effects_ctes(model_keys_sql(), CENTERED_RATING, 5, FIVE_EFFECTS)}
SELECT user_id, count(*) AS n, avg(residual) AS mean_error, sqrt(avg(residual * residual)) AS rmse,
       max(abs(residual)) AS largest_error
FROM fit_5 GROUP BY user_id
"""

# The samples tested by ``large_sample_normality``.
NORMALITY_SAMPLES = f"""
WITH {fit_effects_ctes(model_keys_sql(), CENTERED_RATING, 0, FIVE_EFFECTS)}
SELECT 'movie_average' AS subject, avg(rating) AS value FROM fit_0 GROUP BY movie_id
UNION ALL SELECT 'user_average', avg(rating) FROM fit_0 GROUP BY user_id HAVING count(*) >= 100
UNION ALL SELECT effect, value FROM ({levels(list(FIVE_EFFECTS))})
"""

VALIDATE_BIAS_MODEL = f"""
WITH {fit_effects_ctes(model_keys_sql(), "coalesce(z, 0)", 5, FIVE_EFFECTS)},
scored AS (SELECT *, {" + ".join(_EFFECT_COLUMNS)} AS pred, (SELECT avg(rating) FROM fit_0) AS mean,
                  (SELECT coalesce(stddev_samp(rating), 0) FROM fit_0) AS sd
           FROM {with_effects(_PROBE_WITH_MODEL_KEYS, FIVE_EFFECTS)})
SELECT count(*) AS n_total, count(pred) AS n_scored, sqrt(avg(pow(z - pred, 2)) FILTER (sd > 0)) AS rmse_z,
       sqrt(avg(pow(rating - mean - pred * sd, 2))) AS rmse_stars
FROM scored
"""

_TRAIN_AND_PROBE = "(SELECT *, true AS is_train FROM ratings UNION ALL SELECT *, false FROM probe_ratings)"


def _effect_ladder_sql(lam: int) -> str:
    predictions = (
        " + ".join(["mu", *_EFFECT_COLUMNS[:n_effects]]) for n_effects in range(6)
    )
    step_errors_sql = "\nUNION ALL ".join(
        f"""SELECT {n_effects} AS n_effects, count(*) AS n_total, count({pred}) AS n_scored,
       if(n_total = n_scored, sqrt(avg(pow(rating - ({pred}), 2))), NULL) AS rmse_stars FROM test"""
        for n_effects, pred in enumerate(predictions)
    )
    return f"""(
WITH pooled AS {model_keys_sql(complete_rows_sql(_TRAIN_AND_PROBE))},
{fit_effects_ctes("(SELECT * FROM pooled WHERE is_train)", CENTERED_RATING, lam, FIVE_EFFECTS)},
test AS (SELECT *, (SELECT avg(rating) FROM fit_0) AS mu
         FROM {with_effects("(SELECT * FROM pooled WHERE NOT is_train)", FIVE_EFFECTS)}
         WHERE movie_effect IS NOT NULL AND user_effect IS NOT NULL)
SELECT {lam}::DOUBLE AS lam, *, rmse_stars / (SELECT nullif(stddev_samp(rating), 0) FROM pooled) AS rmse_z
FROM ({step_errors_sql})
)"""


EFFECT_LADDER = f"{_effect_ladder_sql(0)} UNION ALL {_effect_ladder_sql(5)}"

# Each test row's error with zero to five effects. ``lam`` is a placeholder for the regularisation strength.
TRIAL_ERRORS = f"""
WITH pooled AS {model_keys_sql(complete_rows_sql(_TRAIN_AND_PROBE))},
{fit_effects_ctes("(SELECT * FROM pooled WHERE is_train)", CENTERED_RATING, "{lam}::DOUBLE", FIVE_EFFECTS)}
SELECT user_id, rating - mu AS error_0,
       {", ".join(f"error_{i} - coalesce({effect}, 0) AS error_{i + 1}" for i, effect in enumerate(_EFFECT_COLUMNS))}
FROM {with_effects("(SELECT * FROM pooled WHERE NOT is_train)", FIVE_EFFECTS)}, (SELECT avg(rating) AS mu FROM fit_0)
WHERE movie_effect IS NOT NULL AND user_effect IS NOT NULL
"""

ERROR_BY_GENRES = f"""
WITH {fit_effects_ctes(RATED_ROWS, CENTERED_RATING, 5, TWO_EFFECTS)},
errors AS (SELECT genres, rating - (SELECT avg(rating) FROM fit_0) - movie_effect - user_effect AS miss
           FROM {with_effects(RATED_PROBE_ROWS, TWO_EFFECTS)} LEFT JOIN movies USING (movie_id))
SELECT genres, count(*) AS n_total, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse_scored,
       if(n_total = n_scored, rmse_scored, NULL) AS rmse_strict
FROM errors GROUP BY genres
"""

_RATINGS_WITH_EVENTS = f"""(
SELECT * FROM {RATED_ROWS}
UNION ALL SELECT user_id, movie_id, rating, ts FROM (SELECT DISTINCT * FROM rating_feed) WHERE rating IS NOT NULL
)"""

REFRESH_BIAS_EFFECTS = f"""
WITH {fit_effects_ctes(RATED_ROWS, CENTERED_RATING, 5, TWO_EFFECTS, "first")}, {fit_effects_ctes(_RATINGS_WITH_EVENTS, CENTERED_RATING, 5, TWO_EFFECTS)}
SELECT effect, level::BIGINT AS id, coalesce(a.n, 0) AS n_old, b.n AS n_new, a.value AS value_old, b.value AS value_new
FROM ({levels(list(TWO_EFFECTS))}) b LEFT JOIN ({levels(list(TWO_EFFECTS), "first")}) a USING (effect, level)
"""

_NORMAL_PERCENTILES = ", ".join(
    f"({pct}, {NormalDist().inv_cdf(pct / 100):.17e})" for pct in range(1, 100)
)

NORMAL_QUANTILE_PLOTS = f"""
WITH samples AS (
SELECT subject, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, list(value ORDER BY value) AS sorted
FROM ({NORMALITY_SAMPLES}) GROUP BY subject HAVING n >= 8 AND sd >= 1e-9)
SELECT subject, cut / 100 AS p, n, sorted[(cut * n + 99) // 100] AS observed, mean + z * sd AS expected,
       (observed - expected) / sd AS departure
FROM samples, (VALUES {_NORMAL_PERCENTILES}) AS percentiles (cut, z)
"""
