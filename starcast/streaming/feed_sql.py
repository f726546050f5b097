"""DuckDB reference queries for the expected contents of the ``feed`` tables once all events are processed."""

from starcast.plans.shared_sql import (
    CENTERED_RATING,
    RATED_ROWS,
    TWO_EFFECTS,
    epoch_day_to_date_sql,
    complete_rows_sql,
    fit_effects_ctes,
    with_effects,
)

_EVENTS = "(SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"

STREAM_MOVIE_AVERAGES = f"SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM {_EVENTS} GROUP BY 1"

STREAM_USER_DAY_COUNTS = f"""
SELECT user_id, {epoch_day_to_date_sql("epoch_day")} AS day, count(*) AS n, ln(count(*)) AS log_freq
FROM {complete_rows_sql(_EVENTS)} GROUP BY ALL
"""

STREAM_GENRE_MONTHS = f"""
SELECT year, month, genres, count(*) AS n, avg(rating) AS avg_rating FROM {complete_rows_sql(_EVENTS)} GROUP BY ALL
"""

STREAM_LATEST_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, event_id FROM {_EVENTS} WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1
"""

STREAM_PREDICTION_ERROR = f"""
WITH {fit_effects_ctes(RATED_ROWS, CENTERED_RATING, 5, TWO_EFFECTS)},
errors AS (SELECT received_at, rating - (SELECT avg(rating) FROM fit_0) - movie_effect - user_effect AS miss
           FROM {with_effects(_EVENTS, TWO_EFFECTS)})
SELECT {epoch_day_to_date_sql("floor(epoch(received_at) / 86400)")} AS day, count(*) AS n_total, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse_stars
FROM errors GROUP BY 1
"""
