"""DuckDB SQL reference queries for the ``preparation`` jobs that involve no random sampling."""

from starcast.plans.shared_sql import (
    COMPLETE_ROWS,
    epoch_day_to_date_sql,
    complete_rows_sql,
    model_keys_sql,
    time_bin_sql,
)

_KNOWN_USER_AND_MOVIE = "user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)"

_LOG_FREQ_Z = f"""(
SELECT CASE WHEN min(n) < max(n) THEN (ln(day_count) - avg(ln(n))) / stddev_samp(ln(n)) END
FROM (SELECT count(*) AS n FROM {COMPLETE_ROWS} GROUP BY user_id, epoch_day)
)"""

DROP_COLD_START = f"SELECT * FROM probe_ratings WHERE {_KNOWN_USER_AND_MOVIE}"

REPAIR_HOLDOUT = f"""
SELECT *, 'dev' AS role FROM ratings UNION ALL SELECT *, if({_KNOWN_USER_AND_MOVIE}, 'validation', 'dev') FROM probe_ratings
"""

TIME_BINS = f"""
SELECT {epoch_day_to_date_sql("epoch_day")} AS day, bin, {epoch_day_to_date_sql("first_day + 70 * (bin - 1)")} AS bin_start,
       {epoch_day_to_date_sql("first_day + 70 * bin")} AS bin_end
FROM (SELECT DISTINCT epoch_day, min(epoch_day) OVER () AS first_day, {time_bin_sql()} AS bin FROM {COMPLETE_ROWS})
"""

STANDARDIZE_RATINGS = """
SELECT *,
       (rating - (SELECT avg(rating) FROM ratings)) / (SELECT nullif(stddev_samp(rating), 0) FROM ratings) AS rating_z
FROM (SELECT 'ratings' AS source, * FROM ratings UNION ALL SELECT 'probe_ratings', * FROM probe_ratings)
"""

MODEL_FEATURES = f"""
SELECT user_id, movie_id, rating, ts, genres, bin, day_count, z AS rating_z, {_LOG_FREQ_Z} AS log_freq_z FROM {model_keys_sql()}
"""

VALIDATION_FEATURES = f"""
SELECT user_id, movie_id, rating, ts, genres, seen.bin, day_count, z AS rating_z, {_LOG_FREQ_Z} AS log_freq_z
FROM {model_keys_sql(complete_rows_sql("probe_ratings"))} LEFT JOIN (SELECT DISTINCT epoch_day, bin FROM {model_keys_sql()}) seen USING (epoch_day)
"""

USER_DRIFT_FEATURE = f"""
SELECT user_id, epoch_day, count(*) AS n, mean_day,
       sign(epoch_day - mean_day) * pow(abs(epoch_day - mean_day), 0.4) AS drift
FROM (SELECT *, avg(epoch_day) OVER (PARTITION BY user_id) AS mean_day FROM {COMPLETE_ROWS}) GROUP BY ALL
"""
