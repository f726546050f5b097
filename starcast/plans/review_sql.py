"""DuckDB SQL reference queries for the ``review`` jobs."""

from starcast.plans.shared_sql import (
    COMPLETE_ROWS,
    RELEASE_YEAR,
    RATED_ROWS,
    histogram_sql,
    model_keys_sql,
)


def _distinct_counts_sql(relation: str) -> str:
    item_columns = {
        "users": "user_id",
        "movies": "movie_id",
        "genres": "genres",
        "timestamps": "ts",
    }
    return "\nUNION ALL ".join(
        f"SELECT '{item}' AS item, count(*) AS n FROM (SELECT DISTINCT {column} FROM {relation})"
        for item, column in item_columns.items()
    )


def _rating_measures_sql(relation: str) -> str:
    return f"""
SELECT unnest(['mean', 'median', 'skewness']) AS measure, count(*) AS n,
       unnest([avg(rating), median(rating),
               avg(pow(rating - mean, 3)) / nullif(pow(stddev_samp(rating), 3), 0)]) AS value
FROM (SELECT rating, avg(rating) OVER () AS mean FROM {relation})
"""


DISTINCT_COUNTS = _distinct_counts_sql("ratings LEFT JOIN movies USING (movie_id)")

_LOG_AND_FEED = "(SELECT user_id, movie_id, ts FROM ratings UNION ALL SELECT user_id, movie_id, ts FROM rating_feed)"

MERGED_DISTINCT_COUNTS = _distinct_counts_sql(
    f"{_LOG_AND_FEED} LEFT JOIN movies USING (movie_id)"
)

AUDIENCE_BY_YEAR = f"""
WITH seen AS (SELECT DISTINCT year(make_timestamp(ts * 1000000))::INT AS year, unnest(['users', 'movies']) AS item,
                     unnest([user_id, movie_id]) AS id
              FROM {_LOG_AND_FEED} WHERE ts IS NOT NULL),
history AS (SELECT *, lag(year) OVER (PARTITION BY item, id ORDER BY year) AS last_seen FROM seen)
SELECT year, item, count(*) AS n, count(*) FILTER (last_seen IS NULL) AS n_new,
       count(*) FILTER (last_seen = year - 1) AS n_returning,
       (SELECT count(DISTINCT id) FROM seen WHERE seen.item = history.item AND seen.year <= history.year) AS n_so_far
FROM history GROUP BY year, item
"""

RATING_MEASURES = _rating_measures_sql(RATED_ROWS)

DATASET_REVIEW_REPORT = f"""
WITH r AS {COMPLETE_ROWS}
SELECT 'distinct' AS section, item, n, NULL::DOUBLE AS value FROM ({_distinct_counts_sql("r")})
UNION ALL SELECT 'measure', * FROM ({_rating_measures_sql("r")})
UNION ALL SELECT 'year', year::VARCHAR, count(*), avg(rating) FROM r GROUP BY 2
UNION ALL SELECT 'month', month::VARCHAR, count(*), avg(rating) FROM r GROUP BY 2
UNION ALL SELECT 'release_year', {RELEASE_YEAR}::VARCHAR, count(*), avg(rating) FROM r GROUP BY 2
UNION ALL (SELECT 'top_genres', genres, count(*), avg(rating) FROM r GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 5)
"""

MOVIE_AVERAGES = f"SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM {RATED_ROWS} GROUP BY 1"

ACTIVE_USER_AVERAGES = f"""
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM {RATED_ROWS} GROUP BY 1 HAVING count(*) >= 100
"""

SUBJECT_AVERAGES = f"""
SELECT 'movie' AS subject, avg_rating AS x FROM ({MOVIE_AVERAGES})
UNION ALL SELECT 'user', avg_rating FROM ({ACTIVE_USER_AVERAGES})
"""

AVERAGE_RATING_HISTOGRAMS = histogram_sql(SUBJECT_AVERAGES, "subject", 50)

AVERAGE_RATING_MARKERS = f"""
SELECT subject, count(*) AS n, avg(x) AS mean, median(x) AS median FROM ({SUBJECT_AVERAGES}) GROUP BY 1
"""

SUPPORTED_AVERAGES = f"""
WITH r AS {model_keys_sql()}
SELECT 'bin' AS factor, bin::VARCHAR AS level, count(*) AS n, avg(rating) AS avg_rating FROM r GROUP BY 2 HAVING n >= 50
UNION ALL SELECT 'user', user_id::VARCHAR, count(*), avg(rating) FROM r GROUP BY 2 HAVING count(*) >= 100
UNION ALL SELECT 'frequency', day_count::VARCHAR, count(*), avg(rating) FROM r GROUP BY 2 HAVING count(*) >= 5
UNION ALL SELECT 'genres', genres, count(*), avg(rating) FROM r GROUP BY 2 HAVING count(*) >= 1000
"""

SUPPORTED_AVERAGE_HISTOGRAMS = histogram_sql(
    f"SELECT factor, avg_rating AS x FROM ({SUPPORTED_AVERAGES})", "factor", 30
)
