"""DuckDB SQL reference queries for the ``genres`` jobs."""

from starcast.plans.shared_sql import (
    COMPLETE_ROWS,
    MOVIE_TAGS,
    N_TAGS,
    RATED_ROWS,
    heatmap_sql,
)

GENRE_INDEX = f"""
SELECT (row_number() OVER (ORDER BY first_tag NULLS LAST, n_tags, genres))::INT AS genre_index,
       genres, n_tags, first_tag,
       (dense_rank() OVER (ORDER BY first_tag NULLS LAST))::INT AS first_tag_id
FROM (SELECT DISTINCT genres, {N_TAGS} AS n_tags, string_split(genres, '|')[1] AS first_tag
      FROM ratings LEFT JOIN movies USING (movie_id))
"""

GENRE_FAMILIES = f"""
SELECT first_tag_id, first_tag, count(*) AS n, min(genre_index) AS min_index, max(genre_index) AS max_index
FROM ({GENRE_INDEX}) GROUP BY ALL
"""

TOP_GENRES = f"""
SELECT genres, count(*) AS n, avg(rating) AS avg_rating, {N_TAGS} AS n_tags
FROM {RATED_ROWS} LEFT JOIN movies USING (movie_id) GROUP BY genres ORDER BY n DESC, genres NULLS LAST LIMIT 5
"""

TOP_RATINGS_BY_TAG_COUNT = f"""
SELECT {N_TAGS} AS n_tags, count(*) AS n FROM ratings LEFT JOIN movies USING (movie_id) WHERE rating = 5 GROUP BY 1
"""

TAG_PROFILE = f"""
SELECT tag, count(DISTINCT movie_id) AS n_movies, count(*) AS n, avg(rating) AS avg_rating
FROM {RATED_ROWS} JOIN {MOVIE_TAGS} USING (movie_id) GROUP BY 1
"""

EXACT_TAG_AUDIENCE = f"""
SELECT tag, year, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM {COMPLETE_ROWS} JOIN {MOVIE_TAGS} USING (movie_id) GROUP BY GROUPING SETS ((tag, year), (tag))
"""

_ACTIVE_USER_ROWS = f"""(
SELECT user_id, rating, genre_index
FROM ratings LEFT JOIN movies m USING (movie_id) JOIN ({GENRE_INDEX}) i ON m.genres IS NOT DISTINCT FROM i.genres
QUALIFY count(*) OVER (PARTITION BY user_id) > 100
)"""

USER_GENRE_COUNTS = (
    f"SELECT user_id, genre_index, count(*) AS n FROM {_ACTIVE_USER_ROWS} GROUP BY ALL"
)

USER_GENRE_TOP_COUNTS = f"SELECT user_id, genre_index, count(*) AS n FROM {_ACTIVE_USER_ROWS} WHERE rating = 5 GROUP BY ALL"

_USER_GENRE_POINTS = f"""
SELECT 'all' AS panel, genre_index AS x, user_id AS y FROM ({USER_GENRE_COUNTS})
UNION ALL SELECT 'five_star', genre_index, user_id FROM ({USER_GENRE_TOP_COUNTS})
"""

USER_GENRE_HEATMAP = (
    f"SELECT * EXCLUDE (x_lower, y_lower) FROM ({heatmap_sql(_USER_GENRE_POINTS, 120)})"
)

GENRES_BY_MONTH = f"""
SELECT month, genre_index, count(*) AS n, avg(rating) AS avg_rating
FROM {COMPLETE_ROWS} r JOIN ({GENRE_INDEX}) i ON r.genres IS NOT DISTINCT FROM i.genres GROUP BY ALL HAVING avg(rating) >= 3
"""

_GENRE_MONTH_POINTS = (
    f"SELECT 1 AS panel, month AS x, genre_index AS y FROM ({GENRES_BY_MONTH})"
)

GENRE_MONTH_HEATMAP = f"SELECT * EXCLUDE (panel, x_lower, y_lower) FROM ({heatmap_sql(_GENRE_MONTH_POINTS, 30)})"
