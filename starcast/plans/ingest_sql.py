"""DuckDB SQL reference queries for the ``ingest`` jobs."""

from starcast.plans.shared_sql import RELEASE_YEAR

PARSE_RATING_LINES = r"""
WITH split AS (SELECT line_no, list_transform(string_split(line, '::'), lambda f: trim(f, ' ')) AS f FROM rating_lines),
judged AS (
SELECT *, CASE
    WHEN len(f) != 4 THEN 'fields'
    WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
              AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{1,18}')) THEN 'number'
    WHEN try_cast(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'range' END AS problem
FROM split)
SELECT line_no, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id, good[3]::DOUBLE AS rating,
       good[4]::BIGINT AS ts, problem
FROM (SELECT *, CASE WHEN problem IS NULL THEN f END AS good FROM judged)
"""

PARSE_MOVIE_LINES = f"""
SELECT *, {RELEASE_YEAR} AS release_year FROM (
SELECT line_no, CASE WHEN regexp_full_match(f[1], ' *[0-9]{{1,18}} *') THEN trim(f[1])::BIGINT END AS movie_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines))
"""

DELIVERED_RATINGS = f"""
WITH catalogue AS (
SELECT * FROM ({PARSE_MOVIE_LINES})
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY (title = '')::INT + (genres = '')::INT, title, genres) = 1)
SELECT user_id, movie_id, rating, ts, title, genres
FROM ({PARSE_RATING_LINES}) LEFT JOIN catalogue USING (movie_id) WHERE problem IS NULL
"""

ENRICH_RATINGS = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"

RATING_INPUT_AUDIT = f"""
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'exact_copies', (SELECT count(*) FROM ratings) - count(*) FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'repeated_pairs', count(*) FROM (SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unrated_movies', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'undated_titles', count(*) FROM movies WHERE {RELEASE_YEAR} IS NULL
"""

MERGE_RATING_FEED = """
WITH held AS (
SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
incoming AS (
SELECT * FROM rating_feed WHERE rating IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT user_id, movie_id, if(h.ts IS NULL OR i.ts >= h.ts, i.rating, h.rating) AS rating, greatest(h.ts, i.ts) AS ts,
       CASE WHEN h.ts IS NULL THEN 'inserted' WHEN i.ts >= h.ts THEN 'updated' ELSE 'kept' END AS action
FROM held h FULL JOIN incoming i USING (user_id, movie_id)
"""

PUBLISH_MOVIE_SUMMARY = """
SELECT unnest(['parquet', 'csv']) AS format, * FROM (
SELECT movie_id, title, genres, count(rating) AS n, avg(rating) AS avg_rating
FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY ALL)
"""
