"""DuckDB SQL reference queries for the ``recommendations`` jobs."""

from starcast.plans.shared_sql import MOVIE_TAGS, RATED_ROWS

TOP_MOVIES_BY_TAG = f"""
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY score DESC, movie_id))::INT AS rank, movie_id, title, n, score
FROM (SELECT movie_id, count(*) AS n, (sum(rating) + 5 * (SELECT avg(rating) FROM ratings)) / (count(*) + 5) AS score
      FROM {RATED_ROWS} GROUP BY 1)
JOIN {MOVIE_TAGS} USING (movie_id) JOIN movies USING (movie_id) QUALIFY rank <= 10
"""

# For a user with n ratings, the top n + 10 movies always include ten unrated ones, provided that many exist.
RECOMMEND_TOP_MOVIES = f"""
WITH train AS (SELECT *, avg(rating) OVER () AS mu FROM {RATED_ROWS}),
chart AS (SELECT *, row_number() OVER (ORDER BY movie_effect DESC, movie_id) AS place
          FROM (SELECT movie_id, (sum(rating) - count(*) * mu) / (count(*) + 5) AS movie_effect
                FROM train GROUP BY movie_id, mu)),
reach AS (SELECT user_id, mu + sum(rating - mu - movie_effect) / (count(*) + 5) AS base,
                 unnest(generate_series(1, count(*) + 10)) AS place
          FROM train JOIN (SELECT movie_id, movie_effect FROM chart) USING (movie_id) GROUP BY user_id, mu)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank, movie_id,
       base + movie_effect AS score
FROM reach JOIN chart USING (place) ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 10
"""

RECOMMENDATION_LIST_QUALITY = f"""
WITH train AS {RATED_ROWS},
totals AS (SELECT movie_id, count(*) AS n, sum(rating) AS total, sum(n) OVER () AS n_all,
                  sum(total) OVER () AS total_all FROM train GROUP BY 1),
methods AS (SELECT unnest(['plain', 'regularised', 'popular']) AS method),
chart AS (SELECT method, movie_id, row_number() OVER (PARTITION BY method ORDER BY CASE method
                     WHEN 'plain' THEN total / n WHEN 'popular' THEN n
                     ELSE (total * n_all + 5 * total_all) / (n + 5) END DESC, movie_id) AS place
          FROM totals, methods),
reach AS (SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM train GROUP BY 1),
lists AS (SELECT method, user_id, movie_id, row_number() OVER (PARTITION BY method, user_id ORDER BY place) AS rank
          FROM reach JOIN chart USING (place) ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 10),
favourites AS (SELECT DISTINCT user_id, movie_id FROM probe_ratings ANTI JOIN train USING (user_id, movie_id)
               WHERE rating = 5 AND user_id IN (SELECT user_id FROM train)),
judged AS (SELECT method, user_id, count(*) AS wanted, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
           FROM (FROM favourites, methods) LEFT JOIN lists USING (method, user_id, movie_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies,
       avg(hits / 10) AS precision, avg(hits / wanted) AS recall,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(10, wanted))])) AS ndcg
FROM methods LEFT JOIN judged USING (method) GROUP BY methods.method
"""

# All candidate pairs for ``similar_movies``. Similarities that differ only by rounding error can rank in either order.
MOVIE_SIMILARITIES = f"""
WITH deviations AS (SELECT user_id, movie_id, round(avg(rating) - avg(avg(rating)) OVER (PARTITION BY user_id), 13) AS d
                    FROM {RATED_ROWS} GROUP BY user_id, movie_id),
units AS (SELECT user_id, movie_id, d / nullif(sqrt(sum(d * d) OVER (PARTITION BY movie_id)), 0) AS u FROM deviations)
SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common, sum(a.u * b.u) AS similarity
FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
GROUP BY ALL HAVING n_common >= 5 AND similarity IS NOT NULL
"""
