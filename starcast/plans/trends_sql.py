"""DuckDB SQL reference queries for the ``trends`` jobs that do not need a probability distribution function."""

from itertools import product

from starcast.plans.shared_sql import COMPLETE_ROWS
from starcast.plans.timeline_sql import RATINGS_BY_WEEKDAY_HOUR, RATINGS_BY_YEAR


def _safe_corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _correlation_matrix_sql(query: str, columns: list[str]) -> str:
    pair_queries = (
        f"SELECT '{x}' AS x, '{y}' AS y, {_safe_corr_sql(x, y)} AS r FROM c"
        for x, y in product(columns, columns)
    )
    return f"WITH c AS ({query}) {' UNION ALL '.join(pair_queries)}"


YEAR_RATING_CORRELATION = f"""
SELECT count(*) AS n_years, {_safe_corr_sql("year", "avg_rating")} AS r FROM ({RATINGS_BY_YEAR})
"""

POPULARITY_RATING_CORRELATION = "UNION ALL".join(
    f"""
SELECT '{grain}' AS grain, count(*) AS n_groups, {_safe_corr_sql("n", "mean")} AS r
FROM (SELECT count(*) AS n, avg(rating) AS mean FROM {COMPLETE_ROWS} GROUP BY {key})
"""
    for grain, key in {
        "movie": "movie_id",
        "genres": "genres",
        "month": "month",
    }.items()
)

YEAR_CORRELATIONS = _correlation_matrix_sql(
    RATINGS_BY_YEAR, ["year", "avg_rating", "n"]
)

WEEKDAY_HOUR_CORRELATIONS = _correlation_matrix_sql(
    RATINGS_BY_WEEKDAY_HOUR, ["wday", "hour", "avg_rating", "n"]
)
