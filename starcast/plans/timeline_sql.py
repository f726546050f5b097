"""DuckDB SQL reference queries for the ``timeline`` jobs."""

from starcast.plans.shared_sql import (
    COMPLETE_ROWS,
    RELEASE_YEAR,
    RATED_ROWS,
    epoch_day_to_date_sql,
    complete_rows_sql,
    heatmap_sql,
)


def _averages_sql(group_keys: str, relation: str = COMPLETE_ROWS) -> str:
    return f"SELECT {group_keys}, count(*) AS n, avg(rating) AS avg_rating FROM {relation} GROUP BY ALL"


def _single_heatmap_sql(x: str, y: str, relation: str, discrete_x: bool) -> str:
    points_query = f"SELECT 1 AS panel, {x} AS x, {y} AS y FROM {relation}"
    return (
        f"SELECT * EXCLUDE (panel) FROM ({heatmap_sql(points_query, 30, discrete_x)})"
    )


def _activity_summary_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS n_user_days, avg(n) AS mean_count, avg(ln(n)) AS mean_log,
       stddev_samp(ln(n)) AS sd_log, min(ln(n)) AS min_log
FROM (SELECT count(*) AS n FROM {complete_rows_sql(table)} GROUP BY user_id, epoch_day)
"""


RATING_CALENDAR = """
SELECT *, year(time)::INT AS year, month(time)::INT AS month, day(time)::INT AS mday,
       (dayofweek(time) + 1)::INT AS wday, hour(time)::INT AS hour
FROM (SELECT *, make_timestamp(ts * 1000000) AS time FROM ratings)
"""

RATINGS_BY_YEAR = _averages_sql("year")
RATINGS_BY_MONTH = _averages_sql("month")
RATINGS_BY_DAY_OF_MONTH = _averages_sql("mday")
RATINGS_BY_WEEKDAY_HOUR = _averages_sql("wday, hour")
RATINGS_BY_RELEASE_YEAR = _averages_sql(
    f"{RELEASE_YEAR} AS release_year", f"{RATED_ROWS} LEFT JOIN movies USING (movie_id)"
)
RATINGS_BY_HOUR = f"SELECT hour, count(*) AS n FROM {COMPLETE_ROWS} GROUP BY ALL"
RATING_MIX_BY_YEAR = (
    f"SELECT year, rating, count(*) AS n FROM {COMPLETE_ROWS} GROUP BY ALL"
)

YEAR_RATING_HEATMAP = _single_heatmap_sql(
    "year", "rating", COMPLETE_ROWS, discrete_x=False
)
MONTH_AVERAGE_HEATMAP = _single_heatmap_sql(
    "month", "avg_rating", f"({RATINGS_BY_MONTH})", discrete_x=True
)
DAY_OF_MONTH_AVERAGE_HEATMAP = _single_heatmap_sql(
    "mday", "avg_rating", f"({RATINGS_BY_DAY_OF_MONTH})", discrete_x=True
)

TITLES_BY_RELEASE_YEAR = f"""
SELECT {RELEASE_YEAR} AS release_year, count(*) AS n
FROM (SELECT DISTINCT title FROM ratings LEFT JOIN movies USING (movie_id)) GROUP BY 1
"""

USER_DAILY_ACTIVITY = f"""
SELECT *, CASE WHEN min(n) OVER () < max(n) OVER ()
               THEN (log_freq - avg(log_freq) OVER ()) / stddev_samp(log_freq) OVER () END AS log_freq_z
FROM (SELECT user_id, {epoch_day_to_date_sql("epoch_day")} AS day, count(*) AS n, ln(count(*)) AS log_freq
      FROM {COMPLETE_ROWS} GROUP BY ALL)
"""

DAILY_ACTIVITY_SUMMARY = f"{_activity_summary_sql('ratings')} UNION ALL {_activity_summary_sql('probe_ratings')}"
