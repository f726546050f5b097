"""Profile a development set and compare it with its validation set.

Ratings are pre-aggregated once into totals by user, movie and time. Nearly every report is derived from those totals.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    expr,
    grouping,
    isnotnull,
    when,
)

from starcast.functions.columns import MAX_RATING
from starcast.functions.text import release_year
from starcast.functions.time import (
    CALENDAR_FIELDS,
    MAX_TIMESTAMP_EXCLUSIVE,
    calendar_field,
)
from starcast.operators import genres, profile, rhythms, statistics
from starcast.operators.histograms import histogram, histogram_2d
from starcast.operators.joins import HotKeys, lookup, materialize_unless_small
from starcast.operators.profile import rollup_averages, rating_totals
from starcast.operators.rows import union_with_label
from starcast.sources.scratch import materialize, materialize_all, run_concurrently

AVERAGE_BINS = 50

_MOVIE_COLUMNS = ("movie_id", "title", "genres")

# Grouping by all of these fields at once would produce millions of rows, and no report needs more than one grain.
_TIME_FIELDS = ("rating", *CALENDAR_FIELDS)
_TIME_GRAINS = (("year", "rating"), ("month",), ("mday",), rhythms.WEEK_FIELDS)


def _with_calendar(df: DataFrame) -> DataFrame:
    ts = when(col("ts") < MAX_TIMESTAMP_EXCLUSIVE, col("ts"))
    return df.withColumns({name: calendar_field(name, ts) for name in CALENDAR_FIELDS})


def _time_totals(df: DataFrame) -> DataFrame:
    """Compute totals by ``role`` and ``dated`` at all ``_TIME_GRAINS`` in one pass. ``fields`` gives a row's grain."""
    common_keys = ("role", "dated")
    df = df.withColumn("dated", isnotnull("year"))
    grouped = df.groupingSets(
        [[*common_keys, *grain] for grain in _TIME_GRAINS], *common_keys, *_TIME_FIELDS
    )
    fields = array_compact(
        array(*(when(grouping(name) == 0, name) for name in _TIME_FIELDS))
    )
    return grouped.agg(
        count("*").alias("n"), F.sum("rating").alias("total"), fields.alias("fields")
    )


def _explode_sections(
    totals: DataFrame, sections: Mapping[str, Column], *extra_id_cols: str
) -> DataFrame:
    """Unpivot each row of totals into one row per ``section``, with its ``item`` cast to string."""
    value_cols = [item.cast("string").alias(name) for name, item in sections.items()]
    return totals.unpivot(
        ["role", "n", "total", *extra_id_cols], value_cols, "section", "item"
    )


@dataclass(frozen=True)
class StudyReview:
    """The development set, plus materialized totals for both sets by ``role`` and user, movie or time."""

    dev: DataFrame
    by_user: DataFrame
    by_movie: DataFrame
    by_time: DataFrame

    @classmethod
    def of(cls, dev: DataFrame, validation: DataFrame) -> "StudyReview":
        """Build a review from two materialized sets of complete ratings that include titles and genres."""
        ratings = _with_calendar(
            union_with_label("role", {"dev": dev, "validation": validation})
        )
        by_user = rating_totals(ratings, "role", "user_id")
        by_movie = rating_totals(ratings, "role", *_MOVIE_COLUMNS)
        return cls(
            _with_calendar(dev),
            *materialize_all(by_user, by_movie, _time_totals(ratings)),
        )

    def comparison(self) -> DataFrame:
        """Return ``section, item, n, n_dev, avg_dev, avg_validation`` per user, movie, genre, rating and period."""
        users = _explode_sections(self.by_user, {"user": col("user_id")})
        movie_sections = {
            "movie": col("movie_id"),
            "genres": col("genres"),
            "release_year": release_year(),
        }
        periods = _explode_sections(
            self.by_time, {name: col(name) for name in _TIME_FIELDS}, "fields"
        )
        periods = periods.filter("array_contains(fields, section)").drop("fields")
        items = users.unionByName(
            _explode_sections(self.by_movie, movie_sections)
        ).unionByName(periods)
        avg_exprs = (
            f"sum(total) FILTER (WHERE role = '{role}') / sum(n) FILTER (WHERE role = '{role}') AS avg_{role}"
            for role in ("dev", "validation")
        )
        agg_exprs = map(
            expr, ["sum(n) AS n", "sum(if(role = 'dev', n, 0)) AS n_dev", *avg_exprs]
        )
        return items.groupBy("section", "item").agg(*agg_exprs)

    def tables(self) -> dict[str, DataFrame]:
        """Return the reports for the development set only, keyed by table name."""
        report_groups = run_concurrently(
            self.dev.sparkSession, [self._overview, self._genres, self._calendar]
        )
        return {name: df for reports in report_groups for name, df in reports.items()}

    def _dev_by(self, field: str) -> DataFrame:
        """Return the development set's totals at the single grain that contains ``field``."""
        return self.by_time.filter("role = 'dev'").filter(
            array_contains("fields", field)
        )

    def _overview(self) -> dict[str, DataFrame]:
        user_totals, movie_totals = (
            totals.filter("role = 'dev'") for totals in (self.by_user, self.by_movie)
        )
        active_users = rollup_averages(user_totals, "user_id").filter(
            col("n") >= profile.ACTIVE_USER_THRESHOLD
        )
        averages = {
            "movie": rollup_averages(movie_totals, "movie_id"),
            "user": active_users,
        }
        subject_averages = materialize(
            union_with_label(
                "subject",
                {name: df.select("avg_rating") for name, df in averages.items()},
            )
        )
        return {
            "distinct": profile.count_distinct(self.dev, movie_totals),
            "measure": profile.rating_measures(self._dev_by("rating")),
            "average_histograms": histogram(
                subject_averages, "avg_rating", AVERAGE_BINS, ["subject"]
            ),
            "release_year": profile.release_year_averages(movie_totals),
            "titles_by_release_year": profile.titles_per_release_year(movie_totals),
        }

    def _genres(self) -> dict[str, DataFrame]:
        movie_totals = self.by_movie.filter("role = 'dev'")
        genre_index = materialize(genres.genre_index(movie_totals))
        indexed_ratings = lookup(
            self.dev, genre_index.select("genres", "genre_index"), "genres"
        )
        active_users = self.by_user.filter(
            expr("role = 'dev'") & (col("n") > profile.ACTIVE_USER_THRESHOLD)
        )
        n_top = count_if(col("rating") == MAX_RATING).alias("n_top")
        user_genre_counts = indexed_ratings.groupBy("user_id", "genre_index").agg(n_top)
        # Each user has at most one row per genre combination, so user_id has no hot keys.
        no_hot_users = HotKeys(user_genre_counts).knowing({"user_id": []})
        monthly_averages = profile.rating_averages(
            indexed_ratings, "month", "genre_index"
        )
        monthly_averages = materialize(
            monthly_averages.filter(col("avg_rating") >= genres.WELL_RATED_THRESHOLD)
        )
        active_user_counts = lookup(
            user_genre_counts,
            materialize_unless_small(active_users),
            "user_id",
            "left_semi",
            hot_keys=no_hot_users,
        )
        return {
            "top_genres": genres.top_genres(movie_totals),
            "genre_index": genre_index,
            "user_genre_heatmap": genres.user_heatmap(active_user_counts),
            "genre_month_heatmap": histogram_2d(
                monthly_averages, "month", "genre_index"
            ),
        }

    def _calendar(self) -> dict[str, DataFrame]:
        dated_totals = {
            field: self._dev_by(field).filter("dated") for field in CALENDAR_FIELDS
        }
        by_year, by_weekday_hour = materialize_all(
            rollup_averages(dated_totals["year"], "year"),
            rollup_averages(dated_totals["wday"], *rhythms.WEEK_FIELDS),
        )
        return {
            "year": by_year,
            "month": rollup_averages(dated_totals["month"], "month"),
            "day_of_month": rollup_averages(dated_totals["mday"], "mday"),
            "weekday_hour": by_weekday_hour,
            "rating_mix_by_year": rollup_averages(
                dated_totals["year"], "year", "rating"
            ).drop("avg_rating"),
            "year_correlations": statistics.correlation_matrix(
                by_year, ["year", "avg_rating", "n"]
            ),
            "weekday_hour_correlations": statistics.correlation_matrix(
                by_weekday_hour, [*rhythms.WEEK_FIELDS, "avg_rating", "n"]
            ),
            "weekday_hour_trends": rhythms.week_trends(by_weekday_hour),
            "normality_tests": rhythms.normality_by_grain(
                {"year": by_year, "weekday_hour": by_weekday_hour}
            ),
        }
