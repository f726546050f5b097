"""Model features: rating days, time bins, daily frequency, z-scores and drift.

A *user-day* groups one user's ratings by nearest UTC midnight. Time and frequency features are computed once per
user-day and then joined to the ratings. The functions expect rows with a non-null rating and timestamp.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    ln,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starcast.functions.columns import ColumnOrName, as_column, double, sample_stddev
from starcast.functions.time import (
    BIN_DAYS,
    MAX_BINS,
    day_to_date,
    nearest_epoch_day,
    time_bin,
    time_deviation,
)
from starcast.operators.joins import HotKeys, lookup, materialize_unless_small
from starcast.operators.profile import with_genres
from starcast.sources.editions import Edition
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df

USER_DAY_KEY = ("user_id", "epoch_day")
FEATURE_COLUMNS = ("genres", "bin", "day_count", "rating_z", "log_freq_z")

# Sentinel that never occurs in training, so models have no effect for it. Null is taken by days past the last bin.
UNSEEN_BIN = 0

UnseenDays = Literal["null", "flag", "compute"]


@dataclass(frozen=True)
class Scaler:
    """The count, mean and sample standard deviation of a column."""

    n: int
    mean: float | None
    sd: float | None

    @staticmethod
    def aggregate(column: ColumnOrName) -> Column:
        """Return the three statistics as one struct, so a scaler can be fitted alongside other aggregates."""
        return struct(count(column), avg(column), sample_stddev(column))

    @classmethod
    def fit(cls, df: DataFrame, column: ColumnOrName = "rating") -> "Scaler":
        """Fit a scaler on the non-null values of a column."""
        return cls(*df.agg(cls.aggregate(column)).first()[0])

    def scale(self, difference: ColumnOrName) -> Column:
        """Express a difference, such as an effect or an error, in standard deviations; null if ``sd`` is 0 or null."""
        return try_divide(difference, double(self.sd))

    def z_score(self, column: ColumnOrName) -> Column:
        """Return a value's distance from the mean in standard deviations; null if ``sd`` is 0 or null."""
        return self.scale(as_column(column) - double(self.mean))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a single-row DataFrame."""
        return create_local_df(
            spark, [astuple(self)], "n bigint, mean double, sd double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler serialized by ``to_table``."""
        return cls(*table.first())


def standardize(
    df: DataFrame, column: str = "rating", scaler: Scaler | None = None
) -> DataFrame:
    """Add ``<column>_z`` using ``scaler``, which is fitted on ``df`` if not given."""
    return df.withColumn(
        f"{column}_z", (scaler or Scaler.fit(df, column)).z_score(column)
    )


def with_rating_day(ratings: DataFrame) -> DataFrame:
    """Add ``epoch_day``, the rating's timestamp rounded to the nearest UTC midnight, in days since the epoch."""
    return ratings.withColumn("epoch_day", nearest_epoch_day())


def fit_scaler_and_first_day(ratings: DataFrame) -> tuple[Scaler, int | None]:
    """Compute the rating scaler and the earliest rating day in a single scan."""
    stats, first_day = ratings.agg(
        Scaler.aggregate("rating"), nearest_epoch_day(F.min("ts"))
    ).first()
    return Scaler(*stats), first_day


def user_days(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and day: ``user_id, epoch_day, day_count``."""
    return (
        with_rating_day(ratings)
        .groupBy(*USER_DAY_KEY)
        .agg(count("*").alias("day_count"))
    )


def daily_activity(ratings: DataFrame) -> DataFrame:
    """Return each user-day's count, log count and log-count z-score: ``user_id, day, n, log_freq, log_freq_z``."""
    days = materialize(user_days(ratings)).withColumnRenamed("day_count", "n")
    activity = days.select(
        "user_id", day_to_date("epoch_day").alias("day"), "n", ln("n").alias("log_freq")
    )
    return standardize(activity, "log_freq")


def daily_activity_summary(ratings: DataFrame) -> DataFrame:
    """Summarize the user-days in a single row: ``n_user_days, mean_count, mean_log, sd_log, min_log``."""
    log_count = ln("day_count")
    return user_days(ratings).agg(
        count("*").alias("n_user_days"),
        avg("day_count").alias("mean_count"),
        avg(log_count).alias("mean_log"),
        sample_stddev(log_count).alias("sd_log"),
        F.min(log_count).alias("min_log"),
    )


def with_drift(days: DataFrame) -> DataFrame:
    """Add each user's ``mean_day``, weighted by the rating count ``n``, and each user-day's ``drift`` from it.

    The window runs over user-days rather than ratings, so the date range bounds its size even for very active users.
    """
    user_window = Window.partitionBy("user_id")
    mean_day = F.sum(col("epoch_day") * col("n")).over(user_window) / F.sum("n").over(
        user_window
    )
    return days.withColumn("mean_day", mean_day).withColumn(
        "drift", time_deviation(expr("epoch_day - mean_day"))
    )


def time_bins(
    days: DataFrame,
    width: int = BIN_DAYS,
    max_bins: int | None = MAX_BINS,
    first_day: int | None = None,
) -> DataFrame:
    """Build the day-to-bin table for every ``epoch_day`` in ``days``: ``epoch_day, day, bin, bin_start, bin_end``.

    Bins start at ``first_day``, which defaults to the earliest day.
    """
    distinct_days = days.select("epoch_day").distinct()
    origin = (
        distinct_days.agg(F.min("epoch_day")).scalar()
        if first_day is None
        else lit(first_day)
    )
    bin_start = col("origin") + (col("bin") - 1) * width
    return (
        distinct_days.withColumn("origin", origin)
        .withColumn("bin", time_bin("epoch_day", col("origin"), width, max_bins))
        .select(
            "epoch_day",
            day_to_date("epoch_day").alias("day"),
            "bin",
            day_to_date(bin_start).alias("bin_start"),
            day_to_date(bin_start + width).alias("bin_end"),
        )
    )


def with_time_bin(
    days: DataFrame, bins: DataFrame, unseen: UnseenDays = "null"
) -> DataFrame:
    """Add ``bin`` by looking up each ``epoch_day`` in a ``time_bins`` table.

    Days missing from the table get null by default, or ``UNSEEN_BIN`` with ``unseen="flag"``. With
    ``unseen="compute"`` they get their standard ten-week bin, and days before the first day get bin 1.
    """
    first_day = bins.agg(F.min("epoch_day")).scalar()
    fallbacks = {
        "null": lit(None),
        "flag": lit(UNSEEN_BIN),
        "compute": time_bin(greatest("epoch_day", first_day), first_day),
    }
    if unseen not in fallbacks:
        raise ValueError(f"unseen must be one of {sorted(fallbacks)}")
    joined = lookup(
        days,
        materialize_unless_small(
            bins.select("epoch_day", "bin", lit(True).alias("_seen"))
        ),
        "epoch_day",
    )
    return joined.withColumn(
        "bin", when(col("_seen"), col("bin")).otherwise(fallbacks[unseen])
    ).drop("_seen")


def with_model_keys(
    ratings: DataFrame,
    movies: DataFrame | None,
    bins: DataFrame,
    days: DataFrame | None = None,
    unseen: UnseenDays = "null",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``genres``, ``bin`` and ``day_count``, the join keys for a model's effects.

    Daily counts are computed from ``ratings`` unless ``days``, a materialized ``user_days`` table, is given.
    ``movies`` may be None if the ratings already have genres.
    """
    days = materialize_unless_small(user_days(ratings)) if days is None else days
    dated = with_rating_day(ratings)
    hot_keys = hot_keys or HotKeys(dated, "movie_id", USER_DAY_KEY)
    binned_days = with_time_bin(days, bins, unseen)
    # Join genres last to avoid shuffling the genre strings with every rating.
    binned = lookup(
        dated, binned_days, USER_DAY_KEY, sized_like=days, hot_keys=hot_keys
    )
    if movies is None:
        return binned.drop("epoch_day")
    enriched = with_genres(binned.drop("epoch_day"), movies, hot_keys)
    return enriched.select(
        *dated.drop("epoch_day").columns,
        "genres",
        *binned_days.drop(*USER_DAY_KEY).columns,
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Feature state fitted on a development set: its user-days, its day-to-bin table and two scalers.

    The user-days apply only to the development set itself, so a saved feature space may omit them.
    """

    days: DataFrame | None
    bins: DataFrame
    rating: Scaler
    frequency: Scaler

    @classmethod
    def fit(
        cls, ratings: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
    ) -> "FeatureSpace":
        """Fit in a single pass over ``ratings``, materializing the user-days with ``store``.

        The frequency scaler weights all user-days equally, regardless of their rating counts.
        """
        rating, n = col("rating"), F.sum("day_count")
        rating_aggs = {
            "total": F.sum(rating),
            "squares": F.sum(rating**2),
            "low": F.min(rating),
            "high": F.max(rating),
        }
        daily_aggs = [
            count("*").alias("day_count"),
            *(agg.alias(name) for name, agg in rating_aggs.items()),
        ]
        days = with_rating_day(ratings).groupBy(*USER_DAY_KEY).agg(*daily_aggs)
        variance = try_divide(F.sum("squares") - F.sum("total") ** 2 / n, n - 1)
        stddev = when(F.min("low") < F.max("high"), sqrt(F.abs(variance))).when(
            n > 1, 0.0
        )
        scaler_aggs = struct(
            zeroifnull(n), F.sum("total") / n, stddev
        ), Scaler.aggregate(ln("day_count"))
        days, (rating_stats, frequency_stats, first_day) = store_and_observe(
            days, [*scaler_aggs, F.min("epoch_day")], store
        )
        bins = materialize(time_bins(days, first_day=first_day))
        return cls(
            days.drop(*rating_aggs),
            bins,
            Scaler(*rating_stats),
            Scaler(*frequency_stats),
        )

    @cached_property
    def hot_days(self) -> HotKeys:
        """The development set's hot user-days, detected from the daily counts without rescanning the ratings."""
        return HotKeys(self.days, weight="day_count")

    def development_features(
        self,
        ratings: DataFrame,
        movies: DataFrame | None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add ``FEATURE_COLUMNS`` to the development set or any subset of it."""
        hot_keys = hot_keys and hot_keys.asking(self.hot_days, USER_DAY_KEY)
        keyed = with_model_keys(
            ratings, movies, self.bins, self.days, hot_keys=hot_keys
        )
        return self._with_z_scores(keyed, self.rating)

    def validation_features(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        scaler: Scaler | None = None,
        unseen: UnseenDays = "null",
    ) -> DataFrame:
        """Add ``FEATURE_COLUMNS`` to held-out ratings, using the development set's bins and frequency scaler.

        Daily counts come from ``ratings`` alone, so a small hold-out has smaller counts than the development set.
        The ratings are also standardized by their own mean and standard deviation unless a ``scaler`` is given.
        """
        keyed = with_model_keys(ratings, movies, self.bins, unseen=unseen)
        return self._with_z_scores(keyed, scaler or Scaler.fit(ratings))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables needed for scoring, keyed by name."""
        spark = self.bins.sparkSession
        return {
            "time_bins": self.bins,
            "rating_scaler": self.rating.to_table(spark),
            "frequency_scaler": self.frequency.to_table(spark),
        }

    @classmethod
    def load(cls, edition: Edition) -> "FeatureSpace":
        """Load a feature space from the ``tables`` saved in an edition, including ``user_days`` if present."""
        scalers = (
            Scaler.from_table(edition.read(name))
            for name in ("rating_scaler", "frequency_scaler")
        )
        days = (
            edition.read("user_days").select(*USER_DAY_KEY, "day_count")
            if "user_days" in edition.schemas
            else None
        )
        return cls(days, edition.read("time_bins"), *scalers)

    def _with_z_scores(self, df: DataFrame, rating_scaler: Scaler) -> DataFrame:
        return df.withColumns(
            {
                "rating_z": rating_scaler.z_score("rating"),
                "log_freq_z": self.frequency.z_score(ln("day_count")),
            }
        )
