"""The full recommender, with effects for movie, time bin, user, daily frequency and genre combination.

``bias.fit_effects`` could fit it from a feature table in five passes and ten joins. But the three middle effects
are constant within a user-day, so here they are fitted on that much smaller table. Ratings are joined once to their
movie's effect and genres, then cached in compressed buckets by user-day. The user-day table stays partitioned by user.
"""

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, when, zeroifnull

from starcast.functions.columns import double
from starcast.functions.time import time_bin
from starcast.models.bias import DEFAULT_LAMBDA, BiasModel, BiasModels, Residuals
from starcast.operators.features import (
    USER_DAY_KEY,
    FeatureSpace,
    Scaler,
    UnseenDays,
    fit_scaler_and_first_day,
    time_bins,
    user_days,
    with_rating_day,
    with_time_bin,
)
from starcast.operators.joins import (
    BucketPartitioner,
    HotKeys,
    RepeatedLookups,
    lookup,
    lookup_with_partial_broadcast,
    get_shuffle_partitions,
)
from starcast.operators.lots import ROWS_PER_BUCKET, Lots, get_bucket_count
from starcast.operators.profile import encode_genres, rating_totals, with_genres
from starcast.sources.editions import Edition
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize, materialize_all

# Pickle the per-bucket functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USER_DAY_KEYS = ("bin", "user_id", "day_count")

# Movie and user-day tables are not skewed: a movie has one row per listing, and a user at most one per calendar day.
_NO_HOT_KEYS = {"movie_id": [], "user_id": []}


def _aggregate_bucket_residuals(
    bucket: pa.Table, keys: Sequence[str], mu: float | None, lams: Sequence[float]
) -> pa.Table:
    """Sum the rating residuals by ``keys``, returning ``keys, n`` and one ``sum_<i>`` per ``lam``.

    Subtracts the movie effect, derived from ``movie_n`` and ``movie_total``, and the effect ``value_<i>`` if present.
    """
    deviation = pc.subtract(
        bucket["movie_total"],
        pc.multiply(bucket["movie_n"], pa.scalar(mu, pa.float64())),
    )
    residual_table = bucket.select(keys)
    sum_cols = [f"sum_{i}" for i in range(len(lams))]
    for i, lam in enumerate(lams):
        residual = pc.subtract(
            bucket["rating"],
            pc.divide(deviation, pc.add(bucket["movie_n"], float(lam))),
        )
        if f"value_{i}" in bucket.column_names:
            residual = pc.subtract(residual, bucket[f"value_{i}"])
        residual_table = residual_table.append_column(sum_cols[i], residual)
    sums = residual_table.group_by(keys, use_threads=False).aggregate(
        [([], "count_all"), *((name, "sum") for name in sum_cols)]
    )
    return sums.select(
        [*keys, "count_all", *(f"{name}_sum" for name in sum_cols)]
    ).rename_columns([*keys, "n", *sum_cols])


def _residual_sums_schema(keys_df: DataFrame, lams: Sequence[float]) -> str:
    return ", ".join(
        [
            *map(" ".join, keys_df.dtypes),
            "n bigint",
            *(f"sum_{i} double" for i in range(len(lams))),
        ]
    )


def _fit(
    ratings: DataFrame,
    movies: DataFrame,
    lams: Sequence[float],
    add_day_features: Callable[[DataFrame], DataFrame],
) -> tuple[BiasModels, DataFrame]:
    """Return the models and a materialized table of the distinct ``epoch_day`` values with ratings.

    ``add_day_features`` adds ``bin`` and ``day_count``. Each rating carries its movie's count and total, which
    determine the movie effect for any ``lam``, and an integer code in place of the genres string.
    """
    dated_ratings = with_rating_day(ratings).select(
        "movie_id", *USER_DAY_KEY, col("rating").cast("double")
    )
    totals, (n, mu) = store_and_observe(
        rating_totals(dated_ratings, "movie_id"),
        ["zeroifnull(sum(n))", "sum(total) / sum(n)"],
    )
    residuals = Residuals.of_totals(totals, mu, lams)
    n_buckets = get_bucket_count(dated_ratings, n)
    hot_movies = HotKeys(totals, unique="movie_id", weight="n", most=ROWS_PER_BUCKET)
    movie_partitioner = BucketPartitioner(
        ["movie_id"], hot_movies.hashes("movie_id"), n_buckets
    )
    day_partitioner = BucketPartitioner(
        USER_DAY_KEY,
        HotKeys(dated_ratings, most=ROWS_PER_BUCKET).hashes(USER_DAY_KEY),
        n_buckets,
    )
    # A movie with duplicate listings counts for each listing's genres, but only once for the other effects.
    is_duplicate = (
        row_number().over(Window.partitionBy("movie_id").orderBy("genres")) > 1
    )
    movie_totals = totals.toDF("movie_id", "movie_n", "movie_total")
    listings = movie_totals.join(
        movies.select("movie_id", "genres"), "movie_id", "left"
    )
    listings = materialize(listings.withColumn("relisted", is_duplicate))
    encoded_listings, genre_combinations = encode_genres(listings)

    def aggregate_by_user_day(bucket: pa.Table) -> Iterable[pa.RecordBatch]:
        return _aggregate_bucket_residuals(
            bucket.filter(pc.invert(bucket["relisted"].fill_null(False))),
            USER_DAY_KEY,
            mu,
            lams,
        ).to_batches()

    def aggregate_by_genres(bucket: pa.Table) -> pa.Table:
        return _aggregate_bucket_residuals(bucket, ["combination"], mu, lams)

    with Lots.of_join(
        dated_ratings,
        encoded_listings,
        movie_partitioner,
        day_partitioner,
        "movie_total",
    ).cached() as buckets:
        partial_sums = buckets.apply(
            aggregate_by_user_day,
            _residual_sums_schema(dated_ratings.select(*USER_DAY_KEY), lams),
        )
        partial_sums = partial_sums.repartition(
            get_shuffle_partitions(ratings.sparkSession), "user_id"
        )
        day_residuals = (
            replace(residuals, cells=partial_sums)
            .pool(*USER_DAY_KEY)
            .transform(add_day_features)
        )
        with RepeatedLookups(
            day_residuals.cells, hot_keys=day_residuals.hot_keys.knowing(_NO_HOT_KEYS)
        ) as partitioned:
            day_residuals = day_residuals.transform(
                lambda _: partitioned.by("user_id"), *_USER_DAY_KEYS
            )
            day_residuals.hot_keys.knowing(_NO_HOT_KEYS)
            day_effects = day_residuals.fit_in_order(_USER_DAY_KEYS)
            # Join the low-cardinality effects first: if a shuffle is needed, their sums compress well.
            combined = day_residuals.combine(
                {key: day_effects[key] for key in ("bin", "day_count", "user_id")}
            )
            schema = _residual_sums_schema(encoded_listings.select("combination"), lams)
            genre_residuals = replace(
                residuals,
                cells=buckets.apply_joined(combined, aggregate_by_genres, schema),
            )
            decoded_residuals = genre_residuals.pool("combination").transform(
                lambda df: df.join(genre_combinations, "combination", "left")
            )
            genre_effects, rated_days = materialize_all(
                decoded_residuals.effect("genres"),
                day_residuals.cells.select("epoch_day").distinct(),
            )
    return (
        residuals.models(
            {
                "movie_id": residuals.effect("movie_id"),
                **day_effects,
                "genres": genre_effects,
            },
            n,
        ),
        rated_days,
    )


def fit_five_effects(
    train: DataFrame, movies: DataFrame, space: FeatureSpace, lams: Sequence[float]
) -> BiasModels:
    """Fit one model per ``lam`` on a subset of the development set that ``space`` was fitted on."""
    day_features = with_time_bin(space.days, space.bins)
    return _fit(
        train, movies, lams, lambda df: df.join(day_features, list(USER_DAY_KEY))
    )[0]


@dataclass(frozen=True)
class Recommender:
    """A five-effect model bundled with the scaler and day-to-bin table needed to score raw ratings."""

    model: BiasModel
    scaler: Scaler
    bins: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
    ) -> "Recommender":
        """Fit on rows that have a rating and a timestamp."""
        return cls.fit_several(ratings, movies, [lam])[0]

    @classmethod
    def fit_several(
        cls, ratings: DataFrame, movies: DataFrame, lams: Sequence[float]
    ) -> list["Recommender"]:
        """Fit one recommender per ``lam``, sharing the same passes over the data."""
        scaler, first_day = fit_scaler_and_first_day(ratings)
        day_features = {"bin": time_bin("epoch_day", first_day), "day_count": col("n")}
        models, rated_days = _fit(
            ratings, movies, lams, lambda df: df.withColumns(day_features)
        )
        return [
            cls(model, scaler, time_bins(rated_days, first_day=first_day))
            for model in models
        ]

    def z_levels(self) -> DataFrame:
        """Return the effects in z units: ``effect, level, n, value``."""
        return self.model.levels().withColumn("value", self.scaler.scale("value"))

    def score(
        self, ratings: DataFrame, movies: DataFrame, unseen: UnseenDays = "flag"
    ) -> DataFrame:
        """Add ``pred``, null if any effect is unknown, and ``pred_filled``, which treats unknown effects as zero.

        Daily frequencies are counted within ``ratings``. A day unseen in training has no bin effect, unless
        ``unseen="compute"``, which uses the bin it falls in. Effects are pre-summed per movie and per user-day, so
        the ratings are joined only twice and carry a single sum from the first join to the second.
        Ratings of popular movies need no shuffle for the second join.
        """

        def sum_effects(
            df: DataFrame, keep_cols: Sequence[str], keys: Sequence[str], prefix: str
        ) -> DataFrame:
            submodel = replace(
                self.model,
                mu=0.0,
                effects={key: self.model.effects[key] for key in keys},
            )
            total = submodel.prediction(fill_missing=True)
            all_known = submodel.prediction().isNotNull()
            joined = submodel.with_effects(df, HotKeys(df, *keys).knowing(_NO_HOT_KEYS))
            return joined.select(
                *keep_cols,
                total.alias(f"_{prefix}_sum"),
                all_known.alias(f"_{prefix}_known"),
            )

        movie_counts, day_counts = materialize_all(
            ratings.groupBy("movie_id").agg(count("*").alias("_n")), user_days(ratings)
        )
        movie_effects, day_effects = materialize_all(
            sum_effects(
                with_genres(movie_counts, movies),
                ["movie_id", "_n"],
                ["movie_id", "genres"],
                "movie",
            ),
            sum_effects(
                with_time_bin(day_counts, self.bins, unseen),
                USER_DAY_KEY,
                _USER_DAY_KEYS,
                "day",
            ),
        )
        hot_days = HotKeys(day_counts, unique=USER_DAY_KEY, weight="day_count")
        with_day_effects = lookup(
            with_rating_day(ratings),
            day_effects,
            USER_DAY_KEY,
            hot_keys=hot_days,
            by_hash=True,
        )
        pred_filled = (
            double(self.model.mu) + zeroifnull("_movie_sum") + zeroifnull("_day_sum")
        )
        return lookup_with_partial_broadcast(
            with_day_effects, movie_effects, "movie_id", "_n"
        ).select(
            *ratings.columns,
            when(col("_movie_known") & col("_day_known"), pred_filled).alias("pred"),
            pred_filled.alias("pred_filled"),
        )

    def save(self, edition: Edition, buckets: int | None = None) -> None:
        """Write the effects (see ``BiasModel.save``), the scaler and the day-to-bin table to one edition."""
        scaler_df = self.scaler.to_table(edition.spark)
        self.model.save(
            edition, buckets=buckets, time_bins=self.bins, rating_scaler=scaler_df
        )

    @classmethod
    def load(cls, edition: Edition) -> "Recommender":
        """Load a recommender written by ``save``."""
        return cls(
            BiasModel.load(edition),
            Scaler.from_table(edition.read("rating_scaler")),
            edition.read("time_bins"),
        )
