"""A time-aware recommender with user drift and time-varying movie effects (Koren, KDD 2009)::

    prediction = mean + the five effects + the movie's effect in the time bin + the user's alpha * drift

Terms are fitted sequentially, each as a per-level ridge slope on the residuals of the earlier terms, and each with its
own penalty. Penalties are tuned with a trial fit that holds out 20% of the ratings and is computed in the same passes
as the full fit. The holdout error for any penalty follows from four sums per level, so tuning does not rescan the
ratings.

A single join adds the first movie term and the genres to the ratings, which then stay partitioned by user-day. Terms
that are constant within a user-day are fitted on user-day aggregates and joined back to the ratings as one table.
Only the aggregates for the final terms are shuffled by movie again.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod, xxhash64, zeroifnull

from starcast.functions.columns import sum_columns, double
from starcast.functions.time import time_bin, time_deviation
from starcast.models.bias import DEFAULT_LAMBDA, as_totals
from starcast.operators.features import (
    USER_DAY_KEY,
    fit_scaler_and_first_day,
    user_days,
    with_drift,
    with_rating_day,
)
from starcast.operators.joins import HotKeys, RepeatedLookups, lookup
from starcast.operators.profile import rating_totals, with_genres
from starcast.sources.editions import Edition
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df

PENALTIES = tuple(2 ** (step / 2) for step in range(41))

_HOLDOUT_ONE_IN = 5
_USER_DAY_KEYS = ("user_id", "drift", "day_count", "bin")
_RESIDUAL_COLUMNS = ("residual", "trial_residual")


@dataclass(frozen=True)
class Term:
    """A model term with one coefficient per level of ``keys``, multiplied by the SQL expression ``factor``."""

    name: str
    keys: tuple[str, ...]
    factor: str = "1"

    def is_constant_in(self, grain: tuple[str, ...]) -> bool:
        """Return whether the term's contribution is constant within each group of the ``grain`` columns."""
        return set(self.keys) <= set(grain)


# The movie effect is fitted twice because the first estimate is confounded by the biases of the users who rated it.
TERMS = (
    Term("movie", ("movie_id",)),
    Term("bin", ("bin",)),
    Term("user", ("user_id",)),
    Term("frequency", ("day_count",)),
    Term("genres", ("genres",)),
    Term("drift", ("user_id",), factor="drift"),
    Term("movie_correction", ("movie_id",)),
    Term("movie_bin", ("movie_id", "bin")),
)


def _bin(first_day: int | None) -> Column:
    return time_bin(greatest("epoch_day", lit(first_day)), first_day)


def _join_tables(
    df: DataFrame, tables: Mapping[tuple[str, ...], Sequence[DataFrame]]
) -> DataFrame:
    """Join ``df`` to materialized tables, first merging those that share a join key so it is shuffled once per key."""
    hot_keys = HotKeys(df, *tables)
    for keys, (merged, *others) in tables.items():
        for other in others:
            merged = merged.join(other, list(keys), "full")
        df = lookup(
            df, materialize(merged) if others else merged, keys, hot_keys=hot_keys
        )
    return df


@dataclass(frozen=True)
class TimeAwareModel:
    """A fitted model: the global mean, each term's penalty and ``keys, value`` table, and the training user-days."""

    mu: float | None
    first_day: int | None
    penalties: dict[str, float]
    values: dict[str, DataFrame]
    days: DataFrame

    def predict(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``drift, alpha, movie_bin_effect, pred_base, pred`` to timestamped rows. Unseen levels contribute 0.

        A row's daily count is the training count for its user-day plus one, so input rows do not affect each other's
        predictions.
        """
        large_tables = {
            USER_DAY_KEY: [self.days.select(*USER_DAY_KEY, "n")],
            ("movie_id", "bin"): [],
        }
        small_tables = {}
        large_tables[("movie_id",)] = [movies.select("movie_id", "genres")]
        large_tables[("user_id",)] = [
            self.days.select("user_id", "mean_day").distinct()
        ]
        for term in TERMS:
            tables_for_key = (
                large_tables[term.keys]
                if term.keys in large_tables
                else small_tables.setdefault(term.keys, [])
            )
            tables_for_key.append(
                self.values[term.name].withColumnRenamed("value", f"{term.name}_effect")
            )

        enriched = _join_tables(
            with_rating_day(df).withColumn("bin", _bin(self.first_day)), large_tables
        )
        drift = zeroifnull(time_deviation(expr("epoch_day - mean_day")))
        enriched = enriched.withColumns(
            {"day_count": zeroifnull("n") + 1, "drift": drift}
        ).drop("n", "mean_day")
        effects = {
            name: zeroifnull(name) for name in (f"{term.name}_effect" for term in TERMS)
        }
        enriched = _join_tables(materialize(enriched), small_tables).withColumns(
            effects
        )
        base_effects = (
            col(f"{term.name}_effect")
            for term in TERMS
            if term.name not in ("drift", "movie_bin")
        )
        pred_base = sum_columns([zeroifnull(double(self.mu)), *base_effects]).alias(
            "pred_base"
        )
        components = enriched.select(
            *df.columns,
            "drift",
            col("drift_effect").alias("alpha"),
            "movie_bin_effect",
            pred_base,
        )
        return components.withColumn(
            "pred", expr("pred_base + movie_bin_effect + alpha * drift")
        )

    def save(self, version: Edition) -> None:
        """Write the term tables, user-days and selected ``penalties`` to ``version``."""
        penalties = create_local_df(
            version.spark, self.penalties.items(), "term string, penalty double"
        )
        term_tables = {f"terms/{name}": table for name, table in self.values.items()}
        version.write_all(
            {**term_tables, "user_days": self.days, "penalties": penalties}
        )
        version.notes["time_aware"] = {
            "mu": self.mu,
            "first_day": self.first_day,
            "penalties": self.penalties,
        }

    @classmethod
    def load(cls, version: Edition) -> "TimeAwareModel":
        """Load a model written by ``save``."""
        values = {term.name: version.read(f"terms/{term.name}") for term in TERMS}
        return cls(
            **version.notes["time_aware"], values=values, days=version.read("user_days")
        )


def _level_sums(residuals: DataFrame, term: Term) -> DataFrame:
    x = term.factor
    agg_exprs = [f"sum({x} * residual) AS moment"]
    for split, condition in ("trial", "NOT held"), ("held", "held"):
        agg_exprs += [
            f"sum(if({condition}, {x} * trial_residual, 0)) AS {split}_moment"
        ]
        agg_exprs += [f"sum(if({condition}, n * {x} * {x}, 0)) AS {split}_weight"]
    return residuals.groupBy(*term.keys).agg(*map(expr, agg_exprs))


def _fit_term(residuals: DataFrame, term: Term) -> tuple[float, DataFrame]:
    """Tune and fit one term, returning its penalty and its ``keys, value, trial_value`` table.

    Selects the penalty whose trial fit minimizes the holdout squared error, or the default if no candidate changes
    that error.
    """
    trial_values = (
        f"trial_moment / (trial_weight + {penalty}D)" for penalty in PENALTIES
    )
    metrics = [
        f"sum({value} * ({value} * held_weight - 2 * held_moment))"
        for value in trial_values
    ]
    level_sums, error_deltas = store_and_observe(_level_sums(residuals, term), metrics)
    penalty = (
        PENALTIES[error_deltas.index(min(error_deltas))]
        if any(error_deltas)
        else DEFAULT_LAMBDA
    )
    value = f"moment / (trial_weight + held_weight + {penalty}D) AS value"
    return penalty, level_sums.selectExpr(
        *term.keys, value, f"trial_moment / (trial_weight + {penalty}D) AS trial_value"
    )


def _subtract_term(joined: DataFrame, factor: str = "1") -> DataFrame:
    residual_exprs = {
        f"{prefix}residual": expr(f"{prefix}residual - n * {factor} * {prefix}value")
        for prefix in ("", "trial_")
    }
    return joined.withColumns(residual_exprs).drop("value", "trial_value")


def _subtract_fitted_terms(
    residuals: DataFrame, fitted: Mapping[Term, DataFrame], hot_keys: HotKeys
) -> DataFrame:
    for term, table in fitted.items():
        residuals = _subtract_term(
            lookup(residuals, table, term.keys, hot_keys=hot_keys, by_hash=True),
            term.factor,
        )
    return residuals


def _aggregate_residuals(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return residuals.groupBy(*keys, "held").agg(
        *(F.sum(name).alias(name) for name in ("n", *_RESIDUAL_COLUMNS))
    )


def _sum_terms_by_user_day(
    days: DataFrame, fitted: Mapping[Term, DataFrame], hot_keys: HotKeys
) -> DataFrame:
    """Return each user-day's ``bin`` and the fitted terms' summed contributions as ``value`` and ``trial_value``."""
    zero_residuals = days.withColumns(
        {"n": lit(1), **dict.fromkeys(_RESIDUAL_COLUMNS, lit(0.0))}
    )
    negated_sums = _subtract_fitted_terms(zero_residuals, fitted, hot_keys)
    return negated_sums.selectExpr(
        *USER_DAY_KEY, "bin", "-residual AS value", "-trial_residual AS trial_value"
    )


def fit_time_aware(
    ratings: DataFrame, movies: DataFrame, seed: int = 1
) -> TimeAwareModel:
    """Tune the penalties and fit the model. Input rows must have a rating and a timestamp."""
    scaler, first_day = fit_scaler_and_first_day(ratings)
    days = with_drift(user_days(ratings).withColumnRenamed("day_count", "n"))
    days = materialize(days.withColumn("bin", _bin(first_day)))
    day_features = days.select(
        *USER_DAY_KEY, "drift", col("n").alias("day_count"), "bin"
    )
    dated_ratings = with_rating_day(ratings).select("movie_id", *USER_DAY_KEY, "rating")
    is_holdout = (
        pmod(xxhash64(lit(seed), "movie_id", *USER_DAY_KEY), _HOLDOUT_ONE_IN) == 0
    ).alias("held")
    initial_residuals = dict.fromkeys(
        _RESIDUAL_COLUMNS, col("total") - col("n") * double(scaler.mean)
    )
    hot_keys = HotKeys(dated_ratings, "movie_id", USER_DAY_KEY)
    day_hot_keys = HotKeys(day_features, "bin", "user_id", "day_count")

    (first_term, *remaining_terms), movie_genres, penalties, fitted = (
        TERMS,
        movies.select("movie_id", "genres"),
        {},
        {},
    )
    totals = rating_totals(dated_ratings, "movie_id", is_holdout).join(
        movie_genres, "movie_id", "left"
    )
    penalties[first_term.name], movie_effects = _fit_term(
        totals.withColumns(initial_residuals), first_term
    )
    enriched = lookup(
        dated_ratings,
        materialize(movie_effects.join(movie_genres, "movie_id", "left")),
        "movie_id",
        hot_keys=hot_keys,
    )
    residuals = _subtract_term(as_totals(enriched).withColumns(initial_residuals)).drop(
        "rating", "total"
    )

    with RepeatedLookups(residuals, hot_keys=hot_keys) as lookups:
        partitioned = lookups.by(USER_DAY_KEY).select("*", is_holdout)
        residual_hot_keys = HotKeys(partitioned)
        for is_day_level, (*terms,) in groupby(
            remaining_terms, lambda term: term.is_constant_in(_USER_DAY_KEYS)
        ):
            day_terms = {
                term: table
                for term, table in fitted.items()
                if term.is_constant_in(_USER_DAY_KEYS)
            }
            other_terms = {
                term: table for term, table in fitted.items() if term not in day_terms
            }
            if is_day_level:
                aggregated = _aggregate_residuals(
                    _subtract_fitted_terms(partitioned, other_terms, residual_hot_keys),
                    USER_DAY_KEY,
                ).join(day_features, list(USER_DAY_KEY))
            else:
                joined = lookups.lookup(
                    _sum_terms_by_user_day(day_features, day_terms, day_hot_keys),
                    USER_DAY_KEY,
                    sized_like=days,
                )
                grain = sorted({key for term in terms for key in term.keys})
                aggregated = _aggregate_residuals(
                    _subtract_fitted_terms(
                        _subtract_term(joined).select("*", is_holdout),
                        other_terms,
                        residual_hot_keys,
                    ),
                    grain,
                )
            aggregated, terms_to_subtract = materialize(aggregated), (
                day_terms if is_day_level else {}
            )
            aggregated_hot_keys = HotKeys(
                aggregated, *(term.keys for term in (*terms_to_subtract, *terms[:-1]))
            )
            for term in terms:
                penalties[term.name], fitted[term] = _fit_term(
                    _subtract_fitted_terms(
                        aggregated, terms_to_subtract, aggregated_hot_keys
                    ),
                    term,
                )
                terms_to_subtract[term] = fitted[term]
    values = {
        term.name: table.drop("trial_value")
        for term, table in {first_term: movie_effects, **fitted}.items()
    }
    return TimeAwareModel(
        scaler.mean, first_day, penalties, values, days.drop("drift", "bin")
    )
