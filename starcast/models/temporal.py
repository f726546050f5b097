"""Time-varying effects: user drift, movie effects per time bin and rating eras."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, zeroifnull

from starcast.functions.columns import double
from starcast.functions.time import rating_era, time_bin
from starcast.models.bias import DEFAULT_LAMBDA, BiasModel, Residuals, fit_effects
from starcast.operators.features import (
    USER_DAY_KEY,
    fit_scaler_and_first_day,
    with_drift,
    with_rating_day,
)
from starcast.operators.profile import rating_totals
from starcast.sources.scratch import materialize


def fit_user_drift_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit each user's effect and drift slope, returning ``user_id, n, user_effect, alpha``.

    On a given day the user's effect is ``user_effect + alpha * drift``. ``alpha`` is the ridge slope of the residuals,
    after removing the movie and user effects, on the ``drift`` feature from ``features.with_drift``.
    """
    predictions = fit_effects(ratings, ["movie_id"], lam).predict(
        with_rating_day(ratings)
    )
    daily_residuals = predictions.groupBy(*USER_DAY_KEY).agg(
        count("*").alias("n"), expr("sum(rating - pred) AS residual")
    )
    user_effect = F.sum("residual") / (F.sum("n") + lam)
    cross_product = expr("sum(residual * drift)") - user_effect * expr("sum(n * drift)")
    alpha = zeroifnull(try_divide(cross_product, expr("sum(n * drift * drift)") + lam))
    return (
        with_drift(daily_residuals)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n"),
            user_effect.alias("user_effect"),
            alpha.alias("alpha"),
        )
    )


def fit_movie_time_bin_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit each movie's effect and its offset per time bin, returning ``movie_id, bin, n, movie_effect, bin_effect``.

    The window runs over pre-aggregated bins rather than ratings, so each window partition has at most 75 rows.
    """
    scaler, first_day = fit_scaler_and_first_day(ratings)
    bin_totals = rating_totals(
        with_rating_day(ratings),
        "movie_id",
        time_bin("epoch_day", first_day).alias("bin"),
    )
    n = col("n")
    movie_window = Window.partitionBy("movie_id")
    deviation = col("total") - n * double(scaler.mean)
    return (
        bin_totals.withColumn(
            "movie_effect",
            F.sum(deviation).over(movie_window) / (F.sum(n).over(movie_window) + lam),
        )
        .withColumn("bin_effect", (deviation - n * col("movie_effect")) / (n + lam))
        .drop("total")
    )


def fit_era_effects(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> BiasModel:
    """Fit movie, era and time bin effects. The era captures the level shift caused by introducing half stars."""
    scaler, first_day = fit_scaler_and_first_day(ratings)
    features = with_rating_day(ratings).withColumns(
        {"era": rating_era(), "bin": time_bin("epoch_day", first_day)}
    )
    residuals = Residuals.of(features, scaler.mean, [lam])
    movie_effects = residuals.fit("movie_id")
    period_residuals = (
        residuals.minus(movie_effects, "movie_id")
        .pool("era", "bin")
        .transform(materialize)
    )
    effects = {
        "movie_id": movie_effects,
        **period_residuals.fit_in_order(["era", "bin"]),
    }
    return residuals.models(effects, scaler.n)[0]
