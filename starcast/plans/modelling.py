"""Jobs that fit, inspect and evaluate the bias models. The rating log is the training set; the probe is held out."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.models import bias, evaluation
from starcast.models.bias import DEFAULT_LAMBDA, BiasModel, fit_effects
from starcast.models.five_effects import Recommender, fit_five_effects
from starcast.models.refresh import (
    get_or_create_base_version,
    compare_effects,
    refresh_saved_model,
)
from starcast.models.trial import Trial, gain_intervals, ladder_intervals
from starcast.operators.bootstrap import REPLICATES
from starcast.operators.features import FeatureSpace, Scaler
from starcast.operators.histograms import histogram
from starcast.operators.joins import get_shuffle_partitions
from starcast.operators.normality import anderson_darling, normal_quantiles
from starcast.operators.profile import subject_averages, with_genres
from starcast.operators.rows import filter_complete, filter_rated, add_placeholder_rows
from starcast.operators.splits import drop_cold_start
from starcast.sources import tables
from starcast.sources.editions import get_latest_edition, is_published, publish
from starcast.sources.scratch import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

PLAIN_AND_REGULARIZED = (0.0, DEFAULT_LAMBDA)

# Differences between effects below this tolerance are floating-point error.
_EFFECT_RESOLUTION = 1e-12


def _fit(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> Recommender:
    return Recommender.fit(
        filter_complete(tables.ratings(spark, data_dir)),
        tables.movies(spark, data_dir),
        lam,
    )


def _train_and_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    lam: float,
    buckets: int | None = None,
) -> Recommender:
    with publish(spark, resolve_output_folder(spark, output, "bias-model")) as edition:
        _fit(spark, data_dir, lam).save(edition, buckets)
    return Recommender.load(edition)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the global-mean baseline on the probe set, excluding cold-start rows."""
    train = filter_rated(tables.ratings(spark, data_dir))
    return evaluation.mean_baseline(
        train,
        drop_cold_start(filter_rated(tables.probe_ratings(spark, data_dir)), train),
    )


def fit_plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five effects as unregularised mean residuals, in z-score units."""
    return _fit(spark, data_dir, lam=0.0).z_levels()


def effect_histograms(
    spark: SparkSession, data_dir: str, bins: int = 35, lam: float = 0.0
) -> DataFrame:
    """Compute a histogram of each of the five effects over its levels, in z-score units; unregularised by default."""
    levels = _fit(spark, data_dir, lam).z_levels()
    return histogram(
        levels, "value", bins, ["effect"], _EFFECT_RESOLUTION
    ).withColumnRenamed("bin", "slot")


def _load_means_and_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    means = subject_averages(filter_complete(tables.ratings(spark, data_dir)))
    means = means.selectExpr(
        "concat(subject, '_average') AS subject", "avg_rating AS value"
    )
    means, unregularized = run_concurrently(
        spark, [partial(materialize, means), partial(_fit, spark, data_dir, lam=0.0)]
    )
    subjects = [
        "movie_average",
        "user_average",
        *map(bias.effect_name, bias.FULL_MODEL_KEYS),
    ]
    return add_placeholder_rows(
        means.union(unregularized.model.levels().select("effect", "value")),
        "subject",
        subjects,
    )


def large_sample_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test movie means, active-user means and the five unregularised effects for normality, at any sample size."""
    return anderson_darling(
        _load_means_and_effects(spark, data_dir), "value", ["subject"]
    ).drop("p_value")


def normal_quantile_plots(
    spark: SparkSession, data_dir: str, parts: int = 100
) -> DataFrame:
    """Compute normal Q-Q plot data from exact percentiles of the samples tested by ``large_sample_normality``."""
    return normal_quantiles(
        _load_means_and_effects(spark, data_dir), "value", ["subject"], parts
    )


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie, user and genre effect before and after regularisation, in z-score units."""
    ratings = filter_complete(tables.ratings(spark, data_dir))
    movies = tables.movies(spark, data_dir)
    unregularized, regularized = Recommender.fit_several(
        ratings, movies, PLAIN_AND_REGULARIZED
    )
    comparison = bias.compare_shrinkage(
        unregularized.model, regularized.model, ["movie_id", "user_id", "genres"]
    )
    return comparison.withColumns(
        {name: unregularized.scaler.scale(name) for name in ("original", "regularized")}
    )


def train_bias_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    buckets: int | None = None,
) -> DataFrame:
    """Fit and publish the regularised five-effect model; return the reloaded effects (in z-score units) and scaler.

    ``buckets`` is the number of tasks that will later join rows to the movie and the user effects.
    """
    recommender = _train_and_load(spark, data_dir, output, lam, buckets)
    levels = recommender.z_levels()
    scaler = recommender.scaler
    rows = [
        ("scaler", "mean", scaler.n, scaler.mean),
        ("scaler", "sd", scaler.n, scaler.sd),
    ]
    return levels.union(
        tables.create_local_df(
            spark, rows, "effect string, level string, n bigint, value double"
        )
    )


def validate_bias_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the probe set and publish its error and coverage as ``validation_error``.

    ``model`` is an output folder of ``train_bias_model``; if omitted, a model is trained first.
    """
    if model:
        recommender = Recommender.load(get_latest_edition(spark, model))
    else:
        recommender = _train_and_load(spark, data_dir, None, DEFAULT_LAMBDA)
    probe = filter_complete(tables.probe_ratings(spark, data_dir))
    scored = recommender.score(probe, tables.movies(spark, data_dir))
    with publish(spark, resolve_output_folder(spark, output, "validation")) as edition:
        return edition.write(
            "validation_error",
            evaluation.validation_error(scored, recommender.scaler, Scaler.fit(probe)),
        )


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish strict and imputed ``predictions`` for the probe set, using the saved ``model`` or a newly fitted one."""
    recommender = (
        Recommender.load(get_latest_edition(spark, model))
        if model
        else _fit(spark, data_dir)
    )
    scored = recommender.score(
        filter_complete(tables.probe_ratings(spark, data_dir)),
        tables.movies(spark, data_dir),
    )
    with publish(spark, resolve_output_folder(spark, output, "predictions")) as edition:
        return edition.write("predictions", scored)


def user_fit_report(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Summarise a saved model's residuals per user on the rating log, to find poor fits such as shared accounts.

    ``model`` is an output folder of ``train_bias_model``; if omitted, a bucketed model is trained and saved first.
    """
    if model:
        recommender = Recommender.load(get_latest_edition(spark, model))
    else:
        recommender = _train_and_load(
            spark, data_dir, None, DEFAULT_LAMBDA, get_shuffle_partitions(spark)
        )
    scored = recommender.score(
        filter_complete(tables.ratings(spark, data_dir)), tables.movies(spark, data_dir)
    )
    return evaluation.residual_profile(scored, ["user_id"], pred="pred_filled")


def effect_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE after adding each effect, with and without regularisation; null if any row is unscored.

    The rating log and the probe set are treated as splits of one development set, so features are fitted on both.
    """
    train = filter_complete(tables.ratings(spark, data_dir))
    probe = filter_complete(tables.probe_ratings(spark, data_dir))
    movies = tables.movies(spark, data_dir)
    feature_space = FeatureSpace.fit(train.union(probe))
    fit_models = partial(
        fit_five_effects, train, movies, feature_space, PLAIN_AND_REGULARIZED
    )
    models, test = run_concurrently(
        spark,
        [
            fit_models,
            lambda: materialize(feature_space.development_features(probe, movies)),
        ],
    )
    step_errors = evaluation.effect_ladder(models, test, known=bias.MOVIE_USER_KEYS)
    rmse = col("rmse_strict")
    return step_errors.select(
        "lam",
        "n_effects",
        "n_total",
        "n_scored",
        rmse.alias("rmse_stars"),
        feature_space.rating.scale(rmse).alias("rmse_z"),
    )


def load_probe_split(spark: SparkSession, data_dir: str) -> Trial:
    """Build a ``Trial`` with the rating log as the training set and the probe ratings as the test set."""
    train = filter_complete(tables.ratings(spark, data_dir))
    probe = filter_complete(tables.probe_ratings(spark, data_dir))
    return Trial.of(train, probe, tables.movies(spark, data_dir))


def effect_gain_intervals(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    level: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = 1,
) -> DataFrame:
    """Estimate each effect's reduction in probe error, with a user-clustered standard error and confidence interval."""
    return gain_intervals(
        load_probe_split(spark, data_dir).user_errors(lam), level, replicates, seed
    )


def effect_ladder_intervals(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAMBDA,
    level: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = 1,
) -> DataFrame:
    """Compute a confidence interval for the error after each added effect.

    All gains from effects and from regularisation are tested as one family of hypotheses.
    """
    return ladder_intervals(
        load_probe_split(spark, data_dir).user_ladders(lam), level, replicates, seed
    )


def error_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and coverage of the movie and user model for each genre combination."""
    model = fit_effects(filter_rated(tables.ratings(spark, data_dir)))
    probe = with_genres(
        filter_rated(tables.probe_ratings(spark, data_dir)),
        tables.movies(spark, data_dir),
    )
    return evaluation.error_summary(model.predict(probe), ["genres"])


def load_or_fit_movie_user_model(
    spark: SparkSession, data_dir: str, folder: str
) -> BiasModel:
    """Load the movie and user model from ``folder``, first fitting it on the rating log if none is published."""
    if not is_published(spark, folder):
        with publish(spark, folder) as edition:
            fit_effects(filter_rated(tables.ratings(spark, data_dir))).save(edition)
    return BiasModel.load(get_latest_edition(spark, folder))


def refresh_bias_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the movie and user model in ``output`` with the feed's events, and report the change in each effect.

    The baseline is always the model fitted on the rating log alone, which is refitted only if the log has changed.
    """
    folder = resolve_output_folder(spark, output, "movie-user-model")
    base = get_or_create_base_version(
        folder, filter_rated(tables.ratings(spark, data_dir))
    )
    return compare_effects(
        BiasModel.load(base),
        refresh_saved_model(folder, base, tables.rating_feed(spark, data_dir)),
    )
