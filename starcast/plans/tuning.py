"""Jobs that tune the regularisation strength (lambda) and backtest the movie and user model."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import tuning
from starcast.models.strength_search import TOLERANCE, search_strength
from starcast.operators.features import Scaler
from starcast.operators.rows import filter_complete, filter_rated
from starcast.plans.modelling import load_probe_split
from starcast.sources import tables
from starcast.sources.editions import publish
from starcast.sources.scratch import resolve_output_folder, scratch_scope

PER_EFFECT_LAMBDAS = range(11)


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return filter_rated(tables.ratings(spark, data_dir)), filter_rated(
        tables.probe_ratings(spark, data_dir)
    )


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE for lambda from 0 to 10 in steps of 0.25, in stars and standardised over train and test."""
    train, test = _load_train_test(spark, data_dir)
    sweep = tuning.lambda_sweep(train, test).drop("n_scored")
    return sweep.withColumn("rmse_z", Scaler.fit(train.union(test)).scale("rmse_stars"))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lambda with the lowest RMSE in ``lambda_sweep`` and compare it with the default of 5."""
    return tuning.best_lambda(tuning.lambda_sweep(*_load_train_test(spark, data_dir)))


def full_model_lambda_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Find the five-effect model's best lambda by continuous search with no upper bound, and publish ``trials``."""
    with publish(
        spark, resolve_output_folder(spark, output, "lambda-search")
    ) as edition, scratch_scope(spark):
        return tuning.best_lambda(
            edition.write(
                "trials", search_strength(load_probe_split(spark, data_dir), tolerance)
            )
        )


def per_effect_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE over a grid of separate movie and user lambdas, each an integer from 0 to 10."""
    grid = tuning.lambda_grid(
        *_load_train_test(spark, data_dir), PER_EFFECT_LAMBDAS, PER_EFFECT_LAMBDAS
    )
    return grid.selectExpr(
        "int(lam_movie) AS lam_movie", "int(lam_user) AS lam_user", "rmse_stars"
    )


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validated RMSE for each lambda, without using the probe set."""
    return tuning.cross_validate(filter_complete(tables.ratings(spark, data_dir)))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each year's ratings with a model trained on all earlier years."""
    return tuning.yearly_backtest(filter_complete(tables.ratings(spark, data_dir)))
