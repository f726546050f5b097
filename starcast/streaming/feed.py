"""Tables maintained incrementally from the live feed of rating events.

Each event is counted exactly once, in the day or month it belongs to, regardless of batch order and size. No
watermark is set because lateness has no known bound and dropping an event would make the tables incorrect.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ln, unix_seconds

from starcast.functions.time import calendar_field, day_to_date, utc_date
from starcast.models.evaluation import error_summary
from starcast.operators.current import USER_MOVIE_KEY, latest_events
from starcast.operators.features import user_days
from starcast.operators.joins import HotKeys
from starcast.operators.profile import rating_averages, with_genres
from starcast.operators.rows import filter_complete, filter_rated
from starcast.plans.modelling import load_or_fit_movie_user_model
from starcast.sources import tables
from starcast.sources.editions import is_published
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import resolve_output_folder
from starcast.streaming.readers import read_feed
from starcast.streaming.sinks import start_append_stream, start_upsert_stream


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop redelivered events. Only the event IDs are kept in state."""
    return events.dropDuplicates(["event_id"])


def _upsert_available(
    stream_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert all available data into ``<output_dir>/table`` and return that table."""
    spark = stream_df.sparkSession
    table = KeyedTable(spark, f"{output_dir}/table", keys, version_cols)
    start_upsert_stream(
        stream_df, table, f"{output_dir}/checkpoint", transform_batch
    ).awaitTermination()
    if not is_published(spark, table.folder):
        table.replace(transform_batch(spark.createDataFrame([], stream_df.schema)))
    return table.read()


def stream_movie_averages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event count and mean rating per movie."""
    events = _deduplicate_events(
        filter_rated(read_feed(spark, data_dir, files_per_batch))
    )
    return _upsert_available(
        rating_averages(events, "movie_id"),
        resolve_output_folder(spark, output, "movie-averages"),
        ["movie_id"],
    )


def stream_user_day_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the daily frequency feature: the event count per user and day, based on the user's event time."""
    user_days_df = user_days(
        _deduplicate_events(
            filter_complete(read_feed(spark, data_dir, files_per_batch))
        )
    )
    day_count = col("day_count")
    counts_df = user_days_df.select(
        "user_id",
        day_to_date("epoch_day").alias("day"),
        day_count.alias("n"),
        ln(day_count).alias("log_freq"),
    )
    return _upsert_available(
        counts_df,
        resolve_output_folder(spark, output, "user-day-counts"),
        ["user_id", "day"],
    )


def stream_genre_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event count and mean rating per month and genre combination."""
    events = _deduplicate_events(
        filter_complete(read_feed(spark, data_dir, files_per_batch))
    )
    enriched_df = with_genres(
        events,
        tables.movies(spark, data_dir),
        HotKeys(tables.rating_feed(spark, data_dir)),
    )
    monthly_df = rating_averages(
        enriched_df, calendar_field("year"), calendar_field("month"), "genres"
    )
    return _upsert_available(
        monthly_df,
        resolve_output_folder(spark, output, "genre-months"),
        ["year", "month", "genres"],
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest rating for each user and movie.

    No streaming state is needed: the upsert keeps the newer event, so neither a duplicate nor a late event can
    overwrite it.
    """
    output_dir = resolve_output_folder(spark, output, "latest-ratings")
    return _upsert_available(
        read_feed(spark, data_dir, files_per_batch),
        output_dir,
        USER_MOVIE_KEY,
        ["ts", "event_id"],
        latest_events,
    )


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each event with the saved model, append it to ``predictions``, and maintain the error per day received.

    The movie and user model is stored in the ``model`` subdirectory. The first run fits it on the rating log and
    later runs reuse it. A second stream aggregates the daily errors from the predictions, so old predictions are
    never reread.
    """
    output_dir = resolve_output_folder(spark, output, "prediction-error")
    model = load_or_fit_movie_user_model(spark, data_dir, f"{output_dir}/model")
    events = _deduplicate_events(
        filter_rated(read_feed(spark, data_dir, files_per_batch))
    )
    scored_df = model.predict(
        events, hot_keys=HotKeys(tables.rating_feed(spark, data_dir))
    )
    start_append_stream(
        scored_df, f"{output_dir}/predictions", f"{output_dir}/checkpoint"
    ).awaitTermination()

    predictions_df = spark.readStream.schema(scored_df.schema).parquet(
        f"{output_dir}/predictions"
    )
    daily_summary_df = error_summary(
        predictions_df, [utc_date(unix_seconds("received_at")).alias("day")]
    )
    errors_df = daily_summary_df.selectExpr(
        "day", "n_total", "n_scored", "rmse_scored AS rmse_stars"
    )
    return _upsert_available(errors_df, f"{output_dir}/daily_error", ["day"])
