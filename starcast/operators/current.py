"""Deduplication and upserts that maintain the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from starcast.operators.rows import filter_complete
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_COLUMNS

USER_MOVIE_KEY = ("user_id", "movie_id")


def _max_per_pair(df: DataFrame, *columns: str) -> DataFrame:
    """Return the complete row that sorts last by ``columns`` for each user-movie pair.

    Uses an aggregate rather than a window so that hot pairs are partially aggregated before the shuffle.
    """
    return (
        filter_complete(df)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max(struct(*columns)).alias("greatest"))
        .select(*USER_MOVIE_KEY, "greatest.*")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest complete rating per user-movie pair, breaking timestamp ties by highest rating."""
    return _max_per_pair(ratings, "ts", "rating").select(*RATING_COLUMNS)


def latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest complete event per user-movie pair by event time, breaking ties by highest ``event_id``."""
    return _max_per_pair(feed, "ts", "event_id", "rating").select(
        *RATING_COLUMNS, "event_id"
    )


def current_ratings_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table of current ratings that ``merge_feed`` updates."""
    return KeyedTable(spark, folder, USER_MOVIE_KEY, newest_by=["ts"])


def merge_feed(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert the feed's latest events into the table and return the merged rows with an ``action`` column.

    The action is ``'inserted'`` for a new pair, ``'updated'`` for a pair with an event at least as recent as its
    stored rating, and ``'kept'`` otherwise. Only changed pairs are written, in a single atomic commit. The stored
    table is not shuffled as long as the feed is small.
    """
    existing = table.read()
    incoming = materialize(latest_events(feed))
    matched = existing.join(incoming, list(USER_MOVIE_KEY), "left_semi").select(
        *USER_MOVIE_KEY, col("ts").alias("stored_ts")
    )
    changes = materialize(
        incoming.join(matched, list(USER_MOVIE_KEY), "left")
        .filter("stored_ts IS NULL OR ts >= stored_ts")
        .select(
            *RATING_COLUMNS,
            when(isnull("stored_ts"), "inserted").otherwise("updated").alias("action")
        )
    )
    table.upsert(changes.drop("action"))
    return (
        existing.join(changes, list(USER_MOVIE_KEY), "left_anti")
        .withColumn("action", lit("kept"))
        .unionByName(changes)
    )
