"""Ranking metrics for top-k recommendations, evaluated against held-out top-rated movies."""

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    when,
)

from starcast.functions.columns import MAX_RATING
from starcast.models.bias import MOVIE_USER_KEYS
from starcast.operators.joins import HotKeys, lookup
from starcast.operators.rows import add_placeholder_rows
from starcast.sources.scratch import materialize


def get_relevant_movies(
    held_out: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the movie-user pairs for ``users`` with the maximum rating in ``held_out`` and no row in ``ratings``."""
    join_keys = list(MOVIE_USER_KEYS)
    top_rated = (
        held_out.filter(col("rating") == MAX_RATING).select(join_keys).distinct()
    )
    unrated = materialize(
        top_rated.join(ratings.select(join_keys).distinct(), join_keys, "left_anti")
    )
    return materialize(lookup(unrated, users, "user_id", "left_semi"))


def compute_ranking_metrics(
    recs: DataFrame, methods: Sequence[str], relevant: DataFrame, k: int
) -> DataFrame:
    """Evaluate each method's top-``k`` lists: ``method, n_users, n_hits, n_movies, precision, recall, ndcg``.

    Precision, recall and NDCG are averaged over users with at least one relevant movie. ``n_movies`` counts the
    distinct movies across all of a method's lists.
    """
    # A user-movie pair appears at most once per method, so the join key is not skewed.
    labels = relevant.withColumn("hit", lit(True))
    no_hot_keys = HotKeys(recs, unique=MOVIE_USER_KEYS)
    labeled_recs = lookup(
        recs, labels, MOVIE_USER_KEYS, hot_keys=no_hot_keys, by_hash=True
    )
    # Only hits keep their user and rank, so misses are deduplicated to one row per method and movie.
    hit_cols = (when(col("hit"), col(name)).alias(name) for name in ("user_id", "rank"))
    deduplicated_recs = materialize(
        labeled_recs.select("method", "movie_id", *hit_cols).distinct()
    )
    hits = deduplicated_recs.filter("rank IS NOT NULL").groupBy("method", "user_id")
    hits = hits.agg(
        count("*").alias("hits"), F.sum(1 / F.log2(col("rank") + 1)).alias("gain")
    )
    relevant_counts = (
        relevant.groupBy("user_id")
        .count()
        .withColumn("method", explode(lit(list(methods))))
    )
    ideal_dcg = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    metrics = (
        relevant_counts.join(hits, ["method", "user_id"], "left")
        .fillna(0, ["hits", "gain"])
        .groupBy("method")
        .agg(
            count("*").alias("n_users"),
            F.sum("hits").alias("n_hits"),
            avg(col("hits") / k).alias("precision"),
            avg(col("hits") / col("count")).alias("recall"),
            avg(col("gain") / ideal_dcg[least("count", lit(k)) - 1]).alias("ndcg"),
        )
    )
    recs_by_method = add_placeholder_rows(deduplicated_recs, "method", methods).groupBy(
        "method"
    )
    report = recs_by_method.agg(count_distinct("movie_id").alias("n_movies")).join(
        metrics, "method", "left"
    )
    count_cols = ["n_users", "n_hits", "n_movies"]
    return report.fillna(0, count_cols).select(
        "method", *count_cols, "precision", "recall", "ndcg"
    )
