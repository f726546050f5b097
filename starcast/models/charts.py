"""Recommendations from the bias model, which ranks movies identically for all users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from starcast.functions.columns import double
from starcast.functions.text import distinct_tags
from starcast.models.bias import DEFAULT_LAMBDA, BiasModel, count_and_mean
from starcast.operators.joins import (
    HotKeys,
    rebalance_by_keys,
    lookup,
    materialize_unless_small,
)
from starcast.operators.profile import rated_movie_totals
from starcast.operators.rows import (
    with_global_row_number,
    repeat_rows,
    union_with_label,
    top_k,
)
from starcast.sources.scratch import materialize

TOP_CANDIDATES = 1_000


def top_movies_by_tag(
    ratings: DataFrame, movies: DataFrame, k: int = 10, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the top ``k`` movies per tag: ``tag, rank, movie_id, title, n, score``.

    The score is a Bayesian average with ``lam`` pseudo-ratings at the global mean, so that a single high rating
    cannot put a movie first.
    """
    score = (col("total") + double(count_and_mean(ratings)[1]) * lam) / (col("n") + lam)
    tagged = rated_movie_totals(ratings, movies).withColumns(
        {"score": score, "tag": explode(distinct_tags())}
    )
    top_movies = top_k(tagged, k, ["tag"], [desc("score"), "movie_id"])
    return top_movies.select("tag", "rank", "movie_id", "title", "n", "score")


def _rank_movies(
    movies: DataFrame, score_cols: Sequence[str], n_movies: int
) -> DataFrame:
    """Rank the movies by each of ``score_cols`` in a single sort, returning ``chart, movie_id, value, place``."""
    scored = {
        i: movies.select("movie_id", col(name).alias("value"))
        for i, name in enumerate(score_cols)
    }
    numbered = with_global_row_number(
        union_with_label("chart", scored), ["chart", desc("value"), "movie_id"], "place"
    )
    return materialize(
        numbered.withColumn(
            "place", col("place") - col("chart") * lit(n_movies).cast("bigint")
        )
    )


def top_k_unrated(
    movies: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    head: int = TOP_CANDIDATES,
    score_cols: Sequence[str] = ("value",),
) -> DataFrame:
    """Materialize each user's top ``k`` unrated ``movies`` as ``user_id, rank, movie_id, value, ranked_by``.

    A user gets one list per movie column in ``score_cols``, identified by ``ranked_by``. All lists share the same
    passes over ``ratings``. ``users`` must have each user's rating count ``n``; its other columns are passed through.

    Each score column defines one global ranking, with ties broken by lower id, and a user's list is the first ``k``
    positions that the user has not rated. These fall within the first ``k`` plus the number of rated positions, which
    avoids cross joining users with the full ranking. For most users the first ``head`` positions are enough; the rest
    are searched to a depth of ``k`` plus their total rating count.
    """
    n_movies = movies.count()
    rated_pairs = ratings.select("user_id", "movie_id")
    rankings = _rank_movies(movies, score_cols, n_movies)
    top_candidates = broadcast(rankings.filter(col("place") <= head))
    # Shuffle first: few pairs are duplicates, so map-side deduplication would hold most of a task's input in memory.
    rated_in_head = rebalance_by_keys(
        rated_pairs.join(top_candidates, "movie_id").select(
            "user_id", "chart", "place"
        ),
        "user_id",
    )
    # Each set holds at most ``head`` positions, no matter how many ratings the user has.
    rated_in_head = rated_in_head.groupBy("user_id", "chart").agg(
        collect_set("place").alias("rated")
    )

    head_depth = zeroifnull(array_size("rated")) + k
    fits_in_head = col("depth") <= head
    depth = least(
        when(head_depth <= head, head_depth).otherwise(col("n") + k), lit(n_movies)
    )
    unrated_positions = array_except(
        sequence(lit(1), "depth"), coalesce("rated", array())
    )
    searches = users.withColumn("chart", explode(lit(list(range(len(score_cols))))))
    searches = searches.join(rated_in_head, ["user_id", "chart"], "left").withColumn(
        "depth", depth
    )
    searches = materialize(
        searches.withColumn(
            "free", when(fits_in_head, F.slice(unrated_positions, 1, k))
        ).drop("n", "rated")
    )
    head_recs = searches.select(
        "*", posexplode("free").alias("rank", "place")
    ).withColumn("rank", col("rank") + 1)
    head_recs = head_recs.drop("free").join(top_candidates, ["chart", "place"])

    deep_searches = materialize_unless_small(
        searches.filter(~fits_in_head).drop("free")
    )
    hot_users = HotKeys(users, unique="user_id", weight="n")
    deep_rated_pairs = lookup(
        rated_pairs,
        deep_searches.select("user_id"),
        "user_id",
        "left_semi",
        hot_keys=hot_users,
        by_hash=True,
    )
    # Use a left join: Spark estimates the repeated rows at their original size, and an inner join would broadcast them.
    deep_candidates = repeat_rows(deep_searches, "depth", "place").join(
        rankings, ["chart", "place"], "left"
    )
    unrated_candidates = deep_candidates.join(
        deep_rated_pairs.distinct(), ["user_id", "movie_id"], "left_anti"
    )
    recs = head_recs.unionByName(
        top_k(unrated_candidates, k, ["user_id", "chart"], ["place"])
    )
    recs = materialize(
        recs.select(*users.drop("n").columns, "rank", "movie_id", "value", "chart")
    )
    return recs.withColumn("ranked_by", lit(list(score_cols))[col("chart")]).drop(
        "chart"
    )


def recommend_unrated(
    model: BiasModel, ratings: DataFrame, k: int = 10, head: int = TOP_CANDIDATES
) -> DataFrame:
    """Run ``top_k_unrated`` with a movie and user model fitted on ``ratings``: ``user_id, rank, movie_id, score``."""
    users = model.effects["user_id"].withColumnRenamed("value", "user_effect")
    recs = top_k_unrated(model.effects["movie_id"], users, ratings, k, head)
    score = double(model.mu) + col("value") + col("user_effect")
    return recs.select("user_id", "rank", "movie_id", score.alias("score"))
