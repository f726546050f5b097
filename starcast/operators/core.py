"""K-core filtering of the bipartite user-movie graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.operators.joins import HotKeys, fits_broadcast, lookup
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import IterationState

_NODE_KEYS = ("is_user", "id")
_NEIGHBOR_KEYS = ("partner_is_user", "partner_id")
_NUM_BUCKETS = 4_096
# Parquet can skip individual pages, so small pages reduce the data read per bucket.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_TINY_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}


def _bucket_id() -> Column:
    return pmod(xxhash64(*_NODE_KEYS), _NUM_BUCKETS).cast("int")


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    return (
        df.repartition(_bucket_id())
        .withColumn("bucket", _bucket_id())
        .sortWithinPartitions("bucket", *_NODE_KEYS)
    )


def _filter_isin(df: DataFrame, values: list[int], column: str = "bucket") -> DataFrame:
    return df.filter(f"{column} IN ({', '.join(map(str, values))})")


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    edges_sql = "array((true, user_id, movie_id), (false, movie_id AS user_id, user_id AS movie_id))"
    return pairs.selectExpr(f"inline({edges_sql}) AS (is_user, id, partner_id)")


class _KCorePruner:
    """Iteratively removes nodes below the minimum degree, at a cost proportional to their own edges.

    Edges and node degrees are stored sorted by the node's hash bucket. Each iteration reads only the edge buckets of
    the nodes being removed and the degree buckets of their neighbors, and records the decrements in a delta table of
    the nodes affected so far. Once the cumulative cost of rewriting that table exceeds the cost of writing the edges,
    it is cheaper to restart from the remaining graph.

    Bucket pruning does not help when many nodes are removed at once, because they span every bucket. Each edge
    therefore also stores its node's initial degree, so the many edges of high-degree nodes can be filtered out before
    any shuffle.
    """

    def __init__(self, min_movies: int, min_users: int):
        self._needed = when(col("is_user"), min_movies).otherwise(min_users)
        self._members, self._links, self._touched, self._leaving, self._losses = (
            IterationState() for _ in range(5)
        )

    def run(self, edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the remaining nodes with their degrees, and the remaining edges (``None`` if pruning converged)."""
        edges_with_degree = _partition_by_bucket(edges).withColumn(
            "n", count("*").over(Window.partitionBy("bucket", *_NODE_KEYS))
        )
        edges = self._links.advance(edges_with_degree, _SMALL_PAGE_OPTIONS).withColumn(
            "partner_is_user", ~col("is_user")
        )
        degrees = edges.groupBy(*_NODE_KEYS).agg(count("*").alias("n"))
        nodes = self._members.advance(_partition_by_bucket(degrees), _TINY_PAGE_OPTIONS)
        should_remove = ~col("gone") & (col("n") - col("lost") < self._needed)
        hot_keys = HotKeys(nodes, weight="n")
        deltas = (
            nodes.drop("bucket")
            .withColumns({"lost": lit(0), "gone": lit(False)})
            .filter(should_remove)
        )
        metrics = [
            count("*"),
            collect_set(when(should_remove, _bucket_id())),
            collect_set(when(should_remove, col("n"))),
        ]
        write_budget = edges.count()
        while True:
            deltas, (n_deltas, buckets, initial_degrees) = store_and_observe(
                deltas, metrics, self._touched.advance
            )
            if not buckets or write_budget < 0:
                break
            write_budget -= n_deltas
            # Materialized separately, the few nodes to remove can be broadcast, which avoids shuffling the edges.
            nodes_to_remove = deltas.filter(should_remove).select(*_NODE_KEYS)
            nodes_to_remove = (
                nodes_to_remove
                if fits_broadcast(nodes_to_remove)
                else self._leaving.advance(nodes_to_remove)
            )
            candidate_edges = _filter_isin(
                _filter_isin(edges, buckets), initial_degrees, "n"
            )
            removed_edges = lookup(
                candidate_edges,
                nodes_to_remove,
                _NODE_KEYS,
                "left_semi",
                hot_keys=hot_keys,
                by_hash=True,
            )
            decrements = (
                removed_edges.groupBy(*_NEIGHBOR_KEYS).count().toDF(*_NODE_KEYS, "lost")
            )
            decrements, (neighbor_buckets,) = store_and_observe(
                decrements, [collect_set(_bucket_id())], self._losses.advance
            )
            decrements = decrements.join(
                _filter_isin(nodes, neighbor_buckets), list(_NODE_KEYS)
            ).selectExpr(*_NODE_KEYS, "n", "lost", "false")
            grouped_deltas = (
                deltas.withColumn("gone", col("gone") | should_remove)
                .union(decrements)
                .groupBy(*_NODE_KEYS, "n")
            )
            deltas = grouped_deltas.agg(
                F.sum("lost").alias("lost"), bool_or("gone").alias("gone")
            )

        remaining_nodes = nodes.join(deltas.drop("n"), list(_NODE_KEYS), "left").filter(
            "gone IS NOT TRUE"
        )
        remaining_nodes = remaining_nodes.select(
            *_NODE_KEYS, (col("n") - zeroifnull("lost")).alias("n")
        )
        return remaining_nodes, (
            self._without(edges, deltas.filter("gone").select(*_NODE_KEYS))
            if buckets
            else None
        )

    @staticmethod
    def _without(edges: DataFrame, removed_nodes: DataFrame) -> DataFrame:
        hot_keys = HotKeys(edges, _NODE_KEYS, _NEIGHBOR_KEYS)
        for endpoint_keys in _NODE_KEYS, _NEIGHBOR_KEYS:
            edges = lookup(
                edges,
                removed_nodes.toDF(*endpoint_keys),
                endpoint_keys,
                "left_anti",
                hot_keys=hot_keys,
                null_safe=False,
            )
        return edges.select(*_NODE_KEYS, "partner_id")


def compute_k_core(
    ratings: DataFrame, min_movies: int = 10, min_users: int = 10
) -> DataFrame:
    """Compute the k-core in which each user has at least ``min_movies`` movies and each movie ``min_users`` users.

    Returns ``kind, id, n``, where ``n`` is the node's degree within the core. Removing a node can push its neighbors
    below the threshold, so pruning repeats until convergence with no iteration limit.
    """
    pruner = _KCorePruner(min_movies, min_users)
    edges = _to_bidirectional_edges(ratings.select("user_id", "movie_id").distinct())
    while edges is not None:
        nodes, edges = pruner.run(edges)
    return nodes.selectExpr("if(is_user, 'user', 'movie') AS kind", "id", "n")
