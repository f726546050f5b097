"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each round, every node is labelled with its lowest-hash neighbour, itself included. Edges are then relabelled, and
self-loops and duplicates are dropped. The graph shrinks by a constant factor regardless of its shape, so even a long
chain needs only O(log n) rounds. Every round is materialised, so losing an executor recomputes only part of one round.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starcast.operators.joins import HotKeys, lookup
from starcast.sources.scratch import materialize


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name"))
        for endpoint in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("lower_end")
    )
    return endpoints.groupBy("node").agg(
        min_by("lower_end.name", "lower_end.hash").alias("component")
    )


def _contract_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    relabelled, hot_keys = edges, HotKeys(edges)
    for endpoint in "ab":
        relabelled = lookup(
            relabelled,
            names.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            hot_keys=hot_keys,
            null_safe=False,
        )
    cross_edges = relabelled.filter("new_a != new_b")
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the non-null edges ``a, b``. Component ids are node ids."""
    labels_by_round = []
    edges = materialize(edges.select("a", "b"))
    for seed in count():
        labels_by_round.append(materialize(_assign_component_labels(edges, seed)))
        edges = materialize(_contract_edges(edges, labels_by_round[-1]))
        if edges.isEmpty():
            break
    components = labels_by_round.pop()
    for labels in reversed(labels_by_round):
        joined = lookup(
            labels, components.toDF("component", "later"), "component", null_safe=False
        )
        components = materialize(
            joined.select("node", coalesce("later", "component").alias("component"))
        )
    return components
