"""Tests comparing the k-core computation with a pure Python peeling algorithm."""

from collections import Counter
from itertools import product

from starcast.operators.core import compute_k_core
from starcast.plans import review
from starcast.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    count_rows_read,
    count_rows_shuffled,
    run_sql,
    track_scratch_tables,
    collect_tuples,
)
from tests.runs import parametrize_jobs


def reference_k_core(edges, min_degree):
    edges = set(edges)
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        remaining_edges = {
            (user, movie)
            for user, movie in edges
            if min(user_degrees[user], movie_degrees[movie]) >= min_degree
        }
        if remaining_edges == edges:
            return [("user", *entry) for entry in user_degrees.items()] + [
                ("movie", *entry) for entry in movie_degrees.items()
            ]
        edges = remaining_edges


@parametrize_jobs(review.supported_core, on=["small", "medium", "odd", "flat"])
def test_k_core_matches_reference(run):
    edges = collect_tuples(
        run_sql(
            run.data_dir,
            "SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL",
        )
    )
    assert_same_rows(run.rows, reference_k_core(edges, 10))


def test_dangling_chain_is_pruned_iteratively(spark):
    core_edges = list(product([0, 1], [0, 1]))
    chain_edges = [(i + offset, i + 1) for i in range(1, 6) for offset in (0, 1)]
    edges_df = create_local_df(
        spark, core_edges + chain_edges + core_edges, "user_id bigint, movie_id bigint"
    )
    expected = [
        (node_type, node_id, 2) for node_type in ("user", "movie") for node_id in (0, 1)
    ]
    assert_same_rows(reference_k_core(core_edges + chain_edges, 2), expected)
    assert_same_rows(compute_k_core(edges_df, 2, 2), expected)


def test_extra_iterations_do_not_rescan_core(spark):
    core_edges = [
        (user, (user + offset) % 10_000)
        for user in range(10_000)
        for offset in range(10)
    ]

    def count_rows_read_for_chain(chain_length):
        chain_edges = [
            (-i - offset, -i - 1) for i in range(chain_length) for offset in (0, 1)
        ]
        edges_df = create_local_df(
            spark, core_edges + chain_edges, "user_id bigint, movie_id bigint"
        )
        return count_rows_read(
            spark,
            lambda: assert_same_rows(
                compute_k_core(edges_df, 2, 2),
                reference_k_core(core_edges + chain_edges, 2),
            ),
        )

    # Each chain segment takes two iterations to prune.
    assert (
        count_rows_read_for_chain(9) - count_rows_read_for_chain(1)
        < len(core_edges) / 2
    )


def test_edges_are_materialized_once(shuffling_spark, monkeypatch):
    edges = [*product(range(30), range(30)), (30, 0), (30, 30)]
    scratch_tables = track_scratch_tables(monkeypatch)
    core_df = compute_k_core(
        create_local_df(shuffling_spark, edges, "user_id bigint, movie_id bigint"), 2, 2
    )
    assert_same_rows(core_df, reference_k_core(edges, 2))
    assert sum(n_rows for _, n_rows in scratch_tables) < 3 * len(edges)


def test_pruning_many_low_degree_nodes_does_not_reshuffle_remaining_edges(
    shuffling_spark,
):
    edges = [
        *product(range(400), range(400)),
        *((movie % 400, movie) for movie in range(400, 10_400)),
    ]
    edges_df = create_local_df(
        shuffling_spark, edges, "user_id bigint, movie_id bigint"
    )
    n_shuffled = count_rows_shuffled(
        shuffling_spark,
        lambda: assert_same_rows(
            compute_k_core(edges_df, 2, 2), reference_k_core(edges, 2)
        ),
    )
    # Each edge is shuffled once for deduplication and once per endpoint for materialization.
    assert n_shuffled < 4.5 * len(edges)
