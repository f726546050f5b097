"""Tests that the sharded trie matches a reference that enumerates every prefix. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from starcast.llm import jobs
from starcast.llm.prefix_trie import build_prefix_trie, with_last_turns
from starcast.llm.ternary_tree import TernaryTree
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_report(conversations):
    """Return the expected ``build_trie_report`` rows for a mapping of conversation IDs to lists of (role, text)."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    rows = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_rows = ids_by_prefix[prefix], [
            rows[(*prefix, turn)] for turn in children[prefix]
        ]
        parent, n_tokens = (
            (ids_by_prefix[prefix[:-1]][0], len(prefix[-1][1])) if prefix else (None, 0)
        )
        n_leaves = sum(row[5] for row in child_rows) or 1
        saved_tokens = (len(ids) - 1) * n_tokens + sum(row[6] for row in child_rows)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[prefix] = (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(child_rows),
            n_leaves,
            saved_tokens,
            digest,
            n_tokens,
        )
    return list(rows.values())


def build_test_trie(spark, conversations, **trie_options):
    rows = [
        (conv_id, 2 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return build_prefix_trie(
        create_local_df(spark, rows, TURN_SCHEMA), ids_df, **trie_options
    )


def generate_conversations(n_conversations, max_turns):
    """Generate conversations from three distinct turns so that many share prefixes. About a third are identical."""
    rng = random.Random(n_conversations)
    turns = [("user", "hi"), ("user", "hello 😀"), ("assistant", "hi")]
    ids = rng.sample(range(-50, 2_000), n_conversations)
    return {
        i: (
            turns
            if i % 3 == 0
            else rng.choices(turns, [8, 1, 1], k=rng.randint(0, max_turns))
        )
        for i in ids
    }


def test_trie_matches_hand_computed_example(spark):
    question = ("user", "Why?")
    long_answer = ("assistant", "Because.")
    short_answer = ("assistant", "No.")
    trie = build_test_trie(
        spark,
        {
            7: [question, long_answer],
            3: [question, short_answer],
            10: [question, long_answer],
            5: [question],
            9: [],
        },
    )
    root = (3, 0, None, 5, 1, 2, 20, 0)
    question_node = (3, 1, 3, 4, 2, 2, 20, 4)
    expected_nodes = [
        root,
        question_node,
        (3, 2, 3, 1, 0, 1, 0, 3),
        (7, 2, 3, 2, 0, 1, 8, 8),
    ]
    assert_same_rows(trie.nodes, expected_nodes)
    assert_same_rows(
        trie.ends, [(3, 0, [9]), (3, 1, [5]), (3, 2, [3]), (7, 2, [7, 10])]
    )


@pytest.mark.parametrize(
    "shard_turns, stretch_turns", [(1, 100), (23, 100), (10_000, 1), (17, 3)]
)
def test_trie_is_independent_of_shard_and_segment_sizes(
    shuffling_spark, shard_turns, stretch_turns
):
    conversations = generate_conversations(300, 10)
    trie = build_test_trie(
        shuffling_spark,
        conversations,
        shard_turns=shard_turns,
        stretch_turns=stretch_turns,
    )
    assert_same_rows(jobs.build_trie_report(trie), reference_trie_report(conversations))
    assert (
        max(len(members) for _, _, members in collect_tuples(trie.ends)) <= shard_turns
    )


def test_handles_skewed_conversation_lengths_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    long_conversation = [("user", f"and {position % 7}") for position in range(2_048)]
    conversations = generate_conversations(200, 6) | {
        3_000: long_conversation,
        3_001: long_conversation[:1_500] + long_conversation[:9],
        -99: long_conversation[:1_024],
    }
    assert_same_rows(
        jobs.build_trie_report(build_test_trie(session, conversations)),
        reference_trie_report(conversations),
    )


def test_median_insertion_balances_siblings():
    tree = TernaryTree([[0, turn] for turn in range(1_023)])
    level, height = [tree.following[1]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10


def test_handles_edge_case_rows(spark):
    rows = [(conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, 0, "user", EDGE_CASE_TEXTS[-1] + "!"),
        (21, 0, "us", "erx"),
        (22, 5, None, "b"),
        (22, None, "", "a"),
    ]
    rows += [*[(23, 1, "", "a")] * 3, (None, 0, "user", "nobody's")]
    expected = {
        conv_id: [("user", text or "")] for conv_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    expected |= {
        20: [rows[9][2:]],
        21: [("us", "erx")],
        22: [("", "a"), ("", "b")],
        23: [("", "a")] * 3,
    }
    turns_df = with_conflicting_columns(create_local_df(spark, rows, TURN_SCHEMA))
    turns_df = turns_df.selectExpr("*", "1 AS symbol", "1 AS path", "1 AS stretch")
    assert_same_rows(
        jobs.build_trie_report(build_prefix_trie(turns_df, turns_df)),
        reference_trie_report(expected),
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert (
        collect_tuples(
            build_prefix_trie(create_local_df(spark, rows, TURN_SCHEMA)).nodes.select(
                "n_convs"
            )
        )
        == [(2,)] * 3
    )


@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 2: []}], ids=["none", "no turns"]
)
def test_handles_empty_inputs(spark, conversations):
    assert_same_rows(
        jobs.build_trie_report(build_test_trie(spark, conversations)),
        reference_trie_report(conversations),
    )


def test_job_matches_reference_on_full_table(spark, medium_data):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        collect_tuples(spark.read.parquet(f"{medium_data}/conversations.parquet"))
    ):
        conversations[conv_id].append((role, text))
    assert_same_rows(
        jobs.conversation_trie(spark, medium_data), reference_trie_report(conversations)
    )


def test_with_last_turns_adds_role_and_text_to_nodes(shuffling_spark):
    # The turns are synthetic. Conversation 3 has a duplicate row and two different turns with the same turn number.
    long_text = "ü" * 200_000
    rows = [
        (1, None, None, "hi"),
        (1, 7, "bot", long_text),
        (2, 0, "", "hi"),
        (2, 1, "bot", None),
        (None, 0, "x", "lost"),
    ]
    rows += [(3, 0, "a", "x"), (3, 0, "a", "x"), (3, 1, "b", "yy"), (3, 1, "c", "zzz")]
    turns_df = create_local_df(
        shuffling_spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    nodes_df = build_prefix_trie(turns_df).nodes.selectExpr(
        "conv_id", "depth", "n_tokens AS symbol", "7 AS text"
    )
    root, *descendants = sorted(
        collect_tuples(with_last_turns(nodes_df, turns_df)), key=lambda node: node[:2]
    )
    assert root == (1, 0, 0, None, None)
    assert descendants[:3] == [
        (1, 1, 2, "", "hi"),
        (1, 2, len(long_text), "bot", long_text),
        (2, 2, 0, "bot", ""),
    ]
    assert descendants[3:5] == [(3, 1, 1, "a", "x"), (3, 2, 1, "a", "x")]
    assert sorted(node[2:] for node in descendants[5:]) == [
        (2, "b", "yy"),
        (3, "c", "zzz"),
    ]
    assert with_last_turns(nodes_df.limit(0), turns_df.limit(0)).isEmpty()
