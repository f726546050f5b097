"""Ternary search tree built by each task over one shard of sorted conversations (Bentley and Sedgewick, 1997).

A conversation is encoded as a ``path`` of symbols. The first symbol represents the entire prefix before the path, and
each later symbol represents one turn. The trailing bytes of a symbol hold the length of its text.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LENGTH_BYTES = 4

# Metrics for a conversation's turns beyond the end of its path, which are added to the path's terminal node.
TAIL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

# ``node`` and ``parent_node`` identify a node or parent that may also occur in other shards, and are null otherwise.
SHARD_NODE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("shard", "stretch", "level", "conv_id", "parent_conv_id")
        ),
        *((name, pa.int64()) for name in ("n_tokens", "n_convs", *TAIL_COLUMNS)),
        ("leaf", pa.bool_()),
        ("members", pa.list_(pa.int64())),
        ("node", pa.binary()),
        ("parent_node", pa.binary()),
    ]
)


class TernaryTree:
    """A ternary search tree over sorted sequences of turn ids, inserted median first to balance sibling searches.

    Nodes are numbered from 1, and 0 is the null link. Node 0 is a sentinel that only points to the root. Each node
    represents one prefix: ``lower`` and ``higher`` link to its siblings, and ``following`` links to its children.
    ``terminals`` holds the node at which each key ends.
    """

    def __init__(self, keys: Sequence[Sequence[int]]):
        self.turns = [0]
        self.lower = [0]
        self.following = [0]
        self.higher = [0]
        self.terminals = [0] * len(keys)
        stack = [(0, len(keys))]
        while stack:
            start, end = stack.pop()
            if start < end:
                median = (start + end) // 2
                self.terminals[median] = self._insert(keys[median])
                stack += (start, median), (median + 1, end)

    def _insert(self, key: Sequence[int]) -> int:
        node, turns = 0, self.turns
        for turn in key:
            links, source = self.following, node
            while (node := links[source]) and turns[node] != turn:
                links = self.lower if turn < turns[node] else self.higher
                source = node
            if not node:
                node = links[source] = len(turns)
                turns.append(turn)
                self.lower.append(0)
                self.following.append(0)
                self.higher.append(0)
        return node

    def traverse(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(node, parent, level)`` in pre-order, where ``parent`` is the node of the preceding prefix."""
        stack = [(self.following[0], 0, 0)]
        while stack:
            node, parent, level = entry = stack.pop()
            if node:
                yield entry
                stack += (self.higher[node], parent, level), (
                    self.lower[node],
                    parent,
                    level,
                )
                stack.append((self.following[node], node, level + 1))


def _encode_paths(paths: pa.ListArray) -> tuple[list[list[int]], list[bytes]]:
    """Dictionary-encode paths, returning turn ids and the dictionary, which is sorted to preserve path order."""
    symbols = paths.flatten()
    dictionary = symbols.unique().sort()
    ids = pc.index_in(symbols, dictionary).to_numpy().tolist()
    ends = np.cumsum(paths.value_lengths()).tolist()
    return [
        ids[start:end] for start, end in pairwise([0, *ends])
    ], dictionary.to_pylist()


def _boundary_digests(
    tree: TernaryTree, parents: dict[int, int], symbols: list[bytes]
) -> dict[int, bytes]:
    """Return a prefix digest for each node of the first and last keys. Only these nodes can occur in other shards."""
    digests = {}
    for terminal in tree.terminals[0], tree.terminals[-1]:
        path = [terminal]
        while parents[path[-1]]:
            path.append(parents[path[-1]])
        for node in reversed(path):
            digests[node] = hashlib.sha256(
                digests.get(parents[node], b"") + symbols[tree.turns[node]]
            ).digest()
    return digests


def build_shard_nodes(shard: pa.RecordBatch, max_level: int) -> pa.RecordBatch:
    """Build the prefix tree for one shard and return its nodes in ``SHARD_NODE_SCHEMA``.

    The input has columns ``place, conv_id, stretch, path`` and ``TAIL_COLUMNS``, and must be sorted by path and id.
    Metrics cover only this shard's conversations. A path that reaches ``max_level`` continues in another row.
    """
    keys, symbols = _encode_paths(shard["path"])
    tree = TernaryTree(keys)
    n_tokens = [int.from_bytes(symbols[turn][-LENGTH_BYTES:]) for turn in tree.turns]
    segments, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * len(tree.turns) for _ in range(5)
    )
    min_ids = [2**63] * len(tree.turns)
    is_leaf = [False] * len(tree.turns)
    members = {}

    rows = zip(
        *(
            shard[name].to_numpy().tolist()
            for name in ("conv_id", "stretch", *TAIL_COLUMNS)
        )
    )
    for (
        key,
        node,
        (conv_id, segment, tail_children, tail_leaves, tail_saved_tokens),
    ) in zip(keys, tree.terminals, rows):
        min_ids[node], segments[node] = min(min_ids[node], conv_id), segment
        n_convs[node] += 1
        n_children[node] += tail_children
        n_leaves[node] += tail_leaves
        saved_tokens[node] += tail_saved_tokens
        if len(key) <= max_level:
            members.setdefault(node, []).append(conv_id)

    preorder = list(tree.traverse())
    for node, parent, level in reversed(preorder):
        is_leaf[node] = level < max_level and not n_children[node]
        n_leaves[node] += is_leaf[node]
        saved_tokens[node] += (n_convs[node] - 1) * n_tokens[node]
        min_ids[parent], segments[parent] = (
            min(min_ids[parent], min_ids[node]),
            segments[node],
        )
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]

    nodes, parents, levels = zip(*preorder)
    digests = _boundary_digests(tree, dict(zip(nodes, parents)), symbols)
    metrics = {
        "stretch": segments,
        "conv_id": min_ids,
        "n_tokens": n_tokens,
        "n_convs": n_convs,
        "leaf": is_leaf,
    }
    metrics |= dict(zip(TAIL_COLUMNS, (n_children, n_leaves, saved_tokens)))
    columns = {
        name: [values[node] for node in nodes] for name, values in metrics.items()
    } | {
        "shard": pa.repeat(shard["place"][0], len(nodes)),
        "level": levels,
        "parent_conv_id": [min_ids[parent] if parent else None for parent in parents],
        "members": list(map(members.get, nodes)),
        "node": list(map(digests.get, nodes)),
        "parent_node": list(map(digests.get, parents)),
    }
    return pa.RecordBatch.from_pydict(columns, SHARD_NODE_SCHEMA)
