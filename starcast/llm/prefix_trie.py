"""Build a prefix trie of conversation turns and count the tokens saved by sharing those prefixes.

The build never shuffles text: each turn is encoded at read time as a symbol, 160 bits of the SHA-256 of its role and
text. Conversations are sorted by their symbols and split into range shards of bounded size, and each shard is built
into one ``ternary_tree``. A common prefix, or a large group of duplicates, simply spans many shards. Only the nodes on
a shard's first and last path can also appear in other shards, so only those boundary nodes are merged afterwards.

Very long conversations are also split into segments (the ``stretch`` column). Each segment is a row whose first symbol
is a hash of all preceding turns, so later segments form separate tries. Their totals are computed first and propagated
to earlier segments through ``TAIL_COLUMNS``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.expressions import null_to_empty
from starcast.llm.ternary_tree import (
    LENGTH_BYTES,
    SHARD_NODE_SCHEMA,
    TAIL_COLUMNS,
    build_shard_nodes,
)
from starcast.operators.joins import lookup, materialize_unless_small
from starcast.operators.rows import (
    with_global_row_number,
    repeat_rows,
    with_running_total,
)
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize

TURNS_PER_SHARD = 1 << 16
TURNS_PER_SEGMENT = 1 << 10

_DIGEST_BYTES = 20
_DIGEST_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]
)
_DIGESTS_PER_BATCH = 10_000


def _encode_symbol(content: Column, length: Column) -> Column:
    digest = substring(sha2(content, 256), 1, 2 * _DIGEST_BYTES)
    return unhex(concat(digest, lpad(F.hex(length), 2 * LENGTH_BYTES, "0")))


def _turns_to_symbols(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    role = null_to_empty("role")
    text = null_to_empty("text")
    symbol = _encode_symbol(
        concat_ws(":", F.length(role), role, text), F.length(text)
    ).alias("symbol")
    return turns.select(
        col("conv_id").cast("bigint"), "turn", symbol, *extra_cols
    ).dropna(subset="conv_id")


def _collect_segments(symbols: DataFrame) -> DataFrame:
    """Aggregate to ``conv_id, stretch, symbols``. A row with a null symbol only ensures that its segment exists."""
    turns = collect_list(when(isnotnull("symbol"), struct("turn", "symbol")))
    return symbols.groupBy("conv_id", "stretch").agg(
        sort_array(turns)["symbol"].alias("symbols")
    )


def _with_path(segments: DataFrame, *prefix_hash: Column) -> DataFrame:
    prefix_symbol = _encode_symbol(concat_ws(",", *prefix_hash), lit(0))
    return segments.select(
        "conv_id", "stretch", array_prepend("symbols", prefix_symbol).alias("path")
    )


def _build_long_paths(
    symbols: DataFrame, turn_counts: DataFrame, stretch_turns: int
) -> DataFrame:
    """Build one path per segment of each long conversation. The last segment is never full, so it may be empty."""
    numbered = with_global_row_number(
        symbols, ["conv_id", "turn", "symbol", "copy"], "number"
    )
    offsets = materialize_unless_small(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    )
    segmented = lookup(numbered, offsets, "conv_id").withColumn(
        "stretch", expr(f"(number - first) div {stretch_turns}")
    )
    last_segments = turn_counts.selectExpr(
        "conv_id", f"count div {stretch_turns} AS stretch"
    )
    digest = sha2(concat_ws(",", "stretch", transform("symbols", F.hex)), 256)
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = materialize(
        _collect_segments(
            segmented.unionByName(last_segments, allowMissingColumns=True)
        )
    )
    digest_parts = [
        conv(substring(digest, start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    ]
    prefix_hash = array(
        *(bit_xor(part).over(preceding).cast("string") for part in digest_parts)
    ).alias("history")
    prefix_hashes = segments.select("conv_id", "stretch", prefix_hash)
    return _with_path(
        segments.join(prefix_hashes, ["conv_id", "stretch"]), col("history")
    )


def _build_shards(
    shard_turns: int, stretch_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shard_ids = (
            np.cumsum(batch["path"].value_lengths(), dtype=np.int64) // shard_turns
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(shard_ids)) + 1), len(batch)]
        ):
            yield build_shard_nodes(batch[start:end], stretch_turns)


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial rows of each boundary node from consecutive shards into one row.

    Rows that continue a node from the previous shard form a chain along their shard's first path. They need correcting
    because a plain sum would count each as an extra child, miss the tokens saved by its first member, and still count
    the leaf that ended the previous shard.
    """
    prev_is_leaf = lag("leaf").over(Window.partitionBy("node").orderBy("shard"))
    flagged = partial_nodes.withColumn("was_leaf", prev_is_leaf)
    is_continuation = isnotnull("was_leaf")

    def sum_over_chain(value: Column) -> Column:
        return F.sum(when(is_continuation, value)).over(
            Window.partitionBy("shard").orderBy(desc("level"))
        )

    corrections = {
        "n_children": -(sum_over_chain(lit(1)) > 1).cast("int"),
        "n_leaves": -sum_over_chain(col("was_leaf").cast("int")),
        "saved_tokens": sum_over_chain(col("n_tokens")),
    }
    return (
        flagged.withColumns(
            {
                name: col(name) + when(is_continuation, delta).otherwise(0)
                for name, delta in corrections.items()
            }
        )
        .groupBy("node", "parent_node", "stretch", "level", "n_tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", *TAIL_COLUMNS)),
        )
    )


def _build_forest(
    paths: DataFrame, shard_turns: int, stretch_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trie nodes for ``paths`` and the ``members`` that end at each, identifying nodes by ``conv_id``."""
    sorted_paths = paths.orderBy("path", "conv_id").withColumn(
        "place", monotonically_increasing_id()
    )
    build_shards = partial(_build_shards, shard_turns, stretch_turns)
    shard_nodes = materialize(
        sorted_paths.mapInArrow(build_shards, from_arrow_schema(SHARD_NODE_SCHEMA))
    )
    merged = materialize(_merge_boundary_nodes(shard_nodes.where("node IS NOT NULL")))

    def with_merged_id(df: DataFrame, node_col: str, id_col: str) -> DataFrame:
        ids = merged.select("node", "conv_id").toDF(node_col, id_col)
        return df.where(isnull(node_col)).unionByName(
            lookup(df.where(isnotnull(node_col)).drop(id_col), ids, node_col)
        )

    nodes = shard_nodes.where("node IS NULL").unionByName(
        merged, allowMissingColumns=True
    )
    ends = shard_nodes.where("members IS NOT NULL")
    return with_merged_id(nodes, "parent_node", "parent_conv_id"), with_merged_id(
        ends, "node", "conv_id"
    )


def _with_tail_totals(paths: DataFrame, tail_nodes: DataFrame) -> DataFrame:
    """Add the totals of each later segment's trie to all earlier segments of its member with the lowest ``conv_id``."""
    keys = ["conv_id", "stretch"]
    roots = tail_nodes.where("level = 0").withColumn("stretch", col("stretch") - 1)
    tail_window = Window.partitionBy("conv_id").orderBy(desc("stretch"))
    totals = (
        F.sum(name).over(tail_window).alias(name)
        for name in ("n_leaves", "saved_tokens")
    )
    return paths.join(
        paths.select(keys)
        .join(roots, keys, "left")
        .select(*keys, "n_children", *totals)
        .fillna(0),
        keys,
    )


def _hash_member_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_members(
        node_key: tuple[int, int], chunks: Iterator[tuple]
    ) -> tuple[int, int, str]:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, chunk in chunks:
            hasher.update(b"," + chunk)
        return *node_key, hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        hash_members(node_key, chunks)
        for node_key, chunks in groupby(rows, itemgetter(0, 1))
    )
    while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*output_rows)), _DIGEST_SCHEMA)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the lowest id of the conversations with that prefix.

    ``nodes`` also has ``parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, n_tokens``. ``n_tokens`` is the
    number of code points in the text of the node's last turn. ``n_leaves`` and ``saved_tokens`` are summed over the
    subtree, where each node saves ``n_tokens * (n_convs - 1)``. ``ends`` lists the conversations that end at each node
    as ``members``, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-separated ids that end at each node.

        Partial SHA-256 digests cannot be merged, so a node's sorted, concatenated chunks stream through one hasher.
        """
        joined_ids = array_join(col("members").cast("array<string>"), ",").cast(
            "binary"
        )
        chunks = self.ends.select(
            "conv_id",
            "depth",
            col("members")[0].alias("first"),
            joined_ids.alias("run"),
        )
        sorted_chunks = (
            chunks.repartition("conv_id", "depth")
            .sortWithinPartitions("conv_id", "depth", "first")
            .drop("first")
        )
        digests = sorted_chunks.mapInArrow(
            _hash_member_groups, from_arrow_schema(_DIGEST_SCHEMA)
        )
        empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
            empty_digest
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = TURNS_PER_SHARD,
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix from a ``conv_id, turn, role, text`` table.

    The root, at depth 0, is the empty prefix. The ids in ``conversations`` are included even if they have no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by symbol, so input row order does not matter. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts are never truncated. Duplicate
    rows count as additional turns. If there are no conversations, the trie has no nodes, not even a root. Other columns
    are ignored.
    """
    if min(shard_turns, stretch_turns) < 1:
        raise ValueError("shards and stretches must hold at least one turn")
    symbols = materialize(_turns_to_symbols(turns))
    zero_tails = dict.fromkeys(TAIL_COLUMNS, lit(0))
    build_forest = partial(
        _build_forest, shard_turns=shard_turns, stretch_turns=stretch_turns
    )
    long_convs = symbols.groupBy("conv_id").count().where(col("count") >= stretch_turns)
    long_convs, (n_long,) = store_and_observe(long_convs, ["count(*)"])

    short_symbols = lookup(symbols, long_convs, "conv_id", "left_anti")
    if conversations is not None:
        short_symbols = short_symbols.unionByName(
            conversations.selectExpr("bigint(conv_id)").dropna(),
            allowMissingColumns=True,
        )
    paths = _with_path(
        _collect_segments(short_symbols.withColumn("stretch", lit(0)))
    ).withColumns(zero_tails)
    if n_long:
        # Use the file row index as a tiebreaker so that duplicate rows also spread across the sort's partitions.
        indexed = symbols.withColumn(
            "copy", symbols.metadataColumn("_metadata")["row_index"]
        )
        long_paths = materialize(
            _build_long_paths(
                lookup(indexed, long_convs, "conv_id", "left_semi"),
                long_convs,
                stretch_turns,
            )
        )
        tail_nodes, _ = build_forest(
            long_paths.where("stretch > 0").withColumns(zero_tails)
        )
        paths = lookup(paths, long_convs, "conv_id", "left_anti").unionByName(
            _with_tail_totals(long_paths, tail_nodes)
        )

    nodes, ends = (
        df.withColumn("depth", expr(f"stretch * {stretch_turns} + level"))
        for df in build_forest(paths)
    )
    # The root of a later segment's trie duplicates the last node of the previous segment.
    nodes = nodes.where("level > 0 OR stretch = 0")
    value_cols = "parent_conv_id", "n_convs", *TAIL_COLUMNS, "n_tokens"
    return PrefixTrie(
        nodes.select("conv_id", "depth", *value_cols),
        ends.select("conv_id", "depth", "members"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and full ``text`` of each node's last turn, looked up in the table the trie was built from.

    Turns are numbered across tasks using only their symbols. If the nodes' symbols are small enough to broadcast, only
    the matching texts are shuffled. Ties, duplicates and nulls are handled as in ``build_prefix_trie``. The root gets
    nulls, other node columns pass through, and empty ``nodes`` gives an empty result.
    """
    node_keys = ["conv_id", "depth"]
    content_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    symbol_counts = materialize(
        _turns_to_symbols(turns).groupBy("conv_id", "turn", "symbol").count()
    )
    running_counts = materialize(
        with_running_total(
            symbol_counts, "count", ["turn", "symbol"], "last", ["conv_id"]
        )
    )
    turn_depths = repeat_rows(running_counts, "count", "copy").selectExpr(
        "conv_id", "last - count + copy AS depth", "symbol"
    )
    node_symbols = materialize(
        nodes.select(*node_keys, struct("*").alias("node")).join(
            turn_depths, node_keys, "left"
        )
    )
    distinct_symbols = materialize(node_symbols.select("symbol").distinct())
    texts = materialize(
        lookup(
            _turns_to_symbols(turns, *content_cols).drop("conv_id", "turn"),
            distinct_symbols,
            "symbol",
            "inner",
        ).distinct()
    )
    passthrough_cols = (
        col("node")[name].alias(name) for name in nodes.drop("role", "text").columns
    )
    return lookup(node_symbols, texts, "symbol").select(
        *passthrough_cols, "role", "text"
    )
