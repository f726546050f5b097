"""Tests that shards are balanced, positions are contiguous, and rebalancing minimizes slot movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from starcast.llm import corpus, jobs
from starcast.llm.sharding import (
    N_SLOTS,
    SlotMap,
    assign_shards,
    with_positions,
    write_shards,
)
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text

SLOT_BYTES = np.random.default_rng(0).integers(1, 10_000, N_SLOTS).tolist()


def compute_shard_sizes(slot_map, slot_bytes):
    return np.bincount(slot_map.shard_of, slot_bytes, slot_map.n_shards)


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_manifest_lists_every_document_in_balanced_shards(spark, medium_data):
    texts = dict(
        collect_tuples(
            corpus.read_documents(spark, medium_data).select("doc_id", "text")
        )
    )
    manifest = collect_dicts(jobs.shard_manifest(spark, medium_data))
    shard_sizes = Counter()
    assert sorted(row["doc_id"] for row in manifest) == sorted(texts)
    for row in manifest:
        utf8 = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(utf8) + 1,
            zlib.crc32(utf8),
            "bytes",
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    assert_contiguous_positions((row["shard"], row["slot"]) for row in manifest)


def test_rebalance_moves_slots_only_to_added_or_from_removed_shard():
    eight_shards = SlotMap().rebalanced(SLOT_BYTES, 8)
    nine_shards = eight_shards.rebalanced(SLOT_BYTES, 9)
    seven_shards = eight_shards.rebalanced(SLOT_BYTES, 7)
    assert {
        nine_shards.shard_of[slot] for slot in nine_shards.moved_since(eight_shards)
    } == {8}
    assert {
        eight_shards.shard_of[slot] for slot in seven_shards.moved_since(eight_shards)
    } == {7}
    for slot_map in nine_shards, seven_shards:
        assert (
            slot_map.version == 2
            and np.ptp(compute_shard_sizes(slot_map, SLOT_BYTES))
            <= 0.01 * compute_shard_sizes(slot_map, SLOT_BYTES).mean()
        )
    assert eight_shards.rebalanced(SLOT_BYTES, 8) is eight_shards
    with pytest.raises(ValueError):
        eight_shards.rebalanced(SLOT_BYTES, 0)


def test_oversized_slot_is_isolated_and_other_shards_are_balanced():
    skewed_bytes = [sum(SLOT_BYTES), *SLOT_BYTES[1:]]
    *other_sizes, max_size = sorted(
        compute_shard_sizes(
            SlotMap().rebalanced(SLOT_BYTES, 8).rebalanced(skewed_bytes, 8),
            skewed_bytes,
        )
    )
    assert max_size == skewed_bytes[0] and other_sizes[-1] < 1.02 * other_sizes[0]


def test_map_versions_are_persisted_and_duplicates_span_shards(spark, tmp_path):
    docs = make_documents_df(
        spark, [generate_text(n if n % 3 else 0) for n in range(900)]
    )
    map_dir = f"{tmp_path}/map"
    initial_df, rerun_df, resharded_df = (
        assign_shards(docs, n_shards, map_dir) for n_shards in (4, 4, 5)
    )
    assert_same_rows(initial_df, rerun_df)
    assert_same_rows(initial_df.drop("shard"), resharded_df.drop("shard"))
    assert [
        SlotMap.load(spark, map_dir, version).n_shards for version in (1, 2, None)
    ] == [4, 5, 5]
    assert SlotMap.load(spark, map_dir, 3) is None
    assert initial_df.filter("doc_id % 3 = 0").select("shard").distinct().count() == 4
    write_shards(resharded_df, f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards/shard=4"),
        resharded_df.filter("shard = 4").drop("shard"),
    )


def test_text_shard_key_colocates_duplicates_in_every_version(spark, tmp_path):
    docs = make_documents_df(spark, [generate_text(n % 100) for n in range(400)])
    map_dir = f"{tmp_path}/map"
    for n_shards, sharded_df in (4, assign_shards(docs, 4, map_dir, key=["text"])), (
        5,
        assign_shards(docs, 5, map_dir),
    ):
        assignments = set(collect_tuples(sharded_df.select("text", "shard")))
        assert len(assignments) == 100 and {shard for _, shard in assignments} == set(
            range(n_shards)
        )


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs, tmp_path):
    sharded_df = with_positions(
        assign_shards(odd_docs, 3, f"{tmp_path}/odd"), ["doc_id"], "slot"
    )
    assert sharded_df.columns == odd_docs.columns
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(sharded_df.select("doc_id", "size"), expected_sizes)
    assert_contiguous_positions(collect_tuples(sharded_df.select("shard", "slot")))
    assert with_positions(
        assign_shards(no_docs, 8, f"{tmp_path}/none"), ["doc_id"]
    ).isEmpty()
    assert set(
        Counter(
            SlotMap.load(no_docs.sparkSession, f"{tmp_path}/none").shard_of
        ).values()
    ) == {N_SLOTS // 8}


def reference_slot(doc_id, text):
    hash_value = 42
    for field in doc_id.to_bytes(8, "little"), text.encode(), bytes(4), bytes(4):
        hash_value = xxhash.xxh64_intdigest(field, hash_value)
    return hash_value % N_SLOTS


def test_slots_and_shards_match_reference_assignment(spark, tmp_path):
    texts = [generate_text(seed, 1 + seed % 40) for seed in range(3_000)]
    slots = [reference_slot(*row) for row in enumerate(texts)]
    slot_sizes = Counter()
    for slot, text in zip(slots, texts):
        slot_sizes[slot] += len(text.encode()) + 1
    shard_by_slot, shard_sizes = {}, [0] * 5
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += slot_sizes[slot]
    sharded_df = assign_shards(
        make_documents_df(spark, texts), 5, str(tmp_path)
    ).select("doc_id", "virtual_slot", "shard")
    assert_same_rows(
        sharded_df,
        [(doc_id, slot, shard_by_slot[slot]) for doc_id, slot in enumerate(slots)],
    )
