"""Tests that packing preserves every token, leaves no gaps, and uses a near-minimal number of sequences."""

import math
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import corpus, jobs
from starcast.llm.bin_search import best_fit_decreasing, improve_by_swaps
from starcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starcast.llm.tokens import token_ids, resolve_tokenizer_path
from starcast.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def count_valid_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aZé.,!?'sİΣ1 ",
        "  ",
        "\n",
        "\u0301",
        "\u00a0",
        "\x1c",
        "\u0958",
        "the",
        "😀",
        "<|endoftext|>",
        "</w>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size % 30)) for size in range(2000)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for text, ids in collect_tuples(
        make_documents_df(spark, texts).select(
            "text", token_ids("text", resolve_tokenizer_path(name))
        )
    ):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.integers(1, 30), max_size=40), st.booleans())
def test_swap_search_preserves_items_and_reaches_local_optimum(
    sizes, use_singleton_bins
):
    initial_bins = (
        [[size] for size in sizes]
        if use_singleton_bins
        else best_fit_decreasing(sizes, 30)
    )
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in bins)
    for target_bin, source_bin in permutations(bins, 2):
        for n_outgoing, n_incoming in (0, 1), (1, 1), (2, 1), (1, 2):
            gains = {
                sum(incoming) - sum(outgoing)
                for outgoing in combinations(target_bin, n_outgoing)
                for incoming in combinations(source_bin, n_incoming)
            }
            assert sum(target_bin) <= sum(source_bin) or not any(
                0 < gain <= 30 - sum(target_bin) for gain in gains
            )


def test_swaps_use_fewer_bins_than_best_fit():
    greedy_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(greedy_bins) == 3 and len(improve_by_swaps(greedy_bins, 10)) == 2
    sizes = random.Random(0).choices(range(900, 1900), k=3000)
    greedy_bins = best_fit_decreasing(sizes, 4096)
    assert len(improve_by_swaps(greedy_bins, 4096)) < 0.97 * len(greedy_bins)


def test_job_packs_all_tokens_into_minimum_number_of_sequences(
    spark, medium_data, vocabulary
):
    packed_table = jobs.packed_pieces(spark, medium_data).toArrow()
    chunks = reference_pieces(
        collect_tuples(corpus.read_documents(spark, medium_data)), vocabulary, 4096
    )
    expected = [
        (doc_id, chunk_index, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, chunk_index, start, ids in chunks
    ]
    assert_same_rows(packed_table.drop_columns(["sequence_id", "offset"]), expected)
    assert count_valid_sequences(collect_dicts(packed_table), 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    lengths = random.Random(1).choices(range(1, 100), k=4000)
    rows = [
        *((doc_id, 0, length) for doc_id, length in enumerate(lengths)),
        *[(None, 0, 7)] * 2000,
    ]
    packed_rows = collect_dicts(
        pack_chunks(
            create_local_df(spark, rows, "doc_id bigint, piece int, length bigint"),
            128,
            pool_pieces=1000,
        )
    )
    assert len(packed_rows) == len(rows)
    assert (
        len({row["sequence_id"] >> 32 for row in packed_rows if row["doc_id"] is None})
        == 6
    )
    assert (
        count_valid_sequences(packed_rows, 128) <= sum(row[2] for row in rows) / 128 + 6
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, no_docs, vocabulary):
    unpacked = []
    for row in collect_dicts(
        assemble_sequences(
            pack_chunks(chunk_documents(odd_docs, vocabulary, 1, 64), 64)
        )
    ):
        byte_offsets = [4 * offset for offset in row["offsets"]]
        unpacked += [
            (doc_id, row["ids"][start:end])
            for doc_id, start, end in zip(
                row["doc_ids"], byte_offsets, [*byte_offsets[1:], 4 * 64]
            )
        ]
    assert_same_rows(
        unpacked,
        [
            (doc_id, ids)
            for doc_id, _, _, ids in reference_pieces(
                make_edge_case_rows(), vocabulary, 64
            )
        ],
    )
    assert pack_chunks(chunk_documents(no_docs, vocabulary, 1)).isEmpty()


def test_token_ids_are_never_shuffled(odd_docs, vocabulary):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*",
        get_physical_plan(pack_chunks(chunk_documents(odd_docs, vocabulary, 1))),
    )
    assert exchange_inputs and not any("row#" in columns for columns in exchange_inputs)


def test_only_documents_exceeding_capacity_are_split(spark, vocabulary):
    chunks_df = chunk_documents(
        make_documents_df(spark, ["the " * 7, "the " * 8]), vocabulary, 1, capacity=8
    )
    assert_same_rows(chunks_df.drop("ids"), [(0, 0, 0, 8), (1, 0, 0, 8), (1, 1, 8, 1)])
