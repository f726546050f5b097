"""Tests that SimHash fingerprints, anchors, similar pairs and duplicate groups match a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from starcast.llm import corpus, jobs
from starcast.llm.components import connected_components
from starcast.llm.simhash import (
    CoveringCode,
    drop_near_duplicates,
    find_similar_pairs,
    near_duplicate_groups,
)
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_fingerprint_maps_to_exactly_the_anchors_within_hamming_distance(spark):
    code = CoveringCode(parity_bits=3)
    fingerprints_df = spark.range(128).toDF("fingerprint")
    anchors = [
        anchor for anchor, _ in collect_tuples(code.anchors_within(fingerprints_df, 0))
    ]
    assert len(anchors) == 16
    assert sorted(
        fingerprint
        for _, fingerprint in collect_tuples(
            code.anchors_within(fingerprints_df, code.radius)
        )
    ) == list(range(128))
    expected = [
        (anchor, fingerprint)
        for anchor in anchors
        for fingerprint in range(128)
        if (anchor ^ fingerprint).bit_count() <= 3
    ]
    assert_same_rows(code.anchors_within(fingerprints_df, 3), expected)


@pytest.mark.parametrize("max_distance, parity_bits", [(2, 5), (3, 5), (1, 4), (2, 6)])
def test_every_similar_pair_is_found_exactly_once(
    shuffling_spark, max_distance, parity_bits
):
    rng = random.Random(max_distance)
    fingerprints = {
        0,
        2**64 - 1,
        1 << 63,
        1 | 1 << 31,
        1 | 1 << 31 | 1 << 62,
        *(rng.getrandbits(64) for _ in range(20)),
    }
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    expected = [
        sorted([to_signed_int64(a), to_signed_int64(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_df(
        shuffling_spark,
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    assert_same_rows(
        find_similar_pairs(fingerprints_df, max_distance, CoveringCode(parity_bits)),
        expected,
    )


def test_skewed_anchor_is_split_without_losing_pairs(shuffling_spark):
    # Fingerprints with two identical halves all XOR-fold to zero, so they share an anchor.
    fingerprints = [half | half << 31 for half in range(512)] + [1, 1 << 40, 3 << 60]
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    fingerprints_df = create_local_df(
        shuffling_spark,
        [(fingerprint,) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    pairs_df = find_similar_pairs(fingerprints_df, crowd=50)
    assert re.search(
        r"hashpartitioning\(anchor#\w+, part#", get_physical_plan(pairs_df)
    )
    assert_same_rows(pairs_df, expected)


def test_connected_components_of_path_star_and_random_graphs(shuffling_spark):
    rng = random.Random(0)
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, 1001 + n) for n in range(400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_tuples(
        connected_components(
            create_local_df(shuffling_spark, edges, "a bigint, b bigint")
        )
    )
    assert len(actual) == len(expected)
    assert all(
        {other for other, label in actual if label == component} == expected[node]
        for node, component in actual
    )


def test_job_matches_brute_force(spark, small_data, tmp_path):
    words = generate_text(5, 400).split()
    edited_rows = [
        (1000 + n, " ".join([*words[:n], "Edited", *words[n + 1 :]]))
        for n in range(0, 400, 8)
    ]
    rows = [
        *collect_tuples(
            corpus.read_documents(spark, small_data).select("doc_id", "text")
        ),
        *edited_rows,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_groups(rows)
    ]
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(expected)
    )
    assert_same_rows(jobs.near_duplicates(spark, str(tmp_path)), expected)


def test_edge_case_groups_match_reference(odd_docs):
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_groups(make_edge_case_rows())
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    blank_duplicates = {(1, ""), (2, make_edge_case_rows()[2][1]), (None, None)}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row[:2] for row in make_edge_case_rows()} - blank_duplicates,
    )
    assert drop_near_duplicates(no_docs).isEmpty()


def test_deduplication_is_order_independent_when_id_and_text_tie(spark):
    rows = [(1, "one text", "en", source) for source in "abcde"]
    assert_same_rows(
        *(
            drop_near_duplicates(make_documents_df(spark, ordered_rows))
            for ordered_rows in (rows, rows[::-1])
        )
    )
