"""Tests that detected secret spans match a pure-Python reference. All credentials here are synthetic."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starcast.llm import corpus, jobs
from starcast.llm.secret_scan import CHARACTER_CLASSES, max_window_entropy, scan_secrets
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text

HEX_SECRET = "3f9a1c7e5b2d8046e1a9c3f7b5d20864aa51"
ALPHANUMERIC_SECRET = "q8Zr2LxV0nT5mKd7WbY3sHf9"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def find_regex_spans(text):
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, regex, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def collect_secrets(spark, texts, **options):
    rows = collect_dicts(scan_secrets(make_documents_df(spark, texts), **options))
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]


def test_report_matches_regex_reference(spark, medium_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "QRST2345",
        HEX_SECRET,
        HEX_SECRET[:9],
        "😀é",
        "\n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(1, 120), 6000]
    ]
    sample_texts = [
        text
        for (text,) in collect_tuples(
            corpus.read_documents(spark, medium_data).select("text")
        )
    ]
    texts = [None, "", *random_texts, *sample_texts]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_dicts(jobs.secret_report(spark, str(tmp_path)))
    assert len(report) == len(texts)
    for row in report:
        expected = find_regex_spans(texts[row["doc_id"]])
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in SECRET_PATTERNS
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    make_documents_df(spark, ["é Token = 'aaaabbbb' secret=short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = collect_dicts(jobs.secret_report(spark, str(tmp_path)))
    assert (row["n_assign"], row["spans"]) == (1, "assign:2:19")
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:19").hexdigest()


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[-size:], k=size + 15))
        for size in range(1, 60)
    ]
    for text, entropy in collect_tuples(
        make_documents_df(spark, texts).select(
            "text", max_window_entropy(col("text"), characters)
        )
    ):
        window_counts = (
            Counter(text[start : start + window_size]).values()
            for start in range(len(text) - window_size + 1)
        )
        expected = max(
            (
                -sum(n / window_size * math.log2(n / window_size) for n in counts)
                for counts in window_counts
            ),
            default=None,
        )
        assert entropy == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_secrets_missed_by_patterns(spark):
    padded = "a" * 300 + ALPHANUMERIC_SECRET + "b" * 300
    assert collect_secrets(
        spark,
        [
            f"😀 Bearer {ALPHANUMERIC_SECRET}, ok",
            padded,
            f"id {HEX_SECRET[:24].upper()}",
        ],
    ) == [
        [("entropy", ALPHANUMERIC_SECRET)],
        [("hex", "a" * 300), ("entropy", padded), ("hex", "f9" + "b" * 300)],
        [("entropy", HEX_SECRET[:24].upper())],
    ]


def test_high_recall_on_random_keys_and_no_false_positives_on_prose(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    assert sum(map(bool, collect_secrets(spark, keys))) >= 198
    assert not any(
        collect_secrets(
            spark,
            [
                generate_text(seed, 500, lang)
                for seed in range(20)
                for lang in ("en", "de", "es")
            ],
        )
    )


def test_allow_list_suppresses_entropy_findings_only(spark):
    false_positives = [
        "3f9a1c7e-5b2d-4046-a1e9-c3f7b5d20864",
        "getQuickBrownFoxJumpsOverLazyDog2",
        "/usr/share/doc/python3-wheezy/fix_bug",
        "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY",
    ]
    assert all(collect_secrets(spark, false_positives, allow_list=()))
    assert not any(collect_secrets(spark, false_positives))
    assert collect_secrets(
        spark, [f"token={ALPHANUMERIC_SECRET}"], allow_list=["^q8Z.*"]
    ) == [[("assign", ALPHANUMERIC_SECRET)]]


def test_allow_list_suppresses_only_overlapping_windows(spark):
    texts = [
        f"example/{ALPHANUMERIC_SECRET}",
        f"{ALPHANUMERIC_SECRET}_placeholder",
        f"xxxxxxxx{ALPHANUMERIC_SECRET}0123456789",
    ]
    assert collect_secrets(spark, texts) == [[("entropy", text)] for text in texts]
    assert not any(
        collect_secrets(
            spark,
            [
                f"{ALPHANUMERIC_SECRET[:12]}example{ALPHANUMERIC_SECRET[12:]}",
                string.ascii_letters + string.digits,
            ],
        )
    )


def test_megabyte_run_is_fully_scanned_across_segment_boundaries(spark):
    random_base64 = base64.b64encode(random.Random(3).randbytes(750_000)).decode()
    padded = [
        "zZ9Z" * length + ALPHANUMERIC_SECRET[:20]
        for length in (*range(58, 66), 250_000)
    ]
    assert collect_secrets(spark, [random_base64, *padded, "zZ9Z" * 250_000]) == [
        *([("entropy", run)] for run in [random_base64, *padded]),
        [],
    ]


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    scanned_df = scan_secrets(odd_docs)
    assert scanned_df.columns == odd_docs.columns
    assert collect_tuples(scanned_df.select("secrets")) == [([],)] * len(
        make_edge_case_rows()
    )
    assert scan_secrets(no_docs).isEmpty()
