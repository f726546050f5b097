"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from starcast.llm import corpus, jobs
from starcast.llm.piece_model import PieceType, PieceModel
from starcast.llm.piece_transducer import Transducer, decode_pieces, encode_pieces
from starcast.llm.tokens import resolve_tokenizer_path
from starcast.sources.tables import create_local_df
from tests.helpers import collect_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"aabbc  ",
    "   ",
    " " * 19,
    "\n",
    "\t",
    "▁",
    "é",
    "e\u0301",
    "😀",
    "ﬁ",
    "Ａ",
    "中",
    "<s>",
    "<u>",
    "0",
]


def generate_random_texts(extra_fragments=()):
    rng = random.Random(0)
    return [
        "".join(rng.choices([*FRAGMENTS, *extra_fragments], k=size % 40))
        for size in range(1500)
    ]


def encode_protobuf_field(field_number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_synthetic_model(path, algorithm, byte_fallback, rule_name):
    """Write a synthetic model and return its path. Scores are multiples of 1/8 so that segmentations can tie exactly."""
    rng = random.Random(algorithm)
    texts = sorted(
        {"".join(rng.choices("▁aabbc", k=rng.randint(1, 4))) for _ in range(120)}
        | {*"▁abc", "fi"}
    )
    texts = [text for text in texts if byte_fallback or "▁" not in text.lstrip("▁")]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("<u>", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.randint(8, 60) / 8, PieceType.NORMAL) for text in texts]
    encoded_pieces = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = encode_protobuf_field(
        2,
        encode_protobuf_field(3, algorithm) + encode_protobuf_field(35, byte_fallback),
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=rule_name != "identity",
    )
    path.write_bytes(
        b"".join(encoded_pieces) + trainer_spec + normalizer.serialized_model_proto()
    )
    return str(path)


def assert_matches_library(model_path, texts):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    transducer = Transducer(PieceModel.read(model_path))
    for text, ids in zip(
        texts, transducer.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert ids == processor.encode(text), repr(text)
        assert transducer.decode(np.array([1, *ids])) == processor.decode(
            [1, *ids]
        ), repr(text)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)


def test_pretrained_model_matches_library(model):
    assert_matches_library(
        model,
        [
            *filter(None, EDGE_CASE_TEXTS),
            *generate_random_texts(["the", "ing", "tion", "Über", "====", "..."]),
        ],
    )


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
def test_synthetic_models_match_library(tmp_path, algorithm, byte_fallback, rules):
    assert_matches_library(
        build_synthetic_model(
            tmp_path / "made_up.model", algorithm, byte_fallback, rules
        ),
        generate_random_texts(),
    )


def test_word_model_is_rejected(tmp_path):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel.read(
            build_synthetic_model(tmp_path / "words.model", 3, 0, "identity")
        )


def test_job_matches_library_and_round_trips_every_text(spark, small_data, model):
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = [
        (row[0], processor.encode(row[1]))
        for row in collect_tuples(corpus.read_documents(spark, small_data))
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert sorted(collect_tuples(jobs.sentence_pieces(spark, small_data))) == sorted(
        expected
    )


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs, model):
    decoded_df = decode_pieces(encode_pieces(odd_docs, model), model, "decoded")
    assert decoded_df.columns == odd_docs.columns
    assert all(
        decoded == (text or "")
        for text, decoded in collect_tuples(decoded_df.select("text", "decoded"))
    )
    assert decode_pieces(encode_pieces(no_docs, model), model).isEmpty()


def test_decodes_edge_case_ids(spark, model):
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([1, 2],), ([None, -5, 10**6],), ([3 + 0xE2],)],
        "ids array<int>",
    )
    assert collect_tuples(decode_pieces(ids_df.coalesce(1), model).select("text")) == [
        ("",),
        ("",),
        ("",),
        (" ⁇ " * 3,),
        ("�",),
    ]
