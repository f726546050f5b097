"""Parse the subset of a SentencePiece protobuf model file needed for encoding and decoding."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The symbol that represents a space in model files.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry with spaces unescaped in its text. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        shift, offset = shift + 7, offset + 1
        if data[offset - 1] < 0x80:
            return value, offset


def _fields(message: bytes) -> dict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(messages)).items()
    }


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_settings(message)
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary and its normalizer settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model file, raising ``ValueError`` for unsupported settings that would produce incorrect encodings."""
        model = _fields(Path(path).read_bytes())
        trainer = _parse_settings(*model[_TRAINER])
        normalizer = _parse_settings(*model[_NORMALIZER])
        pieces = tuple(map(_parse_piece, model[_PIECES]))
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        unsupported = {
            "word or character pieces": algorithm not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "unused BPE pieces": algorithm == _BPE
            and any(piece.kind == PieceType.UNUSED for piece in pieces),
        }
        for setting, present in unsupported.items():
            if present:
                raise ValueError(f"models with {setting} are not supported: {path}")
        flags = (
            bool(normalizer.get(flag, 1)) for flag in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        return cls(
            pieces, algorithm == _BPE, normalizer.get(_CHARACTER_MAP, b""), *flags
        )
