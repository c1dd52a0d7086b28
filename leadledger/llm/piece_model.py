"""Parser for SentencePiece `.model` protobuf files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as `<0x0A>`."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with the settings needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    byte_fallback: bool
    dummy_prefix: bool
    collapse_spaces: bool
    unknown_surface: str


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value |= (byte & 0x7F) << shift
        shift += 7
    return value | byte << shift


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_proto_fields(message))
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model. Raises ValueError for unsupported features that would cause incorrect encoding."""
    fields = list(_iter_proto_fields(Path(path).read_bytes()))
    pieces = tuple(
        _parse_piece(message)
        for field_number, message in fields
        if field_number == _PIECES
    )
    trainer, normalizer, denormalizer = (
        dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    features = {
        "whole words or single characters as pieces": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "a normalization table": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if unsupported := [feature for feature, present in features.items() if present]:
        raise ValueError(
            f"{path} is not supported, as it has {' and '.join(unsupported)}"
        )
    return PieceModel(
        pieces,
        is_bpe=trainer.get(_ALGORITHM) == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        collapse_spaces=bool(normalizer.get(_COLLAPSE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
