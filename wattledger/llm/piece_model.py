"""Parser for SentencePiece model files, which consist of a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, then the protobuf field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Pieces, scores and types are indexed by token id, with space markers replaced by spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    begin_id: int
    end_id: int
    leading_space: bool
    unknown_surface: str


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for any other model."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    sections = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(sections.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    types = tuple(entry.get(_TYPE, NORMAL) for entry in entries)
    unsupported_checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if errors := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(f"Cannot encode with {path}: it {' and '.join(errors)}")
    pieces = tuple(entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries)
    return PieceModel(
        pieces=pieces,
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        types=types,
        begin_id=pieces.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
        end_id=pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
        leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value. Varints are decoded to ints; all other values stay raw bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
