"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _MARKS_WORD_ENDS, _UNKNOWN_TEXT = 3, 24, 44
_CHARACTER_MAP, _MARKS_FIRST_WORD, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. In `text`, the word boundary marker is replaced with a space."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's token ID is its index in `pieces`."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites_text: bool
    marks_first_word: bool
    unknown_id: int
    unknown_text: bytes

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a serialized model. Raises `ValueError` if it uses unsupported features."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(data):
            if field_number == _PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                text = piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
                pieces.append(
                    Piece(text, score, piece.get(_KIND, PieceType.NORMAL.value))
                )
            elif field_number in specs:
                specs[field_number].update(_fields(value))

        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if trainer.get(_MARKS_WORD_ENDS) or not normalizer.get(_MARKS_SPACES, 1):
            raise ValueError(
                "Only models that mark the beginnings of words are supported."
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        rewrites_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZES_SPACES, 1
        )
        return cls(
            pieces,
            is_bpe=algorithm == _BPE,
            rewrites_text=bool(rewrites_text),
            marks_first_word=bool(normalizer.get(_MARKS_FIRST_WORD, 1)),
            unknown_id=[piece.kind for piece in pieces].index(PieceType.UNKNOWN),
            unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a mapping from text to token ID for pieces of the given type."""
        return {
            piece.text: i
            for i, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes.fromhex(piece.text[3:5])
        if piece.kind == PieceType.UNKNOWN:
            return self.unknown_text
        return b"" if piece.kind == PieceType.CONTROL else piece.text.encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = _FIXED_WIDTHS.get(wire_type) or read_varint()
            pos += length
            yield field_number, message[pos - length : pos]
