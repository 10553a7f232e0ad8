"""Parser for SentencePiece model files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Enum values and field numbers from the public SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A model's vocabulary, indexed by id with spaces unescaped, and its normalization settings."""

    pieces: tuple[str, ...]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_prefix: bool
    rewrites_text: bool
    serialized: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model.

        Rejects models with unused pieces, whitespace as a suffix, or user-defined unigram pieces.
        """
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer_spec = dict(_fields(dict(fields).get(TRAINER, b"")))
        normalizer_spec = dict(_fields(dict(fields).get(NORMALIZER, b"")))
        score_bytes = b"".join(entry.get(PIECE_SCORE, bytes(4)) for entry in entries)
        kinds = np.array([entry.get(PIECE_KIND, NORMAL) for entry in entries])
        is_bpe = trainer_spec.get(MODEL_TYPE) == BPE
        if (
            trainer_spec.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer_spec.get(SPACE_AS_SUFFIX)
            or not {NORMAL, UNKNOWN}
            <= set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE}
            or (USER_DEFINED in kinds and not is_bpe)
        ):
            raise ValueError("only plain unigram and BPE models are supported")
        return cls(
            tuple(
                entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            np.frombuffer(score_bytes, "<f4").astype(float),
            kinds,
            is_bpe,
            bool(normalizer_spec.get(DUMMY_PREFIX, True)),
            bool(
                normalizer_spec.get(CHARACTER_MAP)
                or normalizer_spec.get(SQUEEZE_SPACES, True)
            ),
            serialized,
        )

    @property
    def unknown(self) -> int:
        """The id of the unknown piece, used for out-of-vocabulary characters."""
        return int(np.argmax(self.kinds == UNKNOWN))

    def ids_of(self, kind: int) -> dict[str, int]:
        ids = np.flatnonzero(self.kinds == kind).tolist()
        return {self.pieces[piece_id]: piece_id for piece_id in ids}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
