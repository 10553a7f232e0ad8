"""Column functions that encode text to SentencePiece token ids and decode them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    to_utf8_buffer,
)
from ledgermill.llm.frames import apply_text_udf
from ledgermill.llm.pieces.lattice import WINDOW, Segmenter
from ledgermill.llm.pieces.model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    USER_DEFINED,
    PieceModel,
)

# Batches are processed in slices. Each distinct word is segmented only once per batch.
BATCH_BYTES, SLICE_BYTES = 64 * 2**20, 4 * 2**20

# The text that SentencePiece emits when decoding the unknown piece.
UNKNOWN_SURFACE = " ⁇ "


class PieceCodec:
    """Encoder and decoder for unigram and BPE models that produces the same ids as SentencePiece.

    Texts are encoded whole. Nulls are preserved, and an empty string yields no pieces.
    Out-of-vocabulary characters use byte fallback if the model supports it; otherwise each run of
    them becomes one unknown piece. User-defined pieces, such as markup tags, are matched first and
    never merge with adjacent pieces.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        normal_ids = model.ids_of(NORMAL)
        self._keeps_words_apart = not any(
            re.search("[^ ] ", piece) for piece in normal_ids
        )
        byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        )
        self._user_ids = {
            piece.encode(): piece_id
            for piece, piece_id in model.ids_of(USER_DEFINED).items()
        }

        surfaces = dict.fromkeys(range(len(model.pieces)), b"")
        surfaces |= {piece_id: piece.encode() for piece, piece_id in normal_ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces |= {piece_id: piece for piece, piece_id in self._user_ids.items()}
        surfaces[model.unknown] = UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(list(surfaces.values()))

    @classmethod
    def load(cls, model_file: str | Path) -> PieceCodec:
        """Load a model file on the driver. Executors receive the model in the task closure."""
        return cls(PieceModel.parse(Path(model_file).read_bytes()))

    @property
    def version(self) -> str:
        """The model's SHA-256 digest. Ids are only comparable across codecs of the same version."""
        return hashlib.sha256(self._model.serialized).hexdigest()

    def id_of(self, piece: str) -> int:
        """Return the id of a piece, such as the control piece `</s>`."""
        unescaped = piece.replace(SPACE_MARK, " ")
        if unescaped not in self._model.pieces:
            raise ValueError(f"the model has no piece {piece!r}")
        return self._model.pieces.index(unescaped)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text to token ids, without adding BOS or EOS tokens."""
        return apply_text_udf(self.encode_texts, "array<int>", text, BATCH_BYTES)

    def encode_verified(self, text: ColumnOrName = "text") -> Column:
        """Encode text to a struct of `token_ids` and `lossless`, which flags an exact round trip.

        Encoding is lossy if the model normalizes the text or cannot represent a character, or if
        the text contains the SentencePiece whitespace marker.
        """
        return_type = "struct<token_ids: array<int>, lossless: boolean>"
        return apply_text_udf(self._encode_and_decode, return_type, text, BATCH_BYTES)

    def count(self, text: ColumnOrName = "text") -> Column:
        """Count the tokens in each text, returning 0 for null."""
        return apply_text_udf(self._count_pieces, "long", text, BATCH_BYTES)

    def decode(self, ids: ColumnOrName = "token_ids") -> Column:
        """Decode token ids to text.

        Control pieces are dropped, null or out-of-range ids are treated as the unknown piece, and
        invalid UTF-8 bytes become replacement characters.
        """
        return F.arrow_udf(self.decode_lists, "string")(
            as_column(ids).cast("array<long>")
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([ids for _, ids in self._encoded_slices(texts)])

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown
        )
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        joined = pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        prefix = b" " if self._model.adds_prefix else b""
        texts = [
            data.removeprefix(prefix).decode(errors="replace")
            for data in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _encode_and_decode(self, texts: pa.Array) -> pa.Array:
        def verify_round_trip(originals: pa.Array, ids: pa.Array) -> pa.Array:
            lossless = pc.equal(self.decode_lists(ids), originals).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, lossless], ["token_ids", "lossless"]
            )

        return pa.concat_arrays(
            [verify_round_trip(*encoded) for encoded in self._encoded_slices(texts)]
        )

    def _count_pieces(self, texts: pa.Array) -> pa.Array:
        counts = [ids.value_lengths() for _, ids in self._encoded_slices(texts)]
        return pa.concat_arrays(counts).fill_null(0).cast(pa.int64())

    def _encoded_slices(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield slices of `texts` with their ids, caching word segmentations across slices."""
        cached_words = pa.array([], pa.binary())
        cached_ids = pa.array([], pa.list_(pa.int32()))
        for row_slice in text_slices(texts, SLICE_BYTES):
            words, offsets = self._words(texts[row_slice])
            dict_indices = (
                pc.index_in(cached_words, words.dictionary).fill_null(-1).to_numpy()
            )
            cache_indices = np.full(len(words.dictionary), -1)
            cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
                dict_indices >= 0
            )
            new_words = words.dictionary.filter(cache_indices < 0)
            cache_indices[cache_indices < 0] = len(cached_words) + np.arange(
                len(new_words)
            )
            new_ids = (
                self._pieces_of(new_words[word_slice])
                for word_slice in text_slices(new_words, WINDOW)
            )
            cached_words = pa.concat_arrays([cached_words, new_words])
            cached_ids = pa.concat_arrays([cached_ids, *new_ids])

            ids_per_word = cached_ids.take(cache_indices).take(words.indices)
            token_offsets = ids_per_word.offsets.take(offsets)
            is_null = texts[row_slice].is_null()
            yield texts[row_slice], pa.ListArray.from_arrays(
                token_offsets, ids_per_word.values, mask=is_null
            )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return dictionary-encoded words, with leading spaces, and each text's word offset."""
        data, offsets = to_utf8_buffer(self._normalized(texts))
        is_start = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_space = data == ord(" ")
            is_start[1:-1] = is_space[1:] > is_space[:-1]
        for start, end in self._user_spans(data, offsets):
            is_start[start:end] = False
            is_start[start] = is_start[end] = True
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
            starts, offsets
        )

    def _user_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of user-defined pieces, using leftmost-longest matching."""
        if not self._user_ids:
            return
        longest_first = sorted(self._user_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        buffer = data.tobytes()
        for start, end in pairwise(offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(buffer, start, end))

    def _pieces_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. A user-defined piece is always a separate word."""
        if not self._user_ids:
            return self._segmented(words)
        user_id_lists = pa.array(
            [[piece_id] for piece_id in self._user_ids.values()], pa.list_(pa.int32())
        )
        match_indices = pc.index_in(words, pa.array(list(self._user_ids)))
        return pc.coalesce(user_id_lists.take(match_indices), self._segmented(words))

    def _segmented(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        byte_starts = np.flatnonzero(np.r_[data & 0xC0 != 0x80, True])
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        word_starts = np.searchsorted(byte_starts, offsets)
        ends, piece_ids = self._segmenter.segment(code_points, np.diff(word_starts))

        counts = np.ones(len(piece_ids), np.int64)
        unknown_indices = np.flatnonzero(piece_ids == self._model.unknown)
        char_positions = ends[unknown_indices] - 1
        if self._byte_ids is None:
            continues_run = np.isin(unknown_indices - 1, unknown_indices) & ~np.isin(
                char_positions, word_starts
            )
            counts[unknown_indices[continues_run]] = 0
            ids = np.repeat(piece_ids, counts)
        else:
            counts[unknown_indices] = byte_lengths = (
                byte_starts[char_positions + 1] - byte_starts[char_positions]
            )
            ids = np.repeat(piece_ids, counts)
            fallback_bytes = data[
                concat_ranges(byte_starts[char_positions], byte_lengths)
            ]
            ids[ids == self._model.unknown] = self._byte_ids[fallback_bytes]
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(ends, word_starts, "right")
        ]
        return to_list_array(ids.astype(np.int32), token_offsets)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._model.rewrites_text:
            normalized = [
                self._normalizer.normalize(text or "") for text in texts.to_pylist()
            ]
            texts = pa.array(normalized, pa.string())
        elif self._model.adds_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, SPACE_MARK, " ")

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        """The native SentencePiece processor, required to apply the precompiled character map."""
        return SentencePieceProcessor(model_proto=self._model.serialized)
