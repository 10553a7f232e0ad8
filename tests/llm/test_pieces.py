from __future__ import annotations

import os
import struct
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgermill.llm import queries
from ledgermill.llm.pieces import PieceCodec, lattice
from ledgermill.llm.pieces.model import BPE, NORMAL, UNIGRAM, USER_DEFINED, PieceModel
from ledgermill.llm.pieces.suffixes import find_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows
from tests.support import make_df, collect_sorted_rows

CHARACTERS = st.sampled_from("  the=-.\n\t▁é漢\U0001f600\0")
CHARACTER_RUNS = st.tuples(CHARACTERS, st.sampled_from([1, 1, 2, 15, 33]))
TEXTS = st.text() | st.lists(CHARACTER_RUNS).map(
    lambda runs: "".join(char * count for char, count in runs)
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    )


def encode(texts: list[str]) -> list[list[int]]:
    return queries.standard_codec().encode_texts(pa.array(texts)).to_pylist()


def build_sentencepiece_model(
    model_type: int, scores: dict[str, float], user_pieces: Iterable[str] = ()
) -> bytes:
    """Build a serialized model with no byte pieces and a normalizer that collapses repeated spaces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = b"".join(
        encode_piece(text, score, NORMAL) for text, score in scores.items()
    )
    pieces += b"".join(encode_piece(text, 0, USER_DEFINED) for text in user_pieces)
    trainer = encode_field(2, bytes([0x18, model_type]))
    normalizer = encode_field(3, encode_field(1, b"identity"))
    return (
        encode_piece("<unk>", 0, 2)
        + encode_piece("<s>", 0, 3)
        + pieces
        + trainer
        + normalizer
    )


@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 900]), min_size=1, max_size=90),
    st.lists(
        st.lists(st.sampled_from([1, 2, 2, 2, 2, 3]), min_size=1, max_size=40),
        min_size=1,
    ),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, text[3:43]]
    padded = np.array([pattern + [0] * (40 - len(pattern)) for pattern in patterns])
    expected = [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if pattern and text[start : start + len(pattern)] == pattern
    ]
    assert sorted(zip(*find_occurrences(np.array(text), padded))) == expected


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_token_ids_match_sentencepiece(library, texts):
    assert encode(texts) == library.encode(texts)


def test_words_longer_than_window_match_sentencepiece(library, monkeypatch):
    monkeypatch.setattr(lattice, "WINDOW", 700)
    texts = [
        "a" * 2000,
        " " * 1500,
        generate_text(500, 1).replace(" ", ""),
        "漢\U0001f9a9" * 800,
        "so on",
    ]
    assert encode(texts) == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([UNIGRAM, BPE]),
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-6, -1), min_size=5
    ),
    st.lists(st.text("aabb ?", max_size=40), min_size=1, max_size=10),
)
def test_small_random_models_match_sentencepiece(model_type, scores, texts):
    serialized = build_sentencepiece_model(
        model_type, {"a": -3, "b": -4, "▁": -2, **scores}
    )
    codec = PieceCodec(PieceModel.parse(serialized))
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert codec.encode_texts(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-6, -1), min_size=5
    ),
    st.sets(
        st.sampled_from(["<é>", "<", "<é>>", "ba", "bab", "a▁b", "▁<", "."]), min_size=1
    ),
    st.lists(st.lists(st.sampled_from([*"aabb ?<>.", "<é>"])).map("".join), min_size=1),
)
def test_user_defined_pieces_match_sentencepiece(scores, user_pieces, texts):
    scores = {
        piece: score for piece, score in scores.items() if piece not in user_pieces
    }
    serialized = build_sentencepiece_model(
        BPE, {"a": -3, "b": -4, "▁": -2, **scores}, sorted(user_pieces)
    )
    codec = PieceCodec(PieceModel.parse(serialized))
    reference = SentencePieceProcessor(model_proto=serialized)
    encoded = codec.encode_texts(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert codec.decode_lists(encoded).to_pylist() == [
        reference.decode(ids) or "" for ids in encoded.tolist()
    ]


def test_user_defined_unigram_pieces_are_rejected():
    with pytest.raises(ValueError, match="plain"):
        PieceModel.parse(build_sentencepiece_model(UNIGRAM, {"a": -1}, ["<tag>"]))


def test_codec_handles_edge_case_texts_and_token_ids(spark, library):
    codec = queries.standard_codec()
    docs = documents(spark, [*EDGE_CASE_TEXTS, "a▁b"])
    result_columns = (
        codec.decode(codec.encode()),
        codec.count(),
        codec.encode_verified(),
    )
    _, decoded, counts, verified = zip(
        *collect_sorted_rows(docs.select("doc_id", *result_columns))
    )
    assert list(decoded) == [*EDGE_CASE_TEXTS, "a b"]
    assert list(counts) == [len(library.encode(text or "")) for text in decoded]
    assert [row.lossless for row in verified] == [True] * len(EDGE_CASE_TEXTS) + [False]
    edge_case_ids = [1, *library.encode("hi"), 258, None, -1, 32000, 2]
    ids_df = make_df(spark, "token_ids array<int>", [(edge_case_ids,)])
    assert collect_sorted_rows(ids_df.select(codec.decode())) == [("hi�" + " ⁇ " * 3,)]


def test_sample_documents_round_trip(spark, data_root, library):
    docs = read_rows(data_root / "sf0.01", "documents")
    encoded = library.encode([row["text"] for row in docs])
    expected = sorted(
        (row["doc_id"], len(ids), ids, True) for row, ids in zip(docs, encoded)
    )
    assert (
        collect_sorted_rows(
            queries.sentencepiece_round_trip(spark, str(data_root / "sf0.01"))
        )
        == expected
    )
