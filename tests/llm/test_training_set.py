from __future__ import annotations

import pytest

import corpus_pipeline
from ledgermill.llm.queries import standard_codec
from ledgermill.llm.training_set import (
    FUNNEL_TABLE,
    PLACEMENTS,
    SEQUENCES,
    TOKENS,
    build_training_set,
)
from ledgermill.sources.store import Store
from tests.llm.corpus import document_rows, generate_text, write_tables
from tests.support import collect_sorted_rows

END, PADDING = 2, 0


def test_cli_publishes_sequences_that_decode_to_cleaned_texts(spark, tmp_path, capsys):
    # The password is a dummy value, not a real credential.
    texts = [
        generate_text(60, 0),
        generate_text(60, 0),
        None,
        "12 34",
        generate_text(900, 1),
        "my password = madeup123",
    ]
    data_dir = write_tables(tmp_path, documents=document_rows(texts))
    output_dir = f"{tmp_path}/out"
    corpus_pipeline.main(
        ["--tables", data_dir, "--target", output_dir, "--lengths", "64", "256"]
    )
    snapshot = Store(spark, output_dir).snapshot()
    assert [
        n
        for _, n in collect_sorted_rows(
            snapshot.read(FUNNEL_TABLE), "step", "documents"
        )
    ] == [6, 5, 4, 3, 3]
    assert "near_duplicates" in capsys.readouterr().out

    sequences = {
        row.bin_id: row.token_ids for row in snapshot.read(SEQUENCES).collect()
    }
    assert {len(ids) for ids in sequences.values()} <= {64, 256}
    tokens_by_doc = {}
    for placement in snapshot.read(PLACEMENTS).orderBy("piece").collect():
        ids = sequences[placement.bin_id][
            placement.offset : placement.offset + placement.n_tokens
        ]
        tokens_by_doc.setdefault(placement.doc_id, []).extend(ids)
    assert all(ids[-1] == END for ids in tokens_by_doc.values())
    non_padding_count = sum(
        token != PADDING for ids in sequences.values() for token in ids
    )
    assert non_padding_count == sum(map(len, tokens_by_doc.values()))
    tokens_df = spark.createDataFrame(
        tokens_by_doc.items(), "doc_id long, token_ids array<int>"
    )
    decoded = collect_sorted_rows(tokens_df.select("doc_id", standard_codec().decode()))
    assert decoded == [(0, texts[0]), (4, texts[4]), (5, "my password = [REDACTED]")]


def test_restart_reruns_only_failed_or_changed_stages(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=document_rows(["a b", None, ""]))
    calls = []

    def passthrough_stage(spark, docs, directory):
        calls.append("first")
        return docs

    def fail_once_stage(spark, docs, directory):
        calls.append("second")
        return docs.where("raise_error('lost') IS NULL") if len(calls) == 2 else docs

    def build(*lengths):
        stages = [("first", passthrough_stage), ("second", fail_once_stage)]
        return build_training_set(
            spark, data_dir, f"{data_dir}/out", stages, standard_codec(), lengths
        )

    with pytest.raises(Exception, match="lost"):
        build(8)
    snapshot = build(8)
    assert calls == ["first", "second", "second"]
    assert build(8).number == snapshot.number

    repacked_snapshot = build(16)
    assert (
        repacked_snapshot.folders(TOKENS) == snapshot.folders(TOKENS)
        and len(calls) == 3
    )
    assert [
        len(row.token_ids) for row in repacked_snapshot.read(SEQUENCES).collect()
    ] == [16]

    write_tables(tmp_path)
    assert build(16).read(SEQUENCES).isEmpty() and calls[3:] == ["first", "second"]


def test_unknown_end_piece_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="<stop>"):
        build_training_set(
            spark, "", str(tmp_path), [], standard_codec(), end_piece="<stop>"
        )
