from __future__ import annotations

import pytest

import corpus_pipeline
from ledgermill.llm import queries
from ledgermill.llm.frames import stored
from ledgermill.llm.secrets import SecretScanner
from ledgermill.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    document_rows,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_jaccard import brute_force_similar_pairs, shingle_set
from tests.llm.test_packing import validated_bin_usage
from tests.support import make_df, collect_sorted_rows, list_scratch_tables

QUERIES = [
    queries.warc_round_trip,
    queries.language_id,
    queries.exact_top_k,
    queries.embedding_dedup,
    queries.secret_scan,
    queries.jaccard_join,
    queries.slot_sharding,
    queries.compression_quality,
    queries.sentencepiece_round_trip,
    queries.best_fit_packing,
    corpus_pipeline.run,
]


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    tasks = (lambda query=query: query(spark, data_dir).collect() for query in QUERIES)
    assert run_concurrently(spark, tasks) == [[]] * len(QUERIES)


def test_each_stage_applies_its_transformation(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = queries.read_corpus(spark, str(data_dir), "documents")
    stage_texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_docs = stored(stage(spark, docs, str(data_dir))), docs
        assert docs.dtypes == input_docs.dtypes
        stage_texts[name] = dict(collect_sorted_rows(docs, "doc_id", "text"))

    labels = read_rows(data_dir, "labels")
    correct = [
        (row["doc_id"] in stage_texts["quality"]) == row["quality"] for row in labels
    ]
    assert sum(correct) >= 0.98 * len(labels)
    assert len(stage_texts["language"]) >= 0.99 * len(stage_texts["quality"])

    pairs_before, pairs_after = (
        brute_force_similar_pairs(
            {doc_id: shingle_set(text) for doc_id, text in stage_texts[name].items()}
        )
        for name in ("language", "near_duplicates")
    )
    dropped_ids = stage_texts["language"].keys() - stage_texts["near_duplicates"].keys()
    assert (
        dropped_ids
        and dropped_ids <= {doc_id for pair in pairs_before for doc_id in pair}
        and not pairs_after
    )

    find_secrets = SecretScanner().spans
    redacted_ids = {
        doc_id
        for doc_id, _ in stage_texts["secrets"].items()
        ^ stage_texts["near_duplicates"].items()
    }
    assert redacted_ids == {
        doc_id
        for doc_id, text in stage_texts["near_duplicates"].items()
        if find_secrets(text)
    }
    assert redacted_ids and not any(map(find_secrets, stage_texts["secrets"].values()))
    assert docs.where("n_chars != length(text)").isEmpty()

    tables_before = list_scratch_tables(spark)
    placements = corpus_pipeline.run(spark, str(data_dir))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    token_counts = docs.select("doc_id", queries.standard_codec().count() + 1)
    assert collect_sorted_rows(
        placements.groupBy("doc_id").sum("n_tokens")
    ) == collect_sorted_rows(token_counts)
    used, capacities = zip(*validated_bin_usage(placements))
    assert sum(used) > 0.97 * sum(capacities)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language", [None, 4, 4, 5, 6]),
        ("near_duplicates", [None, 0, 1, 2, 3, 4, 5, 6]),
        ("secrets", [None, 0, 1, 2, 3, 4, 4, 5, 6]),
        ("packing", [None, 0, 1, 2, 3, 4, 4, 5] + [6] * 49),
        ("quality", [None, 2, 3, 4, 4, 5, 6]),
    ],
)
def test_stages_handle_edge_case_rows(spark, tmp_path, name, kept):
    rows = document_rows(EDGE_CASE_TEXTS)
    rows += [rows[4], (None, "no id", None, None, None)]
    docs = with_conflicting_columns(make_df(spark, TABLES["documents"], rows))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_tables(tmp_path, documents=rows)
    )
    assert [doc_id for doc_id, in collect_sorted_rows(result, "doc_id")] == kept
    assert name == "packing" or result.columns == docs.columns
