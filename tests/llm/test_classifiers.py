from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import language, quality, queries
from ledgermill.llm.frames import Sample
from ledgermill.llm.language import LanguageModel, design_codewords, fit_language_model
from ledgermill.llm.quality import QualityModel, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import make_df, collect_sorted_rows

# Syllables for eight synthetic languages. Adjacent languages share half of their syllables.
SYLLABLES = [consonant + vowel for consonant in "bdgklmnrжш" for vowel in "aeiö"]
LANGUAGES = {f"l{n}": " ".join(SYLLABLES[4 * n : 4 * n + 8]) for n in range(8)}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model() -> language.LanguageModel:
    texts_by_lang = {
        lang: [generate_text(3000, lang, syllables=syllables)]
        for lang, syllables in LANGUAGES.items()
    }
    return language.fit_on_texts(
        {lang: Sample(1, texts) for lang, texts in texts_by_lang.items()}
    )


@pytest.mark.parametrize("count, distance", [(2, 1), (4, 4), (5, 8), (8, 7), (100, 10)])
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = design_codewords(count)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(count, 1)].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_bit_errors_are_corrected(model):
    texts = pa.array(
        [
            generate_text(60, "new", syllables=syllables)
            for syllables in LANGUAGES.values()
        ]
    )
    signs = np.where(np.arange(model.weights.shape[1]) < 2, -1, 1).astype(np.float32)
    for variant in (model, replace(model, weights=model.weights * signs)):
        assert variant.identify_texts(texts, 0.1).field("lang").to_pylist() == list(
            LANGUAGES
        )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = generate_text(20_000, 1, syllables=LANGUAGES["l0"]) + generate_text(
        60_000, 2, syllables=LANGUAGES["l5"]
    )
    texts = ["ba", mixed_text, None, "xyz", "ka"]
    batched = model.identify_texts(pa.array(texts), 0.1).to_pylist()
    individual = [
        model.identify_texts(pa.array([text], pa.string()), 0.1)[0].as_py()
        for text in texts
    ]
    assert batched == [pytest.approx(prediction) for prediction in individual]
    assert (batched[1]["lang"], batched[1]["ambiguous"]) == ("l5", False)
    assert batched[3]["ambiguous"] and batched[3]["lang"] in LANGUAGES


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    predictions = docs.select(
        "doc_id", fit_language_model(docs).identify().alias("found")
    )
    expected = [("und", 0.0, True)] * 4 + [("aa", 1.0, False)] * 3
    assert [tuple(row[1]) for row in collect_sorted_rows(predictions)] == expected
    untrained_prediction = fit_language_model(docs.limit(0)).identify()["lang"]
    assert collect_sorted_rows(docs.select(untrained_prediction).distinct()) == [
        ("und",)
    ]


def test_model_learns_rarest_of_many_languages(spark):
    # Each synthetic language has a single word made of two characters unique to that language.
    texts = {
        f"l{n:03}": f"{chr(0x4E00 + n)}{chr(0x6000 + 7 * n)} " * 40 for n in range(520)
    }
    rows = [
        (n, *example) for n, example in enumerate([*texts.items(), *texts.items()][:-8])
    ]
    fitted = fit_language_model(
        make_df(spark, "doc_id long, lang string, text string", rows)
    )
    assert fitted.languages == tuple(texts)
    rare_languages = list(texts)[-8:]
    predictions = fitted.identify_texts(
        pa.array([texts[lang] for lang in rare_languages]), 0.1
    )
    assert predictions.field("lang").to_pylist() == rare_languages
    assert not any(predictions.field("ambiguous").to_pylist())


def test_language_id_is_accurate_on_held_out_data(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_root / "sf0.01", "documents")
    }
    predictions = queries.language_id(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: held_out(doc_id) for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_root / "sf0.1", "labels")
    }
    predictions = queries.compression_quality(spark, str(data_root / "sf0.1")).collect()
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    label, predicted, score = np.array(
        [(true_labels[r.doc_id], r.predicted, r.score) for r in held_out_rows]
    ).T
    assert predicted[label == 1].mean() >= 0.99 and predicted[label == 0].mean() <= 0.05
    assert (
        np.mean((score - label) ** 2) < 0.01 and abs(score.mean() - label.mean()) < 0.01
    )


@pytest.mark.parametrize("query", [queries.language_id, queries.compression_quality])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, query):
    data_dir = data_root / "sf0.001"
    overrides_by_table = {
        "documents": {"lang": "zz", "source": None},
        "labels": {"quality": 0},
    }
    modified_tables = {
        name: [
            tuple((row | overrides if held_out(row["doc_id"]) else row).values())
            for row in rows
        ]
        for name, overrides in overrides_by_table.items()
        for rows in [read_rows(data_dir, name)[::-1]]
    }
    expected = [
        pytest.approx(row) for row in collect_sorted_rows(query(spark, str(data_dir)))
    ]
    assert (
        collect_sorted_rows(query(spark, write_tables(tmp_path, **modified_tables)))
        == expected
    )


@pytest.mark.parametrize(
    "labels, usual",
    [
        ([], 0.5),
        ([(4, 1), (4, 1), (5, 1), (6, None), (None, 0), (99, 0), (3, 7)], 0.75),
    ],
)
def test_quality_score_falls_back_to_prior_with_too_few_labels(spark, labels, usual):
    docs = documents(spark, EDGE_CASE_TEXTS)
    fitted = fit_quality_model(docs, make_df(spark, "doc_id long, quality int", labels))
    scores = [
        score for _, score in collect_sorted_rows(docs.select("doc_id", fitted.score()))
    ]
    assert scores == pytest.approx([0, 0] + [usual] * 5)


def test_quality_model_trains_on_edge_case_texts(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = make_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(7)] + [(0, 1)]
    )
    scores = collect_sorted_rows(docs.select(fit_quality_model(docs, labels).score()))
    assert all(0 <= score <= 1 for (score,) in scores)


def test_language_model_predictions_match_after_save_and_load(spark, model, tmp_path):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[:-1],
            *(
                generate_text(4, 1, syllables=syllables)
                for syllables in LANGUAGES.values()
            ),
        ]
    )
    trivial_models = [
        language.fit_on_texts(sample) for sample in ({}, {"aa": Sample(1, ["ka"])})
    ]
    for index, fitted in enumerate([model, *trivial_models]):
        fitted.save(spark, f"{tmp_path}/{index}")
        loaded = LanguageModel.load(spark, f"{tmp_path}/{index}")
        assert loaded.identify_texts(texts, 0.1) == fitted.identify_texts(texts, 0.1)


def test_quality_model_round_trips_and_cannot_load_as_language_model(spark, tmp_path):
    good_texts, bad_texts = (
        [generate_text(80, n, syllables=syllables) for n in range(40)]
        for syllables in ("ka lo mi", "zz qx")
    )
    fitted = quality.fit_on_texts(good_texts, bad_texts, 0.5, 2048)
    model_dir = str(tmp_path / "model")
    fitted.save(spark, model_dir)
    assert QualityModel.load(spark, model_dir) == fitted
    with pytest.raises(ValueError, match="byte n-grams"):
        LanguageModel.load(spark, model_dir)
