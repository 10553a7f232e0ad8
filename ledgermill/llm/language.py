"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a binary codeword. Each bit has its own binary classifier: a logistic
regression on hashed byte n-grams that separates the languages with that bit set from the rest. The
predicted language is the one whose codeword is nearest to the classifier outputs, which tolerates
errors in several bits. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): each bit
contributes according to its margin and its per-language accuracy on held-out validation text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column, alias_columns
from ledgermill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_utf8_buffer,
)
from ledgermill.llm.frames import Sample, apply_text_udf, sample_by_label
from ledgermill.llm.saved_models import ModelFormat

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang: string, score: double, ambiguous: boolean>"

NGRAM_BYTES = (2, 3, 5)
BUCKET_BITS = 17

# Bytes are scored in chunks of this size, regardless of text length.
CHUNK_BYTES = 2**15

# Training texts are split into snippets of these lengths, as long texts give too little signal.
SNIPPET_BYTES = (8, 16, 32, 64, 128)
BATCH_SNIPPETS = 1024
LEAST_STEPS = 60
LEARNING_RATE = 0.3

# Maps every non-alphabetic ASCII character to a space.
NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)

MODEL_FORMAT = ModelFormat(
    f"byte n-grams of lengths {NGRAM_BYTES} in {2**BUCKET_BITS} buckets",
    "languages array<string>, bits int, codewords array<double>, weights binary,"
    " reliability array<double>, log_prior array<double>, sharpness double",
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-bit classifiers and the parameters needed to decode their outputs."""

    languages: tuple[str, ...]
    codewords: np.ndarray  # shape (languages, bits); values are -1 or 1
    weights: np.ndarray  # shape (n-gram buckets, bits)
    reliability: np.ndarray  # shape (languages, bits); each row sums to 1
    log_prior: np.ndarray  # shape (languages,)
    sharpness: float  # inverse temperature that scales distances to logits

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model that `save` wrote to `path`."""
        saved = MODEL_FORMAT.read(spark, path)
        code_shape = (len(saved.languages), saved.bits)
        return cls(
            tuple(saved.languages),
            np.reshape(saved.codewords, code_shape),
            np.frombuffer(saved.weights, "<f4").reshape(2**BUCKET_BITS, saved.bits),
            np.reshape(saved.reliability, code_shape),
            np.array(saved.log_prior),
            saved.sharpness,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model losslessly to a new directory."""
        values = (
            list(self.languages),
            self.codewords.shape[1],
            self.codewords.ravel().tolist(),
            self.weights.astype("<f4").tobytes(),
            self.reliability.ravel().tolist(),
            self.log_prior.tolist(),
            self.sharpness,
        )
        MODEL_FORMAT.write(spark, path, values)

    def identify(
        self, text: ColumnOrName = "text", min_score_gap: float = 0.1
    ) -> Column:
        """Classify each whole text, returning a struct of `lang`, `score` and `ambiguous`.

        `score` is the predicted language's probability. A prediction is ambiguous if its score is
        below 0.5 or exceeds the second-highest by less than `min_score_gap`. Texts that are null or
        contain no letters get `und` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first.
        """
        return apply_text_udf(
            lambda texts: self.identify_texts(texts, min_score_gap),
            PREDICTION_SCHEMA,
            text,
        )

    def identify_texts(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            distances = self.distances(
                _compute_margins(self.weights, *_normalize_texts(texts))
            )
            log_probs = _log_softmax(self.log_prior - self.sharpness * distances)
            probs[:, 2:] = np.exp(log_probs).round(9) * has_letters[:, None]
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        is_ambiguous = (top_score < 0.5) | (top_score - second_score < min_score_gap)
        fields = [labels.take(probs.argmax(axis=1)), top_score, is_ambiguous]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's margins against each codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_set = self.codewords > 0
        return (
            positive_loss @ (self.reliability * is_set).T
            + negative_loss @ (self.reliability * ~is_set).T
        )


def fit_language_model(
    examples_df: DataFrame,
    label: ColumnOrName = "lang",
    text: ColumnOrName = "text",
    id_col: ColumnOrName = "doc_id",
    sample_rows: int = 20_000,
    sample_bytes: int = 4 * 2**20,
) -> LanguageModel:
    """Fit a model that covers every label in `examples_df`, including rare ones.

    The training sample is capped at roughly `sample_rows` texts and `sample_bytes` bytes, split
    evenly across languages with at least one text each. Allow about 200 KB per language.
    Language priors are computed from all examples.
    Rows with no label or no letters are ignored.
    """
    columns = {"id": id_col, "label": as_column(label).cast("string"), "text": text}
    valid_df = examples_df.select(alias_columns(columns)).where(
        F.col("text").rlike(r"\p{L}")
    )
    return fit_on_texts(sample_by_label(valid_df, sample_rows, sample_bytes))


def fit_on_texts(samples: Mapping[str, Sample]) -> LanguageModel:
    """Fit a model from each language's document count and sampled texts."""
    rng = np.random.default_rng(0)
    codewords = design_codewords(len(samples))
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    log_prior = np.log([count for count, _ in samples.values()])
    model = LanguageModel(
        tuple(samples), codewords, weights, np.abs(codewords), log_prior, 0.0
    )
    if len(samples) < 2:
        return model

    snippets = _Snippets.cut([texts for _, texts in samples.values()], rng)
    shuffled_indices = rng.permutation(len(snippets.languages))
    val_indices = shuffled_indices[
        : min(len(shuffled_indices) // 8, 16 * BATCH_SNIPPETS)
    ]
    if len(val_indices) < len(samples):
        val_indices = train_indices = shuffled_indices
    else:
        train_indices = shuffled_indices[len(val_indices) :]
    _train_bit_classifiers(weights, codewords, snippets, train_indices)

    margins = _compute_margins(weights, *snippets.take(val_indices))
    labels = snippets.languages[val_indices]
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, margins * codewords[labels] > 0)
    model = replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )
    distances = model.distances(margins)

    def log_likelihood(sharpness: float) -> float:
        return _log_softmax(-sharpness * distances)[
            np.arange(len(labels)), labels
        ].sum()

    return replace(
        model, sharpness=float(max(np.geomspace(0.5, 32, 25), key=log_likelihood))
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Generate well-separated codewords of -1 and 1, where each bit splits the languages in two.

    For up to five languages, use the exhaustive code (Dietterich and Bakiri, 1995). Otherwise, pick
    the best of many random codes, with length logarithmic in the number of languages.
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(6 * math.log2(num_languages))
    balanced_splits = np.repeat(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits, axis=1
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(300))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class _Snippets:
    """Short spans of the training texts, each labeled with its language index."""

    letters: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray

    @classmethod
    def cut(
        cls, texts_by_language: Sequence[Sequence[str]], rng: np.random.Generator
    ) -> _Snippets:
        data, language_offsets = _normalize_texts(
            pa.array([" ".join(texts) for texts in texts_by_language])
        )
        split_points = lengths_to_offsets(
            rng.choice(SNIPPET_BYTES, len(data) // min(SNIPPET_BYTES))
        )
        offsets = np.union1d(language_offsets, split_points[split_points < len(data)])
        return cls(
            data, offsets, np.searchsorted(language_offsets, offsets[:-1], "right") - 1
        )

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return self.letters[
            concat_ranges(self.offsets[indices], lengths)
        ], lengths_to_offsets(lengths)


def _train_bit_classifiers(
    weights: np.ndarray,
    codewords: np.ndarray,
    snippets: _Snippets,
    train_indices: np.ndarray,
) -> None:
    """Train all per-bit logistic regressions with AdaGrad, updating `weights` in place."""
    batches = np.array_split(
        train_indices, math.ceil(len(train_indices) / BATCH_SNIPPETS)
    )
    squared_grad_sums = np.full(weights.shape, 0.01, np.float32)
    for batch in batches * math.ceil(LEAST_STEPS / len(batches)):
        data, offsets = snippets.take(batch)
        targets = codewords[snippets.languages[batch]]
        lengths = np.diff(offsets)
        errors = -targets * np.exp(
            -np.logaddexp(0, targets * _compute_margins(weights, data, offsets))
        )
        byte_grads = np.repeat((errors / _length_norms(lengths)).T, lengths, axis=1)
        buckets, inverse = np.unique(
            _ngram_buckets(data, offsets, 0, len(data)), return_inverse=True
        )
        ngram_grads = np.tile(byte_grads, len(NGRAM_BYTES))
        gradient = np.column_stack(
            [np.bincount(inverse.ravel(), bit_grads) for bit_grads in ngram_grads]
        )
        squared_grad_sums[buckets] += gradient**2
        weights[buckets] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[buckets])
        )
        weights[0] = 0


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes, with one space around each run of letters, and the text offsets."""
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    normalized = NORMALIZATION_TABLE[data]
    is_space = normalized == ord(" ")
    is_repeated_space = np.r_[False, is_space[1:] & is_space[:-1], False]
    is_repeated_space[offsets] = False
    dropped_before = np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    return normalized[~is_repeated_space[: len(normalized)]], offsets - dropped_before


def _ngram_buckets(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Hash the n-grams at each position from `start` to `stop`, with one row per n-gram length.

    N-grams that cross a text boundary map to bucket 0, whose weight is always zero.
    """
    padded = np.concatenate([data[start : stop + 8], np.zeros(8, np.uint8)])
    windows = np.ndarray(stop - start, "<u8", padded, strides=1).copy()
    ends = offsets[(offsets > start) & (offsets < stop + 8)] - start
    buckets = np.empty((len(NGRAM_BYTES), stop - start), np.int64)
    for row, length in zip(buckets, NGRAM_BYTES):
        ngrams = windows & np.uint64(256**length - 1)
        row[:] = ngrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - BUCKET_BITS)
        invalid_starts = (ends[:, None] - np.arange(1, length)).ravel()
        row[invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(row))]] = 0
    return buckets


def _compute_margins(
    weights: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's margin for each text."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    for start in range(0, len(data), CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, len(data))
        first, last = np.searchsorted(offsets, [start + 1, stop]) - [1, 0]
        byte_scores = sum(
            weights.take(row, axis=0)
            for row in _ngram_buckets(data, offsets, start, stop)
        )
        chunk_offsets = np.clip(offsets[first : last + 1], start, stop) - start
        sums[first:last] += run_sums(byte_scores.astype(float), chunk_offsets)
    return sums / _length_norms(np.diff(offsets))


def _length_norms(lengths: np.ndarray) -> np.ndarray:
    """Return sqrt(length) normalizers, which let margins grow with the amount of evidence."""
    return np.sqrt(np.maximum(lengths, 1))[:, None]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
