"""Compression-based document quality classification.

One zstandard dictionary is trained on good text and one on bad text. A text that compresses better
with the good dictionary resembles the good examples. Logistic regression, fitted on examples held
out from dictionary training, converts the normalised size difference into a probability.

Texts are compressed in short passages because a dictionary's effect fades as the input grows.
Highly repetitive text compresses well with either dictionary even in short passages, so the
overall compression ratio is included as a second feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, alias_columns
from ledgermill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_utf8_buffer,
)
from ledgermill.llm.frames import apply_text_udf, sample_by_label, stored
from ledgermill.llm.saved_models import ModelFormat
from ledgermill.operators.joins import union_all
from ledgermill.sources.scratch import discard

COMPRESSION_LEVEL = 3
PASSAGE_BYTES = 384

# Fixed overhead of a zstandard frame, even an empty one.
FRAME_BYTES = 9

# Short dictionary segments capture common phrases rather than sentences from individual examples.
SEGMENT_BYTES, MATCH_BYTES = 24, 6
MIN_DICTIONARY_BYTES = 1024

MODEL_FORMAT = ModelFormat(
    f"passages of {PASSAGE_BYTES} bytes at zstandard level {COMPRESSION_LEVEL}",
    "good binary, bad binary, slopes array<double>, intercept double",
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: normalised size difference and log compression ratio."""
        passages, offsets = _split_passages(texts)
        good_sizes, bad_sizes = (
            _compressed_sizes(passages, dictionary)
            for dictionary in (self.good, self.bad)
        )
        raw_sizes = np.fromiter(map(len, passages), float, len(passages)) + FRAME_BYTES
        ratios = np.column_stack(
            [
                (bad_sizes - good_sizes) / (bad_sizes + good_sizes),
                np.minimum(good_sizes, bad_sizes) / raw_sizes,
            ]
        )
        size_diff, ratio = (run_sums(ratios, offsets) / np.diff(offsets)[:, None]).T
        return np.column_stack([size_diff, np.log(ratio)])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression classifier over features from two compression dictionaries."""

    dictionaries: CompressionDictionaries
    slopes: tuple[float, float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written to `path` by `save`."""
        row = MODEL_FORMAT.read(spark, path)
        return cls(
            CompressionDictionaries(row.good, row.bad), tuple(row.slopes), row.intercept
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Its dictionaries contain training text excerpts."""
        good_dict = self.dictionaries.good
        bad_dict = self.dictionaries.bad
        MODEL_FORMAT.write(
            spark, path, (good_dict, bad_dict, list(self.slopes), self.intercept)
        )

    def score(self, text_col: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is good. Null or empty text scores 0."""
        return apply_text_udf(self.score_texts, "double", text_col)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        logits = self.dictionaries.evidence(texts) @ self.slopes + self.intercept
        return pa.array(
            np.where(np.diff(to_utf8_buffer(texts)[1]) > 0, _sigmoid(logits), 0.0)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    id_col: str = "doc_id",
    sample_rows: int = 8000,
    sample_bytes: int = 16 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> QualityModel:
    """Fit a model on the `docs` labelled 1 (good) or 0 (bad). Other labels are ignored.

    Training uses at most `sample_rows` texts and about `sample_bytes`, split evenly by class. The
    class prior is computed over all labelled documents. If either class has fewer than two distinct
    texts, calibration is not possible and every text scores the prior (0.5 if there are no labels).
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    label = F.col(label_col).try_cast("double")
    valid_labels = labels.where(label.isin(0, 1)).select(
        alias_columns({"id": id_col, "label": label == 1})
    )
    valid_labels = stored(valid_labels.distinct().join(docs.select("id"), "id", "semi"))
    n_good, n_total = valid_labels.agg(F.count_if("label"), F.count("*")).first()

    # Sample the ids first and broadcast them, so the label join does not shuffle any text.
    randomized = valid_labels.orderBy(F.xxhash64("id"))
    sampled_labels = union_all(
        randomized.where(condition).limit(sample_rows // 2)
        for condition in ("label", "NOT label")
    )
    examples = stored(docs.join(F.broadcast(sampled_labels), "id"))
    sample = sample_by_label(examples, sample_rows, sample_bytes, max_labels=2)
    discard(valid_labels, examples)
    good_texts, bad_texts = (
        sample[is_good].texts if is_good in sample else [] for is_good in (True, False)
    )
    return fit_on_texts(
        good_texts, bad_texts, (n_good + 1) / (n_total + 2), dictionary_bytes
    )


def fit_on_texts(
    good_texts: Sequence[str],
    bad_texts: Sequence[str],
    good_prior: float,
    dictionary_bytes: int,
) -> QualityModel:
    """Train the dictionaries on even-indexed texts and calibrate on the rest."""
    if min(len(good_texts), len(bad_texts)) < 2:
        prior_logit = float(np.log(good_prior / (1 - good_prior)))
        return QualityModel(CompressionDictionaries(b"", b""), (0.0, 0.0), prior_logit)

    train_sets = [
        _split_passages(_exclusive_lines(good_texts[::2], bad_texts))[0],
        _split_passages(_exclusive_lines(bad_texts[::2], good_texts))[0],
    ]
    # Use equal dictionary sizes to avoid bias towards the majority class.
    size = min(
        dictionary_bytes, *(sum(map(len, passages)) // 4 for passages in train_sets)
    )
    size = max(size, MIN_DICTIONARY_BYTES)
    dictionaries = CompressionDictionaries(
        *(_train_dictionary(passages, size) for passages in train_sets)
    )

    is_good = np.repeat([1.0, 0.0], [len(good_texts) // 2, len(bad_texts) // 2])
    sample_prior = is_good.mean()
    weights = np.where(
        is_good, good_prior / sample_prior, (1 - good_prior) / (1 - sample_prior)
    )
    features = dictionaries.evidence(
        pa.array([*good_texts[1::2], *bad_texts[1::2]], pa.string())
    )
    return QualityModel(
        dictionaries, *_fit_logistic_regression(features, is_good, weights)
    )


def _split_passages(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Split each text evenly into one or more passages, and return them with per-text offsets."""
    data, offsets = to_utf8_buffer(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(np.rint(lengths / PASSAGE_BYTES), 1).astype(np.int64)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[text_idx]
        + concat_ranges(0, counts) * lengths[text_idx] // counts[text_idx]
    )
    buffer = data.tobytes()
    passages = [
        buffer[start:end] for start, end in pairwise([*starts.tolist(), len(buffer)])
    ]
    return passages, lengths_to_offsets(counts)


def _exclusive_lines(texts: Sequence[str], other_texts: Sequence[str]) -> pa.Array:
    """Join the distinct lines of `texts` not in `other_texts`, as boilerplate carries no signal."""
    excluded = {line for text in other_texts for line in text.split("\n")}
    lines = dict.fromkeys(
        line for text in texts for line in text.split("\n") if line not in excluded
    )
    return pa.array(["\n".join(lines)])


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size,
            passages,
            k=SEGMENT_BYTES,
            d=MATCH_BYTES,
            level=COMPRESSION_LEVEL,
            split_point=1.0,
        )
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to a raw content dictionary.
        return b"".join(passages)[:size]
    return dictionary.as_bytes()


def _compressed_sizes(passages: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )
    return np.fromiter(
        map(len, map(compressor.compress, passages)), float, len(passages)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[tuple[float, float], float]:
    """Fit slopes and intercept by Newton's method. L2 keeps them finite on separable data."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    coefs = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        gradient = inputs.T @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
        coefs -= np.linalg.solve(hessian + l2_penalty * np.eye(len(coefs)), gradient)
    slopes = coefs[:-1] / scale
    return tuple(slopes.tolist()), float(coefs[-1] - slopes @ mean)
