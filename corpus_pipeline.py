"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is materialized to shared storage, so losing an executor does not recompute earlier stages.
All stages except the last preserve their input columns, and every stage accepts empty input.

`run` returns the sequence assignment of each document. When run as a script, the pipeline instead
publishes the cleaned documents and the token sequences themselves, and can be resumed.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.frames import stored
from ledgermill.llm.jaccard import drop_near_duplicates
from ledgermill.llm.language import fit_language_model
from ledgermill.llm.pieces import PieceCodec
from ledgermill.llm.quality import fit_quality_model
from ledgermill.llm.queries import (
    SEQUENCE_LENGTHS,
    pack_for_training,
    read_corpus,
    standard_codec,
)
from ledgermill.llm.secrets import redact_secrets
from ledgermill.llm.training_set import FUNNEL_TABLE, build_training_set
from ledgermill.session import build_session
from ledgermill.sources.scratch import discard, working_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no text or a low score from the compression-based quality model."""
    training_dfs = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.where(fit_quality_model(*training_dfs).score() >= 0.5)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose detected language is ambiguous.

    The model is trained on documents with a language label. If there are none, all rows are kept.
    """
    model = fit_language_model(docs)
    return docs.where(~model.identify()["ambiguous"]) if model.languages else docs


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` where the text changed. No rows are dropped."""
    redacted = redact_secrets()
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a very long one, a position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_per_group),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_tables() as keep:
            docs, previous_docs = keep(stored(stage(spark, docs, sf_dir))), docs
        discard(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the cleaned documents and their training sequences, and show what each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--target", required=True, help="folder to publish in, or to resume"
    )
    parser.add_argument(
        "--model", help="SentencePiece model file (default: the standard one)"
    )
    parser.add_argument(
        "--lengths",
        type=int,
        nargs="+",
        default=SEQUENCE_LENGTHS,
        help="tokens per sequence",
    )
    args = parser.parse_args(argv)
    codec = PieceCodec.load(args.model) if args.model else standard_codec()
    # Skip the packing stage: the job packs its stored tokens, so counting them first is redundant.
    published = build_training_set(
        build_session(), args.tables, args.target, STAGES[:-1], codec, args.lengths
    )
    published.read(FUNNEL_TABLE).orderBy("step").show(truncate=False)


if __name__ == "__main__":
    main()
