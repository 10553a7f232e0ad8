"""Resumable job that converts raw documents into token sequences for training.

Each step publishes its table as a checkpoint before the next one starts. A rerun on the same input
resumes after the last published step, so a failure costs one step rather than the whole run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.frames import shuffle_cleanup
from ledgermill.llm.packing import assemble_sequences, pack_documents, training_costs
from ledgermill.llm.pieces import PieceCodec
from ledgermill.llm.queries import SEQUENCE_LENGTHS, read_corpus
from ledgermill.operators.joins import union_all
from ledgermill.sources.scratch import working_tables
from ledgermill.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENS = "training/tokens"
PLACEMENTS = "training/placements"
SEQUENCES = "training/sequences"
FUNNEL_TABLE = "reports/funnel"


def build_training_set(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stages: Sequence[tuple[str, Stage]],
    codec: PieceCodec,
    sequence_lengths: Sequence[int] = SEQUENCE_LENGTHS,
    end_piece: str = "</s>",
    padding_piece: str = "<unk>",
) -> Snapshot:
    """Clean, tokenize and pack the `documents` table in `input_path`, writing to `output_path`.

    Publishes `documents/NAME` for each cleaning stage, a funnel report of what each stage retained,
    and the training tables: tokens per document, their placements, and the padded sequences. A
    document without text is encoded as just `end_piece`, and one with a null id is not packed.

    A step is rerun if the input files, its settings or an upstream step have changed. Stages are
    identified by name only, so rename a stage when its code changes.
    """
    eos_id = codec.id_of(end_piece)
    pad_id = codec.id_of(padding_piece)
    steps = _CheckpointedSteps(
        Store(spark, output_path), _input_version(spark, input_path)
    )
    docs = read_corpus(spark, input_path, "documents")
    stage_outputs = [("input", docs)]
    for name, stage in stages:
        docs = steps.run(f"documents/{name}", lambda: stage(spark, docs, input_path))
        stage_outputs.append((name, docs))
    steps.run(FUNNEL_TABLE, lambda: build_funnel_report(stage_outputs))

    token_ids = F.array_append(F.ifnull(codec.encode(), F.array()), eos_id).alias(
        "token_ids"
    )
    encoded = docs.where(F.col("doc_id").isNotNull()).select("doc_id", token_ids)
    tokens = steps.run(TOKENS, lambda: encoded, codec.version, eos_id)
    costs = training_costs(sequence_lengths)
    length = F.size("token_ids")
    placements = steps.run(
        PLACEMENTS, lambda: pack_documents(tokens, costs, length), *sorted(costs)
    )
    steps.run(SEQUENCES, lambda: assemble_sequences(placements, tokens, pad_id), pad_id)
    return steps.store.snapshot()


def build_funnel_report(stage_outputs: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Return each stage's zero-based `step`, `stage` name, and total `documents` and `bytes`."""
    return union_all(
        docs.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("documents"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes"),
        )
        for step, (name, docs) in enumerate(stage_outputs)
    )


class _CheckpointedSteps:
    """Runs sequential steps, publishing each table and recording its lineage in the store."""

    def __init__(self, store: Store, input_version: list[int | None]):
        self.store, self._chain = store, [input_version]

    def run(
        self, table: str, build: Callable[[], DataFrame], *settings: str | int
    ) -> DataFrame:
        """Return the published `table`, building it unless its recorded lineage is unchanged."""
        self._chain.append([table, *settings])
        completed_steps = self.store.snapshot().properties.get("steps", [])
        if completed_steps[: len(self._chain)] == self._chain:
            log.info("%s is up to date", table)
            return self.store.read(table)
        log.info("building %s", table)
        with self.store.publish() as release, working_tables(), shuffle_cleanup(
            self.store.spark
        ):
            release.write(table, build())
            release.properties["steps"] = self._chain
        return release.read(table)


def _input_version(spark: SparkSession, input_path: str) -> list[int | None]:
    """Hash each input table's file paths, sizes and modification times without reading any text."""
    fields = ["file_path", "file_size", "file_modification_time"]

    def hash_file_metadata(table: str) -> int | None:
        files = read_corpus(spark, input_path, table).select(
            [f"_metadata.{field}" for field in fields]
        )
        return files.distinct().agg(F.bit_xor(F.xxhash64(*fields))).first()[0]

    return [hash_file_metadata("documents"), hash_file_metadata("labels")]
