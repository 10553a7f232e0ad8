"""Queries that run the corpus operators on full input tables with standard parameters."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.frames import is_held_out, stored
from ledgermill.llm.jaccard import JaccardJoin
from ledgermill.llm.language import fit_language_model
from ledgermill.llm.packing import pack_documents, training_costs
from ledgermill.llm.pieces import PieceCodec
from ledgermill.llm.quality import fit_quality_model
from ledgermill.llm.secrets import GENERIC_RULES, secret_spans
from ledgermill.llm.sharding import ShardingInput, SlotMapStore, plan_shards
from ledgermill.llm.top_k import quantize, top_k_search
from ledgermill.llm.vector_dedup import find_near_duplicate_vectors
from ledgermill.llm.warc import write_archive
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.sources.scratch import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARDS = 24

# Storage overhead per record in bytes, in addition to its text.
RECORD_OVERHEAD = 8

# Vectors whose id is a multiple of this value are also used as queries.
QUERY_STRIDE = 50


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@cache
def standard_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the standard tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return PieceCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and hash the payloads."""
    archive = write_archive(
        read_corpus(spark, data_dir, "pages"), scratch_folder(spark, "archive")
    )
    return archive.read().select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out("doc_id")
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", model.identify().alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each query vector."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return top_k_search(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and select one representative per group."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic-rule spans."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    docs = read_corpus(spark, data_dir, "documents")
    return docs.select(
        "doc_id", secret_spans(whole_matches=True).alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin(read_corpus(spark, data_dir, "documents")).groups()


def slot_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes, co-locating identical texts.

    `slot` is the document's zero-based position within its shard. `virtual_slot` is the hash bucket
    that the published slot map assigns to a shard.
    """
    content = F.ifnull(F.col("text").cast("binary"), F.lit(b""))
    doc_sizes = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    records = ShardingInput(stored(doc_sizes), "size", "text_crc32", "doc_id")
    map_store = SlotMapStore(spark, scratch_folder(spark, "slots"))
    map_store.publish(plan_shards(records, SHARDS))
    slot_map = map_store.load()

    with_slots = records.rows.withColumn("virtual_slot", slot_map.slot(records))
    sharded = with_slots.withColumn("shard", slot_map.shard("virtual_slot"))
    return add_row_numbers(
        sharded, "number", ["virtual_slot", "doc_id"], ["shard"]
    ).select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("number") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of them from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out("doc_id")
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and check that its token ids decode to the original text."""
    docs = read_corpus(spark, data_dir, "documents")
    encoded = docs.select("doc_id", standard_codec().encode_verified().alias("encoded"))
    n_tokens = (
        F.ifnull(F.array_size("encoded.token_ids"), F.lit(0))
        .cast("long")
        .alias("n_tokens")
    )
    return encoded.select("doc_id", n_tokens, "encoded.*")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens."""
    return pack_for_training(read_corpus(spark, data_dir, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents by SentencePiece token count, plus one end-of-document token each."""
    return pack_documents(
        docs, training_costs(SEQUENCE_LENGTHS), standard_codec().count() + 1
    )
