from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.llm import queries
from ledgermill.llm.sharding import (
    UNASSIGNED,
    ShardingInput,
    SlotMap,
    SlotMapStore,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import collect_sorted_rows

SLOT_LOADS = np.random.default_rng(0).integers(500, 1500, 4096)
INITIAL_SLOT_MAP = rebalance(SlotMap(0, 24, (UNASSIGNED,) * 4096), SLOT_LOADS)


def moved_load_fraction(new_map: SlotMap, loads: np.ndarray) -> float:
    return loads[list(new_map.moves_since(INITIAL_SLOT_MAP))].sum() / loads.sum()


def load_imbalance(totals: np.ndarray) -> float:
    return np.ptp(totals) / np.mean(totals)


def test_rebalance_moves_no_slots_when_already_balanced():
    rebalanced = rebalance(INITIAL_SLOT_MAP, SLOT_LOADS)
    assert (
        INITIAL_SLOT_MAP.version,
        rebalanced.version,
        rebalanced.moves_since(INITIAL_SLOT_MAP),
    ) == (1, 2, {})


@pytest.mark.parametrize("shards", [20, 25, 48])
def test_resharding_keeps_data_movement_near_minimum(shards):
    resized = rebalance(INITIAL_SLOT_MAP, SLOT_LOADS, shards)
    assert load_imbalance(resized.shard_bytes(SLOT_LOADS)) <= 0.02
    assert moved_load_fraction(resized, SLOT_LOADS) <= 1.02 * abs(shards - 24) / max(
        shards, 24
    )


def test_rebalance_corrects_skewed_growth():
    skewed_loads = SLOT_LOADS * np.where(
        np.array(INITIAL_SLOT_MAP.shard_of_slot) == 3, 2, 1
    )
    rebalanced = rebalance(INITIAL_SLOT_MAP, skewed_loads)
    assert (
        load_imbalance(rebalanced.shard_bytes(skewed_loads)) <= 0.02
        and moved_load_fraction(rebalanced, skewed_loads) < 0.04
    )


def test_store_retains_history_and_rejects_duplicate_versions(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    second_map = rebalance(INITIAL_SLOT_MAP, SLOT_LOADS, 25)
    with pytest.raises(FileNotFoundError):
        store.load()
    store.publish(INITIAL_SLOT_MAP)
    store.publish(second_map)
    with pytest.raises(FileExistsError):
        store.publish(rebalance(INITIAL_SLOT_MAP, SLOT_LOADS, 30))
    assert (store.load(), store.load(1)) == (second_map, INITIAL_SLOT_MAP)


def test_only_oversized_groups_are_split_across_shards(spark, tmp_path):
    texts = (
        [generate_text(10, n // 2) for n in range(4000)]
        + [generate_text(10, "hot")] * 2000
        + [None] * 9
    )
    records = ShardingInput(
        documents(spark, texts), F.octet_length("text"), "text", "doc_id"
    )
    write_shards(records, plan_shards(records, 8), str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    totals = collect_sorted_rows(
        output_df.groupBy("shard").agg(F.sum(F.octet_length("text")))
    )
    assert output_df.count() == len(texts) and [shard for shard, _ in totals] == list(
        range(8)
    )
    assert load_imbalance([total for _, total in totals]) < 0.01
    shard_counts = output_df.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts.where("shards > 1")) == [
        (generate_text(10, "hot"), 8)
    ]


def test_sharding_query_produces_balanced_shards_with_contiguous_slots(
    spark, data_root, tmp_path
):
    texts = [
        row["text"] for row in read_rows(data_root / "sf0.01", "documents")
    ] + EDGE_CASE_TEXTS[:-1]
    result = queries.slot_sharding(
        spark, write_tables(tmp_path, documents=document_rows(texts))
    )
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data))
        for doc_id, data in enumerate(encoded_texts)
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == expected
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in result.collect():
        rows_by_shard[row.shard].append(row)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted(rows_by_shard) == list(range(24)) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    assert (
        load_imbalance(
            [sum(row.size for row in rows) for rows in rows_by_shard.values()]
        )
        < 0.01
    )
