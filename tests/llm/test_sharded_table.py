from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.sharded_table import ShardedTable
from ledgermill.llm.sharding import ShardingInput
from ledgermill.operators.joins import union_all
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

NUM_SLOTS = 16


def records(docs: DataFrame) -> ShardingInput:
    return ShardingInput(docs, F.octet_length("text"), "text", "doc_id")


def collect_rows_with_shard(table: ShardedTable, version: int) -> list[tuple]:
    shards = range(table.maps.load(version).shards)
    shard_dfs = (
        table.read(shard, version).withColumn("shard", F.lit(shard)) for shard in shards
    )
    return collect_sorted_rows(union_all(shard_dfs), "doc_id", "text", "shard")


def test_rebalance_updates_slot_map_without_rewriting_data(spark, tmp_path):
    texts = [generate_text(10, n % 500) for n in range(600)] + EDGE_CASE_TEXTS[:-1]
    docs = documents(spark, texts)
    table = ShardedTable(spark, str(tmp_path))
    table.create(records(docs.where("doc_id < 300")), shards=2, slots=NUM_SLOTS)
    table.append(records(docs.where("doc_id >= 300")))
    rows_before = collect_rows_with_shard(table, 1)
    files_before = set(tmp_path.rglob("*.parquet"))

    assert table.rebalance(4).version == table.rebalance().version == 2
    rows_after = collect_rows_with_shard(table, 2)
    assert (
        set(tmp_path.rglob("*.parquet")) == files_before
        and collect_rows_with_shard(table, 1) == rows_before
    )
    assert [row[:2] for row in rows_after] == list(enumerate(texts))
    assert len({row[1:] for row in rows_after}) == len(set(texts))
    sizes = np.bincount(
        [row[2] for row in rows_after], [len((text or "").encode()) for text in texts]
    )
    assert (
        table.shard_bytes().tolist() == sizes.tolist()
        and sizes.max() < 1.25 * sizes.mean()
    )


def test_shard_with_many_slots_lists_only_its_own_files(spark, tmp_path):
    texts = [generate_text(10, n) for n in range(60)]
    table = ShardedTable(spark, str(tmp_path))
    slot_map = table.create(
        records(documents(spark, texts).select("doc_id", "text")), shards=3
    )
    assert len(slot_map.shard_of_slot) == 4096
    assert [row[:2] for row in collect_rows_with_shard(table, 1)] == list(
        enumerate(texts)
    )
    input_files = [
        file for shard in range(3) for file in table.read(shard).inputFiles()
    ]
    assert (
        len(input_files)
        == len(set(input_files))
        == len(list(tmp_path.rglob("*.parquet")))
    )


def test_rejected_and_failed_operations_leave_empty_table_unchanged(spark, tmp_path):
    docs = documents(spark, ["a", "b"])
    table = ShardedTable(spark, str(tmp_path))
    table.create(records(docs.limit(0)), shards=2, slots=NUM_SLOTS)
    with pytest.raises(FileExistsError):
        table.create(records(docs), shards=2, slots=NUM_SLOTS)
    with pytest.raises(ValueError, match="other columns"):
        table.append(records(docs.drop("lang")))
    failing_column = F.when(F.col("doc_id") == 1, F.raise_error("lost")).otherwise(
        F.col("lang")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(records(docs.withColumn("lang", failing_column)))
    for num_shards in (0, NUM_SLOTS + 1):
        with pytest.raises(ValueError, match="a slot for each"):
            table.rebalance(num_shards)
    with pytest.raises(ValueError, match="shards 0 to 1"):
        table.read(2)
    assert collect_rows_with_shard(table, 1) == [] and table.shard_bytes().tolist() == [
        0,
        0,
    ]
