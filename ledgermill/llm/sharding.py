"""Size-balanced sharding over a fixed set of virtual slots.

Each record is hashed to a permanent slot, and a small, versioned map assigns slots to shards. Only
the map changes when the data becomes skewed or the shard count changes, so rebalancing reassigns a
few whole slots and leaves all other records in place.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column
from ledgermill.llm.frames import hash_bucket
from ledgermill.sources.files import Folder

UNASSIGNED = -1

# Fallback salting threshold, as a fraction of the mean shard size, used if shards remain skewed.
FINE_GRAIN = 1 / 16


@dataclass(frozen=True)
class ShardingInput:
    """A DataFrame to shard, with the columns for its row size in bytes, shard key and id.

    Rows with the same key share a slot, except for oversized groups, which are salted with the id.
    Null keys and ids are ordinary values, a null size counts as 0, and duplicate rows all count.
    """

    rows: DataFrame
    size: ColumnOrName
    key: ColumnOrName
    identifier: ColumnOrName


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards."""

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    spread_keys: tuple[int, ...] = ()

    def slot(self, records: ShardingInput) -> Column:
        """Return each record's virtual slot, which is stable across map versions."""
        n_slots = len(self.shard_of_slot)
        key_hash = F.xxhash64(records.key)
        salted_slot = hash_bucket(n_slots, records.key, records.identifier)
        slot = F.when(key_hash.isin(list(self.spread_keys)), salted_slot).otherwise(
            F.pmod(key_hash, F.lit(n_slots))
        )
        return slot.cast("int")

    def shard(self, slot_col: ColumnOrName) -> Column:
        return F.get(
            F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>"), slot_col
        )

    def moves_since(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since `previous`."""
        changes = enumerate(
            zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        )
        return {slot: (old, new) for slot, (old, new) in changes if old != new}

    def shard_bytes(self, slot_sizes: np.ndarray) -> np.ndarray:
        """Return the size of each shard in bytes, given the size of each slot."""
        return np.bincount(self.shard_of_slot, slot_sizes, self.shards)


class SlotMapStore:
    """Stores each slot map version as a small JSON file in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def publish(self, slot_map: SlotMap) -> None:
        """Publish a new version. Fails if another job has already published that version."""
        self._folder.create_once(
            _file_name(slot_map.version), json.dumps(asdict(slot_map))
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        name = (
            self._folder.last_match("v*.json")
            if version is None
            else _file_name(version)
        )
        if name is None or not self._folder.exists(name):
            raise FileNotFoundError(f"no such slot map in {self._folder.location}")
        fields = json.loads(self._folder.read_text(name)).items()
        return SlotMap(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in fields
            }
        )


def plan_shards(
    records: ShardingInput, n_shards: int, n_slots: int = 4096, tolerance: float = 0.02
) -> SlotMap:
    """Build the initial slot map, balancing bytes across `n_shards` shards.

    Shard sizes differ by at most the size of the largest slot. Key groups larger than the mean
    shard size are salted across all slots. Smaller groups are salted only if the largest shard
    exceeds the mean by more than `tolerance` and salting reduces that skew.
    """
    _validate_shard_count(n_shards, n_slots)
    size = as_column(records.size)
    target_bytes = (records.rows.agg(F.sum(size)).first()[0] or 0) / n_shards
    key_stats = records.rows.groupBy(F.xxhash64(records.key).alias("key")).agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    hot_keys = key_stats.where(
        (F.col("rows") > 1) & (F.col("bytes") > FINE_GRAIN * target_bytes)
    )
    hot_keys = hot_keys.orderBy(F.desc("bytes"), "key").take(int(n_shards / FINE_GRAIN))

    def plan_with_salting(threshold_bytes: float) -> tuple[float, SlotMap]:
        salted_keys = tuple(row.key for row in hot_keys if row.bytes > threshold_bytes)
        unassigned_map = SlotMap(0, n_shards, (UNASSIGNED,) * n_slots, salted_keys)
        slot_sizes = slot_bytes(records, unassigned_map)
        slot_map = rebalance(unassigned_map, slot_sizes, tolerance=0)
        return slot_map.shard_bytes(slot_sizes).max(), slot_map

    max_shard_bytes, slot_map = plan_with_salting(target_bytes)
    if max_shard_bytes > (1 + tolerance) * target_bytes:
        fallback_max_bytes, fallback_map = plan_with_salting(FINE_GRAIN * target_bytes)
        if fallback_max_bytes < max_shard_bytes:
            return fallback_map
    return slot_map


def slot_bytes(records: ShardingInput, slot_map: SlotMap) -> np.ndarray:
    """Return the size of each slot in bytes. Each task shuffles at most one row per slot."""
    slot_sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    totals = records.rows.groupBy(slot_map.slot(records)).agg(F.sum(records.size))
    for slot, size in totals.collect():
        slot_sizes[slot] = size or 0
    return slot_sizes


def rebalance(
    slot_map: SlotMap,
    slot_sizes: np.ndarray,
    n_shards: int | None = None,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return the next map version, balanced for `slot_sizes` and an optional new shard count.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move from the largest
    shard to the smallest until the two differ by at most `tolerance` times the mean, or no move
    reduces the gap. Finally, empty slots are moved to balance slot counts for future records.
    """
    n_shards = slot_map.shards if n_shards is None else n_shards
    _validate_shard_count(n_shards, len(slot_map.shard_of_slot))
    assignments = np.array(slot_map.shard_of_slot)
    is_assigned = (assignments != UNASSIGNED) & (assignments < n_shards)
    shard_sizes = np.bincount(
        assignments[is_assigned], slot_sizes[is_assigned], n_shards
    )
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        assignments[slot] = shard_sizes.argmin()
        shard_sizes[assignments[slot]] += slot_sizes[slot]

    _rebalance_slots(assignments, slot_sizes, slot_sizes > 0, n_shards, tolerance)
    _rebalance_slots(
        assignments, np.ones_like(slot_sizes), slot_sizes == 0, n_shards, tolerance
    )
    changes = {"shards": n_shards, "shard_of_slot": tuple(assignments.tolist())}
    return replace(slot_map, version=slot_map.version + 1, **changes)


def write_shards(
    records: ShardingInput, slot_map: SlotMap, path: str, shard_col: str = "shard"
) -> None:
    """Write records as Parquet, partitioned by shard. Large shards are written by multiple tasks.

    If `shard_col` names an existing column, that column is overwritten.
    """
    sharded = records.rows.withColumn(shard_col, slot_map.shard(slot_map.slot(records)))
    sharded.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)


def _validate_shard_count(n_shards: int, n_slots: int) -> None:
    if not 0 < n_shards <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for each")


def _rebalance_slots(
    assignments: np.ndarray,
    weights: np.ndarray,
    is_movable: np.ndarray,
    n_shards: int,
    tolerance: float,
) -> None:
    totals = np.bincount(assignments, weights, n_shards)
    while True:
        source, target = totals.argmax(), totals.argmin()
        gap = totals[source] - totals[target]
        candidates = np.flatnonzero(
            is_movable & (assignments == source) & (weights < gap)
        )
        if gap <= tolerance * totals.mean() or not len(candidates):
            return
        slot = candidates[
            np.abs(weights[candidates] - (totals[source] - totals.mean())).argmin()
        ]
        assignments[slot] = target
        totals[[source, target]] += -weights[slot], weights[slot]


def _file_name(version: int) -> str:
    return f"v{version:08d}.json"
