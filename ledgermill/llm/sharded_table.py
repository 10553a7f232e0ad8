"""An append-only table that is partitioned by virtual slot and read by shard.

Shards are defined only in the slot map, so rebalancing is a metadata-only operation. A training
run that pins a map version keeps its shard assignment when newer versions are published.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgermill.llm.sharding import (
    ShardingInput,
    SlotMap,
    SlotMapStore,
    plan_shards,
    rebalance,
    slot_bytes,
)
from ledgermill.sources.store import Store

RECORDS, SLOT = "records", "virtual_slot"


class ShardedTable:
    """Records and slot maps stored at `location`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._store = Store(spark, location)
        self.maps = SlotMapStore(spark, self._store.root.path("slot_maps"))

    def create(self, records: ShardingInput, shards: int, slots: int = 4096) -> SlotMap:
        """Publish the initial slot map and write `records`. Fails if a map already exists.

        The set of salted keys is fixed at creation. If the job fails after publishing the map,
        call `append` to complete the write.
        """
        slot_map = plan_shards(records, shards, slots)
        self.maps.publish(slot_map)
        self.append(records)
        return slot_map

    def append(self, records: ShardingInput) -> None:
        """Append `records` atomically. Their schema, key and id must match the initial write.

        Large slots are written by multiple tasks. An existing `virtual_slot` column is overwritten.
        """
        slot_map = self.maps.load()
        with_slots = records.rows.withColumn(SLOT, slot_map.slot(records))
        schema = with_slots.schema.simpleString()
        with self._store.publish() as txn:
            if RECORDS in txn and txn.schema(RECORDS).simpleString() != schema:
                raise ValueError(
                    "the records have other columns than those already stored"
                )
            txn.append(RECORDS, with_slots.hint("rebalance", SLOT), SLOT)
            slot_sizes = slot_bytes(records, slot_map) + txn.properties.get(
                "slot_bytes", 0
            )
            txn.properties["slot_bytes"] = slot_sizes.tolist()

    def rebalance(self, shards: int | None = None, tolerance: float = 0.02) -> SlotMap:
        """Rebalance, optionally changing the shard count. An unchanged map keeps its version."""
        current_map = self.maps.load()
        new_map = rebalance(current_map, self._loads(), shards, tolerance)
        if replace(new_map, version=current_map.version) == current_map:
            return current_map
        self.maps.publish(new_map)
        return new_map

    def read(self, shard: int, version: int | None = None) -> DataFrame:
        """Read a shard using the given slot map version, or the latest by default.

        Only files in the shard's slots are listed. Records appended after that version are included.
        """
        slot_map = self.maps.load(version)
        if not 0 <= shard < slot_map.shards:
            raise ValueError(
                f"version {slot_map.version} has shards 0 to {slot_map.shards - 1}"
            )
        slots = [
            slot for slot, owner in enumerate(slot_map.shard_of_slot) if owner == shard
        ]
        return self._store.snapshot().read(RECORDS, slots)

    def shard_bytes(self, version: int | None = None) -> np.ndarray:
        """Return the current size of each shard in bytes under the given slot map version."""
        return self.maps.load(version).shard_bytes(self._loads())

    def _loads(self) -> np.ndarray:
        return np.array(self._store.snapshot().properties["slot_bytes"])
