"""Hash sharding with a fixed number of virtual slots.

A record's key always hashes to the same virtual slot. A small versioned map assigns slots to shards, so
rebalancing updates the map and moves only the records in reassigned slots.
"""

import json
import re
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, xxhash64

from litsieve.sources import files

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of virtual slots to shards. ``owners[slot]`` is the slot's shard."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def first(cls, num_shards: int, num_slots: int = VIRTUAL_SLOTS) -> "SlotMap":
        """Create the initial map by assigning slots to shards round-robin."""
        return cls(0, num_shards, [slot % num_shards for slot in range(num_slots)])

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version from ``map_dir``. By default, return the latest, or None if none has been saved."""
        map_dir = files.qualify_path(spark, map_dir)
        if version is None:
            matches = (
                re.fullmatch(r"slots-(\d+)\.json", entry.base_name)
                for entry in files.list_folder(map_dir)
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        return (
            None
            if version is None
            else cls(
                **json.loads(files.read_bytes(f"{map_dir}/slots-{version:06}.json"))
            )
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Existing versions are never overwritten."""
        map_dir = files.qualify_path(spark, map_dir)
        path = f"{map_dir}/slots-{self.version:06}.json"
        if files.exists(path):
            raise FileExistsError(f"{path} exists")
        files.make_folder(map_dir)
        files.write_file_atomically(path, [json.dumps(asdict(self)).encode()])

    def virtual_slot(self, key: Column | str) -> Column:
        """Hash a key to its virtual slot. Null keys are hashed like any other value."""
        return pmod(xxhash64(key), lit(len(self.owners))).cast("int")

    def shard(self, key: Column | str) -> Column:
        """Look up the shard for a key without a shuffle."""
        return expr(f"array({', '.join(map(str, self.owners))})")[
            self.virtual_slot(key)
        ]

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float = 0.002
    ) -> "SlotMap":
        """Return a map rebalanced across ``num_shards`` shards. The version is incremented only if the map changes.

        Slots are greedily moved to the least-loaded shard until loads differ by at most ``tolerance`` times
        the mean load, or no single move narrows the gap between two shards.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError(
                f"{len(self.owners)} slots cannot fill {num_shards} shards"
            )
        owners = np.array(self.owners)
        loads = np.bincount(owners, slot_bytes, num_shards)[:num_shards]
        for slot in sorted(
            np.flatnonzero(owners >= num_shards), key=lambda slot: -slot_bytes[slot]
        ):
            owners[slot] = loads.argmin() if slot_bytes[slot] else slot % num_shards
            loads[owners[slot]] += slot_bytes[slot]
        while (
            slot := _choose_slot_to_move(
                owners, slot_bytes, loads, tolerance * loads.mean()
            )
        ) is not None:
            target_shard = loads.argmin()
            loads[[owners[slot], target_shard]] += [-slot_bytes[slot], slot_bytes[slot]]
            owners[slot] = target_shard
        is_unchanged = num_shards == self.shards and owners.tolist() == self.owners
        return (
            self
            if is_unchanged
            else SlotMap(self.version + 1, num_shards, owners.tolist())
        )


def rebalance_shards(
    records: DataFrame, key: str, size: Column, num_shards: int, map_dir: str
) -> SlotMap:
    """Rebalance the slot map in ``map_dir`` by record size, save any changes and return the latest version.

    Null sizes count as 0. Records with the same key go to the same shard, so the key should be unique.
    """
    spark = records.sparkSession
    stored_map = SlotMap.load(spark, map_dir)
    current_map = stored_map or SlotMap.first(num_shards)
    updated_map = current_map.rebalanced(
        _sum_by_slot(records, current_map, key, size), num_shards
    )
    if updated_map != stored_map:
        updated_map.save(spark, map_dir)
    return updated_map


def with_shard_positions(records: DataFrame, key: str, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a zero-based ``position`` within each shard, ordered by slot and then key.

    Existing columns with these names are replaced, and duplicate keys get consecutive positions. Rows are
    numbered per slot, so no task has to sort a whole shard.
    """
    row_counts = _sum_by_slot(records, slot_map, key, lit(1))
    owners = np.array(slot_map.owners)
    offsets = np.zeros_like(row_counts)
    for shard in range(slot_map.shards):
        in_shard = owners == shard
        offsets[in_shard] = np.cumsum(row_counts[in_shard]) - row_counts[in_shard]
    slots = np.arange(len(owners), dtype=np.int32)
    slot_lookup = pa.table(
        {"virtual_slot": slots, "shard": owners.astype(np.int32), "position": offsets}
    )

    hashed = records.withColumn("virtual_slot", slot_map.virtual_slot(key)).drop(
        "shard", "position"
    )
    sharded = hashed.join(
        broadcast(records.sparkSession.createDataFrame(slot_lookup)), "virtual_slot"
    )
    position_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    )
    return sharded.withColumn("position", col("position") + position_in_slot)


def find_moved_records(
    records: DataFrame, key: str, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard changed between two map versions, with their new ``shard``."""
    return records.filter(old_map.shard(key) != new_map.shard(key)).withColumn(
        "shard", new_map.shard(key)
    )


def write_shards(records: DataFrame, key: str, slot_map: SlotMap, path: str) -> None:
    """Write the records as Parquet partitioned by ``shard``. Large shards are split across multiple tasks."""
    records.withColumn("shard", slot_map.shard(key)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _sum_by_slot(
    records: DataFrame, slot_map: SlotMap, key: str, value: Column
) -> np.ndarray:
    slots, sums = (
        records.groupBy(slot_map.virtual_slot(key)).agg(F.sum(value)).toArrow().columns
    )
    totals = np.zeros(len(slot_map.owners), np.int64)
    totals[np.asarray(slots)] = sums.fill_null(0)
    return totals


def _choose_slot_to_move(
    owners: np.ndarray, slot_bytes: np.ndarray, loads: np.ndarray, allowed_gap: float
) -> int | None:
    """From the most-loaded shard with a movable slot, pick the one closest to half the gap to the minimum load."""
    for shard in np.argsort(-loads, kind="stable"):
        gap = loads[shard] - loads.min()
        if gap <= allowed_gap:
            break
        movable_slots = np.flatnonzero(
            (owners == shard) & (slot_bytes > 0) & (slot_bytes < gap)
        )
        if len(movable_slots):
            return movable_slots[np.abs(slot_bytes[movable_slots] - gap / 2).argmin()]
    return None
