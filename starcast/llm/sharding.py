"""Size-balanced sharding through a fixed number of virtual slots, using built-in Spark functions.

Each record hashes to one of a few thousand virtual slots, and its slot never changes. A small, versioned map assigns
slots to shards so that shards are nearly equal in bytes. When the corpus grows or the number of shards changes, only
the map is updated, and only records in the reassigned slots have to move.

Records are hashed on both id and text, so a large group of duplicate texts spreads across all slots. Only one total
per slot is collected to the driver.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
)

from starcast.functions.columns import row_hash
from starcast.llm.expressions import null_to_empty
from starcast.sources.editions import iter_committed_editions, publish
from starcast.sources.scratch import materialize

N_SLOTS = 4096
RECORD_KEY = ("doc_id", "text")


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for the record separator."""
    return octet_length(null_to_empty("text")).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards. In version 0, all slots are unassigned."""

    shard_of: tuple[int | None, ...] = (None,) * N_SLOTS
    n_shards: int = 0
    version: int = 0
    key: tuple[str, ...] = RECORD_KEY

    def virtual_slot(self) -> Column:
        """Return each record's virtual slot, which is stable across versions."""
        return pmod(row_hash(*self.key), len(self.shard_of)).cast("int")

    def slot_bytes(self, sizes_df: DataFrame) -> list[int]:
        """Return the sum of ``size`` for each ``virtual_slot``."""
        totals = dict(sizes_df.groupBy("virtual_slot").agg(F.sum("size")).collect())
        return [totals.get(slot, 0) for slot in range(len(self.shard_of))]

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next, rebalanced version of the map, or ``self`` if nothing changes.

        Unassigned slots go, largest first, to the smallest shard. Slots then move from the largest shard to the
        smallest until they differ by at most ``tolerance`` times the mean shard size, or no single move narrows the gap.
        """
        if not 1 <= n_shards <= len(self.shard_of):
            raise ValueError(
                f"the number of shards must be from 1 to {len(self.shard_of)}"
            )
        shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
        unassigned = []
        for slot, shard in enumerate(self.shard_of):
            if shard is None or shard >= n_shards:
                unassigned.append(slot)
            else:
                shard_slots[shard].add(slot)
        _assign_slots(unassigned, shard_slots, slot_bytes)
        _rebalance_slots(
            shard_slots, slot_bytes, tolerance * sum(slot_bytes) / n_shards
        )
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        shard_of = tuple(slot_to_shard[slot] for slot in range(len(self.shard_of)))
        if (shard_of, n_shards) == (self.shard_of, self.n_shards):
            return self
        return SlotMap(shard_of, n_shards, self.version + 1, self.key)

    def moved_since(self, earlier: "SlotMap") -> list[int]:
        """Return the slots whose shard has changed since an earlier version."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(earlier.shard_of, self.shard_of, strict=True)
            )
            if old != new
        ]

    def shard(self, virtual_slot: Column) -> Column:
        """Look up the shard for a slot. The map is embedded in the query plan as a literal to avoid a join."""
        return from_json(lit(json.dumps(self.shard_of)), "array<int>")[virtual_slot]

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this version as the ``slots`` table of a new edition. Earlier versions remain readable."""
        slot = col("id").cast("int")
        slots_df = spark.range(len(self.shard_of), numPartitions=1)
        with publish(spark, path) as edition:
            edition.write(
                "slots",
                slots_df.select(
                    slot.alias("virtual_slot"), self.shard(slot).alias("shard")
                ),
            )
            edition.notes.update(
                n_shards=self.n_shards, version=self.version, key=self.key
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version (the latest by default), or return None if it does not exist."""
        for edition in iter_committed_editions(spark, path):
            metadata = edition.notes
            if version in (None, metadata["version"]):
                shard_of = tuple(
                    shard for _, shard in sorted(edition.read("slots").collect())
                )
                return cls(
                    shard_of,
                    metadata["n_shards"],
                    metadata["version"],
                    tuple(metadata["key"]),
                )
        return None


def _assign_slots(
    unassigned: list[int], shard_slots: list[set[int]], slot_bytes: Sequence[int]
) -> None:
    """Assign slots greedily: non-empty ones by shard bytes, and empty ones, which will grow later, by slot count."""
    non_empty = sorted(
        (slot for slot in unassigned if slot_bytes[slot]),
        key=lambda slot: -slot_bytes[slot],
    )
    empty = [slot for slot in unassigned if not slot_bytes[slot]]
    for slots, weights in (non_empty, slot_bytes), (empty, [1] * len(slot_bytes)):
        loads = sorted(
            (sum(weights[slot] for slot in assigned), shard)
            for shard, assigned in enumerate(shard_slots)
        )
        for slot in slots:
            load, shard = loads[0]
            shard_slots[shard].add(slot)
            heapq.heapreplace(loads, (load + weights[slot], shard))


def _rebalance_slots(
    shard_slots: list[set[int]], slot_bytes: Sequence[int], max_gap: float
) -> None:
    loads = {
        shard: sum(slot_bytes[slot] for slot in slots)
        for shard, slots in enumerate(shard_slots)
    }
    while True:
        largest, smallest = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[largest] - loads[smallest]
        if gap <= max_gap:
            return
        movable = [slot for slot in shard_slots[largest] if 0 < slot_bytes[slot] < gap]
        if not movable:
            del loads[largest]
            continue
        slot = min(movable, key=lambda slot: (abs(2 * slot_bytes[slot] - gap), slot))
        shard_slots[largest].remove(slot)
        shard_slots[smallest].add(slot)
        loads[largest] -= slot_bytes[slot]
        loads[smallest] += slot_bytes[slot]


def assign_shards(
    docs_df: DataFrame,
    n_shards: int,
    map_path: str,
    n_slots: int = N_SLOTS,
    key: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` columns using the slot map stored at ``map_path``.

    The map is first rebalanced for these documents, and saved as a new version if it changes. A new map hashes the
    ``key`` columns into ``n_slots`` slots. Using ``["text"]`` as the key co-locates identical texts in one shard, but
    causes skew if a group of duplicates is larger than a shard.

    Null ids and texts are hashed like any other value, and a null or empty text has size 1. Long texts count in full
    and are never split across shards. Rows with the same key share a slot. Ties between equally sized shards go to the
    lowest shard id. Empty input yields an empty DataFrame and a map with slots spread evenly across shards. Existing
    columns with the three output names are overwritten; all others pass through.
    """
    spark = docs_df.sparkSession
    current_map = SlotMap.load(spark, map_path) or SlotMap(
        (None,) * n_slots, key=tuple(key)
    )
    slotted_df = docs_df.withColumns(
        {"size": record_size(), "virtual_slot": current_map.virtual_slot()}
    )
    updated_map = current_map.rebalanced(current_map.slot_bytes(slotted_df), n_shards)
    if updated_map is not current_map:
        updated_map.save(spark, map_path)
    return slotted_df.withColumn("shard", updated_map.shard(col("virtual_slot")))


def with_positions(
    sharded_df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a contiguous, zero-based row index within each shard, ordered by virtual slot and then by ``order_by``.

    Rows are sorted per slot to avoid sorting a whole shard. Start offsets come from a table with one row per slot.
    """
    rows_df = materialize(
        sharded_df.select("shard", "virtual_slot", struct("*").alias("row"))
    )
    counts_df = rows_df.groupBy("shard", "virtual_slot").count()
    end_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    )
    offsets_df = counts_df.select(
        "virtual_slot", (end_offset - col("count")).alias("start")
    )
    row_num = row_number().over(
        Window.partitionBy("virtual_slot").orderBy(
            *(col("row")[key] for key in order_by)
        )
    )
    indexed_row = col("row").withField(name, col("start") + row_num - 1)
    return (
        rows_df.join(broadcast(offsets_df), "virtual_slot")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each shard is written by many tasks."""
    sorted_df = sharded_df.repartition("virtual_slot").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
