"""Size-bounded Bloom filters for pre-filtering rows before an exact join shuffles them.

The low bits of a key's hash select a 64-bit slot, and four groups of high bits each select one bit in that slot.
Exceeding a filter's capacity only raises the false positive rate, so more rows reach the join.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.plans.frames import with_columns, project, aggregate_by

# Both array-backed and DataFrame-backed filters are broadcast, and each is capped at about 32 MB.
MAX_ARRAY_SLOTS = 1 << 22
MAX_TABLE_SLOTS = 1 << 20

_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a broadcast NumPy array, for vectorized membership tests."""

    slots: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slots.value
        slot_bits = slots[hashes.view(np.int64) & (len(slots) - 1)]
        all_bits_set = np.uint64(1)
        for shift in _BIT_SHIFTS:
            all_bits_set = all_bits_set & (slot_bits >> ((hashes >> shift) & 63))
        return all_bits_set.astype(bool)


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a DataFrame with a single column of 64-bit hashes."""
    size = min(MAX_ARRAY_SLOTS, 2 << hashes.count().bit_length())
    populated_slots = _aggregate_slot_bits(hashes, hashes.columns[0], size).toArrow()
    slots = np.zeros(size, np.int64)
    slots[populated_slots["_slot"].to_numpy()] = populated_slots["_bits"].to_numpy()
    return BloomFilter(
        hashes.sparkSession.sparkContext.broadcast(slots.view(np.uint64))
    )


def flag_probable_matches(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add an `is_likely` flag that is true for every row whose non-null `key` exists in the materialized `table`.

    A small number of false positives is possible.
    """
    hash_expr = f"xxhash64({key})"
    size = min(MAX_TABLE_SLOTS, 1 << (table.count() // 4).bit_length())
    probe_rows = with_columns(rows, _slot=f"{hash_expr} & {size - 1}")
    joined = probe_rows.join(
        broadcast(_aggregate_slot_bits(table, hash_expr, size)), "_slot", "left"
    )
    is_likely = f"{key} IS NOT NULL AND ({_bits(hash_expr)} & ~coalesce(_bits, 0)) = 0"
    return with_columns(joined, is_likely=is_likely).drop("_slot", "_bits")


def filter_probable_matches(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return only the rows flagged by `flag_probable_matches`."""
    return flag_probable_matches(rows, table, key).where("is_likely").drop("is_likely")


def _bits(hash_expr: str) -> str:
    bit_masks = (
        f"shiftleft(1L, CAST(shiftright({hash_expr}, {shift}) & 63 AS int))"
        for shift in _BIT_SHIFTS
    )
    return f"({' | '.join(bit_masks)})"


def _aggregate_slot_bits(table: DataFrame, hash_expr: str, size: int) -> DataFrame:
    slot_bits = project(
        table, _slot=f"{hash_expr} & {size - 1}", _bits=_bits(hash_expr)
    )
    return aggregate_by(slot_bits, ["_slot"], _bits="bit_or(_bits)")
