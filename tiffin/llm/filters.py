"""A fixed-size set filter that tasks use to drop rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18  # 64 bits each: 2 MB, whatever the number of values


def bit_filter(hashes: DataFrame, column: str, slots: int = SLOTS) -> np.ndarray:
    """Bits set for every 64-bit hash in a column.

    A value that is in the column always passes ``may_hold``; others may. The
    result has ``slots`` numbers at most, so it can be sent to every task.
    """
    bit = F.col(column).bitwiseAND(63).cast("int")
    slot = F.shiftrightunsigned(column, 6).bitwiseAND(slots - 1).cast("int")
    found = hashes.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toPandas()
    out = np.zeros(slots, np.uint64)
    out[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[slot] >> (hashes & np.uint64(63))) & np.uint64(1) == 1
