"""A fixed-size filter of 64-bit keys, small enough to send to every task whatever the number of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


class KeyFilter:
    """Answers "perhaps" for every key it was built from, and for a share of others that grows with their number."""

    def __init__(self, keys: DataFrame, column: str, bits: int = BITS):
        """The keys are turned into words of 64 bits by Spark; the driver gets at most 2 ** (bits - 6) of them."""
        slot = F.shiftrightunsigned(column, 64 - bits)
        words = keys.select(slot.alias("slot")).selectExpr("slot >> 6 word", "shiftleft(1L, cast(slot & 63 as int)) bit")
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.shift = np.uint64(64 - bits)
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) >> self.shift
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
