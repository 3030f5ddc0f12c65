"""A filter of fixed size for values that occur in another table.

It lets tasks drop most rows that have no partner before a join shuffles them.  It may
pass values that do not occur, so a join must follow.  Its size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 1 << 25


def build_filter(values: DataFrame, column: str) -> np.ndarray:
    """4 MB with one bit for each value of a long column, modulo BITS."""
    rows = (values.where(F.col(column).isNotNull())
            .select(F.floor(F.pmod(column, F.lit(BITS)) / 64).alias("word"),
                    F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(BITS // 64, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values may occur."""
    slot = values.view(np.int64) & (BITS - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
