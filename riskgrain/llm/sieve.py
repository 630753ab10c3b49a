"""Sets of hashes as bitmaps of a fixed size, to leave out early what can't count.

A hash that was put in is always found; one that wasn't is found by chance, the more often the
fuller the bitmap is. So a sieve saves work but decides nothing, and its size bounds what is sent
to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build(rows: DataFrame, key: Column, bits: int) -> Broadcast:
    """A bitmap with one bit for each value of ``key``, modulo ``bits``, a power of two."""
    slot = key.bitwiseAND(F.lit(bits - 1)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()
    out = bytearray(bits // 8)
    for part, found in parts:
        out[(part - 1) * len(found) : part * len(found)] = found
    return rows.sparkSession.sparkContext.broadcast(bytes(out))


def holds(bitmap: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether the sieve has each of the unsigned whole numbers ``keys``."""
    slot = keys & keys.dtype.type(len(bitmap) * 8 - 1)
    return (np.frombuffer(bitmap, np.uint8)[slot >> keys.dtype.type(3)] >> (slot & keys.dtype.type(7)).astype(np.uint8)) & 1 > 0
