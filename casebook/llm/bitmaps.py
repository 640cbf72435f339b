"""Bitmaps of numbers that every task may hold, as their size is fixed.

A bitmap tells which numbers are surely not in a table.  The more rows the table
has, the more others it lets through; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import mixed

BITS = 1 << 26


def _places(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mixed(numbers)
    return hashes % np.uint64(BITS), (hashes >> np.uint64(32)) % np.uint64(BITS)


def bitmap_of(df: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit numbers, eight bits to a byte."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64)))).astype(np.int64)
            yield pa.record_batch([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], names=["part", "bits"])

    parts = df.select(column).mapInArrow(places, "part long, bits long").groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(BITS >> 6, np.int64)
    found[parts.column("part").to_numpy()] = parts.column("bits").to_numpy()
    return found.view(np.uint8)


def may_hold(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the unsigned numbers may be in the bitmap's table."""
    first, second = (bitmap[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 for p in _places(numbers))
    return (first & second).astype(bool)
