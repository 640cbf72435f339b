"""Words of many texts as arrays of hashes, computed on whole Arrow buffers.

A text's bytes are never turned into Python strings: one pass over the UTF-8
buffer finds the word borders, and a running polynomial sum gives every word's
64-bit hash.  A block of texts is bounded in bytes, so memory stays flat
however long a column is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SMALL_BLOCK_BYTES = 1 << 19  # for steps that hold many numbers for each byte
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


# One fixed random number per byte value; in the second table A-Z share those of a-z.
BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = np.concatenate([BYTE_VALUES[:65], BYTE_VALUES[97:123], BYTE_VALUES[91:]])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def separators(pattern: str) -> np.ndarray:
    """Which of the 256 byte values part words: ``space`` or ``not_letter_or_digit``.

    ``space`` splits at blanks and the controls 9 to 13.  ``not_letter_or_digit``
    splits at every ASCII character but letters and digits.
    """
    codes = np.arange(256)
    if pattern == "space":
        return (codes == 32) | ((codes >= 9) & (codes <= 13))
    lower = codes | np.where((codes >= 65) & (codes <= 90), 32, 0)
    return (codes < 128) & ~((lower >= 97) & (lower <= 122)) & ~((codes >= 48) & (codes <= 57))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _BASE
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = n + n // 4
        for key, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[key] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of at most ``limit`` bytes of text and ``rows`` rows.

    A single longer text is a piece of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (and the last's end)."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separator[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased unless ``values`` tells them apart."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])
