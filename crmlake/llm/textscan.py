"""Vectorised scanning of many texts at once, for use inside Arrow batches.

The UTF-8 bytes of a block of texts are laid end to end, and words, lines and
windows are hashed with array operations over the whole block. Blocks are cut
by bytes, so a task's memory does not depend on how long its texts are, except
that one text is never split.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Block:
    """Texts ``first`` to ``first + len(starts) - 1`` of a batch, as one run of bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def release() -> None:
    """Give freed memory back, as a Python worker outlives its task and shares its executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in some C libraries
    if trim:
        trim(0)


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that copies of a column stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        release()


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of about ``most`` bytes; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        low = offsets[at]
        yield Block(at, data[low : offsets[to]], offsets[at:to] - low, offsets[at + 1 : to + 1] - low)
        at = to


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hash`` hashes any span of the bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span [start, end), whatever its position."""
    return mix((sums[ends] - sums[starts]) * _powers_of(BASE_INVERSE, len(sums))[starts])


def runs(member: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true positions, cut at ``breaks`` too."""
    before = np.empty(len(member), dtype=bool)
    before[:1] = False
    before[1:] = member[:-1]
    cut = breaks[breaks < len(member)]
    before[cut] = False
    starts = np.flatnonzero(member & ~before)
    after = np.empty(len(member), dtype=bool)
    after[-1:] = False
    after[:-1] = member[1:]
    after[cut[cut > 0] - 1] = False
    return starts, np.flatnonzero(member & ~after) + 1


def windows(owner: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``width`` consecutive values with the same owner, and their first positions.

    ``owner`` is in ascending order. An owner with fewer values has no window.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + values[k : k + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return mix(total[at]), at
