"""Vectorised words: splits whole Arrow string columns into words and hashes them.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  All work runs on NumPy arrays over slices of a few megabytes,
so a task's memory follows one slice (or one very long text), not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
U64 = np.uint64

_BASE = U64(0x9E3779B97F4A7C15)
_STEP = U64(0xD1342543DE82EF95)
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits: what separates words without punctuation.
_NOT_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = base, U64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            up, down = np.full(size, self.base), np.full(size, self.inverse)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BASE), _Powers(_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """Words of the rows `first` to `first + len(offsets) - 1` of a column.

    Row i of the slice has words `offsets[i]:offsets[i + 1]`; `starts` and `ends`
    are byte positions in `data`, where row i lies at `texts[i]:texts[i + 1]`.
    """

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(row of the column, first word, end of its words)."""
        o = self.offsets.tolist()
        return ((self.first + i, o[i], o[i + 1]) for i in range(len(o) - 1))

    def owner(self) -> np.ndarray:
        """The slice's row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(column: pa.Array, lower: bool = False, punctuation: bool = True) -> Iterator[Words]:
    """Words of every row of a string column (null: no words), slice by slice.

    `lower` folds A-Z; without `punctuation`, ASCII punctuation separates words too.
    """
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        texts = ends[row:upto + 1] - ends[row]
        yield _slice(row, data[ends[row]:ends[upto]], texts, lower, _IS_SPACE if punctuation else _NOT_WORD)
        row = upto


def _slice(first: int, data: np.ndarray, texts: np.ndarray, lower: bool, gaps: np.ndarray) -> Words:
    if lower:
        data = _LOWER[data]
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = texts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _BYTES.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, data, texts, starts, ends, np.searchsorted(starts, texts), hashes)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive words, by its first word.

    Runs may cross from one row into the next; `full_runs` tells which do not.
    """
    n = len(hashes)
    if n < size:
        return np.zeros(0, U64)
    up, down = _WORDS.get(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n - size + 1] + U64(size))


def full_runs(offsets: np.ndarray, size: int) -> np.ndarray:
    """First words of all runs of `size` words that lie within one row."""
    n = int(offsets[-1])
    ok = np.ones(max(0, n - size + 1), bool)
    for back in range(1, size):
        cut = offsets[1:-1] - back
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return np.flatnonzero(ok)
