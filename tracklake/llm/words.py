"""Word splitting and hashing over whole Arrow columns.

The texts of a column lie in one buffer, so words, their 64-bit hashes and
their shingles come from a few NumPy passes over its bytes, without a Python
loop over words. Slices of a quarter of a megabyte bound the memory of a task;
only a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each adds to a word's hash."""

    inside: np.ndarray
    value: np.ndarray


def _alphabet(outside: set[int], cased: bool = False) -> Alphabet:
    value = np.arange(256, dtype=np.uint64)
    if not cased:
        value[65:91] += np.uint64(32)
    inside = np.array([b not in outside for b in range(256)])
    return Alphabet(inside, mix(value + np.uint64(1)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (invertible)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words are runs without ASCII white space.
SPACED = _alphabet({0x20, *range(0x09, 0x0E)})
#: The same, with A-Z different from a-z.
CASED = _alphabet({0x20, *range(0x09, 0x0E)}, cased=True)
#: Runs without line ends, with A-Z different from a-z.
LINES = _alphabet({0x0A}, cased=True)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _alphabet({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)} - {*range(65, 91)})

#: Words are runs of ASCII letters and non-ASCII characters.
LETTERS = _alphabet({*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Slice:
    """Texts ``row:row + len(bounds) - 1`` of a column as bytes; ``bounds`` are their ends."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, budget: int = SLICE_BYTES - 1) -> Iterator[Slice]:
    """The texts of ``column`` (null: empty) as slices of about ``budget`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + budget, "right")) - 1)
        yield Slice(row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def sums(part: Slice, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: ``(sums[end] - sums[start]) * factors[start]`` depends on the bytes between only."""
    size = len(part.data)
    up, down = _powers(SLICE_BYTES if size < SLICE_BYTES else 2 << size.bit_length())
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(alphabet.value[part.data] * up[:size], out=total[1:])
    return total, down


def split(part: Slice, alphabet: Alphabet) -> Words:
    """All words of a slice; no word spans two texts. A-Z count as a-z unless the alphabet tells them apart."""
    data, bounds = part.data, part.bounds
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = alphabet.inside[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[bounds[1:] - 1] = inside[bounds[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total, down = sums(part, alphabet)
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def spelled(part: Slice, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places as strings, with A-Z in lower case."""
    size = ends - starts
    bounds = np.concatenate([[0], np.cumsum(size)])
    data = part.data[np.repeat(starts - bounds[:-1], size) + np.arange(bounds[-1])]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words; shorter sequences have none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_SHINGLE) + hashes[i : i + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles; fewer words count as one shingle, none as none."""
    if len(hashes) == 0:
        return hashes
    return np.unique(runs(hashes, min(size, len(hashes))))
