"""64-bit keys for the words of many texts at once.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Keys are computed with NumPy on the bytes of an
Arrow column, without cutting the texts into strings.  Equal words have equal
keys in every process; different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2**64."""
    if len(_powers[base]) < count:
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:count]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread keys over all 64 bits; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts in a row."""

    keys: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    counts: np.ndarray  # words of each text
    data: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a column of texts, with A-Z turned to lower case on demand; null has none."""
    wide = texts.cast(pa.large_string())
    _, offsets, buffer = wide.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(buffer, dtype=np.uint8)[bounds[0]:bounds[-1]] if buffer else np.empty(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    inside = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = bounds[:-1][bounds[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    # A word ends before the next space, or where its text ends.
    gaps = np.flatnonzero(~inside)
    ends = gaps[np.searchsorted(gaps, starts)]
    ends = np.minimum(ends, bounds[np.searchsorted(bounds, starts, side="right")] if len(starts) else ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers_of(_BASE, max(1, len(data)))[:len(data)], out=sums[1:])
    keys = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])
    counts = np.diff(np.searchsorted(starts, bounds))
    return Words(keys, starts, ends, counts, data)


def joined(keys: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` words, by their first word."""
    count = max(0, len(keys) - size + 1)
    powers = _powers_of(_BASE, len(keys) + 1)
    sums = np.zeros(len(keys) + 1, dtype=np.uint64)
    np.cumsum(keys * powers[:len(keys)], out=sums[1:])
    return mix((sums[size:size + count] - sums[:count]) * _powers_of(_INVERSE, len(keys) + 1)[:count])
