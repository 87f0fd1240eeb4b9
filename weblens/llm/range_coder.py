"""A range asymmetric numeral system for token ids, vectorized over interleaved lanes.

A block of ids is dealt over many lanes that each keep a coder state of 64 bits;
all lanes code one id per step, so NumPy handles a step at once.  Ids and their
rounded frequencies stand in a static table that many blocks share.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
BLOCK_IDS = LANES * 256
LOW = np.uint64(1 << 31)  # a state stays in [LOW, LOW << 32)
WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Ids in ascending order and their shares of ``1 << bits``, each at least 1."""

    ids: np.ndarray
    shares: np.ndarray
    bits: int

    def __post_init__(self) -> None:
        self.starts = (np.cumsum(self.shares) - self.shares).astype(np.uint64)
        self.wide = self.shares.astype(np.uint64)
        self.positions = np.zeros(int(self.ids[-1]) + 1 if len(self.ids) else 0, dtype=np.int32)
        self.positions[self.ids] = np.arange(len(self.ids), dtype=np.int32)

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """The table of the ids given, scaled so that rare ids lose little."""
        every = np.bincount(ids)
        values = np.flatnonzero(every)
        counts = every[values]
        bits = max(12, int(len(values)).bit_length() + 3)
        total = 1 << bits
        exact = counts * (total / max(1, counts.sum()))
        shares = np.maximum(1, np.floor(exact).astype(np.int64))
        missing = total - int(shares.sum())
        if missing > 0 and len(values):
            shares[np.argmax(shares)] += missing
        while missing < 0:  # ids rounded up to 1 took too much: the frequent ones give it back
            order = np.argsort(-shares)[:max(1, len(shares) // 8)]
            take = np.minimum(shares[order] - 1, -(missing // len(order)))
            take = np.minimum(take, np.maximum(0, -missing - (np.cumsum(take) - take)))
            shares[order] -= take
            missing += int(take.sum())
        return cls(values.astype(np.uint32), shares.astype(np.uint32), bits)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.ids), self.bits], dtype="<u4").tobytes()
        return head + zlib.compress(np.diff(self.ids, prepend=np.uint32(0)).astype("<u4").tobytes()
                                    + self.shares.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        size, bits = np.frombuffer(data, dtype="<u4", count=2)
        both = np.frombuffer(zlib.decompress(data[8:]), dtype="<u4")
        return cls(np.cumsum(both[:size], dtype=np.uint32), both[size:], int(bits))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The ids of one block as the final states of its lanes, followed by the words they gave off."""
    symbols = table.positions[ids]
    shares, starts = table.wide[symbols], table.starts[symbols]
    bits, lanes = np.uint64(table.bits), min(LANES, len(ids))
    full = shares << np.uint64(63 - table.bits)  # a state from here on would leave its range
    states, words = np.full(lanes, LOW, dtype=np.uint64), []
    for begin in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        part = slice(begin, begin + LANES)
        share, state = shares[part], states[:min(LANES, len(ids) - begin)]
        over = np.flatnonzero(state >= full[part])
        words.append(state[over].astype("<u4"))
        state[over] >>= WORD
        turns, rest = np.divmod(state, share)
        state[:] = (turns << bits) + rest + starts[part]
    return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block; ``slots`` is :func:`slot_symbols` of its table."""
    lanes = min(LANES, count)
    states = np.frombuffer(data, dtype="<u8", count=lanes).copy()
    words = np.frombuffer(data, dtype="<u4", offset=8 * lanes).astype(np.uint64)
    symbols, read = np.empty(count, dtype=slots.dtype), 0
    mask, bits = np.uint64((1 << table.bits) - 1), np.uint64(table.bits)
    for begin in range(0, count, LANES):
        state = states[:min(LANES, count - begin)]
        slot = state & mask
        symbol = slots[slot]
        symbols[begin:begin + LANES] = symbol
        state[:] = table.wide[symbol] * (state >> bits) + slot - table.starts[symbol]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD) | words[read:read + len(low)]
        read += len(low)
    return table.ids[symbols]


def slot_symbols(table: FrequencyTable) -> np.ndarray:
    """For every slot of the table's range, the position of its id in the table."""
    return np.repeat(np.arange(len(table.ids), dtype=np.int32), table.shares)
