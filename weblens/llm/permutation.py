"""Keyed permutations of number ranges."""

from __future__ import annotations

import hashlib


def permute(number: int, size: int, key: bytes) -> int:
    """A keyed permutation of ``range(size)`` that moves every number if there are two or more.

    A Feistel network permutes the numbers of an even number of bits, and is
    applied again while the result lies outside the range.  The number is
    moved on by one between the inverse network and the network.
    """
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask = (1 << half) - 1

    def noise(turn: int, value: int) -> int:
        data = turn.to_bytes(1, "big") + size.to_bytes(size.bit_length() // 8 + 1, "big") + b":" + str(value).encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=64).digest(), "big") & mask

    def network(value: int, turns: range, inverse: bool) -> int:
        while True:
            left, right = value >> half, value & mask
            for turn in turns:
                if inverse:
                    left, right = right ^ noise(turn, left), left
                else:
                    left, right = right, left ^ noise(turn, right)
            value = left << half | right
            if value < size:
                return value

    place = network(number, range(5, -1, -1), True)
    return network((place + 1) % size, range(6), False)
