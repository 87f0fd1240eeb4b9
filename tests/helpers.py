"""Comparison helpers for test results."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return str(value)
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    return value


def bag(records) -> Counter:
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(normalize(v) for v in r) for r in records)
