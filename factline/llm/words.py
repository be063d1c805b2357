"""Word codes of whole texts as numpy arrays, for operators that compare word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)
"""An odd constant with evenly spread bits."""


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8; NULL has none."""
    return (text or "").encode("utf-8").split()


def codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value changed so that every bit depends on all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code per run of ``length`` consecutive values, none where there are fewer."""
    count = max(len(values) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = (total + values[i : i + count]) * MIX
    return mixed(total)
