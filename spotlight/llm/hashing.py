"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, where each word starts, and the text it is in."""
    data = np.frombuffer(b"".join(t + b" \n" for t in texts), np.uint8)
    space = IS_SPACE[data]
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    return data, first, np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), first, side="right")


def word_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same for the same bytes everywhere."""
    start = np.zeros(len(data), np.int64)
    start[first] = first
    place = np.minimum(np.arange(len(data)) - np.maximum.accumulate(start), len(_POWERS) - 1)
    terms = np.where(IS_SPACE[data], 0, data.astype(np.uint64) + np.uint64(1)) * _POWERS[place]
    return mix(np.add.reduceat(terms, first))
