"""Words and their 64-bit hashes, computed in bulk inside a task.

A word is a run of characters other than space and the ASCII controls 9 to
13. Texts are handled as UTF-8 bytes: ``bytes.split()`` cuts at exactly those
characters and ``bytes.lower()`` changes only A-Z.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    items = np.empty(len(words), object)
    items[:] = words
    return pd.util.hash_array(items, categorize=False)


def windows(hashed: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive items, in order; empty when there are fewer items."""
    count = len(hashed) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    mixed = hashed[:count].copy()
    for step in range(1, size):
        mixed *= _MULTIPLIER
        mixed ^= mixed >> _HALF
        mixed += hashed[step:step + count]
    mixed *= _FINISH
    mixed ^= mixed >> _HALF
    return mixed


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words, or NULL, has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    return np.unique(windows(hashes(found), min(size, len(found))))
