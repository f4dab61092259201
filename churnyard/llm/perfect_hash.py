"""A minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n-1, in about 3 bits a key.

Level by level, keys are hashed into a bit array; those alone in their place are settled there,
the others go on to the next level. A key's number is the rank of its place among the settled.
Keys outside the set get a number too, or -1, so a table behind it stores fingerprints.
"""

from __future__ import annotations

import numpy as np

from churnyard.llm.textbytes import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, independent of its number."""
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype("<u4")


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The levels' bit arrays, as booleans, for distinct int64 keys."""
    levels = []
    while len(keys):
        size = len(keys) + len(keys) // 2 + 1
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[places]]
    return levels


def numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for some keys that were not among those of ``build``."""
    found = np.full(len(keys), -1, dtype=np.int64)
    left, settled = np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        if not len(left):
            break
        places = _places(keys[left], level, len(alone))
        here = alone[places]
        found[left[here]] = settled + np.cumsum(alone)[places[here]] - 1
        left, settled = left[~here], settled + int(alone.sum())
    return found
