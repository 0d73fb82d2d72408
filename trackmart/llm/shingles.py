"""Word hashes of whole texts and the five-word shingle sets made from them, in numpy."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd

#: Words of a shingle.
WIDTH = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: list[list[bytes]]) -> np.ndarray:
    """A 64-bit hash for each word of each text, one after another."""
    flat = np.fromiter(chain.from_iterable(words), object, sum(map(len, words)))
    if not len(flat):
        return np.empty(0, np.uint64)
    codes, distinct = pd.factorize(flat)
    return pd.util.hash_array(distinct, categorize=False)[codes]


def joined(h: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring values."""
    n = len(h) - width + 1
    out = h[:n].copy()
    for i in range(1, width):
        out = mixed(out * _FACTOR + h[i:i + n])
    return out


def sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    ASCII capitals count as small letters.  A text of fewer than five words has
    one shingle, the whole of it; one without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    h, out, at = hashes(words), [], 0
    runs = joined(h, WIDTH) if len(h) >= WIDTH else h
    for w in words:
        n = len(w)
        out.append(np.unique(runs[at:at + n - WIDTH + 1]) if n >= WIDTH else joined(h[at:at + n], n) if n else h[:0])
        at += n
    return out
