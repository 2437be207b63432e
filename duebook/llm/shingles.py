"""Word shingles of texts as sorted arrays of 64-bit hashes, for use inside tasks.

A text is lower-cased for A-Z only and cut into words at ASCII white space.
Every run of `width` words is one shingle; a text with fewer words is one
shingle as a whole. Hashes depend on nothing but the words, so they agree
between processes and runs.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BLOCK = 4096


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def _lower() -> np.ndarray:
    """Byte values plus one, so that a zero byte counts too."""
    table = np.arange(256, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] += 32
    return table + np.uint64(1)


_SPACE, _LOWER = _is_space(), _lower()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_UNBASE, _BLOCK)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to the longest text so far."""
    global _UP, _DOWN
    if n > len(_UP):
        size = 1 << n.bit_length()
        _UP, _DOWN = _powers(_BASE, size), _powers(_UNBASE, size)
    return _UP, _DOWN


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _grown(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LOWER[raw] * up[: len(raw)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, in order, from the hashes of at least as many words."""
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _UP[k + 1]
    return mixed(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes; empty for a text without words."""
    words = word_hashes(text)
    if not len(words):
        return words
    total = np.sort(run_hashes(words, min(width, len(words))))
    keep = np.ones(len(total), bool)
    np.not_equal(total[1:], total[:-1], out=keep[1:])
    return total[keep]
