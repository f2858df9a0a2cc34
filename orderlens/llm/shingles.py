"""Hashed word shingles of one text, computed with array arithmetic.

A text is treated as UTF-8 bytes. A running sum of ``(byte + 1) * BASE**i``
modulo 2**64 gives the hash of every word by one subtraction, and the words'
hashes are mixed into one 64-bit value per shingle, so no Python code runs per
word. Letters A to Z count as lower case; words are separated by ASCII white
space or by another given set of ASCII characters.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

#: For each byte whether it separates words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below ``n``; the tables grow with the longest text seen."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        steps = np.full(size, BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = INVERSE
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse_powers


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so their order is as good as random."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = separators[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _grown_powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(np.add(raw, 1, dtype=np.uint64) * powers[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a null
    text or one without words has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        runs ^= runs >> np.uint64(29)
        runs *= MIX_1
        runs += hashes[i : len(hashes) - size + 1 + i]
    # np.unique hashes the values before it sorts them, which takes longer than sorting alone.
    runs = np.sort(mixed(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]
