"""64-bit hashes of words and word shingles, computed for whole batches with numpy.

A word's hash is a polynomial over per-byte random numbers, taken from one
running sum over the buffer, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 18

LETTERS = bytes(range(65, 91))
LOWER = bytes.maketrans(LETTERS, LETTERS.lower())
#: The separators of words: white space, or all ASCII but digits and letters.
WHITE_SPACE = bytes([32, 9, 10, 11, 12, 13])
NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64) for b in (_BASE, _INVERSE))


@lru_cache(8)
def _table(separators: bytes, lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values = values[np.frombuffer(bytes(range(256)).translate(LOWER), np.uint8)]
    values[list(separators)] = 0
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so any bit range of them is uniform."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes, separators: bytes = WHITE_SPACE, lower: bool = True
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of ``data``.

    Long data is worked through in pieces cut at separators, so memory is
    bounded by the longest word.
    """
    table, hashes, starts, ends, at = _table(separators, lower), [], [], [], 0
    buffer = np.frombuffer(data, np.uint8)
    while at < len(buffer):
        size = _PIECE
        while True:
            values = table[buffer[at:at + size]]
            gap = np.flatnonzero(values == 0)
            if at + size >= len(buffer) or len(gap):
                break
            size *= 2
        if at + size < len(buffer):
            values = values[:gap[-1] + 1]
        inside = np.r_[False, values != 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        s, e = edges[::2], edges[1::2]
        up, down = _powers(1 << max(18, int(len(values)).bit_length()))
        total = np.r_[np.uint64(0), np.cumsum(values * up[:len(values)], dtype=np.uint64)]
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at += len(values)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes; with fewer words, one hash of them all."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mix(out)


def texts_words(texts: list[str | bytes | None], separators: bytes = WHITE_SPACE, lower: bool = True
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of several texts at once, with the words' first and end bytes in the joined buffer.

    The fourth array says where each text's words begin (one more entry than
    texts), the last where each text begins in the buffer.
    """
    data = [(t or "").encode() if not isinstance(t, bytes) else t for t in texts]
    hashes, starts, ends = word_hashes(b"\n".join(data), separators, lower)
    at = np.r_[0, np.cumsum([len(d) + 1 for d in data])].astype(np.int64)
    return hashes, starts, ends, np.searchsorted(starts, at), at
