"""Find licence wording in text, also when it was changed here and there.

Runs of three words of each known wording are hashed and winnowed: of each few
neighbours the lowest hash is kept, so any sizeable copied stretch holds one.
An inverted index of those picks where in a document a wording may stand; a
sequence alignment in a band around that place says how much of it is there.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from seqdex.llm.hashing import NOT_WORD, shingle_hashes, texts_words
from seqdex.llm.license_texts import LICENSE_TEXTS
from seqdex.llm.rows import add_columns, text_rows

RUN_WORDS = 3
WINDOW = 4
#: How many words may be added or missing before the alignment loses track.
BAND = 12


def winnow(hashes: np.ndarray, window: int = WINDOW) -> list[int]:
    """Positions of the lowest hash in each window, the last one of equals."""
    if len(hashes) <= window:
        return [len(hashes) - 1 - int(np.argmin(hashes[::-1]))] if len(hashes) else []
    rows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(rows)) + window - 1 - np.argmin(rows[:, ::-1], axis=1)).tolist()


def align(wording: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words matched in order, with word ``i`` of the wording near word ``i + shift``; and the first and end word used."""
    empty = (0, 0, 0)
    best = {j: empty for j in range(shift - band - 1, shift + band + 1)}
    for i, word in enumerate(wording.tolist()):
        left, now = empty, {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            over = best.get(j, empty)
            found = max(over, left, key=lambda x: (x[0], x[1] - x[2]))
            if words[j] == word:
                n, first, _ = best.get(j - 1, empty)
                found = max(found, (n + 1, first if n else j, j + 1), key=lambda x: (x[0], x[1] - x[2]))
            now[j] = left = found
        last = now.get(min(len(words), i + shift + band + 1) - 1, empty)
        now[min(len(words), i + shift + band + 1)] = last
        best = now
    return max(best.values(), key=lambda x: (x[0], x[1] - x[2]), default=empty)


def most_matches(wording: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> int:
    """How many words :func:`align` can match at most: those that stand somewhere in their part of the band."""
    near = np.zeros(len(wording) + 2 * band, np.uint64)
    low = shift - band
    part = words[max(0, low):max(0, low + len(near))]
    near[max(0, -low):max(0, -low) + len(part)] = part
    return np.count_nonzero((np.lib.stride_tricks.sliding_window_view(near, 2 * band + 1) == wording[:, None]).any(axis=1))


class LicenseIndex:
    """Winnowed fingerprints of all wordings."""

    def __init__(self, wordings: list[tuple[str, str]]):
        hashes, _, _, first, _ = texts_words([w for _, w in wordings], NOT_WORD)
        self._names = [n for n, _ in wordings]
        self._words = [hashes[a:b] for a, b in pairwise(first)]
        self._places = defaultdict(list)
        for number, words in enumerate(self._words):
            runs = shingle_hashes(words, RUN_WORDS)
            for at in winnow(runs):
                self._places[int(runs[at])].append((number, at))
        self._known = np.array(sorted(self._places), np.uint64)
        self._slots = np.zeros(1 << 16, bool)
        self._slots[self._known >> np.uint64(48)] = True

    def find(self, words: np.ndarray, least: float) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, end word) of wordings of which the share ``least`` is there."""
        runs = shingle_hashes(words, RUN_WORDS)
        hits = np.flatnonzero(self._slots[runs >> np.uint64(48)]) if len(words) else []
        places = sorted({(number, at - place) for at in hits for number, place in self._places.get(int(runs[at]), ())})
        out, done = [], (-1, 0)
        for number, shift in places:
            if number == done[0] and shift < done[1]:
                continue  # within the occurrence just found
            wording = self._words[number]
            if most_matches(wording, words, shift) < least * len(wording):
                continue
            low = max(0, shift - BAND)
            part = words[low:max(0, shift) + len(wording) + BAND + 1]
            matched, first, end = align(wording, part, shift - low)
            if matched >= least * len(wording):
                out.append((self._names[number], matched / len(wording), first + low, end + low))
                done = number, min(end + low, shift + BAND)
        return longest(out)


def longest(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of findings that overlap, the one that matched the most words; of equals the best covered."""
    kept: list[tuple[str, float, int, int]] = []
    for one in sorted(found, key=lambda x: (-x[1] * (x[3] - x[2]), -x[1], x)):
        if all(one[3] <= other[2] or one[2] >= other[3] for other in kept):
            kept.append(one)
    return sorted(kept, key=lambda x: x[2:])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_coverage: float = 0.8,
                  wordings: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``id_col`` and ``licenses`` of every document: structs of ``license``, ``coverage``, ``start`` and ``end``.

    ``coverage`` is the share of the wording's words found in order, ``start``
    and ``end`` (exclusive) are code points of the whole text. Of overlapping
    findings the longest is reported. A null or empty text has none; repeated
    rows stay; other columns are left out.
    """
    def start():
        index = LicenseIndex(wordings)

        def run(texts):
            hashes, starts, ends, first, offsets = texts_words(texts, NOT_WORD)
            out = []
            for text, at, (a, b) in zip(texts, offsets, pairwise(first), strict=False):
                found = index.find(hashes[a:b], least_coverage)
                data = text.encode() if found else b""
                place = lambda byte: len(data[:byte - at].decode())
                out.append([{"license": n, "coverage": c, "start": place(starts[a + i]), "end": place(ends[a + j - 1])}
                            for n, c, i, j in found])
            return [out]
        return run

    return add_columns(text_rows(docs, id_col, text_col),
                       "licenses array<struct<license:string,coverage:double,start:int,end:int>>", start, [text_col]).drop(text_col)
