"""Find benchmark passages in documents by Wu-Manber search over words.

The patterns are the windows of consecutive words of the benchmark items.  A
shift table says for each pair of neighbouring words how far the search may
jump when it meets the pair; where it may not jump, the pair's bucket holds the
windows that end so, and a direct comparison decides.  Clean text is crossed in
steps of nearly a window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.llm.hashing import LOWER, NOT_WORD
from seqdex.llm.rows import add_columns

#: Benchmark text searched for at once; a larger benchmark takes several passes.
BLOCK_CHARS = 2_000_000
_SPLIT = LOWER.translate(bytes.maketrans(NOT_WORD, b" " * len(NOT_WORD)))


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_SPLIT).split()


class WindowSearch:
    """Windows of ``size`` words of the items; an item with fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self._by_length: dict[int, tuple[dict, dict]] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            length = min(size, len(words))
            block = min(2, length)
            shifts, buckets = self._by_length.setdefault(length, ({}, defaultdict(lambda: defaultdict(list))))
            for start in range(len(words) - length + 1):
                window = words[start:start + length]
                for end in range(block, length + 1):
                    key = tuple(window[end - block:end])
                    shifts[key] = min(shifts.get(key, length), length - end)
                buckets[tuple(window[-block:])][tuple(window[:block])].append((words, start, item))

    def __call__(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged [start, end) word spans of all occurrences, and the items they come from."""
        spans, items = [], set()
        for length, (shifts, buckets) in self._by_length.items():
            block, at, last = min(2, length), length, len(words)
            jump, shift_of = length - block + 1, shifts.get
            while at <= last:
                pair = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
                step = shift_of(pair, jump)
                if step:
                    at += step
                    continue
                start = at - length
                window = None
                for source, i, item in buckets[pair].get(tuple(words[start:start + block]), ()):
                    window = window or words[start:at]
                    if source[i:i + length] == window:
                        items.add(item)
                        if not spans or spans[-1] != (start, at):
                            spans.append((start, at))
                at += 1
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str | None]]]:
    held, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        held.append((item, text))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` with the benchmark passages found in each whole text.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``hit_spans`` (their [start, end) word positions), ``hit_items`` (ids of the
    items found, as strings in order) and ``contaminated`` (at least
    one word, and one in ``one_in``, is hit). Columns of these
    names are replaced.

    A null or empty text has no words and is clean. Null or empty items match
    nothing; an item without an id marks words but isn't named. The benchmark is
    searched for in blocks of bounded size, however long it is; between blocks
    the documents with what was found so far are checkpointed.
    """
    found = docs.withColumns({
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>"), "hit_items": F.array().cast("array<string>")})
    context = docs.sparkSession.sparkContext
    for number, items in enumerate(_blocks(benchmark, item_col, item_text_col)):
        block = context.broadcast(items)
        if number:
            found = found.checkpoint()

        def start(block=block):
            search = WindowSearch(block.value, window)

            def run(texts, spans, known):
                out = [], [], [], []
                for text, old_spans, old_items in zip(texts, spans, known, strict=True):
                    words = words_of(text)
                    own, items = search(words)
                    own = merged(own + [(s["start"], s["end"]) for s in old_spans])
                    for column, value in zip(out, (
                            len(words), sum(b - a for a, b in own), [{"start": a, "end": b} for a, b in own],
                            sorted((items - {None}).union(old_items))), strict=True):
                        column.append(value)
                return out
            return run

        found = add_columns(found, "n_words long, n_hit long, hit_spans array<struct<start:int,end:int>>, "
                            "hit_items array<string>", start, [text_col, "hit_spans", "hit_items"])
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
