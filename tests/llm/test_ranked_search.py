import math
import random
import re
from collections import Counter

import pytest

from seqdex.llm import ranked_search
from seqdex.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, k):
    """Score every document for every item."""
    docs = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    out = []
    for item, text in items:
        scores = []
        for i, found in docs:
            m = total and 100 - 75 + 75 * found.total() * n_docs // total
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 8 * m))
                        for w, n in terms(text).items() if w in found)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=repr)


def invented_texts(seed, n):
    """Made-up texts on a few subjects, with words of very different frequency."""
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "É", "1", "漢", *range(30))]
    texts = []
    for _ in range(n):
        subject = pick.sample(words, 12)
        texts.append(pick.choice([" ", ", ", "\n"]).join(
            pick.choices(subject, k=pick.choice([1, 5, 30])) + pick.choices(words[:20], k=pick.choice([0, 3, 40]))))
    return texts


@pytest.mark.parametrize("query_chars", [2_000_000, 300])
def test_rankings_equal_scoring_everything(spark, monkeypatch, query_chars):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranked_search, "INDEX_BYTES", 20_000)
    texts = invented_texts(1, 600)
    docs = [(i * 3 - 50, t) for i, t in enumerate([*texts, *texts[:40], "", None, " -- ", "A " * 9000])] + [(None, texts[0]), (None, "B")]
    items = [*enumerate(invented_texts(2, 25)), (100, None), (101, "nowhereseen"), (None, "a B"), (5, texts[3]), (5, texts[3])]
    got = rank_documents(spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in got.schema] == ["item_id bigint", "rank int", "doc_id bigint", "score bigint"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(docs, items, 7)


def test_blocks_are_skipped(monkeypatch):
    """Documents on other subjects aren't opened."""
    import numpy as np

    opened = []
    scores = ranked_search.Blocks.scores
    monkeypatch.setattr(ranked_search.Blocks, "scores", lambda self, b, q: opened.append(len(b)) or scores(self, b, q))
    subjects = np.random.default_rng(1).integers(0, 20, 2000)
    found = np.stack([subjects * 10 + i for i in range(10)], 1).ravel()
    index = ranked_search.Blocks(np.arange(2000), np.arange(10, 20_001, 10), found, np.full(20_000, 5), 200)
    ranking = ranked_search.Ranking([30, 31, 32], [1, 1, 2], 3)
    ranking.search(index, np.zeros(200, np.int64))
    assert ranking.ids.tolist() == np.flatnonzero(subjects == 3)[:3].tolist() and ranking.scores.tolist() == [20] * 3
    assert sum(opened) < (len(index.edges) - 1) / 5


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "")], "item_id long, text string")
    assert rank_documents(docs, items.where("item_id = 2")).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.where("doc_id = 2"), items).count() == 0
    assert rank_documents(docs.limit(0), items).count() == 0
