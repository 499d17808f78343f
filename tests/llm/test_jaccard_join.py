import random
from collections import defaultdict

import numpy as np
import pytest

from seqdex.llm import jaccard_join as jj
from seqdex.llm.components import connected_components


def shingles(text, size):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows, size, percent):
    """Smallest reachable id of each row, by comparing all pairs."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    name = {i: i for i, _ in sets}
    links = defaultdict(set)
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i].add(j)
                links[j].add(i)
    for i in sorted(name):
        todo = [i]
        while todo:
            at = todo.pop()
            for j in links[at]:
                if name[j] > i:
                    name[j] = i
                    todo.append(j)
    return {(i, len(s), name[i]) for i, s in sets}


def invented_documents(seed=3, families=25):
    """Made-up word lists with near copies around the threshold, exact copies and short texts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ["", " \n", None, "one", "One", "one two", "one two three", "one two three"]
    for _ in range(families):
        base = rnd.choices(vocabulary, k=rnd.choice([8, 20, 30, 60, 150, 400]))
        for _ in range(rnd.randint(1, 9)):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy[:len(copy) - rnd.choice([0, 0, 1, 3])]))
    rnd.shuffle(texts)
    return [(i * 3 + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 4000), (5, 80, 4000), (3, 90, 3), (1, 70, 4000)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(jj, "BLOCK_SETS", block)
    rows = invented_documents(size + percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = jj.group_similar(docs, size, percent / 100).collect()
    assert {tuple(r) for r in got} == brute_force(rows, size, percent)
    assert len(got) == len(rows)


@pytest.mark.parametrize(("size", "similarity"), [(5, 0.8), (3, 0.9)])
def test_short_pairs_at_the_limit_meet_without_other_texts(size, similarity):
    """Each set must share as many parts with the other one alone as it asks for."""
    rnd, linked = np.random.default_rng(11), 0
    for _ in range(20_000):
        both, more, less = rnd.integers(3, 60), rnd.integers(0, 7), rnd.integers(0, 7)
        if not more + less or both < similarity * (both + more + less) - 1e-9:
            continue
        linked += 1
        hashes = rnd.integers(0, 2**64, both + more + less, dtype=np.uint64)
        a, b = (jj.part_keys(np.sort(x), similarity) for x in (hashes[:both + more], np.r_[hashes[:both], hashes[both + more:]]))
        common = set(np.concatenate([k for _, k in a]).tolist()) & set(np.concatenate([k for _, k in b]).tolist())
        for keys in (a, b):
            assert any(len(common.intersection(k.tolist())) >= shared for shared, k in keys)
    assert linked > 3000


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.9])
def test_long_pairs_at_the_limit_share_keys_whose_number_is_bounded(similarity):
    rnd = np.random.default_rng(17)
    for both in [400, 1000, 5000] * 40:
        apart = int(both / similarity) - both
        more = int(rnd.integers(0, apart + 1))
        hashes = rnd.integers(0, 2**64, both + apart, dtype=np.uint64)
        a, b = (jj.part_keys(np.sort(x), similarity) for x in (hashes[:both + more], np.r_[hashes[:both], hashes[both + more:]]))
        assert max(sum(len(k) for _, k in keys) for keys in (a, b)) <= 200
        common = np.intersect1d(np.concatenate([k for _, k in a]), np.concatenate([k for _, k in b]))
        for keys in (a, b):
            assert any(np.isin(k, common).sum() >= shared for shared, k in keys)


def test_search_equals_comparing_all_pairs():
    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 2**63, 300, dtype=np.uint64)
    sets = [np.unique(np.where(rnd.random(300) < rnd.choice([0, .02, .06, .1]), rnd.integers(0, 2**63, 300, dtype=np.uint64), base))
            for _ in range(80)]
    got = jj.similar_groups(sets, 0.9)
    want = list(range(80))
    for _ in range(80):
        for i in range(80):
            for j in range(80):
                if len(np.intersect1d(sets[i], sets[j])) * 10 >= 9 * len(np.union1d(sets[i], sets[j])):
                    want[i] = want[j] = min(want[i], want[j])
        if all(want[w] == w for w in want):
            break
    assert got == want


def test_odd_rows(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "y"), (None, None, None), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(map(tuple, jj.group_similar(docs, 3, 0.9).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 0, None), (4, 0, 4)], key=str)
    assert jj.group_similar(docs.limit(0), 3, 0.9).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1, 61)} | {(101, 100)}
