import hashlib
import random
from collections import defaultdict

import pytest

from seqdex.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(talks):
    """The trie of {conversation: [(role, text), ...]}, by walking all beginnings."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                 hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


def invented_talks(seed):
    """Made-up conversations that begin alike, some cut short, repeated or very long."""
    pick = random.Random(seed)
    say = lambda: (pick.choice(["user", "assistant", ""]), " ".join(pick.choices(["a", "b", "cc"], k=pick.choice([0, 1, 1, 2]))))
    stems = [[say() for _ in range(pick.choice([1, 5, 9, 14]))] for _ in range(4)]
    talks = {}
    for i in range(90):
        stem = pick.choice(stems)
        talks[i * 70_000 - 400_000 if i % 3 else i] = stem[:pick.randint(0, len(stem))] + [say() for _ in range(pick.choice([0, 0, 1, 2, 6]))]
    return talks | {7_000_001: [("user", "x y")] * 300}


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_walking_all_beginnings(spark, seed):
    talks = invented_talks(seed)
    rows = [(c, None if i == 0 else i, r or None, t or None, "clashing name") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", None)], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    want = expected(talks)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b", None)] * 2 + [(2, 1, "user", "a b", None)], SCHEMA)
    assert {tuple(r) for r in conversation_trie(turns).collect()} == expected({1: [("user", "a b")] * 2, 2: [("user", "a b")]})
    assert conversation_trie(turns.limit(0)).count() == 0
