"""Link all documents whose sets of word shingles are nearly the same, exactly.

Three steps, each on distinct shingle sets only, so exact copies cost nothing:

1. *Routing.*  Two similar sets differ in few shingles.  Cut the hash range into
   more parts than that, and several hold the very same shingles in both.  Large
   sets would need many parts, so they send a fixed number of least hashes instead,
   several of which agree unless 64-bit hashes fail by chance.  Sets with too few
   shared keys are done, which most are; others that share a key, directly or over
   more sets, form a family.
2. *Search.*  In a family, each set asks for those that share at least T of its
   shingles.  The inverted lists of its rarest shingles are merged and counted;
   only what is found often enough there is looked up in the long lists of its
   common shingles (DivideSkip).  A large family is searched in pairs of blocks.
3. *Groups.*  The links' connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdex.llm.components import connected_components
from seqdex.llm.hashing import mix, shingle_hashes, texts_words
from seqdex.llm.rows import add_columns, text_rows
from seqdex.operators.joins import maybe_broadcast
from seqdex.session import checkpoint_base

#: Sets of a family that are searched together.
BLOCK_SETS = 2000
#: Parts beyond the fewest possible, besides a quarter more: similar sets then share several, while a common passage fills few.
SPARE_PARTS = 2
#: Keys of least hashes that two large similar sets share at least.
SHARED_LEAST = 6
#: Greatest chance that two large similar sets share fewer: that of two 64-bit hashes being equal.
MISS_CHANCE = 2.0 ** -64


def size_classes(similarity: float, most: int) -> np.ndarray:
    """First sizes of classes so wide that similar sets lie in one class or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] <= most:
        firsts.append(max(firsts[-1] + 1, int(np.ceil(firsts[-1] * max(1.5, 1 / similarity)))))
    return np.array(firsts)


@lru_cache(8)
def least_hash_plan(similarity: float) -> np.ndarray:
    """Odd multipliers, a row for each key, whose least products with a set's hashes make the key.

    Each least product is the same in two sets with a chance of their
    similarity, so a key of several is with about one half or more.  There are enough
    keys that fewer than ``SHARED_LEAST`` agree with a chance below ``MISS_CHANCE``.
    """
    width = min(4, round(math.log(0.5) / math.log(similarity))) if similarity < 1 else 1
    same, keys = similarity ** width, SHARED_LEAST
    while sum(math.comb(keys, i) * same ** i * (1 - same) ** (keys - i) for i in range(SHARED_LEAST)) >= MISS_CHANCE:
        keys += 1
    return np.random.default_rng(20240301).integers(0, 1 << 31, (keys, width), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_hash_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of a large set, as many for any size."""
    by = least_hash_plan(similarity)
    low, factors, least = shingles.astype(np.uint32), by.reshape(-1, 1), np.full(by.size, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, (factors * low[at:at + 512]).min(axis=1), out=least)
    mixed = mix(least + (np.arange(by.size, dtype=np.uint64) << np.uint64(32)))
    return mix(np.add.reduce(mixed.reshape(by.shape), axis=1))


def part_keys(shingles: np.ndarray, similarity: float) -> list[tuple[int, np.ndarray]]:
    """Hashes of the parts of a sorted set, for each class of sizes in which it can have similar sets.

    Any two different sets that are similar share parts in one class: each of
    them at least as many as the number that stands before its parts there.
    All classes that would need more parts than there are keys of least hashes use those.
    """
    n, out, sparse, large = len(shingles), [], False, False
    firsts = size_classes(similarity, 4 * n + 8)
    own = int(np.searchsorted(firsts, n, "right")) - 1
    for size_class in (own, own + 1):
        if size_class > own and n < similarity * firsts[size_class] - 1e-9:
            continue
        most_different = int(2 * (firsts[size_class + 1] - 1) * (1 - similarity) / (1 + similarity) + 1e-9)
        if not most_different:
            continue  # only equal sets are similar
        spare = SPARE_PARTS + most_different // 4
        parts = most_different + 1 + spare
        if parts > len(least_hash_plan(similarity)):
            large = True
            continue
        found, at = np.unique(((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), return_index=True)
        empty = parts - len(found)  # which a similar set may share by having nothing there either
        sparse |= empty > spare
        sums = np.add.reduceat(mix(shingles + np.uint64(1)), at)
        out.append((max(1, 1 + spare - empty), mix(sums + mix(found + np.uint64(size_class << 32)))))
    if large:
        out.append((SHARED_LEAST, least_hash_keys(shingles, similarity)))
    if sparse:
        # two such sets may share empty parts only, but one of their least hashes is the same
        out.append((1, mix(shingles[:n - int(np.ceil(similarity * n - 1e-9)) + 1])))
    return out


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words, _, _, first, _ = texts_words(texts)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in pairwise(first)]


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def similar_groups(sets: list[np.ndarray], similarity: float) -> list[int]:
    """For each set the index of its group's first one, groups being joined by links of at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    postings = codes[order].astype(np.int64) * len(sets) + owner[order]  # each list in order of sets
    lists = np.r_[0, np.cumsum(np.bincount(codes, minlength=len(tokens)))[:-1]]
    filled = lists.copy()  # where the sets before the present one end in each list
    ends = np.r_[0, np.cumsum(sizes)]
    for i in range(len(sets)):
        own = codes[ends[i]:ends[i + 1]]
        length = filled[own] - lists[own]
        filled[own] += 1
        by_length = np.argsort(length, kind="stable")
        own, length = own[by_length], length[by_length]
        needed = int(np.ceil(similarity * len(own) - 1e-9))
        n_long = min(needed - 1, int(needed / (0.01 * np.log2(length[-1] + 1) + 1)))
        n_short = len(own) - n_long
        merged = np.concatenate([postings[a:a + n] for a, n in zip(lists[own[:n_short]].tolist(), length[:n_short].tolist(), strict=True)])
        counts = np.bincount(merged % len(sets), minlength=i)
        found = np.flatnonzero((counts >= needed - n_long) & (group[:i] != group[i]))
        found = found[np.minimum(sizes[found], sizes[i]) >= similarity * np.maximum(sizes[found], sizes[i]) - 1e-9]
        for j in found.tolist():
            if group[j] == group[i]:
                continue
            probe = own[n_short:].astype(np.int64) * len(sets) + j
            at = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
            both = counts[j] + np.count_nonzero(postings[at] == probe)
            if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    return group.tolist()


def _search(family_sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join each family's similar sets; rows of one family and block pair come in one run."""
    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        first = similar_groups(sets, similarity)
        pairs = [(ids[i], ids[j]) for i, j in enumerate(first) if i != j]
        return pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()),
                                           "b": pa.array([p[1] for p in pairs], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, {}
        for batch in batches:
            for family, pair, i, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (family, pair) != now:
                    if len(held) > 1:
                        yield links(list(held), list(held.values()))
                    now, held = (family, pair), {}
                held[i] = np.frombuffer(data, np.uint64)
        if len(held) > 1:
            yield links(list(held), list(held.values()))

    return (family_sets.select("family", "pair", "set_id", "shingles").repartition("family", "pair")
            .sortWithinPartitions("family", "pair", "set_id").mapInArrow(run, "a long, b long"))


def group_similar(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the Jaccard similarity of their shingle sets is at
    least ``similarity`` (2/3 or more); ``component_id`` is the smallest id that
    links reach. Words are separated by ASCII white space, A-Z count as a-z. A
    text with fewer words than a shingle is one shingle; a null, empty or blank
    one has none and links with nothing. Repeated rows stay; a null id is never a
    group's name unless it stands alone; other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    rows = text_rows(docs, id_col, text_col).withColumn("row", F.xxhash64(id_col, text_col))

    def sign():
        def run(texts):
            sets = shingle_sets(texts, shingle_words)
            return [len(s) for s in sets], [set_id(s) if len(s) else None for s in sets]
        return run

    def route():
        seen = set()  # a task routes each distinct set once

        def run(texts):
            ids, keys = [], []
            for shingles in shingle_sets(texts, shingle_words):
                i = set_id(shingles) if len(shingles) else None
                ids.append(i)
                keys.append([] if i is None or i in seen else
                            [{"shared": n, "parts": k.view(np.int64)} for n, k in part_keys(shingles, similarity)])
                seen.add(i)
            return ids, keys
        return run

    # the parts are many times larger than the ids, so they are made again rather than stored
    signed = add_columns(rows, "n_shingles long, set_id long", sign, [text_col]).drop(text_col).checkpoint()
    routed = add_columns(rows.select(text_col), "set_id long, keys array<struct<shared:int,parts:array<bigint>>>", route, [text_col])
    by_key = Window.partitionBy("part")
    parts = (routed.select("set_id", F.posexplode("keys").alias("side", "key"))
             .select("set_id", "side", "key.shared", F.explode("key.parts").alias("part")))
    shared = (parts.withColumns({"least": F.min("set_id").over(by_key), "most": F.max("set_id").over(by_key)})
              .where("least < most").select("set_id", "side", "shared", "part").distinct())
    enough = shared.withColumn("n", F.count("*").over(Window.partitionBy("set_id", "side"))).where("n >= shared")
    families = connected_components(enough.select("set_id", F.min("set_id").over(by_key).alias("leader")))
    families = families.union(families.select("component", "component").distinct()).toDF("set_id", "family")
    n_blocks = F.ceil(F.col("count") / BLOCK_SETS).cast("int")
    large = families.groupBy("family").count().select("family", n_blocks.alias("n_blocks")).where("n_blocks > 1")

    members = (signed.join(families, "set_id").groupBy("set_id", "family").agg(F.min("row").alias("row"))
               .join(large, "family", "left"))

    members, _ = maybe_broadcast(members.checkpoint())  # so that texts needn't move

    def read():
        return lambda texts: [[s.tobytes() for s in shingle_sets(texts, shingle_words)]]

    sets = add_columns(rows.join(members, "row").select("family", "set_id", "n_blocks", text_col), "shingles binary",
                       read, [text_col]).drop(text_col)
    # a block meets each other block of its family once
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))
    pairs = F.when(F.col("n_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda x: x != block),
        lambda x: F.least(x, block) * F.col("n_blocks") + F.greatest(x, block)))
    links = _search(sets.withColumn("pair", F.explode(pairs)), similarity)

    groups = connected_components(links).toDF("set_id", "group")
    grouped = signed.join(groups, "set_id", "left").select(
        id_col, "n_shingles", F.coalesce("group", "set_id").alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min(id_col).alias("component_id"))
    return (grouped.join(smallest, "group", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")))
