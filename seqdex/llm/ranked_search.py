"""Rank all documents for each of many queries, exactly, by blocks with summaries.

Documents are indexed by the terms that any query has.  In each task, similar documents are put
together, so that every term's posting list falls into blocks of documents alike.
A block's summary has for each term the greatest score it adds to any of its
documents.  A query adds up its terms' summaries and opens a block only if the
sum reaches the score that its best documents so far have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqdex.llm.decontaminate import words_of
from seqdex.llm.hashing import NOT_WORD, texts_words, word_hashes
from seqdex.llm.rows import add_columns, pieces
from seqdex.session import checkpoint_base

#: Characters of queries that are searched for at once; more take several passes over the documents.
QUERY_CHARS = 2_000_000
BLOCK_DOCS = 32
#: Bytes of postings that are put into blocks together.
INDEX_BYTES = 2 << 20
_SKETCH = 16
_NO_ID = np.iinfo(np.int64).max


def _query_parts(queries: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, Counter]]]:
    held, size = [], 0
    for item, text in queries.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        held.append((item, Counter(words_of(text))))
        size += len(text or "")
        if size >= QUERY_CHARS:
            yield held
            held, size = [], 0
    yield held


def _postings(docs: DataFrame, text_col: str, hashes: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of the sorted term ``hashes`` it has how often."""
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def start():
        wanted = known.value

        def count(texts):
            found, _, _, first, _ = texts_words(texts, NOT_WORD)
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            at = np.flatnonzero(wanted[place] == found)
            doc = np.searchsorted(first, at, "right") - 1
            keys, counts = np.unique(doc * len(wanted) + place[at], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(wanted)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (keys % len(wanted), counts)]
            return [pa.array(np.diff(first), pa.int64()), *lists]
        return count

    return add_columns(docs, "n long, terms array<int>, counts array<int>", start, [text_col])


class Weights:
    """What a term in a document adds to a score, in whole numbers."""

    def __init__(self, n_docs: int, n_terms: int, found_in: np.ndarray):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.of_term = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in found_in], np.int64)

    def __call__(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        length = 25 + 75 * sizes * self.n_docs // self.n_terms
        return self.of_term[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


class Blocks:
    """Some documents in blocks of similar ones, and each term's posting list over these blocks.

    ``ends`` says where each document's terms end; every document has some.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, adds: np.ndarray, n_terms: int):
        starts = np.r_[0, ends[:-1]]
        # Random projections of the documents' vectors: similar documents have similar ones.
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (n_terms, _SKETCH))
        sketch = np.add.reduceat(signs[terms] * adds[:, None].astype(np.float32), starts)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
        nearest = np.argmax(sketch @ sketch[::BLOCK_DOCS].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        cluster = nearest[order]
        first = np.searchsorted(cluster, cluster)
        block_of = np.cumsum((np.arange(len(order)) - first) % BLOCK_DOCS == 0) - 1

        sizes = (ends - starts)[order]
        self.ends = np.cumsum(sizes)
        moved = np.repeat(starts[order] - (self.ends - sizes), sizes) + np.arange(len(terms))
        self.ids, self.terms, self.adds = ids[order], terms[moved], adds[moved]
        self.edges = np.r_[np.flatnonzero(np.diff(block_of, prepend=-1)), len(order)]
        key = self.terms.astype(np.int64) * len(self.edges) + np.repeat(block_of, sizes)
        by_term = np.argsort(key, kind="stable")
        key = key[by_term]
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        self.most = np.maximum.reduceat(self.adds[by_term], heads)
        self.blocks = key[heads] % len(self.edges)
        self.lists = np.searchsorted(key[heads], np.arange(n_terms + 1) * len(self.edges))

    def bounds(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each block, a score that none of its documents exceeds."""
        out = np.zeros(len(self.edges) - 1, np.int64)
        for t, n in zip(terms, times, strict=True):
            part = slice(self.lists[t], self.lists[t + 1])
            out[self.blocks[part]] += n * self.most[part]
        return out

    def scores(self, opened: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents in some blocks; ``query`` has the times of each term."""
        sizes = self.edges[opened + 1] - self.edges[opened]
        docs = np.repeat(self.edges[opened] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        starts = np.where(docs > 0, self.ends[docs - 1], 0)
        lengths = self.ends[docs] - starts
        inner = np.cumsum(lengths) - lengths
        at = np.repeat(starts - inner, lengths) + np.arange(lengths.sum())
        return self.ids[docs], np.add.reduceat(query[self.terms[at]] * self.adds[at], inner)


class Ranking:
    """The ``k`` best documents of one query so far; equal scores by ascending id."""

    def __init__(self, terms: list[int], times: list[int], k: int):
        self.terms, self.times, self.k = np.array(terms, np.int64), np.array(times, np.int64), k
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def _add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[best], scores[best]

    def search(self, index: Blocks, query: np.ndarray) -> None:
        """Open the most promising block first, then all that can still hold one of the best."""
        bounds = index.bounds(self.terms, self.times)
        query[self.terms] = self.times
        top = int(np.argmax(bounds))
        if bounds[top] >= self.least():
            self._add(*index.scores(np.array([top]), query))
            bounds[top] = 0
            left = np.flatnonzero(bounds >= self.least())
            if len(left):
                self._add(*index.scores(left, query))
        query[self.terms] = 0


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower case.  A term
    adds more to a score the rarer it is, the more often the document and the
    query have it, and the shorter the document is (:class:`Weights`).  Only documents with
    a score above 0 are ranked, equal scores by ascending id, null last.

    Null and empty texts have no terms: such documents are never found, such queries get no
    rows.  A repeated query gets its rows again, a repeated document is ranked again.  Ids of documents are
    integers.  Other columns are ignored.
    """
    checkpoint_base(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranked = []
    for items in _query_parts(queries, item_col, query_col):
        vocabulary = sorted({word for _, words in items for word in words})
        if not vocabulary:
            continue
        hashed, order = np.unique(word_hashes(b" ".join(vocabulary), NOT_WORD)[0], return_index=True)
        number = {vocabulary[i]: n for n, i in enumerate(order)}
        postings = _postings(texts, "text", hashed).select("id", "n", "terms", "counts").checkpoint()
        n_docs, n_terms = postings.where("n > 0").agg(F.count("n"), F.sum("n")).first()
        if not n_docs:
            continue
        found_in = np.zeros(len(hashed), np.int64)
        for term, n in postings.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            found_in[term] = n
        asked = [([number[w] for w in words], list(words.values())) for _, words in items]
        shared = context.broadcast((asked, [item for item, _ in items], Weights(n_docs, n_terms, found_in)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, names, weights = shared.value
            rankings = [Ranking(terms, times, k) for terms, times in asked]
            query = np.zeros(len(weights.of_term), np.int64)
            for batch in batches:
                for piece in pieces(batch, INDEX_BYTES):
                    ids, n, terms, counts = piece.columns
                    sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
                    some = sizes > 0
                    if not some.any():
                        continue
                    terms, counts = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
                    adds = weights(terms, counts, np.repeat(n.to_numpy(), sizes))
                    index = Blocks(ids.fill_null(_NO_ID).to_numpy()[some], np.cumsum(sizes[some]), terms, adds, len(query))
                    for ranking in rankings:
                        if len(ranking.terms):
                            ranking.search(index, query)
            for i, r in enumerate(rankings):
                if len(r.ids):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(r.ids), i)), pa.array([names[i]] * len(r.ids), pa.string()),
                        pa.array(r.ids, mask=r.ids == _NO_ID), pa.array(r.scores)], ["item", "item_id", "doc_id", "score"])

        best = postings.mapInArrow(search, "item long, item_id string, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
        ranked.append(best.withColumn("rank", place).where(F.col("rank") <= k)
                      .select(F.col("item_id").cast(queries.schema[item_col].dataType), "rank", "doc_id", "score"))
    if not ranked:
        return queries.limit(0).select(F.col(item_col).alias("item_id"), *[F.lit(0).cast(t).alias(c) for c, t in (
            ("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    out = ranked[0]
    for part in ranked[1:]:
        out = out.unionByName(part)
    return out
