"""A text quality classifier of supervised subword embeddings.

A text is the average of learned vectors: one for each hashed word, pair of
neighbouring words and short run of characters in it.  A softmax layer on the average gives the
class.  Both are trained with stochastic gradient descent in numpy.  Since the
layer is linear, a trained model needs one number per hashed feature to score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.llm.hashing import mix, texts_words
from seqdex.llm.rows import add_columns, text_rows

BUCKETS = 1 << 18
DIMENSIONS = 8
#: Characters (bytes) of the runs; a run may span a word's end, so punctuation habits show.
RUN_BYTES = (2, 4)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, and where each text's begin (one more entry than texts)."""
    data = [(t or "").encode() + b"\n\n\n" for t in texts]  # so no run reaches into the next text
    words, _, _, first, at = texts_words(data, lower=False)
    buffer = np.frombuffer(b"\n".join([*data, b"\n" * 8]), np.uint8)
    following = np.r_[words[1:], words[:1]]
    following[first[1:][np.diff(first) > 0] - 1] = 0
    # a word that repeats itself gives the same pair feature whatever the word
    codes = [(mix(w) & np.uint64(BUCKETS - 1)).astype(np.int32) for w in (words, (words ^ following) + np.uint64(1))]
    starts = [first, first]
    for size in RUN_BYTES:
        run = np.zeros(len(buffer) - 8, np.uint64)
        for i in range(size):
            run = run << np.uint64(8) | buffer[i:len(run) + i]
        codes.append((((run + np.uint64(size)) * _MULTIPLIER) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
        starts.append(np.minimum(at, len(run)))
    n = sum(np.diff(s) for s in starts)
    out, ends = np.empty(int(n.sum()), np.int32), np.r_[0, np.cumsum(n)]
    for i in range(len(texts)):
        np.concatenate([c[s[i]:s[i + 1]] for c, s in zip(codes, starts, strict=True)], out=out[ends[i]:ends[i + 1]])
    return out, ends


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; returns each feature's weight for class 1 against class 0, and the bias.

    With one class only, every text gets that class's score.
    """
    y = np.array(labels, np.int64)
    if not len(y) or y.min() == y.max():
        return np.zeros(BUCKETS, np.float32), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for at in range(0, len(texts), 256):
        codes, ends = features(texts[at:at + 256])
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            found, counts = np.unique(codes[a:b], return_counts=True)
            bags.append((found, (counts / max(1, b - a)).astype(np.float32)))
    weight = len(y) / (2 * np.bincount(y, minlength=2))  # both classes count alike
    steps, done = epochs * len(y), 0
    for _ in range(epochs):
        for i in random.permutation(len(y)):
            found, share = bags[i]
            mean = share @ vectors[found]
            scores = mean @ layer + bias
            p = np.exp(scores - scores.max())
            error = p / p.sum()
            error[y[i]] -= 1
            error *= rate * (1 - done / steps) * min(weight[y[i]], 5)
            back = layer @ error
            layer -= np.outer(mean, error)
            bias -= error * 0.1
            # the average's gradient goes whole to each vector that took part, weighted by its share
            vectors[found] -= (share / share.max())[:, None] * back if len(share) else 0
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def score(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text."""
    codes, ends = features(texts)
    total = np.r_[0.0, np.cumsum(weights[codes], dtype=np.float64)]
    mean = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends), 1)
    return 1 / (1 + np.exp(-np.clip(mean + bias, -30, 30)))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a third of all ids, by a checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = 4000) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    The classifier learns from at most ``sample_rows`` labelled documents that
    aren't held out, those with the lowest hashes of their ids, and sees nothing
    of a document but its text. It is fitted on the driver, as the sample is
    bounded, and then scores every whole text. Rows without a label or id aren't
    learned from; without any labels, all score 0.5. A null or empty text gets
    the bias's score. Columns with the new names are replaced.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
             .select(id_col, F.col(label_col).cast("int").alias("label")).distinct()
             .orderBy(F.xxhash64(id_col), "label").limit(sample_rows))
    sample = text_rows(docs, id_col, text_col).join(F.broadcast(known), id_col).orderBy(F.xxhash64(id_col), text_col)
    rows = sample.select(text_col, "label").limit(sample_rows).collect()
    weights, bias = train([r[0] for r in rows], [r[1] for r in rows])
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def start():
        return lambda texts: [score(texts, *model.value).tolist()]

    return (add_columns(docs, "score double", start, [text_col])
            .withColumns({"held_out": held_out(id_col), "predicted": (F.col("score") >= 0.5).cast("int")}))
