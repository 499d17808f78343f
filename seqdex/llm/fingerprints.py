"""Document fingerprints that estimate likeness and containment between texts of any length.

A fingerprint keeps every hash of a text's word shingles that lies below a fixed
fraction of the hash range, so two fingerprints sample the same shingles of both
texts, however unequal these are, and the fingerprint of several texts together
is the union of theirs.  The lowest hash of all stands before them, wherever it
lies: two texts too short to have a hash below the fraction are alike if it is
the same, which is as likely as their shingles are alike.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.llm.hashing import shingle_hashes, texts_words
from seqdex.llm.rows import add_columns, pieces, text_rows

SHINGLE_WORDS = 5
#: Of the hash range; a text of 250 words keeps about 60 hashes.
FRACTION = 1 / 4
_NONE = np.uint64(2**64 - 1)


def sketches(texts: list[str | None], fraction: float = FRACTION) -> list[np.ndarray]:
    """For each text its lowest shingle hash, then all hashes below the fraction in order; a text without words has no hashes."""
    words, _, _, first, _ = texts_words(texts)
    limit, out = np.uint64(fraction * 2**64), []
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes = shingle_hashes(words[a:b], SHINGLE_WORDS)
        out.append(np.r_[hashes.min(initial=_NONE), np.unique(hashes[hashes < limit])])
    return out


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.r_[min(a[0], b[0]), np.union1d(a[1:], b[1:])]


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Common hashes, and those of each sketch; of two without any below the fraction, the lowest ones count."""
    if len(a) > 1 or len(b) > 1:
        a, b = a[1:], b[1:]
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles in all shingles of both texts; 1 for two texts without words."""
    both, n, m = _shared(a, b)
    return both / (n + m - both)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none below the fraction."""
    both, n, _ = _shared(a, b)
    return both / n if n else 1.0


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``fingerprint`` of each whole text; a null text has that of an empty one."""
    return add_columns(docs, "fingerprint string", lambda: lambda texts: [[to_text(s) for s in sketches(texts)]], [text_col])


def edited(text: str, following: str) -> str:
    """The text with its last quarter overwritten by the beginning of another."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and see how it reacts to an edit and to another text.

    The edit overwrites a text's last quarter by the beginning of the next
    document in order of ``id_col`` (after the last, the first). Returns
    ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness to each, ``near_edited`` and
    ``near_next``. A null text is an empty one, a null id comes first, rows with
    one id follow each other by text, and other columns are left out.

    Texts are shuffled once, by ranges of the id. The first document of each
    range goes to the range before it as well, to follow that range's last.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63))
    rows = text_rows(docs, id_col, text_col).withColumn("key", key)
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("key", [i / n for i in range(n)], 20 * n)).first()[0]
    firsts = np.unique(np.array(found or [0], np.int64))

    @F.pandas_udf("int")
    def range_of(keys):
        return pd.Series(np.searchsorted(firsts, keys.to_numpy(), "right") - 1)

    place = F.struct(F.col("range"), F.lit(False).alias("ahead"))
    before = F.struct(((F.col("range") + len(firsts) - 1) % len(firsts)).alias("range"), F.lit(True).alias("ahead"))
    dealt = (rows.withColumn("range", range_of("key"))
             .withColumn("place", F.explode(F.when(F.col("key").isin(firsts.tolist()), F.array(place, before))
                                            .otherwise(F.array(place))))
             .select(id_col, text_col, "key", "place.range", "place.ahead")
             .repartition("range").sortWithinPartitions("range", "ahead", "key", text_col))

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        """All rows but the last, which only follows."""
        own = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        s, e = sketches(texts), sketches(own)
        return pa.RecordBatch.from_pydict({
            id_col: pa.array(ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in own],
            "fingerprint": [to_text(x) for x in s[:-1]], "edited_fingerprint": [to_text(x) for x in e],
            "near_edited": pa.array([likeness(a, b) for a, b in zip(s, e, strict=False)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(s, s[1:], strict=False)], pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, over = [], [], None
        for batch in batches:
            for piece in pieces(batch):
                for i, text, _, at, ahead in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                    if ahead and at == over:
                        continue  # a second row with the id of the first that follows
                    texts.append(text)
                    if ahead:
                        yield compare(ids, texts)
                        ids, texts, over = [], [], at
                    else:
                        ids.append(i)
                if len(ids) > 1:
                    yield compare(ids[:-1], texts)
                    ids, texts = ids[-1:], texts[-1:]

    return dealt.mapInArrow(run, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double")
