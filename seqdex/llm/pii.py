"""Find and remove personal data, and the words that give it away.

Addresses and numbers are found by their form.  Leaving out an address hides
little if a name beside it always comes with it, so the corpus is asked how much
a word of the same text tells about a protected value: the pointwise mutual
information of the two, as a share of the information in the value itself.  A
word that discloses more than a threshold is protected too.

Beside a value that stands in one text only, every rare word would seem to
disclose it.  So a word that meets a value once counts only if the text writes
it as a name, always with a capital letter; others must meet it in two texts.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.llm.hashing import NOT_WORD, texts_words, word_hashes
from seqdex.llm.rows import add_columns
from seqdex.session import checkpoint_base

#: Kinds in the order in which they are listed; ``term`` is a word that discloses one of the others.
KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

#: Each word counts as if it stood in so many more texts, which hold a value no more often than others: a rare pair tells less.
PRIOR_TEXTS = 4
#: Protected spans are sent to all tasks up to this size; more are joined by shuffling.
BROADCAST_BYTES = 32 << 20

SPANS = "array<struct<kind:string,start:int,end:int>>"
WORDS = "array<struct<term:bigint,name:boolean,start:int,end:int>>"


def _emails(text: str) -> list[tuple[int, int]]:
    out, floor, at = [], 0, text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            floor = end = domain.end()
            out.append((start, end))
        at = text.find("@", end)
    return out


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in known forms, by kind and then by start."""
    out = [("email", *s) for s in _emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _values(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """Hashes of the different values in a text, however they are punctuated."""
    names = "\n".join(re.sub(r"[^0-9a-z]+", "_", f"{kind} {text[a:b]}".lower()) for kind, a, b in spans)
    return np.unique(word_hashes(names.encode(), NOT_WORD.replace(b"_", b""))[0].view(np.int64)).tolist()


def _other_words(text: str, spans: list[tuple[str, int, int]], all_words: bool) -> list[dict]:
    """The words outside the spans, with their hashes: names (never written without a capital letter), or all."""
    found, at = [], 0
    for start, end in [*sorted(s[1:] for s in spans), (len(text), len(text))]:
        if start > at:
            found += _WORD.finditer(text, at, start)
        at = max(at, end)
    terms = word_hashes("\n".join(m[0] for m in found).encode(), NOT_WORD)[0].view(np.int64).tolist()
    small = {t for m, t in zip(found, terms, strict=True) if not text[m.start()].isupper()}
    return [{"term": t, "name": t not in small, "start": m.start(), "end": m.end()}
            for m, t in zip(found, terms, strict=True) if all_words or t not in small]


class _Slots:
    """Which slots of a bitmap the hashes in a table's first column fall into.

    The bitmap has about eight bits a hash, but never more than 16 MB; hashes
    beyond that only make it let more others pass.
    """

    def __init__(self, hashes: DataFrame):
        bits = min(27, max(18, (8 * hashes.count()).bit_length()))
        slot = F.shiftrightunsigned(hashes.columns[0], 64 - bits) + 1
        found = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        bitmap = np.zeros((1 << (bits - 15), 4096), np.uint8)
        for row in found:
            bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self._bitmap, self._shift = bitmap.ravel(), np.uint64(64 - bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> self._shift
        return (self._bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Common:
    """Tells which words a task has already met in more than ``most`` texts.

    Hashed counts, of fixed size, single out the few words that are then counted one by one.
    """

    def __init__(self, most: float):
        self._most, self._slots, self._counts = most, np.zeros(1 << 18, np.int64), Counter()

    def drop(self, words: np.ndarray) -> np.ndarray:
        """Count the words, one for each text that has it, and say which to leave out."""
        slots = words.view(np.uint64) >> np.uint64(46)
        self._slots += np.bincount(slots.astype(np.int64), minlength=len(self._slots))
        out = self._slots[slots] > self._most
        maybe = words[out].tolist()
        out[out] = [self._counts[w] > self._most for w in maybe]
        self._counts.update(maybe)
        return out


def _document_frequency(docs: DataFrame, text_col: str, terms: DataFrame, repeated: DataFrame, most: float) -> DataFrame:
    """In how many different texts each of the terms, and maybe other words, occurs: ``term``, ``n_docs``.

    ``repeated`` has the hashes of texts that occur more than once; only words of
    those are counted text by text, others at once. Counts up to ``most`` are
    exact; a task that has met a word in more texts needn't go on counting it.
    """
    wanted = docs.sparkSession.sparkContext.broadcast((_Slots(terms), _Slots(repeated)))

    def start():
        of_terms, of_texts = wanted.value
        seen, common = set(), _Common(most)

        def run(texts, copies):
            again = of_texts.may_hold(np.array(copies, np.int64)).tolist()
            for i, copy in enumerate(copies):
                if again[i]:
                    if copy in seen:
                        texts[i] = None  # counted before in this task
                    seen.add(copy)
            words, _, _, first, _ = texts_words(texts, NOT_WORD)
            words = words.view(np.int64)
            found = [np.unique(words[a:b]) for a, b in pairwise(first)]
            sizes, words = [len(f) for f in found], np.concatenate(found)
            keep = of_terms.may_hold(words)
            keep[keep] = ~common.drop(words[keep])
            ends = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(sizes)]]
            terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[keep], pa.int64()))
            return terms, [c if x else None for c, x in zip(copies, again, strict=True)]
        return run

    texts = docs.select(text_col, F.xxhash64(text_col).alias("copy"))
    found = add_columns(texts, "terms array<bigint>, same bigint", start, [text_col, "copy"])
    counts = found.select("same", F.explode("terms").alias("term")).groupBy("term", "same").agg(F.count("*").alias("n"))
    return counts.groupBy("term").agg(F.sum(F.when(F.col("same").isNull(), F.col("n")).otherwise(1)).alias("n_docs"))


def _words_beside_values(docs: DataFrame, text_col: str, repeated: DataFrame) -> DataFrame:
    """``copy`` (the text's hash), ``term``, ``name``, ``start``, ``end`` of words in texts with a value, each text once.

    ``repeated`` has the values of several texts; beside others only names are of use.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_Slots(repeated))

    def start():
        def run(texts):
            out = []
            for text in texts:
                spans = known_spans(text or "")
                again = bool(spans) and wanted.value.may_hold(np.array(_values(text, spans), np.int64)).any()
                out.append(_other_words(text, spans, again) if spans else [])
            return [out]
        return run

    texts = docs.select(text_col, F.xxhash64(text_col).alias("copy"))
    return (add_columns(texts, f"words {WORDS}", start, [text_col])
            .select("copy", F.explode("words").alias("word")).select("copy", "word.*").distinct())


def _disclosing_words(known: DataFrame, docs: DataFrame, text_col: str, disclosure: float) -> DataFrame:
    """Where in each text the words stand that disclose a value in it: ``copy`` (the text's hash), ``terms``."""
    copies = known.groupBy("copy").count().checkpoint()
    n = float(copies.count())
    values = known.select("copy", F.explode("values").alias("value")).distinct()
    # values that stand in the very same texts are told by the same words, so they are judged as one
    of_value = values.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("copy")).alias("texts")).checkpoint()
    most = of_value.agg(F.max("n_value")).first()[0]
    if most is None or n < 2:
        return known.sparkSession.createDataFrame([], "copy bigint, terms array<struct<start:int,end:int>>")
    groups = values.join(of_value, "value").where(F.col("n_value") < n).select("copy", "texts", "n_value").distinct()
    words = _words_beside_values(docs, text_col, of_value.where("n_value > 1").select("value")).checkpoint()
    terms = words.select("copy", "term", "name").distinct()

    def told(n_both, n_docs):
        """The share of a value's information that a word of ``n_docs`` texts gives if they stand together in ``n_both``."""
        rate = F.col("n_value") / n
        return F.log2((n_both + PRIOR_TEXTS * rate) / (F.col(n_docs) + PRIOR_TEXTS) / rate) / -F.log2(rate)

    # words too common to tell even of the most common value go before the join
    most_docs = (most + PRIOR_TEXTS * most / n) / (most / n) ** (1 - disclosure) - PRIOR_TEXTS
    # a word is in the whole corpus at least as often as in texts with a value, which drops most words before all texts are read
    here = terms.groupBy("term").agg(F.count("*").alias("n_here")).where(F.col("n_here") <= most_docs + 1e-6)
    pairs = (terms.join(here, "term").join(groups, "copy")
             .where(told(F.least("n_value", "n_here"), "n_here") >= disclosure).checkpoint())
    pair = ["texts", "n_value", "term"]
    maybe = (pairs.groupBy(*pair, "n_here").agg(F.count("*").alias("n_both"), F.max("name").alias("name"))
             .where((told(F.col("n_both"), "n_here") >= disclosure) & F.expr("name or n_both > 1")).drop("name").checkpoint())
    frequency = _document_frequency(docs, text_col, maybe.select("term").distinct(), copies.where("count > 1").select("copy"),
                                    most_docs + 1)
    telling = maybe.join(frequency, "term").where(told(F.col("n_both"), "n_docs") >= disclosure).select(*pair, "n_both")
    found = pairs.join(telling, pair).where("name or n_both > 1").select("copy", "term").distinct()
    return words.join(found, ["copy", "term"]).groupBy("copy").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("terms"))


def _broadcast_if_small(df: DataFrame, spans: str) -> DataFrame:
    """``df``, sent to all tasks if its rows and the arrays in column ``spans`` are small."""
    df = df.checkpoint()
    rows, held = df.agg(F.count("*"), F.sum(F.size(spans))).first()
    return F.broadcast(df) if 64 * (rows + (held or 0)) <= BROADCAST_BYTES else df


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = 0.8) -> DataFrame:
    """``id_col``, ``row`` and ``spans`` of every document: structs of ``kind``, ``start``, ``end`` (code points, end exclusive).

    Spans come by :data:`KINDS`, then by start. A word of a text with a value is
    a ``term`` if it discloses at least the share ``disclosure`` of the value, by
    counts over all different texts (see :data:`PRIOR_TEXTS` for rare words),
    and if it is a name or stands with the value in two texts or more.
    ``row`` is a hash of id and text. A null or empty text has no spans; repeated rows stay.
    """
    checkpoint_base(docs.sparkSession)
    rows = docs.select(id_col, text_col, F.xxhash64(id_col, text_col).alias("row"), F.xxhash64(text_col).alias("copy"))

    def start():
        def run(texts):
            found = [known_spans(t or "") for t in texts]
            return ([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found],
                    [_values(t, s) if s else [] for t, s in zip(texts, found, strict=True)])
        return run

    known = add_columns(rows, f"spans {SPANS}, values array<bigint>", start, [text_col]).drop(text_col).checkpoint()
    found = known.join(_broadcast_if_small(_disclosing_words(known, docs, text_col, disclosure), "terms"), "copy", "left")
    terms = F.transform("terms", lambda w: F.struct(F.lit("term").alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    return found.select(id_col, "row", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", terms)).alias("spans"))


def _general(kind: str, found: str) -> str:
    """What stands for a protected span: its kind, or a word's."""
    if kind != "term":
        return f"[{kind.upper()}]"
    return "[NUMBER]" if found.isdigit() else "[NAME]" if found[:1].isupper() else "[WORD]"


def redact(text: str, spans: list) -> str:
    """The text with each protected span, or overlapping ones together, replaced by a general name."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], _general(span["kind"], text[span["start"]:span["end"]])]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with personal data and disclosing words in the text replaced by general names.

    Columns and rows stay as they are otherwise; a null text stays null. See
    :func:`find_personal_data` for the settings.
    """
    taken = {c.lower() for c in docs.columns}
    row, spans = (next(c for c in (name + "_" * i for i in count()) if c not in taken) for name in ("row", "spans"))
    hashed = F.xxhash64(id_col, text_col)
    found = find_personal_data(docs.select(hashed.alias("id"), F.col(text_col).alias("text")), "id", "text", **settings)
    found = found.where(F.size("spans") > 0).select(F.col("id").alias(row), F.col("spans").alias(spans)).dropDuplicates([row])
    rows = docs.withColumn(row, hashed).join(_broadcast_if_small(found, spans), row, "left")

    def start():
        return lambda texts, spans: [[redact(t, s) if s else t for t, s in zip(texts, spans, strict=True)]]

    return add_columns(rows, f"`{text_col}` string", start, [text_col, spans]).select(*docs.columns)
