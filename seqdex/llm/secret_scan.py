"""Find credentials in text: by their known forms, and as strings no vocabulary knows.

A byte-pair vocabulary spells natural words and names in few tokens, while a
random string falls apart into pieces of one or two characters.  So a long
unbroken string with few characters per token is taken for a secret, unless it
is a digest, an identifier or another known kind of harmless string.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from seqdex.llm.byte_bpe import encoding
from seqdex.llm.rows import add_columns, text_rows

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Lengths of hexadecimal MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_HARMLESS = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"       # UUID
    r"|[0-9+/_=-]+")                                             # numbers, dates, rules


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of credentials in known forms."""
    spans = [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(w in lower for w in ASSIGNED_WORDS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    return spans


def random_spans(text: str, enc, most_chars_per_token: float) -> list[tuple[int, str, int]]:
    """(start, kind, end) of unbroken strings that the vocabulary spells in very short tokens."""
    spans = []
    for m in UNBROKEN.finditer(text):
        found = m[0]
        if _HARMLESS.fullmatch(found) or (len(found) in DIGEST_LENGTHS and re.fullmatch("[0-9A-Fa-f]+", found)):
            continue
        if len(found) < most_chars_per_token * len(enc.encode_ordinary(found)):
            spans.append((m.start(), "random", m.end()))
    return spans


def find_secrets(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 most_chars_per_token: float = 2.0) -> DataFrame:
    """``id_col`` and ``secrets``: all spans of credentials in each whole text.

    Spans are structs of ``kind``, ``start`` and ``end`` (code points, end
    exclusive), in order of start and then of :data:`KINDS`; kinds may overlap.
    ``assign`` is a value given to a password-like name, ``access`` a cloud
    access key id, ``hex`` a long hexadecimal string, ``random`` one that has
    fewer than ``most_chars_per_token`` characters per token of ``rank_file``.
    A null or empty text has none; repeated rows stay; other columns are left out.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        enc = encoding(ranks.value)

        def run(texts):
            out = []
            for text in texts:
                spans = known_spans(text) + random_spans(text, enc, most_chars_per_token)
                spans.sort(key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
                out.append([{"kind": k, "start": a, "end": b} for a, k, b in spans])
            return [out]
        return run

    return add_columns(text_rows(docs, id_col, text_col), "secrets array<struct<kind:string,start:int,end:int>>",
                       start, [text_col]).drop(text_col)
