"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from seqdex.llm.rows import add_columns, text_rows

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are handed to the library in parts, as its pattern matcher overflows on very long runs of white space.
PART_CHARS = 50_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_RUN = re.compile(f"[{_SPACE}]{{{PART_CHARS},}}")


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of a text whose encodings, joined, are the encoding of the text.

    Cuts lie between a visible character and white space, where no match of the
    split pattern crosses and no lookahead changes its answer.
    """
    at = 0
    while len(text) - at > size and (cut := _BOUNDARY.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text, special-token strings being ordinary text."""
    if len(text) <= PART_CHARS:
        return np.array(enc.encode_ordinary(text), "<u4")
    ids, at = [], 0
    for run in _LONG_RUN.finditer(text):
        # before a word, all of the run but its last character is one match of the pattern
        end = run.end() - (run.end() < len(text))
        for part in parts(text[at:run.start()]):
            ids += enc.encode_ordinary(part)
        ids += enc._encode_single_piece(text[run.start():end])
        at = end
    for part in parts(text[at:]):
        ids += enc.encode_ordinary(part)
    return np.array(ids, "<u4")


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each document's id, number of tokens, ids and the bytes they decode to.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``. A null or empty text has no tokens; repeated rows
    stay; other columns are left out. ``rank_file`` is read by the driver and
    shipped to the tasks, as a vocabulary's size is fixed.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        enc = encoding(ranks.value, pattern)

        def run(texts):
            ids = [encode(enc, t) for t in texts]
            return [len(x) for x in ids], [x.tobytes() for x in ids], [enc.decode_bytes(x.tolist()) for x in ids]
        return run

    return add_columns(text_rows(docs, id_col, text_col), "n_tokens long, ids binary, decoded binary",
                       start, [text_col]).drop(text_col)
