"""The sequence fingerprint: SHA-1 of the Python text of a tuple of pairs.

A sequence ``[("SL", "ball"), ("FF", "hit_into_play")]`` is written exactly as
Python prints the tuple ``(('SL', 'ball'), ('FF', 'hit_into_play'))``; a
one-pair tuple keeps its trailing comma and a null token prints ``None``.
The fingerprint is the lowercase hex SHA-1 of that text's UTF-8 bytes, so
stored fingerprints stay comparable with ones computed by plain Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What Python's repr() escapes: backslashes, and characters that don't print (controls,
# formats, unassigned ones, and all separators but the space).
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"
_NEEDS_ESCAPING = r"['\\\p{C}\p{Z}&&[^ ]]"
_NAMED_ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]


def _escape_character(c: Column) -> Column:
    code = F.ascii(c)
    digits = lambda n: F.lpad(F.lower(F.hex(code)), n, "0")
    out = F.when(c == F.lit(_NAMED_ESCAPES[0][0]), F.lit(_NAMED_ESCAPES[0][1]))
    for raw, escaped in _NAMED_ESCAPES[1:]:
        out = out.when(c == F.lit(raw), F.lit(escaped))
    return (out.when(~c.rlike(_UNPRINTABLE), c)
            .when(code < 0x100, F.concat(F.lit("\\x"), digits(2)))
            .when(code < 0x10000, F.concat(F.lit("\\u"), digits(4)))
            .otherwise(F.concat(F.lit("\\U"), digits(8))))


def _escape_body(tok: Column) -> Column:
    places = F.when(F.char_length(tok) > 0, F.sequence(F.lit(1), F.char_length(tok)))
    return F.coalesce(F.array_join(F.transform(places, lambda i: _escape_character(F.substring(tok, i, F.lit(1)))), ""), tok)


def py_token_literal(tok: Column) -> Column:
    """How Python prints one token inside a tuple: ``'FF'``, ``"o'x"`` or ``None``.

    Plain tokens take the fast branch; the escaping branch only runs for
    tokens holding a quote, a backslash or a control character.
    """
    plain = F.concat(F.lit("'"), tok, F.lit("'"))
    body = _escape_body(tok)
    double_quoted = F.concat(F.lit('"'), body, F.lit('"'))
    single_quoted = F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    use_double = tok.contains("'") & ~tok.contains('"')
    return (
        F.when(tok.isNull(), F.lit("None"))
        .when(~tok.rlike(_NEEDS_ESCAPING), plain)
        .when(use_double, double_quoted)
        .otherwise(single_quoted)
    )


def pair_text(pitch_type: Column, description: Column) -> Column:
    """Python text of one pair, e.g. ``('FF', 'called_strike')``."""
    return F.concat(F.lit("("), py_token_literal(pitch_type), F.lit(", "),
                    py_token_literal(description), F.lit(")"))


def text_from_items(items: Column) -> Column:
    """Python text of a tuple from the texts of its items, in order; null stays null."""
    trailing = F.when(F.size(items) == 1, F.lit(",")).otherwise(F.lit(""))
    return F.concat(F.lit("("), F.array_join(items, ", "), trailing, F.lit(")"))


def sequence_text(seq: Column) -> Column:
    """Python text of an array of ``(pitch_type, description)`` structs; null stays null."""
    return text_from_items(F.transform(seq, lambda p: pair_text(p["pitch_type"], p["description"])))


def fingerprint_of_text(text: Column) -> Column:
    """Lowercase hex SHA-1 of the text's UTF-8 bytes."""
    return F.sha1(F.encode(text, "UTF-8"))


def sequence_fingerprint(seq: Column) -> Column:
    """Lowercase hex SHA-1 of :func:`sequence_text`."""
    return fingerprint_of_text(sequence_text(seq))


def literal_fingerprint(pairs) -> str:
    """The fingerprint of a literal pattern, computed once on the driver.

    Python's own printing of the tuple is the definition of the text, so a
    pattern known up front becomes a plain string literal that Spark can push
    into the Parquet scan, instead of an expression evaluated per row.
    """
    import hashlib

    text = str(tuple((t, d) for t, d in pairs))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()
