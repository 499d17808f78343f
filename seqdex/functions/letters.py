"""Pitch sequences as short strings, one letter for each searchable pitch.

Text functions of Spark can then search and compare sequences: a run of pitches is
a substring, and the edit distance of two strings is that of their sequences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqdex.schema import OUTCOMES, PITCH_CODES

#: Stands for a pitch with a null or unlisted token, which no valid pattern has.
OTHER = "?"
_ALPHABET = "".join(chr(0x4E00 + i) for i in range(len(PITCH_CODES) * len(OUTCOMES)))


def letter(pitch_type: Column, description: Column) -> Column:
    """The letter of a listed pitch type and outcome, else :data:`OTHER`."""
    code = F.array_position(F.array(*map(F.lit, PITCH_CODES)), pitch_type)
    outcome = F.array_position(F.array(*map(F.lit, OUTCOMES)), description)
    place = ((code - 1) * len(OUTCOMES) + outcome).cast("int")
    return F.when((code > 0) & (outcome > 0), F.substring(F.lit(_ALPHABET), place, F.lit(1))).otherwise(F.lit(OTHER))


def letters(sequence: Column) -> Column:
    """A sequence of ``(pitch_type, description)`` pairs as a string; null stays null."""
    return F.array_join(F.transform(sequence, lambda p: letter(p["pitch_type"], p["description"])), "")
