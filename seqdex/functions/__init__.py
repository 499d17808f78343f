"""Column expressions: fingerprints, labels, links and text for display.

Each function takes and returns ``Column`` objects built from Spark's
built-in functions, so they run inside the JVM on whole tables.
"""

from seqdex.functions.fingerprint import py_token_literal, sequence_fingerprint, sequence_text
from seqdex.functions.text import (
    full_name,
    headline,
    headshot_url,
    label_outcome,
    label_pitch_type,
    search_link,
    speed_text,
    title_case,
    zone_text,
)
from seqdex.functions.calendar import month_starts

__all__ = [
    "py_token_literal", "sequence_text", "sequence_fingerprint",
    "full_name", "headline", "headshot_url", "label_outcome", "label_pitch_type",
    "search_link", "speed_text", "title_case", "zone_text", "month_starts",
]
