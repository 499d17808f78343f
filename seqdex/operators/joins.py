"""Joins against small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size, as JSON text, a side may have to be broadcast.  A player register
# or a table of search requests sits far below this; beyond it the join
# falls back to a shuffle.
BROADCAST_MAX_BYTES = 100_000_000

# Number of salt values spreading one hot key over several tasks when a
# lookup cannot be broadcast (one pitcher can throw a large share of pitches).
LOOKUP_SALTS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """True when the rows of ``df`` take at most ``BROADCAST_MAX_BYTES``.

    Each task sends one number.  ``df`` is computed for the check, so it should
    be a stored table, a checkpoint or cheap to derive from one.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= BROADCAST_MAX_BYTES


def maybe_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """(``broadcast(df)``, True) if it passes the size check, else (``df``, False)."""
    if fits_broadcast(df):
        return F.broadcast(df), True
    return df, False


# A key is hot when it holds at least this share of the fact rows; at most
# 1 / HOT_KEY_SHARE keys can be hot, so the hot-key list is always small.
HOT_KEY_SHARE = 0.001


def hot_keys(facts: DataFrame, keys: str | list[str], share: float = HOT_KEY_SHARE, total: int | None = None) -> DataFrame:
    """Key values holding at least ``share`` of the rows (counts combined map-side).

    ``total`` is the number of rows with a key, where that is known already.
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    keyed = facts
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    if total is None:
        total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * total)).select(*cols)


def skew_safe_join(facts: DataFrame, other: DataFrame, on: list[str], how: str = "inner",
                   salts: int = LOOKUP_SALTS, salt_cols: list[str] | None = None) -> DataFrame:
    """Equi-join on the columns ``on`` (same names on both sides), safe against hot keys.

    ``other`` is broadcast when it passes the size check, or ``facts`` in an inner
    join when only they do; the rows of ``other`` are then dealt evenly, whatever their keys.  Otherwise the key
    values holding a large share of ``facts`` are found first (at most
    ``1 / HOT_KEY_SHARE`` of them, so that list is broadcast); fact rows of a
    hot key get a salt from a hash of their own values, the matching rows of
    ``other`` are repeated once per salt, and the join runs on the keys plus
    the salt.  A key with a third of all rows is spread over ``salts`` tasks
    while every other key joins unsalted.  Rows without a key match nothing and
    are spread as well.  The salt is a hash, not a random
    number, so a retried task sees the same rows; ``salt_cols`` names the
    columns it hashes (default: all of them).  ``how`` is ``inner`` or ``left``.
    """
    small, ok = maybe_broadcast(other)
    if ok:
        return facts.join(small, on, how)
    no_key = F.array_contains(F.array(*[F.col(c).isNull() for c in on]), True)
    size, keyed = facts.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.count(F.when(~no_key, 1))).first()
    if how == "inner" and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(facts).join(other.repartition(F.xxhash64(*other.columns)), on)
    hot = F.broadcast(hot_keys(facts, on, total=keyed).withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or facts.columns)]), F.lit(salts)).cast("int")
    salted_facts = (facts.join(hot, on, "left")
                    .withColumn("_salt", F.when(F.col("_hot") | no_key, spread).otherwise(F.lit(0))).drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_other = other.join(hot, on, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    # Spark guesses sizes from the files, before rows are exploded and repeated, and would broadcast far too much
    return salted_facts.join(salted_other.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "left", salts: int = LOOKUP_SALTS, salt_cols: list[str] | None = None) -> DataFrame:
    """Join facts to a dimension that is unique on ``dim_key``; see :func:`skew_safe_join`.

    The dimension's key column is dropped from the result.
    """
    renamed = dim.withColumnRenamed(dim_key, fact_key) if dim_key != fact_key else dim
    joined = skew_safe_join(facts, renamed, [fact_key], how, salts, salt_cols)
    return joined.select(*facts.columns, *[c for c in renamed.columns if c != fact_key])
