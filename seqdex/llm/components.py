"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.session import checkpoint_base


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for each node that isn't itself the smallest.

    ``links`` has two long columns. Links are turned towards smaller neighbours
    in alternating steps (large star, small star) until each node points at its
    component's smallest. All work is joins and map-side combined minima; each
    round is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_base(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    held = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    before, now = None, _state(held)
    while now != before:
        both = held.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = (_with_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        held = _with_least(large).select(F.when(F.col("v") > F.col("least"), F.col("v")).otherwise(F.col("u")).alias("u"),
                                         F.col("least").alias("v")).checkpoint()
        before, now = now, _state(held)
    return held.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _with_least(links: DataFrame) -> DataFrame:
    """Links with the least ``v`` of their ``u``."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def _state(links: DataFrame) -> tuple:
    """Number and hash of the links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20)"))).first())
