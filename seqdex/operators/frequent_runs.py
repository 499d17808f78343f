"""Runs of consecutive pitches that many of a season's at-bats share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.functions.fingerprint import sequence_fingerprint
from seqdex.session import checkpoint_base


def frequent_pitch_runs(index: DataFrame, percent: int = 1) -> DataFrame:
    """Per season, the runs of any length that at least ``percent`` of its at-bats hold, with how many do.

    An at-bat counts once for a run, however often it has it.  Runs are found
    length by length: a run can only be frequent if the same run without its
    last and without its first pitch are, so only such candidates are counted.
    At most ``100 / percent`` runs for each pitch of the longest at-bat are frequent in a season, so
    those of a length are broadcast.  Equal sequences are counted as one
    row with a weight, and those without a frequent run are dropped on the way.
    """
    checkpoint_base(index.sparkSession)
    left = (index.groupBy(F.col("game_year").cast("int").alias("game_year"), F.col("pitch_sequence").alias("pitches"))
            .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    enough = left.groupBy("game_year").agg((F.sum("n") * percent).alias("_enough"))
    levels, length = [], 1
    while True:
        slices = F.transform(F.sequence(F.lit(1), F.size("pitches") - length + 1), lambda at: F.slice("pitches", at, length))
        runs = (left.where(F.size("pitches") >= length)
                .select("game_year", "n", F.explode(F.array_distinct(slices)).alias("run")))
        if levels:
            shorter = F.broadcast(levels[-1].select("game_year", F.col("run").alias("_part")))
            for first in (1, 2):
                runs = (runs.withColumn("_part", F.slice("run", first, length - 1))
                        .join(shorter, ["game_year", "_part"], "left_semi").drop("_part"))
        frequent = (runs.groupBy("game_year", "run").agg(F.sum("n").alias("at_bats"))
                    .join(F.broadcast(enough), "game_year").where(F.col("at_bats") * 100 >= F.col("_enough"))
                    .drop("_enough").checkpoint())
        if frequent.isEmpty():
            break
        levels.append(frequent)
        length += 1
    out = levels[0] if levels else frequent
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("game_year", sequence_fingerprint(F.col("run")).alias("run_hash"), "run", F.col("at_bats").cast("bigint"))
