"""Earlier at-bats between the same pitcher and batter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdex.schema import AT_BAT_KEY

PAIR = ["pitcher", "batter"]


def previous_meetings(index: DataFrame) -> DataFrame:
    """Every at-bat with its place among those of the same pitcher and batter, and the one before it.

    At-bats are ordered by date, game and number.  Each month of a pair is ordered
    by itself, then continues from a summary of the pair's earlier months, so no
    task holds all meetings of a frequent pair.  At-bats with an unknown player
    meet nobody; they skip the ordering.  ``index`` is read several times, so it should be stored.
    """
    known = F.col("pitcher").isNotNull() & F.col("batter").isNotNull()
    met = index.where(known).select(*PAIR, F.trunc("game_date", "MM").alias("month"),
                                    F.struct("game_date", *AT_BAT_KEY).alias("this"))
    months = met.groupBy(*PAIR, "month").agg(F.count(F.lit(1)).alias("_n"), F.max("this").alias("_last"))
    earlier = Window.partitionBy(*PAIR).orderBy("month")
    months = months.select(*PAIR, "month", F.lag("_last").over(earlier).alias("_before"),
                           (F.sum("_n").over(earlier) - F.col("_n")).alias("_earlier"))
    inside = Window.partitionBy(*PAIR, "month").orderBy("this")
    placed = (met.withColumns({"_place": F.row_number().over(inside), "_previous": F.lag("this").over(inside)})
              .join(months, [*PAIR, "month"])
              .withColumn("_previous", F.coalesce("_previous", "_before")))
    placed = placed.select(*[F.col("this")[c].alias(c) for c in AT_BAT_KEY],
                           (F.col("_earlier") + F.col("_place")).cast("int").alias("meeting"),
                           F.col("_previous")["game_pk"].alias("previous_game_pk"),
                           F.col("_previous")["at_bat_number"].alias("previous_at_bat_number"),
                           F.date_diff(F.col("this")["game_date"], F.col("_previous")["game_date"]).alias("days_since"))
    return placed.unionByName(index.where(~known).select(*AT_BAT_KEY), allowMissingColumns=True)
