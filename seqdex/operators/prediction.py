"""Predict each pitch's type from what earlier seasons threw in the same situation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.operators.joins import skew_safe_join
from seqdex.schema import AT_BAT_KEY
from seqdex.session import checkpoint_base

#: From broad to narrow: what may tell the next type, each with all before it.
SITUATIONS = [["previous_type"], ["earlier_type"], ["pitcher"], ["balls", "strikes"]]
#: The record fields these come from.
RECORD_FIELDS = ["pitch_type", "pitcher", "balls", "strikes"]
#: A situation's own pitches count against this many pitches thrown as in the broader one, so
#: that a rare situation, or one that tells nothing, hardly changes the shares.
PRIOR_PITCHES = 200


def _pitches(at_bats: DataFrame) -> DataFrame:
    """One row per pitch, with a column ``s1``, ``s2``, ... for its situation at each level."""
    before = lambda n: F.get(F.col("pitch_level_data"), F.col("_at") - n)["pitch_type"]
    rows = (at_bats.select(*AT_BAT_KEY, "pitch_level_data", F.posexplode("pitch_level_data").alias("_at", "_p"))
            .select(*AT_BAT_KEY, (F.col("_at") + 1).alias("position"), "_p.*",
                    before(1).alias("previous_type"), before(2).alias("earlier_type")))
    levels = [sum(SITUATIONS[:i + 1], []) for i in range(len(SITUATIONS))]
    return rows.select(*AT_BAT_KEY, "position", "pitch_type",
                       *[F.struct(*columns).alias(f"s{i}") for i, columns in enumerate(levels, 1)])


def predict_next_pitch(index: DataFrame, prior_pitches: int = PRIOR_PITCHES) -> DataFrame:
    """Every pitch of the latest season with a probability for each type that earlier seasons threw.

    The probabilities start from all earlier pitches' shares and are narrowed by
    the at-bat's last two pitches, by pitcher and by count: at each step the shares seen in that
    situation are averaged with the broader ones, weighted by how often it
    occurred.  They are computed once per situation that the latest season has, then joined to
    its pitches.  ``index`` needs :data:`RECORD_FIELDS`; it is read several times, so it should be stored.
    Without an earlier season there are no rows.
    """
    checkpoint_base(index.sparkSession)
    latest = index.agg(F.max("game_year")).first()[0]
    seen = _pitches(index.where(F.col("game_year") < F.lit(latest))).where(F.col("pitch_type").isNotNull())
    asked = _pitches(index.where(F.col("game_year") == F.lit(latest)))
    keys = [f"s{i}" for i in range(1, len(SITUATIONS) + 1)]
    # The narrowest counts hold all others; there are few pitch types.
    counts = seen.groupBy(*keys, "pitch_type").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shares = counts.groupBy("pitch_type").agg(F.sum("n")).orderBy("pitch_type").collect()
    if not shares:
        asked = asked.limit(0)
    types = F.array(*[F.lit(t) for t, _ in shares]).cast("array<string>")
    total = sum(n for _, n in shares)
    found = asked.select(*keys).distinct().withColumn(
        "p", F.array(*[F.lit(n / total) for _, n in shares]).cast("array<double>"))
    for key in keys:
        level = (counts.groupBy(key, "pitch_type").agg(F.sum("n").alias("n")).groupBy(key)
                 .agg(F.map_from_entries(F.collect_list(F.struct("pitch_type", "n"))).alias("_of"), F.sum("n").alias("_all")))
        own = F.transform(types, lambda t: F.coalesce(F.element_at("_of", t), F.lit(0)))
        mixed = F.zip_with(own, F.col("p"), lambda n, p: (n + p * prior_pitches) / (F.col("_all") + prior_pitches))
        found = (found.join(level, key, "left")
                 .withColumn("p", F.when(F.col("_all").isNull(), F.col("p")).otherwise(mixed)).drop("_of", "_all"))
    found = found.select(keys[-1], F.arrays_zip(types.alias("pitch_type"), F.col("p").alias("probability")).alias("probabilities"))
    best = F.array_max(F.transform("probabilities", lambda x: F.struct(x["probability"], x["pitch_type"].alias("t"))))["t"]
    return (skew_safe_join(asked, found.withColumn("predicted_type", best).checkpoint(), [keys[-1]], salt_cols=AT_BAT_KEY)
            .select(*AT_BAT_KEY, F.col("position").cast("int"), F.col("pitch_type").alias("actual_type"),
                    "predicted_type", "probabilities"))
