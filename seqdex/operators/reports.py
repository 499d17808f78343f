"""Reports over the index and the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdex.functions.fingerprint import sequence_fingerprint
from seqdex.operators.conform import game_date_as_date
from seqdex.operators.joins import maybe_broadcast
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN, MAX_PATTERN_LENGTH, OUTCOMES, PITCH_CODES
from seqdex.session import checkpoint_base

# lgK of the HLL sketches behind the distinct-sequence estimate: relative
# standard error about 1.04 / sqrt(2^14) = 0.8%, and exact counting for small
# seasons, where the sketch still lists its items.
HLL_LG_K = 14


def season_counts(index: DataFrame) -> DataFrame:
    """At-bats per season, plus a total row with a null season, which is 0 for an empty index."""
    seasons = index.groupBy(F.col("game_year").cast("int").alias("game_year")).agg(F.count(F.lit(1)).alias("at_bats"))
    total = seasons.agg(F.coalesce(F.sum("at_bats"), F.lit(0)).alias("at_bats"))
    return seasons.unionByName(total.select(F.lit(None).cast("int").alias("game_year"), "at_bats"))


def sequence_frequency(index: DataFrame) -> DataFrame:
    """At-bats per season and exact sequence (one fingerprint, one sequence)."""
    return (index.groupBy("game_year", "pitch_sequence_hash")
            .agg(F.any_value("pitch_sequence").alias("pitch_sequence"),
                 F.count(F.lit(1)).alias("at_bats"))
            .select(F.col("game_year").cast("int"), "pitch_sequence_hash", "pitch_sequence",
                    F.col("at_bats").cast("bigint")))


def top_sequences_per_season(frequency: DataFrame, k: int = 10) -> DataFrame:
    """Each season's sequences with rank <= k, rank = 1 + sequences with more at-bats.

    A rank depends only on the count, so the ranks are computed over the
    distinct count values of a season (at most about sqrt(2 * at-bats) of
    them) with the number of sequences at each value, then joined back to
    the sequences.  No task ever ranks or sorts a season's sequences, however
    many of them tie.  At most ``k`` count values of a season are kept, so
    those ranks are broadcast.
    """
    by_count = frequency.groupBy("game_year", "at_bats").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("game_year").orderBy(F.col("at_bats").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (by_count.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int"))
             .where(F.col("rank") <= k).select("game_year", "at_bats", "rank"))
    return (frequency.join(F.broadcast(ranks), ["game_year", "at_bats"])
            .select("game_year", "rank", "pitch_sequence_hash", "pitch_sequence", "at_bats"))


def approx_distinct_sequences(index: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """At-bats and an HLL estimate of distinct fingerprints per season.

    Sketches merge map-side, so no distinct fingerprint list is ever shuffled.
    """
    sketch = F.hll_sketch_agg(F.col("pitch_sequence_hash"), F.lit(lg_k))
    return (index.groupBy("game_year")
            .agg(F.count(F.lit(1)).alias("at_bats"), F.hll_sketch_estimate(sketch).alias("distinct_sequences"))
            .select(F.col("game_year").cast("int"), F.col("at_bats").cast("bigint"),
                    F.col("distinct_sequences").cast("bigint")))


def sequence_sketches(index: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per season: its at-bats and a mergeable sketch of its distinct fingerprints, a few kilobytes each."""
    return (index.groupBy(F.col("game_year").cast("int").alias("game_year"))
            .agg(F.count(F.lit(1)).alias("at_bats"), F.hll_sketch_agg("pitch_sequence_hash", lg_k).alias("sketch")))


def distinct_over_seasons(sketches: DataFrame) -> DataFrame:
    """For every span of seasons, its at-bats and an estimate of their distinct sequences, from sketches alone.

    A span starts and ends with a season that has at-bats.
    """
    seasons = [r[0] for r in sketches.select("game_year").orderBy("game_year").collect()]
    years = F.array(*map(F.lit, seasons)).cast("array<int>")
    spans = (sketches.withColumn("first_year", F.explode(F.filter(years, lambda y: y <= F.col("game_year"))))
             .withColumn("last_year", F.explode(F.filter(years, lambda y: y >= F.col("game_year")))))
    return (spans.groupBy("first_year", "last_year")
            .agg(F.sum("at_bats").alias("at_bats"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_sequences")))


def _local_summaries(error: float):
    """Per task: row totals per season, and each (season, fingerprint) holding at
    least ``error`` of the task's rows of that season with its local count.
    Built as a closure so it ships to the Python workers by value."""
    def summarize(batches):
        import pandas as pd

        counts = None
        for frame in batches:
            c = frame.groupby(["game_year", "pitch_sequence_hash"], dropna=False).size()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        season_rows = counts.groupby(level=0).sum()
        totals = counts.groupby(level=0).transform("sum")
        kept = counts[counts >= error * totals].reset_index(name="n")
        seasons = season_rows.reset_index(name="n")
        seasons["pitch_sequence_hash"] = None
        out = pd.concat([kept, seasons[["game_year", "pitch_sequence_hash", "n"]]], ignore_index=True)
        yield pd.DataFrame({"game_year": out["game_year"].astype("int32"),
                            "pitch_sequence_hash": out["pitch_sequence_hash"],
                            "n": out["n"].astype("int64")})

    return summarize


def heavy_sequences(index: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Sequences holding about ``share`` of their season's at-bats, in one pass.

    Each task keeps only the sequences holding at least ``error`` of its own
    rows of a season, with their local counts, plus its season totals; at
    most ``1 / error`` rows per season leave a task.  Summing the kept local
    counts underestimates a sequence's count ``c`` by less than ``error * N``
    (``N`` the season's at-bats), so reporting estimates of at least
    ``(share - error) * N`` lists every sequence with ``c >= share * N``,
    none with ``c < (share - error) * N``, and each estimate lies within
    ``error * N`` below its true count.
    """
    pairs = index.select(F.col("game_year").cast("int").alias("game_year"), "pitch_sequence_hash")
    summaries = pairs.mapInPandas(_local_summaries(error),
                                  "game_year int, pitch_sequence_hash string, n bigint")
    checkpoint_base(index.sparkSession)
    merged = summaries.groupBy("game_year", "pitch_sequence_hash").agg(F.sum("n").alias("n")).checkpoint()
    totals = merged.where(F.col("pitch_sequence_hash").isNull()).select("game_year", F.col("n").alias("total"))
    estimates = merged.where(F.col("pitch_sequence_hash").isNotNull())
    return (estimates.join(F.broadcast(totals), "game_year")
            .where(F.col("n") >= F.lit(share - error) * F.col("total"))
            .select("game_year", "pitch_sequence_hash", F.col("n").cast("bigint").alias("approx_at_bats")))


def _token_lists_listed(seq):
    codes = F.array(*[F.lit(c) for c in PITCH_CODES])
    outs = F.array(*[F.lit(o) for o in OUTCOMES])
    return F.forall(seq, lambda p: F.array_contains(codes, p["pitch_type"])
                    & F.array_contains(outs, p["description"]))


def unsearchable_at_bats(index: DataFrame) -> DataFrame:
    """At-bats no valid pattern can equal: too long, a null token, or an unlisted token."""
    seq = F.col("pitch_sequence")
    n = F.size(seq)
    has_null = F.exists(seq, lambda p: p["pitch_type"].isNull() | p["description"].isNull())
    reason = (F.when(n > MAX_PATTERN_LENGTH, F.lit("too_long"))
              .when(has_null, F.lit("null_token"))
              .when(~_token_lists_listed(seq), F.lit("unlisted_token")))
    return (index.select(*AT_BAT_KEY, "game_year", n.cast("int").alias("n_pitches"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unknown_players(index: DataFrame, players: DataFrame) -> DataFrame:
    """Player ids of the index missing from the register, with their at-bat counts.

    Counts are aggregated before the anti-join, so a very frequent pitcher is
    reduced to one row map-side and the join only sees distinct ids.
    """
    ids = index.select(F.explode(F.array_distinct(F.array("pitcher", "batter"))).alias("player_id"))
    counts = (ids.where(F.col("player_id").isNotNull())
              .groupBy("player_id").agg(F.count(F.lit(1)).alias("at_bats")))
    register, _ = maybe_broadcast(players.select("key_mlbam"))
    return (counts.join(register, counts["player_id"] == register["key_mlbam"], "left_anti")
            .select("player_id", F.col("at_bats").cast("bigint")))


def overlapping_at_bats(at_bats: DataFrame) -> DataFrame:
    """At-bats folded from two or more batches: copies, distinct fingerprints, kept batch."""
    return (at_bats.groupBy(*AT_BAT_KEY)
            .agg(F.count(F.lit(1)).alias("n_batches"),
                 F.count_distinct("pitch_sequence_hash").alias("n_fingerprints"),
                 F.max(BATCH_COLUMN).alias("kept_batch"))
            .where(F.col("n_batches") >= 2)
            .select(*AT_BAT_KEY, F.col("n_batches").cast("int"), F.col("n_fingerprints").cast("int"),
                    "kept_batch"))


def misfiled_rows_report(raw: DataFrame) -> DataFrame:
    """Per batch: rows dated in its month, on the next month's first day, elsewhere, undated."""
    day = game_date_as_date(raw, "game_date")
    month_start = F.try_to_date(F.concat(F.col(BATCH_COLUMN), F.lit("-01")), "yyyy-MM-dd")
    in_month = day.isNotNull() & (F.trunc(day, "MM") == month_start)
    overlap = day.isNotNull() & (day == F.add_months(month_start, 1))
    in_month = F.coalesce(in_month, F.lit(False))
    overlap = F.coalesce(overlap, F.lit(False))
    flag = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return raw.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        flag(in_month).alias("in_month"),
        flag(overlap).alias("overlap_day"),
        flag(day.isNotNull() & ~in_month & ~overlap).alias("other_dates"),
        flag(day.isNull()).alias("null_dates"))


def validate_index(index: DataFrame) -> DataFrame:
    """Broken rows of a stored index, one row per (season, key, rule).

    Rules: ``hash_mismatch`` (fingerprint differs from the sequence's),
    ``sequence_mismatch`` (sequence differs from the records' pairs),
    ``year_mismatch`` (season differs from the date's year) and
    ``duplicate_key`` (key stored twice in a season).
    """
    from_records = F.transform("pitch_level_data", lambda p: F.struct(
        p["pitch_type"].alias("pitch_type"), p["description"].alias("description")))
    keys = ["game_year", *AT_BAT_KEY]
    rules = F.array(
        F.when(~F.col("pitch_sequence_hash").eqNullSafe(sequence_fingerprint(F.col("pitch_sequence"))),
               F.lit("hash_mismatch")),
        F.when(~F.col("pitch_sequence").eqNullSafe(from_records), F.lit("sequence_mismatch")),
        F.when(~F.col("game_year").eqNullSafe(F.year("game_date")), F.lit("year_mismatch")),
    )
    row_rules = (index.select(*keys, F.explode(rules).alias("rule"))
                 .where(F.col("rule").isNotNull()))
    dupes = (index.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select(*keys, F.lit("duplicate_key").alias("rule")))
    return row_rules.unionByName(dupes).distinct().select(
        F.col("game_year").cast("int"), *AT_BAT_KEY, "rule")


def distorted_at_bats(index: DataFrame) -> DataFrame:
    """At-bats whose pitch numbers repeat, leave gaps or are missing.

    Their stored sequence may differ from the true one, so a search for that can
    miss them.  ``skipped`` counts the numbers from 1 to the greatest one that
    don't occur.
    """
    numbers = F.transform("pitch_level_data", lambda p: p["pitch_number"])
    known = F.filter("_numbers", lambda n: n.isNotNull())
    counted = F.filter(F.array_distinct("_numbers"), lambda n: n > 0)
    return (index.select(*AT_BAT_KEY, "game_year", numbers.alias("_numbers"))
            .select(*AT_BAT_KEY, F.col("game_year").cast("int"), F.size("_numbers").alias("n_pitches"),
                    (F.size(known) - F.size(F.array_distinct(known))).alias("repeated"),
                    (F.coalesce(F.array_max(counted), F.lit(0)) - F.size(counted)).alias("skipped"),
                    (F.size("_numbers") - F.size(known)).alias("unnumbered"))
            .where("repeated > 0 OR skipped > 0 OR unnumbered > 0"))
