"""Incremental maintenance: marks, delivery filters, upserts and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdex.operators.conform import game_date_as_date, has_at_bat_key
from seqdex.operators.joins import maybe_broadcast
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN

SEASON_KEY = ["game_year", *AT_BAT_KEY]


def existing_keys(index: DataFrame) -> DataFrame:
    return index.select(*AT_BAT_KEY).distinct()


def latest_date(index: DataFrame) -> DataFrame:
    """One row: the largest stored game date (null for an empty index)."""
    return index.agg(F.max("game_date").alias("latest_date"))


def latest_month(index: DataFrame) -> DataFrame:
    """One row: the month of the largest stored game date as ``yyyy-MM``."""
    return index.agg(F.date_format(F.max("game_date"), "yyyy-MM").alias("latest_month"))


def exclude_indexed(pitches: DataFrame, keys: DataFrame) -> DataFrame:
    """Keyed delivery rows whose at-bat key is not among ``keys``.

    ``keys`` are distinct.  They are first cut to the keys the delivery mentions
    with a broadcast semi-join (when the delivery's key set is small), so the
    index is streamed once and never shuffled, and what is left of it is no
    larger than that key set.
    """
    keyed = pitches.where(has_at_bat_key())
    delivered = keyed.select(*AT_BAT_KEY).distinct()
    small, ok = maybe_broadcast(delivered)
    known = F.broadcast(keys.join(small, AT_BAT_KEY, "left_semi")) if ok else keys
    return keyed.join(known, AT_BAT_KEY, "left_anti")


def filter_after_month(pitches: DataFrame, month: str | None) -> DataFrame:
    """Rows from batches after ``month`` (text order) dated after its first day."""
    if month is None:
        return pitches.limit(0)
    first = F.lit(f"{month}-01").cast("date")
    day = game_date_as_date(pitches, "game_date")
    return pitches.where((F.col(BATCH_COLUMN) > F.lit(month)) & day.isNotNull() & (day > first))


def filter_since_date(pitches: DataFrame, mark) -> DataFrame:
    """Rows from the mark's month on, dated on or after the mark (the last day is redone)."""
    if mark is None:
        return pitches.limit(0)
    mark_d = F.lit(str(mark)).cast("date")
    month = str(mark)[:7]
    day = game_date_as_date(pitches, "game_date")
    return pitches.where((F.col(BATCH_COLUMN) >= F.lit(month)) & day.isNotNull() & (day >= mark_d))


def newest_copies(held: DataFrame, incoming: DataFrame, version: list[str]) -> DataFrame:
    """Incoming at-bats that no copy in ``held`` outdates.

    Copies compare by the columns ``version``, most significant first, nulls
    lowest.  At equal versions the incoming copy counts as the newer one, so an upsert
    that runs again takes the same rows.
    """
    newest = held.groupBy(*AT_BAT_KEY).agg(F.max(F.struct(*version)).alias("_held"))
    return (incoming.join(newest, AT_BAT_KEY, "left")
            .where(F.col("_held").isNull() | (F.struct(*version) >= F.col("_held"))).drop("_held"))


def upsert_change_report(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each incoming (season, key): ``new``, ``changed`` or ``unchanged`` against the stored index."""
    new = incoming.select(*SEASON_KEY, F.col("pitch_sequence_hash").alias("new_hash"))
    old = stored.select(*SEASON_KEY, F.col("pitch_sequence_hash").alias("old_hash"))
    status = (F.when(F.col("old_hash").isNull(), F.lit("new"))
              .when(F.col("old_hash") != F.col("new_hash"), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return (new.join(old, SEASON_KEY, "left")
            .select(F.col("game_year").cast("int"), *AT_BAT_KEY, status.alias("status"),
                    "old_hash", "new_hash"))


def append_report(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per season with incoming at-bats: how many arrived, are new to the stored index, and replace one of it.

    ``incoming`` holds every delivered copy of an at-bat and ``stored`` the index
    before the upsert.  Copies are counted before they meet the index.
    """
    copies = incoming.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    held = stored.select(*SEASON_KEY, F.lit(True).alias("_held")).distinct()
    return (copies.join(held, SEASON_KEY, "left").groupBy("game_year")
            .agg(F.sum("_copies").alias("incoming_at_bats"),
                 F.count(F.when(F.col("_held").isNull(), 1)).alias("new_at_bats"),
                 F.count("_held").alias("replaced_at_bats"))
            .withColumn("game_year", F.col("game_year").cast("int")))


def compare_indexes(upserted: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """(season, key) rows present on one side only, or with different fingerprints."""
    a = upserted.select(*SEASON_KEY, F.col("pitch_sequence_hash").alias("hash_upsert"))
    b = rebuilt.select(*SEASON_KEY, F.col("pitch_sequence_hash").alias("hash_rebuild"))
    side = (F.when(F.col("hash_rebuild").isNull() & F.col("_b").isNull(), F.lit("upsert_only"))
            .when(F.col("hash_upsert").isNull() & F.col("_a").isNull(), F.lit("rebuild_only"))
            .when(~F.col("hash_upsert").eqNullSafe(F.col("hash_rebuild")), F.lit("different")))
    joined = a.withColumn("_a", F.lit(1)).join(b.withColumn("_b", F.lit(1)), SEASON_KEY, "full_outer")
    return (joined.withColumn("side", side).where(F.col("side").isNotNull())
            .select(F.col("game_year").cast("int"), *AT_BAT_KEY, "side", "hash_upsert", "hash_rebuild"))


def index_new_at_bats(pitches: DataFrame, index: DataFrame) -> DataFrame:
    """Fold only the delivered at-bats whose key the index does not hold yet (no dedupe)."""
    from seqdex.operators.atbats import index_at_bats

    return index_at_bats(exclude_indexed(pitches, existing_keys(index)))
