"""The at-bat index on disk: one folder per season and, inside it, per bucket of games.

A bucket holds the games whose id hashes to it, so an at-bat stays in its bucket
whatever its date becomes, and an upsert rewrites only the buckets its games
fall in.  A bucket's folder is named ``<number>of<buckets>``: the number of
buckets is chosen when an index is first written and read from it afterwards.

Besides the index columns, a row keeps the batch and delivery its at-bat came
from.  At-bats whose newest copy has no date are kept in a folder without
season, because they outdate older copies.  :func:`read_seasons` leaves out
both, and the blank rows that stand in folders that have lost all at-bats.

An upsert that touches many buckets but brings few at-bats stores them in a folder
``recent`` of their season instead.  They outdate all copies in other folders, which
readers leave out, until an upsert that rewrites their bucket moves them there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.operators.joins import maybe_broadcast
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN, DELIVERY_COLUMN
from seqdex.session import checkpoint_base, is_missing

BUCKET_COLUMN = "game_bucket"
VERSION_COLUMNS = [BATCH_COLUMN, DELIVERY_COLUMN]
PARTITION_COLUMNS = ["game_year", BUCKET_COLUMN]

# Few enough for small seasons; a large index is better off with some hundreds,
# so that a day's games touch a small share of them.
DEFAULT_BUCKETS = 8

RECENT = "recent"

# Each file holds one bucket's rows of one task, sorted by fingerprint, with a
# bloom filter on the fingerprint: a lookup by fingerprint skips nearly every
# row group of every file from the footer alone.  Adaptive filters are as large as
# a file's rows need, not a megabyte each.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.bloom.filter.enabled#pitch_sequence_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def bucket_of(game_pk: Column, buckets: int) -> Column:
    """The folder name of a game's bucket.

    It is the hash that Spark partitions by, so that the fold's tasks, which
    hold whole games, write to few buckets each.
    """
    return F.concat(F.pmod(F.hash(game_pk), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))


def stored_form(index: DataFrame, buckets: int) -> DataFrame:
    """Index rows as they are stored: with bucket, batch and delivery (null where unknown)."""
    missing = {c: F.lit(None).cast("string") for c in VERSION_COLUMNS if c not in index.columns}
    return index.withColumns({**missing, BUCKET_COLUMN: bucket_of(F.col("game_pk"), buckets)})


def read_copies(spark: SparkSession, folder: str) -> DataFrame | None:
    """All stored rows with all stored columns, outdated copies included, or None when there is no index yet."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None
    return rows.withColumn("game_year", F.col("game_year").cast("int"))


def has_recent(copies: DataFrame) -> bool:
    """Whether stored rows have folders of recent at-bats; only file names are looked at."""
    return any(f"/{BUCKET_COLUMN}={RECENT}/" in file for file in copies.inputFiles())


def without_outdated(copies: DataFrame) -> DataFrame:
    """Stored rows without the copies that recent at-bats outdate.

    Upserts keep the recent at-bats few enough to broadcast their keys.
    """
    if not has_recent(copies):
        return copies
    recent = copies.where(F.col(BUCKET_COLUMN) == RECENT)
    older = copies.where(F.col(BUCKET_COLUMN) != RECENT)
    return older.join(F.broadcast(recent.select(*AT_BAT_KEY)), AT_BAT_KEY, "left_anti").unionByName(recent)


def stored_buckets(copies: DataFrame) -> int:
    """How many buckets the games of a stored index are dealt over."""
    return int(copies.where(F.col(BUCKET_COLUMN) != RECENT).select(BUCKET_COLUMN).first()[0].split("of")[1])


def partitions_of(rows: DataFrame) -> set[tuple[int | None, str]]:
    """The (season, bucket) folders that rows belong to; of stored rows, no column is read for it."""
    return {(r[0], r[1]) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}


def in_partitions(partitions: Iterable[tuple[int | None, str]]) -> Column:
    """Whether a row lies in one of these folders; Spark lists and reads only those."""
    by_season: dict[int | None, list[str]] = {}
    for season, bucket in partitions:
        by_season.setdefault(season, []).append(bucket)
    found = F.lit(False)
    for season, buckets in by_season.items():
        same = F.col("game_year").isNull() if season is None else F.col("game_year") == F.lit(season)
        found = found | (same & F.col(BUCKET_COLUMN).isin(sorted(buckets)))
    return found


def replace_partitions(rows: DataFrame, folder: str, partitions: Iterable[tuple[int | None, str]] = ()) -> None:
    """Write stored-form rows; they replace the folders they belong to, and ``partitions``, which may get no row.

    Spark moves the new files in place when all tasks are done, so ``rows`` may be
    read from the folders they replace.  It replaces no folder that gets no
    row, so one of ``partitions`` without rows gets a blank one.

    Rows are written from the Spark partitions they already sit in, only
    sorted within each task.  Range-partitioning on the fingerprint would add
    a shuffle and a sampling pass, and could not split a fingerprint that
    holds a large share of a season.
    """
    if partitions := sorted(partitions, key=repr):
        blank = rows.sparkSession.createDataFrame(list(partitions), f"game_year int, {BUCKET_COLUMN} string").coalesce(1)
        rows = rows.unionByName(blank, allowMissingColumns=True)
    (rows.sortWithinPartitions(*PARTITION_COLUMNS, "pitch_sequence_hash")
     .write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(*PARTITION_COLUMNS).parquet(folder))


def copies_of(copies: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Where the stored copies of these at-bats lie and which versions they are; only buckets of their games are read."""
    buckets = sorted({bucket for _, bucket in partitions_of(at_bats)})
    small, _ = maybe_broadcast(at_bats.select(*AT_BAT_KEY))
    return (copies.where(F.col(BUCKET_COLUMN).isin(RECENT, *buckets))
            .select(*AT_BAT_KEY, *PARTITION_COLUMNS, *VERSION_COLUMNS).join(small, AT_BAT_KEY, "left_semi"))


def replace_at_bats(copies: DataFrame, rows: DataFrame, folder: str, held: Iterable[tuple[int | None, str]] = (),
                    key: Sequence[str] = AT_BAT_KEY) -> None:
    """Write stored-form rows to their folders, in place of the copies with their ``key`` there and in the folders ``held``.

    The other at-bats of these folders stay.  Stored rows stream past the keys, which are
    broadcast while small, and each is written once.
    """
    filled = partitions_of(rows)
    if touched := filled.union(held):
        small, _ = maybe_broadcast(rows.select(*key))
        kept = copies.where(in_partitions(touched) & F.col("game_pk").isNotNull()).join(small, key, "left_anti")
        replace_partitions(kept.unionByName(rows), folder, touched - filled)


def settle_recent(spark: SparkSession, folder: str) -> None:
    """Move all recent at-bats to the buckets of their games, in place of the copies they outdate."""
    copies = read_copies(spark, folder)
    recent = copies.where((F.col(BUCKET_COLUMN) == RECENT) & F.col("game_pk").isNotNull())
    rows = stored_form(recent, stored_buckets(copies)).checkpoint()
    replace_at_bats(copies, rows, folder, partitions_of(copies_of(copies, rows)))


def write_seasons(index: DataFrame, folder: str, buckets: int | None = None,
                  seasons: Sequence[int] | None = None) -> None:
    """Replace the seasons present in ``index``; other seasons keep their files.

    ``buckets`` counts for a new index only.  Where there is an index already,
    the seasons to replace must be known before the write: pass them as
    ``seasons`` if they are cheaper to find than by computing ``index``.
    """
    spark = index.sparkSession
    stored = read_copies(spark, folder)
    if stored is None:
        replace_partitions(_in_index_order(stored_form(index, buckets or DEFAULT_BUCKETS)), folder)
        return
    if seasons is None:
        seasons = [r[0] for r in index.select("game_year").distinct().collect()]
    folders = partitions_of(stored)
    replaced = {p for p in folders if p[0] is None or p[0] in seasons}
    if replaced != folders and has_recent(stored):
        # recent at-bats of these seasons may outdate copies in others, and the new rows may be read from files that now move
        checkpoint_base(spark)
        index = index.checkpoint()
        settle_recent(spark, folder)
        stored = read_copies(spark, folder)
        replaced = {p for p in partitions_of(stored) if p[0] is None or p[0] in seasons}
    replace_partitions(_in_index_order(stored_form(index, stored_buckets(stored))), folder, replaced)


def _in_index_order(index: DataFrame) -> DataFrame:
    """Index columns in their standard order, any extra columns after them."""
    from seqdex.operators.atbats import INDEX_OUTPUT

    if not set(INDEX_OUTPUT) <= set(index.columns):
        return index
    return index.select(*INDEX_OUTPUT, *[c for c in index.columns if c not in INDEX_OUTPUT])


def read_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored index, columns in index order; a missing one raises."""
    stored = without_outdated(spark.read.parquet(folder))
    rows = stored.where(F.col("game_year").isNotNull() & F.col("game_pk").isNotNull())
    return _in_index_order(rows.drop(BUCKET_COLUMN, *VERSION_COLUMNS))


def latest_stored_date(spark: SparkSession, folder: str):
    """The largest game date of a stored index, read from its last season that has at-bats; None for an empty one."""
    index, copies = read_seasons(spark, folder), spark.read.parquet(folder)
    before = F.lit(True)
    while (season := copies.where(before).agg(F.max("game_year")).first()[0]) is not None:
        latest = index.where(F.col("game_year") == season).agg(F.max("game_date")).first()[0]
        if latest is not None:
            return latest
        before = F.col("game_year") < season
    return None


def scan_seasons(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Stored at-bats with ``start <= game_date <= end``.

    The season predicate is stated explicitly so only the season folders in
    range are listed and read; a missing index raises, an empty range does not.
    """
    index = read_seasons(spark, folder)
    if start is not None:
        index = index.where((F.col("game_year") >= F.year(F.lit(start).cast("date")))
                            & (F.col("game_date") >= F.lit(start).cast("date")))
    if end is not None:
        index = index.where((F.col("game_year") <= F.year(F.lit(end).cast("date")))
                            & (F.col("game_date") <= F.lit(end).cast("date")))
    return index


def write_sketches(sketches: DataFrame, folder: str) -> None:
    """Store sketches of seasons in place of the older ones of the same seasons; after an upsert, only touched seasons need new ones."""
    (sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("game_year").parquet(folder))
