"""The index maintenance jobs: full build, monthly and daily appends, refresh, backfill.

These are the entry points a scheduler calls with real paths.  Each one
reads the marks it needs as single values, so only marks and short lists of
seasons or months ever reach the Spark driver.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.operators import atbats, increments, reports
from seqdex.operators.conform import conform_columns, game_date_as_date, quarantine_bad_rows, union_batches
from seqdex.operators.joins import fits_broadcast, maybe_broadcast
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN, DELIVERY_COLUMN
from seqdex.session import checkpoint_base, is_missing
from seqdex.sources.landing import landed_batches, monthly_rows, write_monthly
from seqdex.sources.pitch_files import holds_monthly_files, read_pitch_table, scan_pitch_files_tolerant
from seqdex.sources.seasons import (
    BUCKET_COLUMN, DEFAULT_BUCKETS, RECENT, VERSION_COLUMNS, copies_of, has_recent, in_partitions, latest_stored_date,
    partitions_of, read_copies, read_seasons, replace_at_bats, replace_partitions, settle_recent, stored_buckets, stored_form,
    write_seasons,
)
from seqdex.functions.calendar import month_starts


log = logging.getLogger(__name__)

# Upserted at-bats are stored as recent ones while the buckets they touch hold at least so many times their number.
RECENT_SHARE = 8


def try_read_landed(spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None) -> DataFrame | None:
    """The landed pitch rows, or None when nothing has been landed yet.

    ``landing_dir`` is a landing folder or a folder of files named by month
    (``2024-05.parquet``), whose schemas may differ, or both in one: of an at-bat in
    a month's file and in a later landing of that month, the landed one is the newer.
    Monthly files that cannot be read are left out, and logged.  With ``quarantine_dir`` they are also listed
    in its ``files``, and rows without an at-bat key are written to its ``rows``.
    """
    monthly = holds_monthly_files(spark, landing_dir)
    try:
        landed = read_pitch_table(spark, landing_dir, only_months=monthly).where(F.col("game_date").isNotNull())
    except AnalysisException as e:
        if not is_missing(e):
            raise
        landed = None
    if landed is not None and DELIVERY_COLUMN in landed.columns:
        landed = landed.withColumn(DELIVERY_COLUMN, F.col(DELIVERY_COLUMN).cast("string"))
    if monthly:
        files, rejected = scan_pitch_files_tolerant(spark, landing_dir)
        if n := rejected.count():
            log.warning("%d files of %s cannot be read and are left out", n, landing_dir)
            if quarantine_dir:
                rejected.write.mode("append").parquet(f"{quarantine_dir}/files")
        if landed is None:
            landed = files
        else:
            carry = [c for c in (DELIVERY_COLUMN,) if c in landed.columns]
            landed = union_batches(files, conform_columns(landed, keep_row_order=True, carry=carry))
    if landed is None:
        return None
    return quarantine_bad_rows(landed, f"{quarantine_dir}/rows") if quarantine_dir else landed


def index_landed(landed: DataFrame) -> DataFrame:
    """The versioned index rows of landed pitches: each at-bat from the newest month and delivery holding it."""
    return atbats.versioned_index(landed, [c for c in VERSION_COLUMNS if c in landed.columns])


def upsert_into(spark: SparkSession, index_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming index rows into the stored index, rewriting only the buckets of games they touch.

    Rows with a batch (from :func:`versioned_index`) are compared with the stored
    copy of their at-bat, in whichever season that lies, and the newer copy stays.  So the
    order and grouping of upserts don't matter: the index ends up as a full build of everything would.
    Rows without a batch replace the stored at-bat of their season whatever its age.

    Rows with a batch that are few beside the at-bats of the buckets they touch are stored as
    recent ones, so that a few corrections all over an index don't rewrite it.
    Running the same upsert twice gives the same index.
    Returns the incoming at-bats per season.
    """
    checkpoint_base(spark)
    stored, versioned = read_copies(spark, index_dir), BATCH_COLUMN in incoming.columns
    buckets = DEFAULT_BUCKETS if stored is None else stored_buckets(stored)
    incoming = stored_form(incoming, buckets).checkpoint(eager=True)
    report = reports.season_counts(incoming.where(F.col("game_year").isNotNull()))
    if stored is None:
        write_seasons(incoming.drop(BUCKET_COLUMN), index_dir)
    elif versioned:
        _upsert_newer(stored, incoming, index_dir, buckets)
    else:
        if has_recent(stored):
            settle_recent(spark, index_dir)
            stored = read_copies(spark, index_dir)
        replace_at_bats(stored, incoming, index_dir, key=increments.SEASON_KEY)
    return report


def _upsert_newer(stored: DataFrame, incoming: DataFrame, index_dir: str, buckets: int) -> None:
    """Store the incoming at-bats that no stored copy outdates, as recent ones or in the buckets of their games."""
    copies = copies_of(stored, incoming).checkpoint()
    incoming = increments.newest_copies(copies, incoming, VERSION_COLUMNS).checkpoint()
    held = partitions_of(copies.join(incoming, AT_BAT_KEY, "left_semi"))
    touched = partitions_of(incoming) | held
    if not touched:
        return
    in_touched = stored.where(in_partitions(touched)).count()
    if not has_recent(stored):
        others, together = None, incoming
    else:
        recent = stored.where((F.col(BUCKET_COLUMN) == RECENT) & F.col("game_pk").isNotNull())
        small, _ = maybe_broadcast(incoming.select(*AT_BAT_KEY))
        others = recent.join(small, AT_BAT_KEY, "left_anti")
        together = others.unionByName(incoming)
    if together.count() * RECENT_SHARE <= in_touched and fits_broadcast(together.select(*AT_BAT_KEY)):
        rows = together.withColumn(BUCKET_COLUMN, F.lit(RECENT))
        emptied = {p for p in held if p[1] == RECENT} - partitions_of(rows)
        replace_partitions(rows, index_dir, emptied)
        return
    if others is not None:
        settled = stored_form(others, buckets).where(in_partitions(touched)).checkpoint()
        held |= partitions_of(copies_of(stored, settled))
        incoming = incoming.unionByName(settled)
    replace_at_bats(stored, incoming, index_dir, held)


def build_index(spark: SparkSession, landing_dir: str, index_dir: str,
                quarantine_dir: str | None = None, buckets: int | None = None) -> DataFrame | None:
    """Rebuild the seasons of every landed batch; seasons absent from the input keep their files.

    See :func:`try_read_landed` for the folders it reads and what goes to ``quarantine_dir``.
    A new index deals each season's games over ``buckets`` folders.

    Returns the at-bats per season of the stored index after the build, plus the total,
    or None (and writes nothing) when nothing has been landed.
    """
    landed = try_read_landed(spark, landing_dir, quarantine_dir)
    if landed is None:
        return None
    seasons = None
    if read_copies(spark, index_dir) is not None:
        seasons = [r[0] for r in landed.select(F.year(game_date_as_date(landed)).alias("game_year")).distinct().collect()]
    write_seasons(index_landed(landed), index_dir, buckets, seasons)
    return reports.season_counts(read_seasons(spark, index_dir))


def _latest_date(spark: SparkSession, index_dir: str):
    """The mark of a stored index; None without an index or when it is empty."""
    return None if read_copies(spark, index_dir) is None else latest_stored_date(spark, index_dir)


def append_by_month(spark: SparkSession, landing_dir: str, index_dir: str) -> DataFrame | None:
    """Upsert the batches after the index's month mark; nothing happens without an index."""
    landed = try_read_landed(spark, landing_dir)
    if landed is None or read_copies(spark, index_dir) is None:
        return None
    mark = _latest_date(spark, index_dir)
    rows = increments.filter_after_month(landed, mark and f"{mark:%Y-%m}")
    return upsert_into(spark, index_dir, index_landed(rows))


def append_since(spark: SparkSession, landing_dir: str, index_dir: str, mark=None) -> DataFrame | None:
    """Upsert rows dated on or after ``mark`` (default: the index's latest date)."""
    landed = try_read_landed(spark, landing_dir)
    if landed is None or read_copies(spark, index_dir) is None:
        return None
    rows = increments.filter_since_date(landed, mark or _latest_date(spark, index_dir))
    return upsert_into(spark, index_dir, index_landed(rows))


def month_windows(spark: SparkSession, start, end) -> DataFrame:
    """Months from ``start``'s month to ``end``'s: ``source_batch``, ``month_start``, ``next_month_start``."""
    months = spark.range(1).select(F.explode(month_starts(F.lit(start).cast("date"),
                                                          F.lit(end).cast("date"))).alias("month_start"))
    return months.select(F.date_format("month_start", "yyyy-MM").alias("source_batch"), "month_start",
                         F.add_months("month_start", 1).alias("next_month_start"))


def missing_months(months: DataFrame, landed: DataFrame) -> DataFrame:
    """Calendar months with no landed batch."""
    return months.join(landed.select("source_batch").distinct(), "source_batch", "left_anti")


def land_months(feed: DataFrame, months: DataFrame, landing_dir: str, delivery: str) -> None:
    """Land the feed rows dated in ``months`` (one row per calendar month, hence broadcast)."""
    wanted = F.broadcast(months.select("source_batch"))
    write_monthly(monthly_rows(feed).join(wanted, "source_batch", "left_semi"), landing_dir, delivery, months)


def backfill(spark: SparkSession, feed: DataFrame, landing_dir: str, start, as_of, delivery: str,
             landed: DataFrame | None = None) -> None:
    """Land every month from ``start`` to ``as_of`` that has no landed batch yet.

    ``landed`` lists the batches already landed; by default those of
    ``landing_dir``.  Months whose feed has no rows stay missing and are
    tried again next time.
    """
    if landed is None:
        landed = landed_batches(spark, landing_dir)
    land_months(feed, missing_months(month_windows(spark, start, as_of), landed), landing_dir, delivery)


def refresh(spark: SparkSession, feed: DataFrame, landing_dir: str, index_dir: str, as_of,
            delivery: str) -> DataFrame | None:
    """Catch the index up: land the feed from the mark's month to ``as_of`` again, then append since the mark.

    Months from the mark on are landed again even if present, because the
    month holding the mark may have been landed before it was complete.  They
    replace what ``delivery`` landed in them before, and nothing else.
    """
    mark = _latest_date(spark, index_dir)
    if mark is None:
        return None
    land_months(feed, month_windows(spark, mark, as_of), landing_dir, delivery)
    return append_since(spark, landing_dir, index_dir, mark)
