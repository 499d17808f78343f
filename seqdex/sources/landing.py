"""The landing folder: raw pitch rows partitioned by calendar month and delivery.

A later delivery may repeat some at-bats of a month and lack others, so each
delivery keeps its own partition; builds take an at-bat from the newest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.schema import BATCH_COLUMN, DELIVERY_COLUMN, RAW_COLUMN_NAMES, RAW_SCHEMA
from seqdex.session import is_missing
from seqdex.sources.pitch_files import holds_monthly_files, read_pitch_table, scan_pitch_files_tolerant


def month_of(col) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def monthly_rows(pitches: DataFrame) -> DataFrame:
    """Rows with a game date, their ``source_batch`` replaced by the date's month.

    Their position in the delivery, where known, is kept: it orders pitches with equal numbers.
    """
    rows = pitches.where(F.col("game_date").isNotNull())
    return rows.withColumn(BATCH_COLUMN, month_of(F.col("game_date")))


def landed_months(spark: SparkSession, folder: str, delivery: str) -> set[str]:
    """The months that ``delivery`` has a folder for; only folder names are read."""
    try:
        landed = (spark.read.schema(f"{BATCH_COLUMN} string, {DELIVERY_COLUMN} string")
                  .option("basePath", folder).parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}=*"))
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return set()
    return {r[0] for r in landed.where(F.col(DELIVERY_COLUMN) == delivery).select(BATCH_COLUMN).distinct().collect()}


def write_monthly(rows: DataFrame, folder: str, delivery: str, months: DataFrame | None = None) -> None:
    """Write rows that already carry their month, one folder partition per month and delivery.

    They replace all that this delivery landed before, or with ``months`` (one
    ``source_batch`` each) all that it landed in those months, so a game that a
    corrected delivery moves to another month isn't left in the old one.  Other deliveries
    stay.  Dynamic overwrite only replaces folders that get rows: one that
    is to become empty gets a blank row, which readers leave out.  Rows are not shuffled by
    month: a delivery is already grouped by month, and a hot month must not
    end up in one task.
    """
    spark = rows.sparkSession
    replaced = landed_months(spark, folder, delivery)
    if months is not None and replaced:
        replaced &= {r[0] for r in months.select(BATCH_COLUMN).collect()}
    if replaced:
        blank = spark.createDataFrame([(m,) for m in sorted(replaced)], f"{BATCH_COLUMN} string").coalesce(1)
        rows = rows.unionByName(blank, allowMissingColumns=True)
    (rows.withColumn(DELIVERY_COLUMN, F.lit(delivery)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, DELIVERY_COLUMN).parquet(folder))


def land_monthly(pitches: DataFrame, folder: str, delivery: str) -> None:
    """Land every dated row under the month of its game date, keeping every column.

    ``delivery`` names what is landed; landing it again replaces it.  Of two
    deliveries of an at-bat, a build
    takes the one whose name sorts last, so a date is a good name.
    """
    write_monthly(monthly_rows(pitches), folder, delivery)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rows in delivery layout: ``source_batch`` then the 52 stored columns."""
    landed = spark.read.schema(RAW_SCHEMA).parquet(folder)
    return landed.where(F.col("game_date").isNotNull()).select(*RAW_COLUMN_NAMES)


def landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``source_batch`` values already landed in ``folder`` (none if it does not exist).

    Readable files named by month count as landed, too.
    """
    monthly = holds_monthly_files(spark, folder)
    try:
        if monthly:
            landed = read_pitch_table(spark, folder, only_months=True)
        else:
            landed = spark.read.schema(RAW_SCHEMA).parquet(folder)
        landed = landed.where(F.col("game_date").isNotNull()).select(F.col(BATCH_COLUMN).cast("string"))
    except AnalysisException as e:
        if not is_missing(e):
            raise
        landed = spark.createDataFrame([], f"{BATCH_COLUMN} string")
    if monthly:
        landed = landed.union(scan_pitch_files_tolerant(spark, folder)[0].select(BATCH_COLUMN))
    return landed.distinct()
