"""Jobs that land deliveries into monthly partitions and plan the month calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.functions.calendar import month_starts
from seqdex.plans import tables
from seqdex.plans.upserts import backfill, missing_months as months_without_batch, month_windows as calendar_months
from seqdex.schema import HISTORY_START, RAW_COLUMN_NAMES
from seqdex.session import scratch_dir
from seqdex.sources.landing import land_monthly as land_rows_monthly, read_landed

# The as-of date of the delivered tables: the calendar runs through its month.
DELIVERY_AS_OF = "2026-10-31"


def land_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the redeliveries under the month of their game date and read them back."""
    folder = scratch_dir(spark, "landing")
    land_rows_monthly(tables.pitch_redeliveries(spark, data_dir), folder, "redelivery")
    return read_landed(spark, folder)


LAND_MONTHLY_SQL = f"""
SELECT strftime(game_date, '%Y-%m') AS source_batch, {', '.join(RAW_COLUMN_NAMES[1:])}
FROM pitch_redeliveries WHERE game_date IS NOT NULL
"""


def land_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first delivery, then the redeliveries twice, in one folder; every dated row is there once."""
    folder = scratch_dir(spark, "landing")
    land_rows_monthly(tables.pitch_events(spark, data_dir), folder, "events")
    for _ in range(2):
        land_rows_monthly(tables.pitch_redeliveries(spark, data_dir), folder, "redelivery")
    return read_landed(spark, folder)


LAND_REPEATED_DELIVERIES_SQL = f"""
SELECT strftime(game_date, '%Y-%m') AS source_batch, {', '.join(RAW_COLUMN_NAMES[1:])}
FROM (SELECT * FROM pitch_events UNION ALL SELECT * FROM pitch_redeliveries) WHERE game_date IS NOT NULL
"""


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from the first delivered game to the last redelivered one."""
    pe = tables.pitch_events(spark, data_dir).select(F.to_date("game_date").alias("s"),
                                                     F.lit(None).cast("date").alias("e"))
    rd = tables.pitch_redeliveries(spark, data_dir).select(F.lit(None).cast("date").alias("s"),
                                                           F.to_date("game_date").alias("e"))
    bounds = pe.unionByName(rd).agg(F.min("s").alias("s"), F.max("e").alias("e"))
    months = bounds.select(F.explode(month_starts(F.col("s"), F.col("e"))).alias("month_start"))
    return months.select(F.date_format("month_start", "yyyy-MM").alias("source_batch"), "month_start",
                         F.add_months("month_start", 1).alias("next_month_start"))


MONTH_WINDOWS_SQL = """
WITH b AS (
    SELECT (SELECT CAST(min(game_date) AS DATE) FROM pitch_events) AS s,
           (SELECT CAST(max(game_date) AS DATE) FROM pitch_redeliveries) AS e
),
m AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS DATE)
           AS month_start FROM b WHERE date_trunc('month', s) <= date_trunc('month', e)
)
SELECT strftime(month_start, '%Y-%m') AS source_batch, month_start,
       CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_month_start FROM m
"""


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months of the delivery history with no monthly batch in ``pitch_events``."""
    landed = tables.pitch_events(spark, data_dir).select("source_batch")
    return months_without_batch(calendar_months(spark, HISTORY_START, DELIVERY_AS_OF), landed)


MISSING_MONTHS_SQL = f"""
WITH m AS (
    SELECT CAST(unnest(generate_series(DATE '{HISTORY_START}', DATE '{DELIVERY_AS_OF}', INTERVAL 1 MONTH)) AS DATE)
           AS month_start
)
SELECT strftime(month_start, '%Y-%m') AS source_batch, month_start,
       CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_month_start
FROM m WHERE strftime(month_start, '%Y-%m') NOT IN (SELECT DISTINCT source_batch FROM pitch_events)
"""


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land redelivered rows for every month ``pitch_events`` has no batch for; read them back."""
    folder = scratch_dir(spark, "backfill")
    landed = tables.pitch_events(spark, data_dir).select("source_batch")
    feed = tables.pitch_redeliveries(spark, data_dir)
    backfill(spark, feed, folder, HISTORY_START, DELIVERY_AS_OF, "redelivery", landed=landed)
    return read_landed(spark, folder)


BACKFILL_MONTHS_SQL = f"""
SELECT strftime(game_date, '%Y-%m') AS source_batch, {', '.join(RAW_COLUMN_NAMES[1:])}
FROM pitch_redeliveries
WHERE game_date IS NOT NULL
  AND game_date >= TIMESTAMP '{HISTORY_START}' AND game_date < TIMESTAMP '{DELIVERY_AS_OF}' + INTERVAL 1 DAY
  AND strftime(game_date, '%Y-%m') NOT IN (SELECT DISTINCT source_batch FROM pitch_events)
"""
