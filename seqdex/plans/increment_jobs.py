"""Jobs that keep the index current: marks, delivery filters and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.operators import atbats, increments
from seqdex.plans import tables
from seqdex.plans.reference_sql import at_bats_cte, index_cte
from seqdex.plans.upserts import upsert_into
from seqdex.schema import BATCH_COLUMN, RAW_COLUMN_NAMES
from seqdex.session import scratch_dir
from seqdex.sources.seasons import read_seasons, write_seasons


def existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bat keys already in the index."""
    return increments.existing_keys(tables.events_index(spark, data_dir, "game_date"))


EXISTING_KEYS_SQL = f"""
WITH {index_cte()}
SELECT DISTINCT game_pk, at_bat_number FROM idx
"""


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily high-water mark of the index."""
    return increments.latest_date(tables.events_index(spark, data_dir, "game_date"))


LATEST_DATE_SQL = f"""
WITH {index_cte()}
SELECT max(game_date) AS latest_date FROM idx
"""


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly high-water mark of the index."""
    return increments.latest_month(tables.events_index(spark, data_dir, "game_date"))


LATEST_MONTH_SQL = f"""
WITH {index_cte()}
SELECT strftime(max(game_date), '%Y-%m') AS latest_month FROM idx
"""


def exclude_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered rows of at-bats the index does not hold yet."""
    keys = increments.existing_keys(tables.events_index(spark, data_dir, "game_date"))
    rd = tables.raw_columns(tables.pitch_redeliveries(spark, data_dir))
    return increments.exclude_indexed(rd, keys).select(*RAW_COLUMN_NAMES)


EXCLUDE_INDEXED_SQL = f"""
WITH {index_cte()}
SELECT {', '.join('r.' + c for c in RAW_COLUMN_NAMES)} FROM pitch_redeliveries r
WHERE r.game_pk IS NOT NULL AND r.at_bat_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM idx WHERE idx.game_pk = r.game_pk AND idx.at_bat_number = r.at_bat_number)
"""


def _all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    pe = tables.raw_columns(tables.pitch_events(spark, data_dir))
    rd = tables.raw_columns(tables.pitch_redeliveries(spark, data_dir))
    return pe.unionByName(rd)


def filter_after_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows the monthly append would take: batches after the mark month."""
    mark = increments.latest_month(tables.events_index(spark, data_dir, "game_date")).first()[0]
    return increments.filter_after_month(_all_deliveries(spark, data_dir), mark).select(*RAW_COLUMN_NAMES)


FILTER_AFTER_MONTH_SQL = f"""
WITH {index_cte()},
mark AS (SELECT strftime(max(game_date), '%Y-%m') AS m FROM idx),
rows AS (SELECT * FROM pitch_events UNION ALL SELECT * FROM pitch_redeliveries)
SELECT {', '.join('rows.' + c for c in RAW_COLUMN_NAMES)} FROM rows, mark
WHERE rows.source_batch > mark.m AND CAST(rows.game_date AS DATE) > CAST(mark.m || '-01' AS DATE)
"""


def filter_since_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows the daily append would take: from the mark date on."""
    mark = increments.latest_date(tables.events_index(spark, data_dir, "game_date")).first()[0]
    return increments.filter_since_date(_all_deliveries(spark, data_dir), mark).select(*RAW_COLUMN_NAMES)


FILTER_SINCE_DATE_SQL = f"""
WITH {index_cte()},
mark AS (SELECT max(game_date) AS d FROM idx),
rows AS (SELECT * FROM pitch_events UNION ALL SELECT * FROM pitch_redeliveries)
SELECT {', '.join('rows.' + c for c in RAW_COLUMN_NAMES)} FROM rows, mark
WHERE rows.source_batch >= strftime(mark.d, '%Y-%m') AND CAST(rows.game_date AS DATE) >= mark.d
"""


def upsert_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index of ``pitch_events``, upsert the redeliveries into it, read it back."""
    folder = scratch_dir(spark, "season-index")
    write_seasons(tables.events_index(spark, data_dir), folder)
    upsert_into(spark, folder, tables.incoming_index(spark, data_dir))
    return read_seasons(spark, folder)


_INDEX_SELECT = ("game_date, game_pk, at_bat_number, batter, pitcher, inning, pitch_sequence, "
                 "pitch_sequence_hash, pitch_level_data, game_year")

_UPSERTED_SQL = f"""
upserted AS (
    SELECT {_INDEX_SELECT} FROM idx o
    WHERE NOT EXISTS (SELECT 1 FROM new_idx n WHERE n.game_year = o.game_year
                      AND n.game_pk = o.game_pk AND n.at_bat_number = o.at_bat_number)
    UNION ALL
    SELECT {_INDEX_SELECT} FROM new_idx
)"""

UPSERT_SEASONS_SQL = f"""
WITH {index_cte('pitch_events')},
{index_cte('pitch_redeliveries', prefix='new_')},
{_UPSERTED_SQL}
SELECT * FROM upserted
"""

_ALL_DELIVERIES_SQL = f"""
all_deliveries AS (
    SELECT *, {tables.EVENTS_DELIVERY} AS delivery FROM pitch_events
    UNION ALL
    SELECT *, {tables.REDELIVERY} AS delivery FROM pitch_redeliveries
)"""

REBUILD_FROM_ALL_LANDED_SQL = f"""
WITH {_ALL_DELIVERIES_SQL},
{index_cte('all_deliveries', prefix='all_', batch='source_batch, delivery')}
SELECT {_INDEX_SELECT} FROM all_idx
"""

COMPARE_UPSERT_WITH_REBUILD_SQL = f"""
WITH {index_cte('pitch_events')},
{index_cte('pitch_redeliveries', prefix='new_')},
{_UPSERTED_SQL},
{_ALL_DELIVERIES_SQL},
{index_cte('all_deliveries', prefix='all_', batch='source_batch, delivery')},
sides AS (
    SELECT coalesce(u.game_year, r.game_year) AS game_year, coalesce(u.game_pk, r.game_pk) AS game_pk,
           coalesce(u.at_bat_number, r.at_bat_number) AS at_bat_number,
           CASE WHEN r.game_pk IS NULL THEN 'upsert_only' WHEN u.game_pk IS NULL THEN 'rebuild_only'
                WHEN u.pitch_sequence_hash IS DISTINCT FROM r.pitch_sequence_hash THEN 'different' END AS side,
           u.pitch_sequence_hash AS hash_upsert, r.pitch_sequence_hash AS hash_rebuild
    FROM upserted u FULL OUTER JOIN all_idx r
      ON u.game_year = r.game_year AND u.game_pk = r.game_pk AND u.at_bat_number = r.at_bat_number
)
SELECT * FROM sides WHERE side IS NOT NULL
"""


def rebuild_from_all_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build over both deliveries; a later delivery of the same batch wins a tie."""
    pe = tables.pitch_events(spark, data_dir).withColumn("delivery", F.lit(tables.EVENTS_DELIVERY))
    rd = tables.pitch_redeliveries(spark, data_dir).withColumn("delivery", F.lit(tables.REDELIVERY))
    return atbats.build_season_index(pe.unionByName(rd), batch_cols=(BATCH_COLUMN, "delivery"))


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and unchanged at-bats of the redelivery upsert."""
    return increments.upsert_change_report(tables.events_index(spark, data_dir, "pitch_sequence_hash"),
                                           tables.incoming_index(spark, data_dir, "pitch_sequence_hash"))


UPSERT_CHANGE_REPORT_SQL = f"""
WITH {index_cte('pitch_events')},
{index_cte('pitch_redeliveries', prefix='new_')}
SELECT n.game_year, n.game_pk, n.at_bat_number,
       CASE WHEN o.pitch_sequence_hash IS NULL THEN 'new'
            WHEN o.pitch_sequence_hash <> n.pitch_sequence_hash THEN 'changed'
            ELSE 'unchanged' END AS status,
       o.pitch_sequence_hash AS old_hash, n.pitch_sequence_hash AS new_hash
FROM new_idx n LEFT JOIN idx o
  ON o.game_year = n.game_year AND o.game_pk = n.game_pk AND o.at_bat_number = n.at_bat_number
"""


def compare_upsert_with_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bats where the upserted index and a full rebuild disagree."""
    return increments.compare_indexes(upsert_seasons(spark, data_dir),
                                      rebuild_from_all_landed(spark, data_dir))


# The as-of date of the delivered tables, for the refresh job.
REFRESH_AS_OF = "2026-10-31"


def _stored_events_index(spark: SparkSession) -> str:
    return scratch_dir(spark, "season-index")


def append_by_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly append: index ``pitch_events``, land the redeliveries, upsert the batches
    after the index's month mark, and read the index back."""
    from seqdex.plans.upserts import append_by_month
    from seqdex.sources.landing import land_monthly as land_rows

    index_dir, landing = _stored_events_index(spark), scratch_dir(spark, "landing")
    write_seasons(tables.events_index(spark, data_dir), index_dir)
    land_rows(tables.pitch_redeliveries(spark, data_dir), landing, "redelivery")
    append_by_month(spark, landing, index_dir)
    return read_seasons(spark, index_dir)


def append_since_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily append: index ``pitch_events``, land the redeliveries, upsert rows dated on or
    after the index's latest date, and read the index back."""
    from seqdex.plans.upserts import append_since
    from seqdex.sources.landing import land_monthly as land_rows

    index_dir, landing = _stored_events_index(spark), scratch_dir(spark, "landing")
    write_seasons(tables.events_index(spark, data_dir), index_dir)
    land_rows(tables.pitch_redeliveries(spark, data_dir), landing, "redelivery")
    append_since(spark, landing, index_dir)
    return read_seasons(spark, index_dir)


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh: index ``pitch_events``, then land the redelivery feed from the mark's month
    through the as-of date and append since the mark; read the index back."""
    from seqdex.plans.upserts import refresh

    index_dir, landing = _stored_events_index(spark), scratch_dir(spark, "landing")
    write_seasons(tables.events_index(spark, data_dir), index_dir)
    refresh(spark, tables.pitch_redeliveries(spark, data_dir), landing, index_dir, REFRESH_AS_OF, "redelivery")
    return read_seasons(spark, index_dir)


_LANDED_REDELIVERIES_SQL = f"""
landed AS (
    SELECT strftime(game_date, '%Y-%m') AS source_batch, {', '.join(RAW_COLUMN_NAMES[1:])}
    FROM pitch_redeliveries WHERE game_date IS NOT NULL
)"""


def _appended_sql(condition: str) -> str:
    """The stored index after upserting landed redelivery rows that meet ``condition``."""
    return f"""
WITH {index_cte('pitch_events')},
{_LANDED_REDELIVERIES_SQL},
marks AS (SELECT max(game_date) AS d, strftime(max(game_date), '%Y-%m') AS m FROM idx),
taken AS (SELECT landed.* FROM landed, marks WHERE {condition}),
{index_cte('taken', prefix='new_')},
{_UPSERTED_SQL}
SELECT * FROM upserted
"""


APPEND_BY_MONTH_INDEX_SQL = _appended_sql(
    "landed.source_batch > marks.m AND CAST(landed.game_date AS DATE) > CAST(marks.m || '-01' AS DATE)")

APPEND_SINCE_INDEX_SQL = _appended_sql(
    "landed.source_batch >= marks.m AND CAST(landed.game_date AS DATE) >= marks.d")

REFRESH_INDEX_SQL = _appended_sql(
    "landed.source_batch >= marks.m AND landed.source_batch <= strftime(DATE '" + REFRESH_AS_OF + "', '%Y-%m')"
    " AND CAST(landed.game_date AS DATE) >= marks.d")


def index_new_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch at-bats of the redeliveries whose key the ``pitch_events`` index lacks."""
    return increments.index_new_at_bats(tables.pitch_redeliveries(spark, data_dir),
                                        tables.events_index(spark, data_dir, "game_date"))


INDEX_NEW_AT_BATS_SQL = f"""
WITH {index_cte('pitch_events')},
{at_bats_cte('pitch_redeliveries', prefix='new_')}
SELECT source_batch, game_date, game_pk, at_bat_number, batter, pitcher, inning,
       pitch_sequence, pitch_sequence_hash, pitch_level_data
FROM new_at_bats n
WHERE NOT EXISTS (SELECT 1 FROM idx WHERE idx.game_pk = n.game_pk AND idx.at_bat_number = n.at_bat_number)
"""


def append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: at-bats the redelivery upsert receives, adds and replaces."""
    copies = atbats.index_at_bats(tables.pitch_redeliveries(spark, data_dir), columns=["game_date"])
    return increments.append_report(tables.events_index(spark, data_dir, "game_date"), atbats.seasonal_index(copies))


APPEND_REPORT_SQL = f"""
WITH {index_cte('pitch_events')},
{at_bats_cte('pitch_redeliveries', prefix='new_')},
incoming AS (
    SELECT CAST(year(game_date) AS INTEGER) AS game_year, game_pk, at_bat_number, count(*) AS copies
    FROM new_at_bats WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT n.game_year, CAST(sum(n.copies) AS BIGINT) AS incoming_at_bats,
       count(*) - count(o.game_pk) AS new_at_bats, count(o.game_pk) AS replaced_at_bats
FROM incoming n LEFT JOIN idx o
  ON o.game_year = n.game_year AND o.game_pk = n.game_pk AND o.at_bat_number = n.at_bat_number
GROUP BY n.game_year
"""
