"""Jobs that conform raw rows, fold at-bats and report on the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqdex.operators import atbats, conform, reports
from seqdex.plans import tables
from seqdex.plans.reference_sql import at_bats_cte, conformed_sql_column, index_cte, pitch_rows_cte
from seqdex.schema import INDEX_COLUMNS, MAX_PATTERN_LENGTH, OUTCOMES, PITCH_CODES
from seqdex.schema import BATCH_COLUMN, INDEX_COLUMN_NAMES, RAW_COLUMN_NAMES
from seqdex.session import checkpoint_base, scratch_dir
from seqdex.sources.seasons import write_seasons

_INDEX_COLS = ", ".join(INDEX_COLUMN_NAMES[1:])


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries projected onto the batch name and the 34 index columns."""
    return conform.conform_columns(tables.pitch_events(spark, data_dir))


CONFORM_COLUMNS_SQL = f"""
SELECT source_batch, {', '.join(conformed_sql_column(n, t) + ' AS ' + n for n, t in INDEX_COLUMNS)}
FROM pitch_events
"""


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's key with its game date as a calendar date."""
    pe = tables.pitch_events(spark, data_dir)
    return conform.normalize_dates(pe).select(BATCH_COLUMN, "game_pk", "at_bat_number",
                                              "pitch_number", "game_date")


NORMALIZE_DATES_SQL = """
SELECT source_batch, game_pk, at_bat_number, pitch_number, CAST(game_date AS DATE) AS game_date
FROM pitch_events
"""


def order_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch order of every keyed row within its batch and at-bat."""
    ranked = atbats.order_pitches(tables.pitch_events(spark, data_dir))
    return ranked.select(BATCH_COLUMN, "game_pk", "at_bat_number", "pitch_number",
                         "pitch_type", "description", "pitch_order")


ORDER_PITCHES_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT source_batch, game_pk, at_bat_number, pitch_number, pitch_type, description,
       CAST(pos AS INTEGER) AS pitch_order
FROM ordered
"""


def index_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fingerprinted row per batch and at-bat of ``pitch_events``."""
    return tables.events_at_bats(spark, data_dir)


def first_pitch_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, batter, pitcher and inning of each batch's at-bat, from its first pitch."""
    return tables.events_at_bats(spark, data_dir, *atbats.FIRST_PITCH_COLUMNS).select(
        BATCH_COLUMN, "game_pk", "at_bat_number", "game_date", "batter", "pitcher", "inning")


FIRST_PITCH_ATTRIBUTES_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT source_batch, game_pk, at_bat_number, game_date, batter, pitcher, inning FROM at_bats
"""


def with_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's at-bat reduced to its ordered (pitch type, outcome) pairs."""
    return tables.events_at_bats(spark, data_dir, "pitch_sequence").select(
        BATCH_COLUMN, "game_pk", "at_bat_number", "pitch_sequence")


WITH_SEQUENCE_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT source_batch, game_pk, at_bat_number, pitch_sequence FROM at_bats
"""


def with_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's at-bat with its fingerprint text and SHA-1."""
    ab = atbats.with_fingerprint(tables.events_at_bats(spark, data_dir, "pitch_sequence"), with_text=True)
    return ab.select(BATCH_COLUMN, "game_pk", "at_bat_number", "pitch_sequence_text",
                     "pitch_sequence_hash")


WITH_FINGERPRINT_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT source_batch, game_pk, at_bat_number, pitch_sequence_text, pitch_sequence_hash FROM at_bats
"""


INDEX_AT_BATS_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT source_batch, game_date, game_pk, at_bat_number, batter, pitcher, inning,
       pitch_sequence, pitch_sequence_hash, pitch_level_data
FROM at_bats
"""


def build_season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season index of ``pitch_events``: newest copy of each at-bat, dated ones only."""
    return tables.events_index(spark, data_dir)


_INDEX_SELECT = ("game_date, game_pk, at_bat_number, batter, pitcher, inning, pitch_sequence, "
                 "pitch_sequence_hash, pitch_level_data, game_year")

BUILD_SEASON_INDEX_SQL = f"""
WITH {index_cte()}
SELECT {_INDEX_SELECT} FROM idx
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both deliveries, matched by column name, duplicates kept."""
    pe = tables.raw_columns(tables.pitch_events(spark, data_dir))
    rd = tables.raw_columns(tables.pitch_redeliveries(spark, data_dir))
    return conform.union_batches(pe, rd).select(*RAW_COLUMN_NAMES)


UNION_BATCHES_SQL = f"""
SELECT {', '.join(RAW_COLUMN_NAMES)} FROM pitch_events
UNION ALL
SELECT {', '.join(RAW_COLUMN_NAMES)} FROM pitch_redeliveries
"""


def quarantine_pitch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without an at-bat key, written to a quarantine folder with a reason and read back.

    The other rows are passed on and indexed.
    """
    folder = scratch_dir(spark, "quarantine")
    good = conform.quarantine_bad_rows(tables.pitch_events(spark, data_dir), folder)
    write_seasons(atbats.versioned_index(good), scratch_dir(spark, "season-index"))
    return spark.read.parquet(folder).select(*RAW_COLUMN_NAMES, "reason")


QUARANTINE_PITCH_ROWS_SQL = f"""
SELECT {', '.join(RAW_COLUMN_NAMES)},
       CASE WHEN game_pk IS NULL THEN 'null_game_pk' ELSE 'null_at_bat_number' END AS reason
FROM pitch_events WHERE game_pk IS NULL OR at_bat_number IS NULL
"""


def misfiled_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows in its month, on the overlap day, elsewhere, undated."""
    return reports.misfiled_rows_report(tables.raw_columns(tables.pitch_events(spark, data_dir)))


MISFILED_ROWS_REPORT_SQL = """
WITH d AS (
    SELECT source_batch, CAST(game_date AS DATE) AS day,
           CAST(source_batch || '-01' AS DATE) AS month_start FROM pitch_events
)
SELECT source_batch, count(*) AS rows,
       count(*) FILTER (WHERE date_trunc('month', day) = month_start) AS in_month,
       count(*) FILTER (WHERE day = month_start + INTERVAL 1 MONTH) AS overlap_day,
       count(*) FILTER (WHERE day IS NOT NULL AND date_trunc('month', day) <> month_start
                        AND day <> month_start + INTERVAL 1 MONTH) AS other_dates,
       count(*) FILTER (WHERE day IS NULL) AS null_dates
FROM d GROUP BY source_batch
"""


def overlapping_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bats delivered in several monthly files, whether copies differ, which one is kept."""
    return reports.overlapping_at_bats(tables.events_at_bats(spark, data_dir, "pitch_sequence_hash"))


OVERLAPPING_AT_BATS_SQL = f"""
WITH {at_bats_cte('pitch_events')}
SELECT game_pk, at_bat_number, CAST(count(*) AS INTEGER) AS n_batches,
       CAST(count(DISTINCT pitch_sequence_hash) AS INTEGER) AS n_fingerprints,
       max(source_batch) AS kept_batch
FROM at_bats GROUP BY game_pk, at_bat_number HAVING count(*) >= 2
"""


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bats per season of the index, plus the total."""
    return reports.season_counts(tables.events_index(spark, data_dir, "game_date"))


SEASON_COUNTS_SQL = f"""
WITH {index_cte()}
SELECT game_year, count(*) AS at_bats FROM idx GROUP BY game_year
UNION ALL
SELECT NULL, count(*) FROM idx
"""


def sequence_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bats per season and exact sequence."""
    return reports.sequence_frequency(tables.events_index(spark, data_dir, *atbats.SEQUENCE_COLUMNS))


SEQUENCE_FREQUENCY_SQL = f"""
WITH {index_cte()}
SELECT game_year, pitch_sequence_hash, any_value(pitch_sequence) AS pitch_sequence, count(*) AS at_bats
FROM idx GROUP BY game_year, pitch_sequence_hash
"""


def top_sequences_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's ten most frequent sequences, ties kept.

    The frequency table feeds both the ranking and the join back, so it is
    checkpointed to the shared checkpoint folder once; otherwise the index
    would be folded twice.
    """
    checkpoint_base(spark)
    frequency = reports.sequence_frequency(tables.events_index(spark, data_dir, *atbats.SEQUENCE_COLUMNS)).checkpoint(eager=True)
    return reports.top_sequences_per_season(frequency)


TOP_SEQUENCES_PER_SEASON_SQL = f"""
WITH {index_cte()},
freq AS (
    SELECT game_year, pitch_sequence_hash, any_value(pitch_sequence) AS pitch_sequence, count(*) AS at_bats
    FROM idx GROUP BY game_year, pitch_sequence_hash
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY game_year ORDER BY at_bats DESC) AS INTEGER) AS rank FROM freq
)
SELECT game_year, rank, pitch_sequence_hash, pitch_sequence, at_bats FROM ranked WHERE rank <= 10
"""


def approx_distinct_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bats and estimated distinct sequences per season."""
    return reports.approx_distinct_sequences(tables.events_index(spark, data_dir, "pitch_sequence_hash"))


def approx_top_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences holding at least 1% of their season's at-bats."""
    return reports.heavy_sequences(tables.events_index(spark, data_dir, "pitch_sequence_hash"), share=0.01)


def unsearchable_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed at-bats no valid search can find, with the reason."""
    return reports.unsearchable_at_bats(tables.events_index(spark, data_dir, "pitch_sequence"))


_CODES_SQL = ", ".join(f"'{c}'" for c in PITCH_CODES)
_OUTCOMES_SQL = ", ".join(f"'{o}'" for o in OUTCOMES)

UNSEARCHABLE_AT_BATS_SQL = f"""
WITH {index_cte()},
flags AS (
    SELECT game_pk, at_bat_number, game_year, n_pitches,
           list_bool_or(list_transform(pitch_sequence,
               lambda p: p.pitch_type IS NULL OR p.description IS NULL)) AS any_null,
           list_bool_or(list_transform(pitch_sequence,
               lambda p: p.pitch_type NOT IN ({_CODES_SQL}) OR p.description NOT IN ({_OUTCOMES_SQL}))) AS any_unlisted
    FROM idx
)
SELECT game_pk, at_bat_number, game_year, n_pitches,
       CASE WHEN n_pitches > {MAX_PATTERN_LENGTH} THEN 'too_long'
            WHEN any_null THEN 'null_token' ELSE 'unlisted_token' END AS reason
FROM flags WHERE n_pitches > {MAX_PATTERN_LENGTH} OR any_null OR any_unlisted
"""


def unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index player ids missing from the register, with their at-bat counts."""
    return reports.unknown_players(tables.events_index(spark, data_dir, "batter", "pitcher"), tables.players(spark, data_dir))


UNKNOWN_PLAYERS_SQL = f"""
WITH {index_cte()},
ids AS (
    SELECT DISTINCT game_pk, at_bat_number, unnest([pitcher, batter]) AS player_id FROM idx
)
SELECT player_id, count(*) AS at_bats FROM ids
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT key_mlbam FROM players)
GROUP BY player_id
"""


def distorted_at_bats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed at-bats whose pitch numbers repeat, leave gaps or are missing."""
    return reports.distorted_at_bats(tables.events_records(spark, data_dir, "pitch_number"))


DISTORTED_AT_BATS_SQL = f"""
WITH {index_cte()}, {pitch_rows_cte()}
SELECT p.game_pk, p.at_bat_number, i.game_year, count(*) AS n_pitches,
       count(p.pitch_number) - count(DISTINCT p.pitch_number) AS repeated,
       coalesce(max(p.pitch_number) FILTER (p.pitch_number > 0), 0)
         - count(DISTINCT p.pitch_number) FILTER (p.pitch_number > 0) AS skipped,
       count(*) - count(p.pitch_number) AS unnumbered
FROM pitch_rows p JOIN idx i ON i.game_pk = p.game_pk AND i.at_bat_number = p.at_bat_number
GROUP BY p.game_pk, p.at_bat_number, i.game_year
HAVING repeated > 0 OR skipped > 0 OR unnumbered > 0
"""
