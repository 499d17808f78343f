"""Jobs over pitch sequences and players: runs inside at-bats, near matches, meetings, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqdex.operators import frequent_runs, meetings, prediction, reports, run_search
from seqdex.plans import tables
from seqdex.plans.reference_sql import index_cte, sequence_text_sql
from seqdex.plans.search_jobs import VALID_REQUESTS_CTE
from seqdex.session import checkpoint_base, scratch_dir
from seqdex.sources.seasons import write_sketches


def search_pitch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The at-bats that hold a stored request's sequence anywhere, with where and how often."""
    return run_search.search_pitch_runs(tables.events_index(spark, data_dir, "pitch_sequence"),
                                        tables.sequence_searches(spark, data_dir))


SEARCH_PITCH_RUNS_SQL = f"""
WITH {index_cte()}, {VALID_REQUESTS_CTE},
starts AS (
    SELECT v.search_id, i.game_pk, i.at_bat_number, unnest(list_filter(
        range(1, len(i.pitch_sequence) - len(v.pattern) + 2),
        lambda p: i.pitch_sequence[p:p + len(v.pattern) - 1] = v.pattern)) AS p
    FROM valid v JOIN idx i ON i.game_date BETWEEN v.start_date AND v.end_date
)
SELECT search_id, game_pk, at_bat_number, CAST(min(p) AS INTEGER) AS first_position, CAST(count(*) AS INTEGER) AS occurrences
FROM starts GROUP BY ALL
"""


def search_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The at-bats that have a stored request's sequence but for a few pitches."""
    return run_search.search_near_matches(tables.events_index(spark, data_dir, "pitch_sequence"),
                                          tables.sequence_searches(spark, data_dir))


def frequent_pitch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of pitches that at least one percent of a season's at-bats hold."""
    return frequent_runs.frequent_pitch_runs(tables.events_index(spark, data_dir, "pitch_sequence"))


FREQUENT_PITCH_RUNS_SQL = f"""
WITH {index_cte()},
seasons AS (SELECT game_year, count(*) AS n FROM idx GROUP BY game_year),
places AS (SELECT game_year, game_pk, at_bat_number, pitch_sequence, unnest(range(1, len(pitch_sequence) + 1)) AS a FROM idx),
runs AS (
    SELECT DISTINCT game_year, game_pk, at_bat_number, pitch_sequence[a:b] AS run
    FROM (SELECT *, unnest(range(a, len(pitch_sequence) + 1)) AS b FROM places)
),
counted AS (SELECT game_year, run, count(*) AS at_bats FROM runs GROUP BY game_year, run)
SELECT c.game_year, sha1({sequence_text_sql('c.run')}) AS run_hash, c.run, c.at_bats
FROM counted c JOIN seasons s ON s.game_year = c.game_year WHERE c.at_bats * 100 >= s.n
"""


def previous_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indexed at-bat with the previous one between its pitcher and batter."""
    checkpoint_base(spark)
    return meetings.previous_meetings(tables.events_index(spark, data_dir, "pitcher", "batter").checkpoint())


PREVIOUS_MEETINGS_SQL = f"""
WITH {index_cte()},
met AS (
    SELECT game_pk, at_bat_number, row_number() OVER w AS meeting, lag(game_pk) OVER w AS previous_game_pk,
           lag(at_bat_number) OVER w AS previous_at_bat_number, game_date - lag(game_date) OVER w AS days_since
    FROM idx WHERE pitcher IS NOT NULL AND batter IS NOT NULL
    WINDOW w AS (PARTITION BY pitcher, batter ORDER BY game_date, game_pk, at_bat_number)
)
SELECT i.game_pk, i.at_bat_number, CAST(m.meeting AS INTEGER) AS meeting, m.previous_game_pk, m.previous_at_bat_number,
       CAST(m.days_since AS INTEGER) AS days_since
FROM idx i LEFT JOIN met m ON m.game_pk = i.game_pk AND m.at_bat_number = i.at_bat_number
"""


def predict_next_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A probability for each pitch type at every pitch of the latest season, learned from the seasons before."""
    checkpoint_base(spark)
    return prediction.predict_next_pitch(tables.events_records(spark, data_dir, *prediction.RECORD_FIELDS).checkpoint())


def distinct_sequences_over_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sequences of every span of seasons, from one stored sketch per season."""
    folder = scratch_dir(spark, "sketches")
    write_sketches(reports.sequence_sketches(tables.events_index(spark, data_dir, "pitch_sequence_hash")), folder)
    return reports.distinct_over_seasons(spark.read.parquet(folder))
