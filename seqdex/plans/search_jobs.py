"""Search jobs: request encoding, batch and single searches, names, links and display rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.operators import conform, search
from seqdex.operators.atbats import SEQUENCE_COLUMNS
from seqdex.plans import tables
from seqdex.plans.reference_sql import (
    display_rows_sql, index_cte, pitch_rows_cte, sequence_text_sql, title_case_sql,
)
from seqdex.schema import CODED_PITCH_LABELS, HISTORY_START, OUTCOMES, PITCH_CODES, PLAIN_PITCH_LABELS
from seqdex.session import scratch_dir
from seqdex.sources.seasons import latest_stored_date, scan_seasons, write_seasons

# The single search's request: a called strike on a four-seam fastball, then
# a four-seam fastball put in play, over the whole searchable history up to
# the index's latest game.
DEFAULT_PATTERN = [("FF", "called_strike"), ("FF", "hit_into_play")]

_CODES_SQL = ", ".join(f"'{c}'" for c in PITCH_CODES)
_OUTCOMES_SQL = ", ".join(f"'{o}'" for o in OUTCOMES)


def encode_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request as a pattern of pairs, its fingerprint and validity."""
    enc = search.encode_patterns(tables.sequence_searches(spark, data_dir))
    return enc.select("search_id", "pattern", "pattern_hash", "is_valid")


_PATTERN_SQL = ("CASE WHEN pitch_types IS NULL OR outcomes IS NULL THEN NULL ELSE "
                "list_transform(range(1, least(len(pitch_types), len(outcomes)) + 1), "
                "lambda i: {'pitch_type': pitch_types[i], 'description': outcomes[i]}) END")

ENCODE_PATTERNS_SQL = f"""
WITH enc AS (
    SELECT search_id, {_PATTERN_SQL} AS pattern, pitch_types, outcomes FROM sequence_searches
)
SELECT search_id, pattern, sha1({sequence_text_sql('pattern')}) AS pattern_hash,
       coalesce(pitch_types IS NOT NULL AND outcomes IS NOT NULL
         AND len(pitch_types) = len(outcomes) AND len(pitch_types) BETWEEN 1 AND 10
         AND list_bool_and(list_transform(pitch_types, lambda x: coalesce(x IN ({_CODES_SQL}), false)))
         AND list_bool_and(list_transform(outcomes, lambda x: coalesce(x IN ({_OUTCOMES_SQL}), false))),
         false) AS is_valid
FROM enc
"""


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored request answered at once against the index."""
    return search.batch_search(tables.events_index(spark, data_dir, *search.MATCH_COLUMNS, "pitch_sequence", "pitch_sequence_hash"),
                               tables.sequence_searches(spark, data_dir))


VALID_REQUESTS_CTE = f"""
req AS (
    SELECT search_id, start_date, end_date, pitch_types, outcomes,
           coalesce(pitch_types IS NOT NULL AND outcomes IS NOT NULL
             AND len(pitch_types) = len(outcomes) AND len(pitch_types) BETWEEN 1 AND 10
             AND list_bool_and(list_transform(pitch_types, lambda x: coalesce(x IN ({_CODES_SQL}), false)))
             AND list_bool_and(list_transform(outcomes, lambda x: coalesce(x IN ({_OUTCOMES_SQL}), false)))
             AND start_date >= DATE '{HISTORY_START}' AND start_date <= end_date, false) AS is_valid
    FROM sequence_searches
),
valid AS (
    SELECT search_id, start_date, end_date,
           list_transform(range(1, len(pitch_types) + 1),
                          lambda i: {{'pitch_type': pitch_types[i], 'description': outcomes[i]}}) AS pattern
    FROM req WHERE is_valid
),
hits AS (
    SELECT v.search_id, i.game_pk, i.at_bat_number, i.game_date, i.pitcher, i.batter
    FROM valid v JOIN idx i
      ON i.pitch_sequence = v.pattern AND i.game_date BETWEEN v.start_date AND v.end_date
)"""

BATCH_SEARCH_SQL = f"""
WITH {index_cte()}, {VALID_REQUESTS_CTE}
SELECT * FROM hits
"""


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and match count of every stored request."""
    requests = tables.sequence_searches(spark, data_dir)
    return search.search_match_counts(tables.events_index(spark, data_dir, *SEQUENCE_COLUMNS), requests)


SEARCH_MATCH_COUNTS_SQL = f"""
WITH {index_cte()}, {VALID_REQUESTS_CTE}
SELECT r.search_id, r.is_valid, count(h.search_id) AS matches
FROM req r LEFT JOIN hits h ON h.search_id = r.search_id
GROUP BY r.search_id, r.is_valid
"""


def next_pitch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pitch followed each stored request's sequence, and how often."""
    return search.next_pitch_report(tables.events_index(spark, data_dir, "pitch_sequence"),
                                    tables.sequence_searches(spark, data_dir))


NEXT_PITCH_REPORT_SQL = f"""
WITH {index_cte()}, {VALID_REQUESTS_CTE},
begun AS (
    SELECT v.search_id, len(i.pitch_sequence) = len(v.pattern) AS at_bat_over,
           i.pitch_sequence[len(v.pattern) + 1] AS follower
    FROM valid v JOIN idx i
      ON i.pitch_sequence[1:len(v.pattern)] = v.pattern AND i.game_date BETWEEN v.start_date AND v.end_date
)
SELECT search_id, at_bat_over, follower.pitch_type AS next_pitch_type, follower.description AS next_description,
       count(*) AS at_bats
FROM begun GROUP BY ALL
"""


def _searchable_index(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The index from the start of the searchable history to its latest game."""
    index = tables.events_index(spark, data_dir, *columns)
    return index.where(F.col("game_date") >= F.lit(HISTORY_START).cast("date"))


def search_matches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Index rows matching the default request (before names and links)."""
    return search.filter_sequence(_searchable_index(spark, data_dir, *columns), *zip(*DEFAULT_PATTERN))


_DEFAULT_MATCHES_SQL = f"""
mark AS (SELECT max(game_date) AS d FROM idx),
matches AS (
    SELECT idx.* FROM idx, mark
    WHERE idx.pitch_sequence = [{', '.join("{'pitch_type': '%s', 'description': '%s'}" % p for p in DEFAULT_PATTERN)}]
      AND idx.game_date BETWEEN DATE '{HISTORY_START}' AND mark.d
)"""

SEARCH_PITCH_DETAIL_SQL = f"""
WITH {index_cte()}, {_DEFAULT_MATCHES_SQL}, {pitch_rows_cte('matches')}
{display_rows_sql('pitch_rows')}
"""

DISTINCT_PLAYERS_SQL = f"""
WITH {index_cte()}, {_DEFAULT_MATCHES_SQL}
SELECT DISTINCT player_id FROM (SELECT unnest([pitcher, batter]) AS player_id FROM matches)
WHERE player_id IS NOT NULL
"""

LOOKUP_PLAYERS_SQL = f"""
WITH {index_cte()}, {_DEFAULT_MATCHES_SQL}
SELECT * FROM players WHERE key_mlbam IN (SELECT pitcher FROM matches UNION SELECT batter FROM matches)
"""


def search_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single search for ``DEFAULT_PATTERN``, enriched with names, links and headline."""
    return search.enrich_matches(search_matches(spark, data_dir), tables.players(spark, data_dir))


_ENRICHED_SQL = f"""
names AS (SELECT key_mlbam, name_first || ' ' || name_last AS n,
                 {title_case_sql("name_first || ' ' || name_last")} AS t FROM players)
SELECT m.game_date, m.game_pk, m.at_bat_number, m.batter, m.pitcher, m.inning, m.pitch_sequence,
       m.pitch_sequence_hash, m.pitch_level_data, m.game_year,
       p.n AS pitcher_name, b.n AS batter_name,
       'https://securea.mlb.com/mlb/images/players/head_shot/' || CAST(m.pitcher AS VARCHAR) || '.jpg' AS pitcher_img,
       'https://securea.mlb.com/mlb/images/players/head_shot/' || CAST(m.batter AS VARCHAR) || '.jpg' AS batter_img,
       'https://baseballsavant.mlb.com/statcast_search?player_type=pitcher&game_date_gt=' || strftime(m.game_date, '%Y-%m-%d')
       || '&game_date_lt=' || strftime(m.game_date, '%Y-%m-%d')
       || '&pitchers_lookup%5B%5D=' || CAST(m.pitcher AS VARCHAR)
       || '&batters_lookup%5B%5D=' || CAST(m.batter AS VARCHAR)
       || '&hfInn=' || CAST(m.inning AS VARCHAR) || '%7C&hfSea=' || CAST(year(m.game_date) AS VARCHAR) || '%7C'
       AS statcast_url,
       p.t || ' vs ' || b.t || ' — ' || strftime(m.game_date, '%B %d, %Y') AS headline
FROM matches m LEFT JOIN names p ON p.key_mlbam = m.pitcher LEFT JOIN names b ON b.key_mlbam = m.batter
"""

SEARCH_SEQUENCE_SQL = f"""
WITH {index_cte()}, {_DEFAULT_MATCHES_SQL}, {_ENRICHED_SQL}
"""


def search_recent(spark: SparkSession, folder: str, pitch_types: list[str], outcomes: list[str],
                  years: int = 2) -> DataFrame:
    """At-bats of a stored index with exactly this sequence, in the years up to its latest game."""
    end = latest_stored_date(spark, folder)
    start = spark.range(1).select(F.add_months(F.lit(end).cast("date"), -12 * years)).first()[0]
    return search.search(scan_seasons(spark, folder, start, end), pitch_types, outcomes, start, end)


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search a user starts with, on a stored index: :data:`seqdex.operators.search.FIRST_REQUEST`
    over the two years up to the latest game, enriched."""
    folder = scratch_dir(spark, "season-index")
    write_seasons(tables.events_index(spark, data_dir), folder)
    return search.enrich_matches(search_recent(spark, folder, *map(list, zip(*search.FIRST_REQUEST))), tables.players(spark, data_dir))


SEARCH_STORED_INDEX_SQL = f"""
WITH {index_cte()},
mark AS (SELECT max(game_date) AS d FROM idx),
matches AS (
    SELECT idx.* FROM idx, mark
    WHERE idx.pitch_sequence = [{', '.join("{'pitch_type': '%s', 'description': '%s'}" % p for p in search.FIRST_REQUEST)}]
      AND idx.game_date BETWEEN mark.d - INTERVAL 2 YEAR AND mark.d
), {_ENRICHED_SQL}
"""


def _matched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_matches(spark, data_dir, "batter", "pitcher", *SEQUENCE_COLUMNS)


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pitcher and batter ids of the single search's matches."""
    return search.distinct_players(_matched_players(spark, data_dir))


def lookup_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows of the players in the single search's matches."""
    ids = search.distinct_players(_matched_players(spark, data_dir))
    return search.lookup_players(tables.players(spark, data_dir), ids)


def search_pitch_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pitch display rows of the single search's matches."""
    return search.explode_pitches(search_matches(spark, data_dir))


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indexed at-bat with its pitcher's and batter's full names."""
    named = search.attach_names(tables.events_index(spark, data_dir, "batter", "pitcher"), tables.players(spark, data_dir))
    return named.select("game_pk", "at_bat_number", "pitcher", "batter", "pitcher_name", "batter_name")


ATTACH_NAMES_SQL = f"""
WITH {index_cte()}
SELECT i.game_pk, i.at_bat_number, i.pitcher, i.batter,
       p.name_first || ' ' || p.name_last AS pitcher_name,
       b.name_first || ' ' || b.name_last AS batter_name
FROM idx i LEFT JOIN players p ON p.key_mlbam = i.pitcher LEFT JOIN players b ON b.key_mlbam = i.batter
"""


def with_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered player's full name."""
    return search.with_full_name(tables.players(spark, data_dir)).select("key_mlbam", "full_name")


WITH_FULL_NAME_SQL = """
SELECT key_mlbam, name_first || ' ' || name_last AS full_name FROM players
"""


def with_headshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher and batter image links of every indexed at-bat."""
    return search.with_headshots(tables.events_index(spark, data_dir, "batter", "pitcher")).select(
        "game_pk", "at_bat_number", "pitcher_img", "batter_img")


WITH_HEADSHOTS_SQL = f"""
WITH {index_cte()}
SELECT game_pk, at_bat_number,
       'https://securea.mlb.com/mlb/images/players/head_shot/' || CAST(pitcher AS VARCHAR) || '.jpg' AS pitcher_img,
       'https://securea.mlb.com/mlb/images/players/head_shot/' || CAST(batter AS VARCHAR) || '.jpg' AS batter_img
FROM idx
"""


def with_search_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch-search link of every indexed at-bat."""
    return search.with_search_link(tables.events_index(spark, data_dir, "batter", "pitcher", "inning")).select(
        "game_pk", "at_bat_number", "statcast_url")


WITH_SEARCH_LINK_SQL = f"""
WITH {index_cte()}
SELECT game_pk, at_bat_number,
       'https://baseballsavant.mlb.com/statcast_search?player_type=pitcher&game_date_gt=' || strftime(game_date, '%Y-%m-%d')
       || '&game_date_lt=' || strftime(game_date, '%Y-%m-%d')
       || '&pitchers_lookup%5B%5D=' || CAST(pitcher AS VARCHAR)
       || '&batters_lookup%5B%5D=' || CAST(batter AS VARCHAR)
       || '&hfInn=' || CAST(inning AS VARCHAR) || '%7C&hfSea=' || CAST(year(game_date) AS VARCHAR) || '%7C'
       AS statcast_url
FROM idx
"""


def with_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline of every indexed at-bat: title-cased names and the long date."""
    named = search.attach_names(tables.events_index(spark, data_dir, "batter", "pitcher"), tables.players(spark, data_dir),
                                titles=True)
    return search.with_headline(named).select("game_pk", "at_bat_number", "headline")


WITH_HEADLINE_SQL = f"""
WITH {index_cte()},
names AS (SELECT key_mlbam, {title_case_sql("name_first || ' ' || name_last")} AS t FROM players)
SELECT i.game_pk, i.at_bat_number,
       p.t || ' vs ' || b.t || ' — ' || strftime(i.game_date, '%B %d, %Y') AS headline
FROM idx i LEFT JOIN names p ON p.key_mlbam = i.pitcher LEFT JOIN names b ON b.key_mlbam = i.batter
"""


def explode_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pitch display rows of every indexed at-bat."""
    return search.explode_pitches(tables.events_records(spark, data_dir, "pitch_type", "release_speed", "zone"))


EXPLODE_PITCHES_SQL = f"""
WITH {index_cte()}, {pitch_rows_cte('idx')}
{display_rows_sql('pitch_rows')}
"""


def label_pitch_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every raw pitch's type code."""
    pe = tables.pitch_events(spark, data_dir)
    return conform.label_pitch_types(pe).select("source_batch", "game_pk", "at_bat_number", "pitch_number",
                                                "pitch_type", "pitch_type_label")


_LABEL_CASES = " ".join(
    [f"WHEN '{c}' THEN '{n}'" for c, n in PLAIN_PITCH_LABELS.items()]
    + [f"WHEN '{c}' THEN '{n} ({c})'" for c, n in CODED_PITCH_LABELS.items()])

LABEL_PITCH_TYPES_SQL = f"""
SELECT source_batch, game_pk, at_bat_number, pitch_number, pitch_type,
       CASE pitch_type {_LABEL_CASES} ELSE pitch_type END AS pitch_type_label
FROM pitch_events
"""


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of every raw pitch's outcome."""
    pe = tables.pitch_events(spark, data_dir)
    return conform.label_outcomes(pe).select("source_batch", "game_pk", "at_bat_number", "pitch_number",
                                             "description", "description_label")


LABEL_OUTCOMES_SQL = f"""
SELECT source_batch, game_pk, at_bat_number, pitch_number, description,
       replace({title_case_sql('description')}, '_', ' ') AS description_label
FROM pitch_events
"""
