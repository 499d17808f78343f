"""Shared pieces of the DuckDB statements that state what the jobs return.

They run over views named like the delivered tables and serve as
independent, row-at-a-time statements of each job's result in tests.
"""

from __future__ import annotations

from seqdex.schema import INDEX_COLUMNS


def conformed_sql_column(name: str, dtype) -> str:
    """One index column from a raw row, cast as the fold casts it."""
    if name == "game_date":
        return "CAST(game_date AS DATE)"
    if name == "zone":
        return "TRY_CAST(trunc(zone) AS INTEGER)"
    if dtype.simpleString() == "int":
        return f"CAST({name} AS INTEGER)"
    return name


def pitch_record_sql() -> str:
    """The 34-field pitch record of a raw row, as a DuckDB struct."""
    return "{" + ", ".join(f"'{n}': {conformed_sql_column(n, t)}" for n, t in INDEX_COLUMNS) + "}"


def py_token_sql(col: str) -> str:
    """Python's printing of a token (quotes and backslashes handled), ``None`` for null."""
    body = f"replace({col}, '\\', '\\\\')"
    return (f"CASE WHEN {col} IS NULL THEN 'None' "
            f"WHEN contains({col}, '''') AND NOT contains({col}, '\"') THEN '\"' || {body} || '\"' "
            f"ELSE '''' || replace({body}, '''', '\\''') || '''' END")


def at_bats_cte(table: str, batch: str = "source_batch", prefix: str = "") -> str:
    """CTEs ``ordered`` (keyed pitches with ``pos``) and ``at_bats`` (one row per batch and at-bat).

    ``prefix`` is put before every CTE name so two folds can share a statement.
    """
    p = prefix
    return f"""
{p}numbered AS (
    SELECT *, row_number() OVER () AS table_row FROM {table}
),
{p}ordered AS (
    SELECT *, row_number() OVER (PARTITION BY {batch}, game_pk, at_bat_number
                                 ORDER BY pitch_number NULLS LAST, table_row) AS pos
    FROM {p}numbered WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL
),
{p}at_bats_text AS (
    SELECT {batch}, game_pk, at_bat_number,
           CAST(max(game_date) FILTER (WHERE pos = 1) AS DATE) AS game_date,
           max(batter) FILTER (WHERE pos = 1) AS batter,
           max(pitcher) FILTER (WHERE pos = 1) AS pitcher,
           CAST(max(inning) FILTER (WHERE pos = 1) AS INTEGER) AS inning,
           CAST(count(*) AS INTEGER) AS n_pitches,
           list({{'pitch_type': pitch_type, 'description': description}} ORDER BY pos) AS pitch_sequence,
           list({pitch_record_sql()} ORDER BY pos) AS pitch_level_data,
           '(' || string_agg('(' || {py_token_sql('pitch_type')} || ', ' || {py_token_sql('description')} || ')',
                             ', ' ORDER BY pos)
               || CASE WHEN count(*) = 1 THEN ',' ELSE '' END || ')' AS pitch_sequence_text
    FROM {p}ordered GROUP BY {batch}, game_pk, at_bat_number
),
{p}at_bats AS (
    SELECT *, sha1(pitch_sequence_text) AS pitch_sequence_hash FROM {p}at_bats_text
)"""


def index_cte(table: str = "pitch_events", prefix: str = "", batch: str = "source_batch") -> str:
    """CTEs ending in ``{prefix}idx``: the season index a full build makes from ``table``.

    ``batch`` lists the batch columns, most significant first; the copy from
    the greatest batch wins.
    """
    p = prefix
    order = ", ".join(f"{c.strip()} DESC" for c in batch.split(","))
    return at_bats_cte(table, batch=batch, prefix=p) + f""",
{p}ranked_copies AS (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number ORDER BY {order}) AS copy_rank
    FROM {p}at_bats
),
{p}idx AS (
    SELECT *, CAST(year(game_date) AS INTEGER) AS game_year
    FROM {p}ranked_copies WHERE copy_rank = 1 AND game_date IS NOT NULL
)"""


def title_case_sql(col: str) -> str:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    return (f"array_to_string(list_transform(regexp_extract_all({col}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")


def sequence_text_sql(seq: str) -> str:
    """Python text of a list of (pitch_type, description) structs."""
    item = f"'(' || {py_token_sql('p.pitch_type')} || ', ' || {py_token_sql('p.description')} || ')'"
    return (f"'(' || array_to_string(list_transform({seq}, lambda p: {item}), ', ') "
            f"|| CASE WHEN len({seq}) = 1 THEN ',' ELSE '' END || ')'")


def pitch_rows_cte(index: str = "idx", prefix: str = "") -> str:
    """``{prefix}pitch_rows``: the pitches of the at-bats in ``index``, with their position."""
    return f"""
{prefix}pitch_rows AS (
    SELECT o.* FROM ordered o JOIN {index} i
      ON o.source_batch = i.source_batch AND o.game_pk = i.game_pk AND o.at_bat_number = i.at_bat_number
)"""


def display_rows_sql(rows: str) -> str:
    return f"""
SELECT game_pk, at_bat_number, CAST(pos AS INTEGER) AS position, pitch_type,
       CASE WHEN release_speed IS NULL OR isnan(release_speed) THEN NULL
            ELSE CAST(release_speed AS VARCHAR) || ' mph' END AS speed_text,
       'Zone ' || CAST(TRY_CAST(trunc(zone) AS INTEGER) AS VARCHAR) AS zone_text
FROM {rows}"""
