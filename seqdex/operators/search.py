"""Sequence search: encode requests, match them against the index, enrich matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdex.functions.calendar import month_starts
from seqdex.functions.fingerprint import literal_fingerprint, sequence_fingerprint
from seqdex.functions.text import (
    full_name, headline, headshot_url, search_link, speed_text, title_case, zone_text,
)
from seqdex.operators.joins import lookup_join, maybe_broadcast, skew_safe_join
from seqdex.schema import HISTORY_START, MAX_PATTERN_LENGTH, OUTCOMES, PITCH_CODES

# What a user who asks for nothing in particular gets: a strikeout on three fastballs.
FIRST_REQUEST = [("FF", "called_strike")] * 3

MATCH_COLUMNS = ["game_pk", "at_bat_number", "game_date", "pitcher", "batter"]


def pattern_of(pitch_types: Column, outcomes: Column) -> Column:
    """Pairs ``(pitch_types[i], outcomes[i])`` up to the shorter list; null if either is null."""
    n = F.least(F.size(pitch_types), F.size(outcomes))
    pairs = F.transform(
        F.slice(pitch_types, 1, n),
        lambda t, i: F.struct(t.alias("pitch_type"), F.get(outcomes, i).alias("description")),
    )
    return F.when(pitch_types.isNotNull() & outcomes.isNotNull(), pairs)


def _all_listed(values: Column, allowed: list[str]) -> Column:
    vocab = F.array(*[F.lit(v) for v in allowed])
    return F.forall(values, lambda x: x.isNotNull() & F.array_contains(vocab, x))


def pattern_is_valid(pitch_types: Column, outcomes: Column, strict: bool = True) -> Column:
    """Both lists present, of equal length 1..10, every token in its vocabulary exactly.

    ``strict=False`` lifts the length limit and the vocabularies, so at-bats
    with long sequences or unlisted codes can be searched too; the lists must
    still be present, non-empty and of equal length.
    """
    n = F.size(pitch_types)
    ok = pitch_types.isNotNull() & outcomes.isNotNull() & (n == F.size(outcomes)) & (n >= 1)
    if strict:
        ok = (ok & (n <= MAX_PATTERN_LENGTH)
              & _all_listed(pitch_types, PITCH_CODES) & _all_listed(outcomes, OUTCOMES))
    return F.coalesce(ok, F.lit(False))


def encode_patterns(requests: DataFrame, types_col: str = "pitch_types",
                    outcomes_col: str = "outcomes", strict: bool = True) -> DataFrame:
    """Add ``pattern``, ``pattern_hash`` and ``is_valid`` to each request row."""
    pt, oc = F.col(types_col), F.col(outcomes_col)
    return (requests
            .withColumn("pattern", pattern_of(pt, oc))
            .withColumn("pattern_hash", sequence_fingerprint(F.col("pattern")))
            .withColumn("is_valid", pattern_is_valid(pt, oc, strict)))


def request_is_valid(start: Column, end: Column) -> Column:
    """A valid pattern over a date range that starts no earlier than the history and not after its end."""
    ok = F.col("is_valid") & (start >= F.lit(HISTORY_START).cast("date")) & (start <= end)
    return F.coalesce(ok, F.lit(False))


def valid_requests(requests: DataFrame, strict: bool = True) -> DataFrame:
    enc = encode_patterns(requests, strict=strict)
    return enc.where(request_is_valid(F.col("start_date"), F.col("end_date")))


def _requested(index: DataFrame, valid: DataFrame) -> DataFrame:
    """At-bats whose fingerprint any of the encoded requests asks for."""
    wanted, _ = maybe_broadcast(valid.select(F.col("pattern_hash").alias("pitch_sequence_hash")).distinct())
    return index.join(wanted, "pitch_sequence_hash", "left_semi")


def batch_search(index: DataFrame, requests: DataFrame, strict: bool = True) -> DataFrame:
    """Every (request, at-bat) pair where the at-bat's whole sequence equals the pattern.

    The requests are exploded into the calendar months their range covers
    and joined to the index on (fingerprint, month), so an at-bat is only
    compared with requests whose range reaches its month; the range and the
    pair-by-pair sequence check are applied after the equi-join.  Before
    that, the index is cut to the fingerprints any request asks for with a
    broadcast semi-join, so the index itself is never shuffled.  ``strict``
    is passed to :func:`pattern_is_valid`.
    """
    valid = valid_requests(requests, strict)
    req = valid.select("search_id", "pattern", F.col("pattern_hash").alias("pitch_sequence_hash"),
                       "start_date", "end_date",
                       F.explode(month_starts(F.col("start_date"), F.col("end_date"))).alias("month"))
    cand = (_requested(index, valid).select(*MATCH_COLUMNS, "pitch_sequence", "pitch_sequence_hash")
            .withColumn("month", F.trunc("game_date", "MM")))
    joined = skew_safe_join(cand, req, ["pitch_sequence_hash", "month"], "inner",
                            salt_cols=["game_pk", "at_bat_number"])
    hits = joined.where((F.col("game_date") >= F.col("start_date")) & (F.col("game_date") <= F.col("end_date"))
                        & (F.col("pitch_sequence") == F.col("pattern")))
    return hits.select(F.col("search_id").cast("bigint").alias("search_id"), *MATCH_COLUMNS)


def search_match_counts(index: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: validity and number of matches (0 when none or invalid).

    At-bats are first counted per sequence and day, so thousands of requests for
    one popular pattern meet its playing days, not each of its at-bats.
    """
    valid = valid_requests(requests)
    days = (_requested(index, valid).groupBy("pitch_sequence_hash", "pitch_sequence", "game_date")
            .agg(F.count(F.lit(1)).alias("_n")))
    asked = valid.select("search_id", "start_date", "end_date", "pattern",
                         F.col("pattern_hash").alias("pitch_sequence_hash"))
    met = skew_safe_join(days, asked, ["pitch_sequence_hash"]).where(
        F.col("game_date").between(F.col("start_date"), F.col("end_date"))
        & (F.col("pitch_sequence") == F.col("pattern")))
    counts = met.groupBy("search_id").agg(F.sum("_n").alias("matches"))
    enc = encode_patterns(requests).select(
        "search_id", request_is_valid(F.col("start_date"), F.col("end_date")).alias("is_valid"))
    return (enc.join(counts, "search_id", "left")
            .select("search_id", "is_valid", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def next_pitch_report(index: DataFrame, requests: DataFrame) -> DataFrame:
    """What followed each valid request's pattern in the at-bats that begin with it, and how often.

    One row per request and continuation: the next pitch's type and outcome, or
    ``at_bat_over``.  Each at-bat is taken apart into its beginnings, those that
    no request asks for are dropped before the shuffle, and the others are
    counted per day and continuation before they meet the requests.
    """
    asked = valid_requests(requests).select("search_id", "pattern", "start_date", "end_date")
    wanted, _ = maybe_broadcast(asked.select("pattern").distinct())
    pitches = F.col("pitch_sequence")
    beginnings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(pitches), F.lit(MAX_PATTERN_LENGTH))),
        lambda n: F.struct(F.slice(pitches, F.lit(1), n).alias("pattern"), (n == F.size(pitches)).alias("at_bat_over"),
                           F.get(pitches, n).alias("_next")))
    days = (index.where(F.size(pitches) > 0).select("game_date", F.inline(beginnings))
            .join(wanted, "pattern", "left_semi")
            .groupBy("pattern", "game_date", "at_bat_over", "_next").agg(F.count(F.lit(1)).alias("_n")))
    met = skew_safe_join(days, asked, ["pattern"]).where(
        F.col("game_date").between(F.col("start_date"), F.col("end_date")))
    return (met.groupBy(F.col("search_id").cast("bigint").alias("search_id"), "at_bat_over",
                        F.col("_next.pitch_type").alias("next_pitch_type"),
                        F.col("_next.description").alias("next_description"))
            .agg(F.sum("_n").alias("at_bats")))


def filter_date_range(index: DataFrame, start, end) -> DataFrame:
    """At-bats with ``start <= game_date <= end``, both inclusive.

    The matching season range is stated as well, so a season-partitioned
    index only lists and reads the seasons in range.
    """
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    return index.where((F.col("game_year") >= F.year(start_d)) & (F.col("game_year") <= F.year(end_d))
                       & (F.col("game_date") >= start_d) & (F.col("game_date") <= end_d))


def filter_sequence(index: DataFrame, pitch_types: list[str], outcomes: list[str]) -> DataFrame:
    """At-bats whose whole sequence is exactly the given pairs, in order.

    The fingerprint is computed once as a literal, so the equality reaches
    the Parquet scan; the pair-by-pair comparison rules out hash collisions.
    No prefix, substring or wildcard matching.
    """
    pairs = list(zip(pitch_types, outcomes))
    pattern = F.array(*[F.struct(F.lit(t).cast("string").alias("pitch_type"),
                                 F.lit(o).cast("string").alias("description")) for t, o in pairs])
    return index.where((F.col("pitch_sequence_hash") == F.lit(literal_fingerprint(pairs)))
                       & (F.col("pitch_sequence") == pattern))


def search(index: DataFrame, pitch_types: list[str], outcomes: list[str], start, end) -> DataFrame:
    """At-bats with ``start <= game_date <= end`` whose whole sequence is the given pattern."""
    return filter_sequence(filter_date_range(index, start, end), pitch_types, outcomes)


def with_full_name(players: DataFrame) -> DataFrame:
    """Add ``full_name``: first name, one space, last name, exactly as stored."""
    return players.withColumn("full_name", full_name(F.col("name_first"), F.col("name_last")))


def player_names(players: DataFrame) -> DataFrame:
    """``key_mlbam``, the stored full name and its title-cased form for headlines."""
    name = full_name(F.col("name_first"), F.col("name_last"))
    return players.select("key_mlbam", name.alias("full_name"), title_case(name).alias("title_name"))


def attach_names(at_bats: DataFrame, players: DataFrame, titles: bool = False) -> DataFrame:
    """Add ``pitcher_name`` and ``batter_name``; unknown or null ids keep the row with a null name."""
    names = player_names(players)
    pcols = [F.col("key_mlbam").alias("_pid"), F.col("full_name").alias("pitcher_name")]
    bcols = [F.col("key_mlbam").alias("_bid"), F.col("full_name").alias("batter_name")]
    if titles:
        pcols.append(F.col("title_name").alias("pitcher_title"))
        bcols.append(F.col("title_name").alias("batter_title"))
    salt = [c for c in ("game_pk", "at_bat_number") if c in at_bats.columns] or None
    out = lookup_join(at_bats, names.select(*pcols), "pitcher", "_pid", salt_cols=salt)
    return lookup_join(out, names.select(*bcols), "batter", "_bid", salt_cols=salt)


def with_headshots(at_bats: DataFrame) -> DataFrame:
    return (at_bats.withColumn("pitcher_img", headshot_url(F.col("pitcher")))
            .withColumn("batter_img", headshot_url(F.col("batter"))))


def with_search_link(at_bats: DataFrame) -> DataFrame:
    return at_bats.withColumn("statcast_url", search_link(
        F.col("game_date"), F.col("pitcher"), F.col("batter"), F.col("inning")))


def with_headline(named: DataFrame) -> DataFrame:
    """Needs ``pitcher_title`` and ``batter_title`` from ``attach_names(..., titles=True)``."""
    return named.withColumn("headline", headline(
        F.col("pitcher_title"), F.col("batter_title"), F.col("game_date")))


def enrich_matches(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Names, image links, search link and headline for each match."""
    named = attach_names(matches, players, titles=True)
    out = with_headline(with_search_link(with_headshots(named)))
    return out.drop("pitcher_title", "batter_title")


def distinct_players(matches: DataFrame) -> DataFrame:
    """Distinct non-null ids found as pitcher or batter."""
    ids = matches.select(F.explode(F.array("pitcher", "batter")).alias("player_id"))
    return ids.where(F.col("player_id").isNotNull()).distinct()


def lookup_players(players: DataFrame, ids: DataFrame) -> DataFrame:
    """Register rows whose ``key_mlbam`` is among ``ids.player_id``, unchanged.

    Spark picks the join by the size the ids turn out to have.
    """
    return players.join(ids, players["key_mlbam"] == ids["player_id"], "left_semi")


def explode_pitches(at_bats: DataFrame) -> DataFrame:
    """One display row per pitch: position, pitch type, ``95.0 mph`` and ``Zone 5``."""
    rows = at_bats.select("game_pk", "at_bat_number",
                          F.posexplode("pitch_level_data").alias("_pos", "_p"))
    return rows.select(
        "game_pk", "at_bat_number", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_p.pitch_type").alias("pitch_type"),
        speed_text(F.col("_p.release_speed")).alias("speed_text"),
        zone_text(F.col("_p.zone")).alias("zone_text"))
