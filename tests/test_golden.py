"""Hand-made pitches with known fingerprints, dedupe winners and search answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqdex.operators import atbats, search
from seqdex.operators.conform import ROW_ORDER
from seqdex.schema import RAW_SCHEMA

# Invented pitches: shuffled order, a null zone, a null token, a pitcher change,
# an unknown batter, a null game_pk and an at-bat delivered in two batches.
PITCHES = [
    ("2023-09", "2023-09-30", 100, 1, 3, 11, 21, 1, "FF", "called_strike", 96.1, 5.0),
    ("2023-09", "2023-09-30", 100, 1, 1, 11, 21, 1, "FF", "called_strike", 95.0, 2.0),
    ("2023-09", "2023-09-30", 100, 1, 2, 11, 21, 1, "FF", "called_strike", 95.4, None),
    ("2024-04", "2024-04-01", 200, 1, 1, 12, 22, 1, "FF", "hit_into_play", 93.2, 5.0),
    ("2024-04", "2024-04-01", 200, 2, 2, 99, 21, 1, "CH", "hit_into_play", 84.0, 8.0),
    ("2024-04", "2024-04-01", 200, 2, 1, 99, 22, 1, None, "ball", None, None),
    ("2024-04", "2024-04-01", None, 3, 1, 12, 22, 1, "FF", "ball", 92.0, 11.0),
    ("2024-04", "2024-05-01", 300, 1, 1, 11, 22, 1, "SL", "ball", 85.5, 14.0),
    ("2024-05", "2024-05-01", 300, 1, 1, 11, 22, 1, "SL", "ball", 85.5, 14.0),
    ("2024-05", "2024-05-01", 300, 1, 2, 11, 22, 1, "FF", "hit_into_play", 94.0, 4.0),
]
# Invented register rows; id 99 is left out on purpose.
PLAYERS = [(11, "t.j.", "o'dell"), (12, "josé", "peña"), (21, "min-ho", "seo"), (22, "sam", "reed")]

EXPECTED = {
    (100, 1): (2023, 21, "3eb6be3b55ce60de9d0630e8ea7a8a3529d723d6"),
    (200, 1): (2024, 22, "ec9f75ba6497fa1472fa0aeab97d0547cd271e4a"),
    (200, 2): (2024, 22, "d08c8b8d93c1f1bc4b75dffdef351a4aa6ec6950"),
    (300, 1): (2024, 22, "d822b59aa64663bf551e18b89fac628ca3e6385f"),
}


@pytest.fixture(scope="module")
def pitches(spark):
    cols = ["source_batch", "game_date", "game_pk", "at_bat_number", "pitch_number", "batter",
            "pitcher", "inning", "pitch_type", "description", "release_speed", "zone"]
    rows = [(r[0], dt.datetime.fromisoformat(r[1])) + r[2:] for r in PITCHES]
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    schema = ", ".join(f"{c} {types[c].simpleString()}" for c in cols)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(ROW_ORDER, F.struct(F.lit("").alias("file"),
                                             F.monotonically_increasing_id().alias("row")))


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame(PLAYERS, "key_mlbam bigint, name_first string, name_last string")


def test_index_rows_and_fingerprints(pitches):
    index = atbats.build_season_index(pitches)
    got = {(r.game_pk, r.at_bat_number): (r.game_year, r.pitcher, r.pitch_sequence_hash)
           for r in index.collect()}
    assert got == EXPECTED


def test_first_pitch_and_order(pitches):
    row = atbats.build_season_index(pitches).where("game_pk = 100").first()
    assert [p.release_speed for p in row.pitch_level_data] == [95.0, 95.4, 96.1]
    assert [p.zone for p in row.pitch_level_data] == [2, None, 5]
    assert row.game_date == dt.date(2023, 9, 30)


def test_newest_batch_wins(pitches):
    at_bats = atbats.index_at_bats(pitches).where("game_pk = 300")
    assert sorted(r.source_batch for r in at_bats.collect()) == ["2024-04", "2024-05"]
    kept = atbats.build_season_index(pitches).where("game_pk = 300").first()
    assert len(kept.pitch_sequence) == 2


def test_search_headline_and_non_matches(pitches, players):
    index = atbats.build_season_index(pitches)
    hits = search.search(index, ["FF"] * 3, ["called_strike"] * 3, "2015-01-01", "2026-12-31")
    enriched = search.enrich_matches(hits, players).collect()
    assert [(r.game_pk, r.headline) for r in enriched] == [
        (100, "Min-Ho Seo vs T.J. O'Dell — September 30, 2023")]
    assert enriched[0].pitcher_img.endswith("/head_shot/21.jpg")
    assert enriched[0].statcast_url.endswith("&hfInn=1%7C&hfSea=2023%7C")
    assert search.search(index, ["FF"] * 2, ["called_strike"] * 2, "2015-01-01", "2026-12-31").count() == 0
    assert search.search(index, ["FF", "SL"], ["hit_into_play", "ball"], "2015-01-01", "2026-12-31").count() == 0


def test_unknown_batter_keeps_row(pitches, players):
    named = search.attach_names(atbats.build_season_index(pitches), players)
    row = named.where("game_pk = 200 AND at_bat_number = 2").first()
    assert row.batter_name is None and row.pitcher_name == "sam reed"


def test_marks(pitches):
    from seqdex.operators import increments

    index = atbats.build_season_index(pitches)
    assert increments.latest_date(index).first()[0] == dt.date(2024, 5, 1)
    assert increments.latest_month(index).first()[0] == "2024-05"


def test_strict_false_finds_unlisted_tokens(spark, pitches):
    index = atbats.build_season_index(pitches)
    # Invented requests: the first asks for upper-cased outcomes, which only the renamed
    # index holds and the vocabulary does not list; the second asks for eleven pitches.
    renamed = index.withColumn("pitch_sequence", F.transform(
        "pitch_sequence", lambda p: p.withField("description", F.upper(p["description"]))))
    from seqdex.functions.fingerprint import sequence_fingerprint
    renamed = renamed.withColumn("pitch_sequence_hash", sequence_fingerprint(F.col("pitch_sequence")))
    req = spark.createDataFrame(
        [(1, dt.date(2015, 1, 1), dt.date(2026, 1, 1), ["FF", "FF", "FF"], ["CALLED_STRIKE"] * 3),
         (2, dt.date(2015, 1, 1), dt.date(2026, 1, 1), ["FF"] * 11, ["ball"] * 11)],
        "search_id bigint, start_date date, end_date date, pitch_types array<string>, outcomes array<string>")
    assert search.batch_search(renamed, req).count() == 0
    loose = search.batch_search(renamed, req, strict=False).collect()
    assert [(r.search_id, r.game_pk) for r in loose] == [(1, 100)]
    enc = {r.search_id: r.is_valid for r in search.encode_patterns(req, strict=False).collect()}
    assert enc == {1: True, 2: True}


def test_next_pitch_report(spark, pitches):
    always = dt.date(2015, 1, 1), dt.date(2026, 1, 1)
    # Invented requests: a first pitch, a whole at-bat, a range without games, and an unlisted code.
    rows = [(1, *always, ["FF"], ["called_strike"]), (2, *always, ["SL"], ["ball"]),
            (3, *always, ["FF"] * 3, ["called_strike"] * 3), (4, dt.date(2020, 1, 1), dt.date(2020, 2, 1), ["SL"], ["ball"]),
            (5, *always, ["XX"], ["ball"]), (6, *always, ["FF"], ["hit_into_play"])]
    requests = spark.createDataFrame(
        rows, "search_id bigint, start_date date, end_date date, pitch_types array<string>, outcomes array<string>")
    got = {tuple(r) for r in search.next_pitch_report(atbats.build_season_index(pitches), requests).collect()}
    assert got == {(1, False, "FF", "called_strike", 1), (2, False, "FF", "hit_into_play", 1),
                   (3, True, None, None, 1), (6, True, None, None, 1)}


def test_distorted_at_bats(spark):
    from seqdex.operators.reports import distorted_at_bats

    numbers = {1: [1, 2, 2, 5, None], 2: [1, 2, 3], 3: [0], 4: [None], 5: [2]}
    index = spark.createDataFrame([(7, n, 2024, [(x,) for x in v]) for n, v in numbers.items()],
                                  "game_pk bigint, at_bat_number bigint, game_year int, pitch_level_data array<struct<pitch_number:int>>")
    assert {tuple(r)[1:] for r in distorted_at_bats(index).collect()} == {
        (1, 2024, 5, 1, 2, 1), (4, 2024, 1, 0, 0, 1), (5, 2024, 1, 0, 1, 0)}


def test_append_report(spark):
    from seqdex.operators.increments import append_report

    keys = "game_year int, game_pk bigint, at_bat_number bigint"
    stored = spark.createDataFrame([(2024, 1, 1), (2024, 1, 2), (2022, 5, 5)], keys)
    incoming = spark.createDataFrame([(2024, 1, 1), (2024, 1, 1), (2024, 2, 1), (2023, 1, 1)], keys)
    assert {tuple(r) for r in append_report(stored, incoming).collect()} == {(2024, 3, 1, 1), (2023, 1, 1, 0)}


def test_players_display_rows_and_unsearchable(pitches, players):
    from seqdex.operators.reports import unsearchable_at_bats

    index = atbats.build_season_index(pitches)
    ids = search.distinct_players(index.where("game_pk = 200"))
    assert {r[0] for r in ids.collect()} == {12, 22, 99}
    assert {r.key_mlbam for r in search.lookup_players(players, ids).collect()} == {12, 22}
    shown = search.explode_pitches(index.where("game_pk = 100")).orderBy("position").collect()
    assert [tuple(r)[2:] for r in shown] == [
        (1, "FF", "95.0 mph", "Zone 2"), (2, "FF", "95.4 mph", None), (3, "FF", "96.1 mph", "Zone 5")]
    assert [(r.game_pk, r.at_bat_number, r.reason) for r in unsearchable_at_bats(index).collect()] == [(200, 2, "null_token")]


def test_search_of_the_last_years_of_a_stored_index(spark, pitches, scratch):
    from seqdex.plans.search_jobs import search_recent
    from seqdex.sources.seasons import write_seasons

    write_seasons(atbats.build_season_index(pitches), scratch + "/index")
    request = ["FF"] * 3, ["called_strike"] * 3
    assert [r.game_pk for r in search_recent(spark, scratch + "/index", *request).collect()] == [100]
    assert search_recent(spark, scratch + "/index", *request, years=0).collect() == []


def test_alerts_come_once(spark, pitches, scratch):
    from seqdex.streaming.search_alerts import read_alerts, start_alert_stream

    inbox, alerts, checkpoint = (f"{scratch}/{n}" for n in ("inbox", "alerts", "checkpoint"))
    always = dt.date(2015, 1, 1), dt.date(2026, 1, 1)
    requests = spark.createDataFrame(
        [(1, *always, ["FF"] * 3, ["called_strike"] * 3), (2, *always, ["FF"], ["hit_into_play"]),
         (3, *always, ["SL", "FF"], ["ball", "hit_into_play"])],
        "search_id bigint, start_date date, end_date date, pitch_types array<string>, outcomes array<string>")
    answered = spark.createDataFrame([(2, 200, 1)], "search_id bigint, game_pk bigint, at_bat_number bigint")
    # The first file is delivered again after a restart.
    for wave in (["2023-09", "2024-04"], ["2023-09", "2024-05"]):
        for batch in wave:
            pitches.where(F.col("source_batch") == batch).drop(ROW_ORDER).coalesce(1).write.mode("append").parquet(inbox)
        query = start_alert_stream(spark, inbox, requests, answered, alerts, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r)[:3] for r in read_alerts(spark, alerts).collect())
    assert got == [(1, 100, 1), (3, 300, 1)]
