"""Upserts into a stored index: any order of deliveries gives a full build's index, and few folders are rewritten."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from seqdex.operators.atbats import build_season_index, versioned_index
from seqdex.plans import upserts
from seqdex.plans.upserts import build_index, upsert_into
from seqdex.sources.landing import land_monthly, landed_batches, read_landed
from seqdex.sources.seasons import latest_stored_date, read_seasons, write_seasons

SCHEMA = ("source_batch string, delivery string, game_date date, game_pk long, at_bat_number long, pitch_number long, "
          "pitch_type string, description string")
VERSION = ["source_batch", "delivery"]

# Made-up copies of at-bats: corrected, moved to another season, undated in the newest copy, tied but for the delivery.
COPIES = [
    ("2023-05", "a", "2023-05-02", 1, 1, "FF"), ("2023-06", "b", "2023-05-02", 1, 1, "SL"), ("2023-07", "a", "2023-05-02", 1, 1, "CU"),
    ("2023-05", "a", "2023-05-02", 1, 2, "FF"), ("2023-05", "b", "2023-05-02", 1, 2, "CH"),
    ("2023-12", "a", "2023-12-31", 2, 1, "FF"), ("2024-01", "b", "2024-01-01", 2, 1, "FF"),
    ("2023-05", "b", "2023-05-03", 3, 1, "SI"), ("2023-06", "c", None, 3, 1, "SI"),
    ("2024-04", "c", "2024-04-01", 4, 1, "FC"), ("2024-05", "a", None, 5, 1, "FC"), ("2024-06", "c", "2024-05-30", 5, 1, "FC"),
]
GROUPINGS = [[[0, 3, 5], [1, 4, 7], [2, 6, 8, 9, 10], [11]], [[11, 9, 8], [10, 6, 2], [7, 4, 1], [5, 3, 0]], [[2, 8, 6, 4], [0, 1, 3, 5, 7, 9, 10, 11]]]


def _rows(df, columns=("game_year", "game_pk", "at_bat_number", "game_date", "pitch_sequence_hash")):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def copies(spark):
    import datetime as dt

    rows = [(b, d, day and dt.date.fromisoformat(day), g, n, 1, t, "ball") for b, d, day, g, n, t in COPIES]
    return [spark.createDataFrame([r], SCHEMA) for r in rows]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@pytest.mark.parametrize("grouping", GROUPINGS)
def test_order_and_grouping_of_upserts_do_not_matter(spark, copies, scratch, grouping):
    index = os.path.join(scratch, "index")
    for group in grouping:
        upsert_into(spark, index, versioned_index(_union([copies[i] for i in group]), VERSION))
    upsert_into(spark, index, versioned_index(_union([copies[i] for i in grouping[0]]), VERSION))
    want = build_season_index(_union(copies), VERSION)
    assert _rows(read_seasons(spark, index)) == _rows(want)
    assert [(r[0], r[1], r[2]) for r in _rows(want)] == [(2023, 1, 1), (2023, 1, 2), (2024, 2, 1), (2024, 4, 1), (2024, 5, 1)]
    assert str(latest_stored_date(spark, index)) == "2024-05-30"


@pytest.mark.parametrize("grouping, shares", [(GROUPINGS[0], [0, 0, 99]), (GROUPINGS[2], [0])])
def test_recent_at_bats_give_the_same_index(spark, copies, scratch, monkeypatch, grouping, shares):
    index = os.path.join(scratch, "index")
    for number, group in enumerate([*grouping, grouping[0]]):
        monkeypatch.setattr(upserts, "RECENT_SHARE", shares[number % len(shares)])
        upsert_into(spark, index, versioned_index(_union([copies[i] for i in group]), VERSION))
    assert glob.glob(f"{index}/*/game_bucket=recent")
    assert _rows(read_seasons(spark, index)) == _rows(build_season_index(_union(copies), VERSION))
    assert str(latest_stored_date(spark, index)) == "2024-05-30"


def test_corrections_all_over_an_index_do_not_rewrite_it(spark, scratch):
    # Made-up games of two seasons; the corrections touch every bucket, and one moves to the other season.
    games = spark.range(800).selectExpr(
        "'2023-05' AS source_batch", "'a' AS delivery", "IF(id % 2 = 0, DATE'2023-04-01', DATE'2024-04-01') AS game_date",
        "id AS game_pk", "1L AS at_bat_number", "1L AS pitch_number", "'FF' AS pitch_type", "'ball' AS description")
    index = os.path.join(scratch, "index")
    write_seasons(versioned_index(games, VERSION), index)
    files = lambda: set(glob.glob(f"{index}/*/*of*/*.parquet"))
    before = files()
    fixed = games.where("game_pk < 60").withColumns({
        "source_batch": F.lit("2024-05"), "pitch_type": F.lit("SL"),
        "game_date": F.when(F.col("game_pk") == 2, F.lit("2024-04-02").cast("date")).otherwise(F.col("game_date"))})
    for _ in range(2):
        upsert_into(spark, index, versioned_index(fixed, VERSION))
        assert files() == before
        want = _rows(build_season_index(games.unionByName(fixed), VERSION))
        assert _rows(read_seasons(spark, index)) == want
    # A season built again leaves the others as they were.
    write_seasons(versioned_index(games.where("game_pk = 1"), VERSION), index)
    assert _rows(read_seasons(spark, index)) == [r for r in want if r[0] == 2023] + _rows(build_season_index(games.where("game_pk = 1"), VERSION))
    # At-bats without a batch replace those of their season.
    write_seasons(versioned_index(games, VERSION), index)
    upsert_into(spark, index, versioned_index(fixed, VERSION))
    upsert_into(spark, index, build_season_index(games.where("game_pk = 4"), VERSION))
    assert read_seasons(spark, index).where("pitch_sequence[0].pitch_type = 'SL'").count() == 59
    assert read_seasons(spark, index).count() == 800


def test_an_append_rewrites_only_the_buckets_of_its_games(spark, scratch):
    # Made-up games of two seasons.
    games = spark.range(400).selectExpr(
        "'2023-05' AS source_batch", "'a' AS delivery", "date_add(IF(id % 2 = 0, DATE'2023-04-01', DATE'2024-04-01'), int(id / 8)) AS game_date",
        "id AS game_pk", "1L AS at_bat_number", "1L AS pitch_number", "'FF' AS pitch_type", "'ball' AS description")
    index = os.path.join(scratch, "index")
    write_seasons(versioned_index(games, VERSION), index, buckets=64)
    files = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{index}/*/*/*.parquet")}
    before = files()
    day = games.where("game_pk IN (17, 19)").withColumns({"source_batch": F.lit("2024-05"), "pitch_type": F.lit("SL")})
    upsert_into(spark, index, versioned_index(day, VERSION))
    after = files()
    folder = lambda p: os.path.dirname(p)
    replaced = {folder(p) for p in before if p not in after}
    assert 1 <= len(replaced) <= 2 and {folder(p) for p in after} == {folder(p) for p in before}
    stored = read_seasons(spark, index)
    assert stored.count() == 400 and stored.where("pitch_sequence[0].pitch_type = 'SL'").count() == 2
    # An older copy changes nothing, and writes nothing.
    upsert_into(spark, index, versioned_index(day.withColumn("source_batch", F.lit("2020-01")), VERSION))
    assert files() == after


def test_a_season_that_loses_its_games_is_emptied(spark, copies, scratch):
    index = os.path.join(scratch, "index")
    write_seasons(versioned_index(copies[9], VERSION), index)
    upsert_into(spark, index, versioned_index(copies[9].withColumns(
        {"source_batch": F.lit("2025-01"), "game_date": F.lit("2023-04-01").cast("date")}), VERSION))
    assert _rows(read_seasons(spark, index), ["game_year", "game_pk"]) == [(2023, 4)]
    assert str(latest_stored_date(spark, index)) == "2023-04-01"
    write_seasons(versioned_index(copies[0], VERSION), index)
    assert _rows(read_seasons(spark, index), ["game_year", "game_pk"]) == [(2023, 1)]


def test_a_corrected_delivery_leaves_nothing_of_the_old_one(spark, scratch):
    # Made-up pitches; the correction moves game 1 from June to May.
    pitches = lambda day, kind: spark.createDataFrame(
        [("x", 1, 1, 1, kind), ("x", 2, 1, 1, "CH")], "source_batch string, game_pk long, at_bat_number long, pitch_number long, pitch_type string"
    ).withColumns({"game_date": F.when(F.col("game_pk") == 1, F.lit(day)).otherwise(F.lit("2024-07-01")).cast("timestamp_ntz"),
                   "description": F.lit("ball")})
    landing, index = os.path.join(scratch, "landing"), os.path.join(scratch, "index")
    land_monthly(pitches("2024-06-01", "FF"), landing, "feed")
    land_monthly(pitches("2024-06-01", "FF").where("game_pk = 2"), landing, "another")
    land_monthly(pitches("2024-05-31", "SL"), landing, "feed")
    landed = read_landed(spark, landing)
    assert sorted(tuple(r) for r in landed.select("source_batch", "game_pk", "pitch_type").collect()) == [
        ("2024-05", 1, "SL"), ("2024-07", 2, "CH"), ("2024-07", 2, "CH")]
    assert sorted(r[0] for r in landed_batches(spark, landing).collect()) == ["2024-05", "2024-07"]
    build_index(spark, landing, index)
    assert [r[0][0].pitch_type for r in read_seasons(spark, index).orderBy("game_pk").select("pitch_sequence").collect()] == ["SL", "CH"]
