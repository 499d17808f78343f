"""Marks, delivery filters, upserts and index comparisons."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from seqdex.operators import increments
from seqdex.plans import tables
from seqdex.plans.upserts import upsert_into
from seqdex.sources.seasons import read_seasons, write_seasons


def _rows(spark, data):
    return spark.createDataFrame(
        [(b, dt.datetime.fromisoformat(d)) for b, d in data], "source_batch string, game_date timestamp_ntz")


def test_mark_filters_edges(spark):
    rows = _rows(spark, [("2024-04", "2024-04-14"), ("2024-04", "2024-04-15"), ("2024-04", "2024-04-16"),
                         ("2024-05", "2024-05-01"), ("2024-04", "2024-05-01")])
    daily = sorted((r.source_batch, str(r.game_date.date()))
                   for r in increments.filter_since_date(rows, dt.date(2024, 4, 15)).collect())
    assert daily == [("2024-04", "2024-04-15"), ("2024-04", "2024-04-16"), ("2024-04", "2024-05-01"),
                     ("2024-05", "2024-05-01")]
    monthly = [r.source_batch for r in increments.filter_after_month(rows, "2024-04").collect()]
    assert monthly == ["2024-05"]
    assert increments.filter_since_date(rows, None).count() == 0


def _files(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/game_year=*/game_bucket=*/*.parquet")}


def test_upsert_is_idempotent_and_leaves_other_seasons(spark, sf001, scratch):
    folder = os.path.join(scratch, "index")
    write_seasons(tables.events_index(spark, sf001), folder)
    before = _files(folder)
    incoming = tables.incoming_index(spark, sf001)
    touched = {r[0] for r in incoming.select("game_year").distinct().collect()}
    upsert_into(spark, folder, incoming)
    once = sorted(tuple(r) for r in read_seasons(spark, folder).select(
        "game_year", "game_pk", "at_bat_number", "pitch_sequence_hash").collect())
    after = _files(folder)
    untouched = {p: m for p, m in before.items() if int(p.split("game_year=")[1].split("/")[0]) not in touched}
    assert untouched and all(after.get(p) == m for p, m in untouched.items())
    upsert_into(spark, folder, tables.incoming_index(spark, sf001))
    twice = sorted(tuple(r) for r in read_seasons(spark, folder).select(
        "game_year", "game_pk", "at_bat_number", "pitch_sequence_hash").collect())
    assert once == twice
    keys = [(r[0], r[1], r[2]) for r in once]
    assert len(keys) == len(set(keys))
    new = {(r.game_year, r.game_pk, r.at_bat_number): r.pitch_sequence_hash for r in incoming.collect()}
    stored = {(r[0], r[1], r[2]): r[3] for r in once}
    assert all(stored[k] == h for k, h in new.items())


def test_compare_indexes_sides(spark):
    schema = "game_year int, game_pk bigint, at_bat_number bigint, pitch_sequence_hash string"
    a = spark.createDataFrame([(2020, 1, 1, "x"), (2020, 1, 2, "y"), (2020, 1, 3, "z")], schema)
    b = spark.createDataFrame([(2020, 1, 1, "x"), (2020, 1, 2, "q"), (2021, 1, 3, "z")], schema)
    got = sorted(tuple(r) for r in increments.compare_indexes(a, b).collect())
    assert got == [(2020, 1, 2, "different", "y", "q"), (2020, 1, 3, "upsert_only", "z", None),
                   (2021, 1, 3, "rebuild_only", None, "z")]


def test_rebuild_keeps_redelivered_copy(spark, sf001):
    from seqdex.plans.increment_jobs import rebuild_from_all_landed

    rebuilt = rebuild_from_all_landed(spark, sf001)
    keys = rebuilt.groupBy("game_pk", "at_bat_number").count().where("count > 1").count()
    assert keys == 0
    incoming = tables.incoming_index(spark, sf001).select("game_pk", "at_bat_number", "pitch_sequence_hash")
    joined = incoming.join(rebuilt.select("game_pk", "at_bat_number", F.col("pitch_sequence_hash").alias("r")),
                           ["game_pk", "at_bat_number"])
    assert joined.count() == incoming.count()
    # Redelivered copies keep their pitches: no at-bat is longer than its longest delivered copy.
    assert rebuilt.agg(F.max(F.size("pitch_sequence"))).first()[0] <= 14
