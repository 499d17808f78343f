"""The command line runs a build and a search."""

import os

from seqdex.__main__ import main
from seqdex.plans import tables
from seqdex.sources.landing import land_monthly


def test_build_and_search(spark, sf001, scratch):
    landing, index, out = (os.path.join(scratch, n) for n in ("landing", "index", "out"))
    land_monthly(tables.raw_columns(tables.pitch_events(spark, sf001)), landing, "feed")
    main(["build", "--landing", landing, "--index", index])
    main(["search", "--index", index, "--players", os.path.join(sf001, "players.parquet"),
          "--types", "FF,FF", "--outcomes", "called_strike,hit_into_play",
          "--start", "2015-01-01", "--end", "2026-12-31", "--out", out])
    got = spark.read.parquet(out)
    assert got.count() > 0 and "headline" in got.columns


def test_validate_and_report(spark, sf0001, scratch, capsys):
    from seqdex.sources.seasons import write_seasons

    index, out = os.path.join(scratch, "index"), os.path.join(scratch, "broken")
    write_seasons(tables.events_index(spark, sf0001), index)
    main(["validate", "--index", index, "--out", out])
    assert spark.read.parquet(out).count() == 0
    main(["report", "--index", index])
    assert "at_bats" in capsys.readouterr().out


def test_refresh_backfill_and_batch_search(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from seqdex.sources.landing import read_landed

    landing, index, out = (os.path.join(scratch, n) for n in ("landing", "index", "answers"))
    feed = os.path.join(sf001, "pitch_redeliveries.parquet")
    early = tables.raw_columns(tables.pitch_events(spark, sf001)).where(
        F.col("game_date") < F.lit("2020-01-01").cast("timestamp_ntz"))
    land_monthly(early, landing, "feed")
    main(["build", "--landing", landing, "--index", index])
    main(["refresh", "--feed", feed, "--landing", landing, "--index", index, "--as-of", "2026-10-31", "--delivery", "feed"])
    main(["backfill", "--feed", feed, "--landing", landing, "--start", "2015-01-01", "--as-of", "2026-10-31",
          "--delivery", "feed"])
    months = {r[0] for r in read_landed(spark, landing).select("source_batch").distinct().collect()}
    assert "2026-08" in months and "2016-04" in months
    main(["batch-search", "--index", index, "--requests", os.path.join(sf001, "sequence_searches.parquet"),
          "--out", out])
    answers = spark.read.parquet(out)
    assert answers.columns == ["search_id", "game_pk", "at_bat_number", "game_date", "pitcher", "batter"]
    main(["batch-search", "--index", index, "--requests", os.path.join(sf001, "sequence_searches.parquet"),
          "--match", "inside", "--out", f"{out}-inside"])
    inside = spark.read.parquet(f"{out}-inside")
    keys = ["search_id", "game_pk", "at_bat_number"]
    assert answers.join(inside, keys, "left_anti").count() == 0 and inside.count() > answers.count()
