"""The maintenance jobs end to end on a landing folder and a stored index."""

import os

from pyspark.sql import functions as F

from seqdex.operators import atbats, increments
from seqdex.plans import tables, upserts
from seqdex.sources.landing import land_monthly, read_landed
from seqdex.sources.seasons import read_seasons
from seqdex.streaming.landing_stream import start_refresh_stream

KEY = ["game_year", "game_pk", "at_bat_number", "pitch_sequence_hash"]


def _keys(df):
    return sorted(tuple(r) for r in df.select(*KEY).collect())


def test_build_then_appends(spark, sf001, scratch):
    landing, index = os.path.join(scratch, "landing"), os.path.join(scratch, "index")
    assert upserts.append_by_month(spark, landing, index) is None
    assert upserts.append_since(spark, landing, index) is None
    pe = tables.raw_columns(tables.pitch_events(spark, sf001))
    early = pe.where(F.col("game_date") < F.lit("2025-01-01").cast("timestamp_ntz"))
    land_monthly(early, landing, "feed")
    report = upserts.build_index(spark, landing, index)
    built = read_seasons(spark, index)
    assert report.where(F.col("game_year").isNull()).first().at_bats == built.count()
    assert increments.latest_date(built).first()[0].year == 2024
    land_monthly(pe, landing, "feed")
    upserts.append_since(spark, landing, index)
    caught_up = _keys(read_seasons(spark, index))
    full = os.path.join(scratch, "full")
    upserts.build_index(spark, landing, full)
    assert caught_up == _keys(read_seasons(spark, full))


def test_refresh_lands_and_appends(spark, sf001, scratch):
    landing, index = os.path.join(scratch, "landing"), os.path.join(scratch, "index")
    feed = tables.raw_columns(tables.pitch_events(spark, sf001))
    assert upserts.refresh(spark, feed, landing, index, "2026-10-31", "feed") is None
    land_monthly(feed.where(F.col("game_date") < F.lit("2024-01-01").cast("timestamp_ntz")), landing, "feed")
    upserts.build_index(spark, landing, index)
    upserts.refresh(spark, feed, landing, index, "2026-10-31", "feed")
    assert read_landed(spark, landing).count() == feed.where(F.col("game_date").isNotNull()).count()
    full = os.path.join(scratch, "full")
    upserts.build_index(spark, landing, full)
    assert _keys(read_seasons(spark, index)) == _keys(read_seasons(spark, full))


def test_backfill_lands_only_missing_months(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    feed = tables.raw_columns(tables.pitch_redeliveries(spark, sf001))
    land_monthly(feed.where(F.col("source_batch") == "2026-08"), landing, "feed")
    before = read_landed(spark, landing).where(F.col("source_batch") == "2026-08").count()
    upserts.backfill(spark, feed, landing, "2015-01-01", "2026-10-31", "feed")
    landed = read_landed(spark, landing)
    assert landed.where(F.col("source_batch") == "2026-08").count() == before
    months = {r[0] for r in landed.select("source_batch").distinct().collect()}
    feed_months = {r[0] for r in feed.where(F.col("game_date").isNotNull())
                   .select(F.date_format("game_date", "yyyy-MM")).distinct().collect()}
    assert months == feed_months


def test_index_new_at_bats_skips_known_keys(spark, sf001):
    index = tables.events_index(spark, sf001)
    new = increments.index_new_at_bats(tables.pitch_redeliveries(spark, sf001), index)
    assert new.join(index, ["game_pk", "at_bat_number"], "left_semi").count() == 0
    assert new.count() > 0


def test_refresh_stream_upserts_each_batch(spark, sf001, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    index = os.path.join(scratch, "index")
    from seqdex.sources.seasons import write_seasons

    write_seasons(tables.events_index(spark, sf001), index)
    t = pq.read_table(os.path.join(sf001, "pitch_redeliveries.parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for b in sorted(set(t.column("source_batch").to_pylist())):
        pq.write_table(t.filter(pc.equal(t.column("source_batch"), b)), os.path.join(inbox, f"{b}.parquet"))
    q = start_refresh_stream(spark, inbox, index, os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    assert q.exception() is None
    stored = read_seasons(spark, index)
    assert stored.groupBy("game_year", "game_pk", "at_bat_number").count().where("count > 1").count() == 0
    incoming = tables.incoming_index(spark, sf001)
    assert incoming.join(stored, ["game_year", "game_pk", "at_bat_number"], "left_anti").count() == 0
    both = incoming.alias("i").join(stored.alias("s"), ["game_year", "game_pk", "at_bat_number"])
    assert both.where(F.col("i.pitch_sequence_hash") != F.col("s.pitch_sequence_hash")).count() == 0


def _check_upserted(spark, sf001, result, mark_filter):
    """Incoming at-bats taken by the job carry their incoming fingerprint; other stored
    at-bats keep theirs; no key repeats within a season."""
    stored = tables.events_index(spark, sf001).select(
        "game_year", "game_pk", "at_bat_number", F.col("pitch_sequence_hash").alias("old"))
    got = result.select("game_year", "game_pk", "at_bat_number", F.col("pitch_sequence_hash").alias("now"))
    assert got.groupBy("game_year", "game_pk", "at_bat_number").count().where("count > 1").count() == 0
    incoming = atbats.build_season_index(mark_filter(tables.pitch_redeliveries(spark, sf001)))
    inc = incoming.select("game_year", "game_pk", "at_bat_number", F.col("pitch_sequence_hash").alias("new"))
    joined = got.join(inc, ["game_year", "game_pk", "at_bat_number"], "left").join(
        stored, ["game_year", "game_pk", "at_bat_number"], "left")
    assert joined.where(F.col("new").isNotNull() & (F.col("now") != F.col("new"))).count() == 0
    assert joined.where(F.col("new").isNull() & ~F.col("now").eqNullSafe(F.col("old"))).count() == 0
    assert got.count() == stored.unionByName(inc.withColumnRenamed("new", "old")).select(
        "game_year", "game_pk", "at_bat_number").distinct().count()


def test_append_jobs(spark, sf001):
    from seqdex.plans import increment_jobs
    from seqdex.sources.landing import monthly_rows

    index = tables.events_index(spark, sf001)
    mark = increments.latest_date(index).first()[0]
    month = increments.latest_month(index).first()[0]
    landed = lambda df: monthly_rows(df)
    _check_upserted(spark, sf001, increment_jobs.append_since_index(spark, sf001),
                    lambda df: increments.filter_since_date(landed(df), mark))
    _check_upserted(spark, sf001, increment_jobs.append_by_month_index(spark, sf001),
                    lambda df: increments.filter_after_month(landed(df), month))
    _check_upserted(spark, sf001, increment_jobs.refresh_index(spark, sf001),
                    lambda df: increments.filter_since_date(landed(df), mark))


def test_nothing_landed_writes_nothing(spark, sf0001, scratch):
    from seqdex.sources.seasons import write_seasons

    landing, index = os.path.join(scratch, "landing"), os.path.join(scratch, "index")
    assert upserts.build_index(spark, landing, index) is None
    assert not os.path.exists(index)
    write_seasons(tables.events_index(spark, sf0001), index)
    assert upserts.append_since(spark, landing, index) is None
    assert upserts.append_by_month(spark, landing, index) is None


def test_deliveries_are_kept_apart(spark, sf0001, scratch):
    landing, index = os.path.join(scratch, "landing"), os.path.join(scratch, "index")
    pe, rd = tables.pitch_events(spark, sf0001), tables.pitch_redeliveries(spark, sf0001)
    for _ in range(2):
        land_monthly(pe, landing, "2026-09-01")
        land_monthly(rd, landing, "2026-10-01")
    dated = lambda df: df.where(F.col("game_date").isNotNull()).count()
    assert read_landed(spark, landing).count() == dated(pe) + dated(rd)
    # An at-bat in both deliveries of a month is taken from one of them, not joined from both.
    upserts.build_index(spark, landing, index)
    pitches = lambda df: {tuple(r)[:2]: r[2] for r in df.selectExpr(
        "game_pk", "at_bat_number", "size(pitch_level_data)").collect()}
    most = {}
    for df in (pe, rd):
        counts = df.groupBy("game_pk", "at_bat_number", "source_batch").count()
        for r in counts.collect():
            most[r[0], r[1]] = most.get((r[0], r[1]), 0) + r[3]
    both = {(r[0], r[1]) for r in pe.join(rd.select("game_pk", "at_bat_number").distinct(), ["game_pk", "at_bat_number"],
                                          "left_semi").select("game_pk", "at_bat_number").distinct().collect()}
    built = pitches(read_seasons(spark, index))
    assert both & built.keys() and all(built[k] < most[k] for k in both & built.keys())


def test_equal_pitch_numbers_keep_table_order_in_any_folder(spark, scratch):
    from seqdex.operators.atbats import build_season_index
    from seqdex.sources.pitch_files import read_pitch_table

    # Made-up pitches, all numbered 1, in four files.
    rows = spark.range(0, 12, 1, 4).selectExpr(
        "'2024-05' AS source_batch", "timestamp_ntz'2024-05-03' AS game_date", "1L AS game_pk", "1L AS at_bat_number",
        "1L AS pitch_number", "concat('T', id) AS pitch_type", "'ball' AS description")
    for n in range(3):
        folder = os.path.join(scratch, f"copy-{n}")
        rows.write.parquet(folder)
        landing = os.path.join(scratch, f"landing-{n}")
        land_monthly(read_pitch_table(spark, folder), landing, "feed")
        for path in (folder, landing):
            index = build_season_index(read_pitch_table(spark, path))
            assert [p.pitch_type for p in index.first().pitch_sequence] == [f"T{i}" for i in range(12)]


def test_refresh_and_backfill_a_folder_that_starts_with_monthly_files(spark, sf001, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from seqdex.sources.landing import landed_batches, monthly_rows

    folder, index, full = (os.path.join(scratch, n) for n in ("monthly", "index", "full"))
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf001, "pitch_events.parquet"))
    table = table.set_column(table.column_names.index("source_batch"), "source_batch", pc.strftime(table["game_date"], "%Y-%m"))
    months = sorted(set(table["source_batch"].to_pylist()) - {None})
    early = months[len(months) // 2:-2]
    for month in early:
        pq.write_table(table.filter(pc.equal(table["source_batch"], month)).drop(["source_batch"]),
                       os.path.join(folder, f"{month}.parquet"))
    feed = monthly_rows(tables.pitch_events(spark, sf001))
    upserts.build_index(spark, folder, index)
    upserts.refresh(spark, feed, folder, index, f"{months[-1]}-28", "feed")
    known = feed.where(F.col("source_batch") >= early[0])
    assert _keys(read_seasons(spark, index)) == _keys(atbats.build_season_index(known))
    upserts.backfill(spark, feed, folder, f"{months[0]}-01", f"{months[-1]}-28", "feed")
    assert sorted(r[0] for r in landed_batches(spark, folder).collect()) == months
    assert not any(os.path.exists(os.path.join(folder, f"source_batch={m}")) for m in early[:-1])
    upserts.build_index(spark, folder, full)
    assert _keys(read_seasons(spark, full)) == _keys(atbats.build_season_index(feed))


def test_build_from_monthly_files_reports_a_damaged_one(spark, sf0001, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder, index, bad = (os.path.join(scratch, n) for n in ("monthly", "index", "bad"))
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf0001, "pitch_events.parquet"))
    months = sorted(set(table["source_batch"].to_pylist()))[-3:]
    for month in months:
        pq.write_table(table.filter(pc.equal(table["source_batch"], month)).drop(["source_batch"]),
                       os.path.join(folder, f"{month}.parquet"))
    with open(os.path.join(folder, f"{months[0]}.parquet"), "wb") as f:
        f.write(b"damaged for this test")
    upserts.build_index(spark, folder, index, bad)
    assert [r.file_name for r in spark.read.parquet(f"{bad}/files").collect()] == [f"{months[0]}.parquet"]
    good = tables.pitch_events(spark, sf0001).where(F.col("source_batch").isin(months[1:]))
    assert spark.read.parquet(f"{bad}/rows").count() == good.where("game_pk IS NULL OR at_bat_number IS NULL").count()
    from seqdex.operators.atbats import build_season_index

    assert _keys(read_seasons(spark, index)) == _keys(build_season_index(good))
