"""Scans and sinks: monthly file folders, mixed schemas, dates, landing."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seqdex.operators.conform import ROW_ORDER, conform_columns, normalize_dates
from seqdex.schema import INDEX_COLUMN_NAMES, RAW_COLUMN_NAMES
from seqdex.sources.landing import land_monthly, read_landed
from seqdex.sources.pitch_files import scan_pitch_files, scan_pitch_files_tolerant
from tests.compare import norm


def _split_by_batch(sf_dir, folder, change=None):
    t = pq.read_table(os.path.join(sf_dir, "pitch_events.parquet"))
    os.makedirs(folder, exist_ok=True)
    names = sorted(set(t.column("source_batch").to_pylist()))
    for b in names:
        part = t.filter(pc.equal(t.column("source_batch"), b)).drop(["source_batch"])
        if change:
            part = change(b, part)
        pq.write_table(part, os.path.join(folder, f"{b}.parquet"))
    return t, names


def test_scan_folder_ignores_other_files(spark, sf0001, scratch):
    folder = os.path.join(scratch, "months")
    table, names = _split_by_batch(sf0001, folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    os.makedirs(os.path.join(folder, "old"))
    pq.write_table(table.slice(0, 5).drop(["source_batch"]), os.path.join(folder, "old", f"{names[0]}.parquet"))
    got = sorted((norm(r) for r in scan_pitch_files(spark, folder).select(*RAW_COLUMN_NAMES).collect()), key=repr)
    want = spark.read.parquet(os.path.join(sf0001, "pitch_events.parquet")).select(*RAW_COLUMN_NAMES)
    assert got == sorted((norm(r) for r in want.collect()), key=repr)


def test_tolerant_scan_rejects_and_widens(spark, sf001, scratch):
    folder = os.path.join(scratch, "mixed")

    def change(batch, part):
        if batch == dropped:
            return part.drop(["batter"])
        if batch == as_nanos:
            i = part.schema.get_field_index("game_date")
            return part.set_column(i, "game_date", pc.cast(part.column("game_date"), pa.timestamp("ns")))
        if batch == as_text:
            i = part.schema.get_field_index("game_date")
            return part.set_column(i, "game_date", pc.strftime(part.column("game_date"), "%Y-%m-%d"))
        if batch in as_int:
            z = part.column("zone")
            z = pc.if_else(pc.is_nan(z), pa.scalar(None, pa.float64()), z)
            return part.set_column(part.schema.get_field_index("zone"), "zone", pc.cast(z, pa.int64()))
        return part

    names = sorted(set(pq.read_table(os.path.join(sf001, "pitch_events.parquet")).column("source_batch").to_pylist()))
    dropped, as_int, as_nanos, as_text = names[1], set(names[2:4]), names[4], names[5]
    _split_by_batch(sf001, folder, change)
    # Random bytes under a Parquet name, made up for the test.
    with open(os.path.join(folder, "junk.parquet"), "wb") as fh:
        fh.write(random.Random(3).randbytes(2048))
    pitches, rejected = scan_pitch_files_tolerant(spark, folder)
    rej = {r.file_name: r.reason for r in rejected.collect()}
    assert set(rej) == {"junk.parquet", f"{dropped}.parquet"}
    assert "batter" in rej[f"{dropped}.parquet"]
    raw = spark.read.parquet(os.path.join(sf001, "pitch_events.parquet")).where(F.col("source_batch") != dropped)
    want = sorted((norm(r) for r in conform_columns(raw).collect()), key=repr)
    got = sorted((norm(r) for r in pitches.drop(ROW_ORDER).collect()), key=repr)
    assert got == want
    assert pitches.columns[:35] == ["source_batch", *INDEX_COLUMN_NAMES]


def test_dates_from_every_type(spark, scratch):
    when = dt.datetime(2024, 4, 1)
    nanos = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000_000)
    frames = [
        spark.createDataFrame([("2024-04-01",), (None,)], "game_date string"),
        spark.createDataFrame([(dt.date(2024, 4, 1),), (None,)], "game_date date"),
        spark.createDataFrame([(when,), (None,)], "game_date timestamp_ntz"),
        spark.createDataFrame([(when.replace(tzinfo=dt.timezone.utc),), (None,)], "game_date timestamp"),
        spark.createDataFrame([(nanos,), (None,)], "game_date bigint"),
    ]
    for df in frames:
        assert [r.game_date for r in normalize_dates(df).collect()] == [dt.date(2024, 4, 1), None]


def test_conform_fills_absent_and_drops_extra(spark):
    df = spark.createDataFrame([("2024-04", 1, 2, 3.0, "x")], "source_batch string, game_pk bigint, "
                               "at_bat_number bigint, zone double, unlisted string")
    out = conform_columns(df)
    assert out.columns == ["source_batch", *INDEX_COLUMN_NAMES]
    row = out.first()
    assert row.pitch_type is None and row.zone == 3 and row.game_date is None


def test_land_monthly_twice_keeps_one_copy(spark, sf0001, scratch):
    folder = os.path.join(scratch, "landed")
    rd = spark.read.parquet(os.path.join(sf0001, "pitch_redeliveries.parquet"))
    land_monthly(rd, folder, "feed")
    land_monthly(rd, folder, "feed")
    got = read_landed(spark, folder)
    assert got.columns == RAW_COLUMN_NAMES
    assert got.count() == rd.where(F.col("game_date").isNotNull()).count()
    bad = got.where(F.col("source_batch") != F.date_format("game_date", "yyyy-MM")).count()
    assert bad == 0
    months = {d for d in os.listdir(folder) if d.startswith("source_batch=")}
    assert months == {"source_batch=" + r[0] for r in got.select("source_batch").distinct().collect()}


def test_missing_index_raises_and_empty_range_does_not(spark, sf0001, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from seqdex.plans import tables
    from seqdex.sources.seasons import scan_seasons, write_seasons

    with pytest.raises(AnalysisException):
        scan_seasons(spark, os.path.join(scratch, "nothing-here"), "2020-01-01", "2020-12-31").count()
    folder = os.path.join(scratch, "index")
    write_seasons(tables.events_index(spark, sf0001), folder)
    assert scan_seasons(spark, folder, "2030-01-01", "2031-12-31").count() == 0
    dates = sorted({r.game_date for r in tables.events_index(spark, sf0001).select("game_date").collect()})
    lo, hi = dates[len(dates) // 3], dates[2 * len(dates) // 3]
    inside = scan_seasons(spark, folder, lo, hi)
    days = [r.game_date for r in inside.select("game_date").collect()]
    assert sorted(set(days)) == [d for d in dates if lo <= d <= hi]


def test_landed_batches_of_missing_folder_is_empty(spark, scratch):
    from seqdex.sources.landing import landed_batches

    assert landed_batches(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_checkpoint_folder_comes_from_the_session(spark):
    from seqdex.session import checkpoint_base, scratch_dir

    base = checkpoint_base(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first.startswith(base.rstrip("/")) and first != second


def test_empty_folder_scans_to_nothing(spark, scratch):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("no deliveries yet\n")
    assert scan_pitch_files(spark, folder).count() == 0
    pitches, rejected = scan_pitch_files_tolerant(spark, folder)
    assert pitches.count() == 0 and rejected.count() == 0
    assert pitches.columns[:35] == ["source_batch", *INDEX_COLUMN_NAMES]
