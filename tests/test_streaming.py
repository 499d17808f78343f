"""The landing stream equals a batch landing, across a restart and a replay."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seqdex.sources.landing import read_landed
from seqdex.streaming.landing_stream import land_inbox
from tests.compare import norm


def test_stream_restart_and_replay(spark, sf001, scratch):
    t = pq.read_table(os.path.join(sf001, "pitch_redeliveries.parquet"))
    batches = sorted(set(t.column("source_batch").to_pylist()), reverse=True)
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "landed", "ckpt"))
    os.makedirs(inbox)

    def deliver(names):
        for b in names:
            pq.write_table(t.filter(pc.equal(t.column("source_batch"), b)), os.path.join(inbox, f"{b}.parquet"))

    deliver(batches[:3])
    land_inbox(spark, inbox, out, ckpt, max_files_per_trigger=2)
    first = read_landed(spark, out).count()
    deliver(batches[3:])
    land_inbox(spark, inbox, out, ckpt, max_files_per_trigger=2)
    land_inbox(spark, inbox, out, ckpt)
    got = sorted((norm(r) for r in read_landed(spark, out).collect()), key=repr)
    rd = spark.read.parquet(os.path.join(sf001, "pitch_redeliveries.parquet")).where(F.col("game_date").isNotNull())
    want = rd.withColumn("source_batch", F.date_format("game_date", "yyyy-MM"))
    assert 0 < first < len(got)
    assert got == sorted((norm(r) for r in want.collect()), key=repr)


def test_late_file_with_an_old_timestamp_lands(spark, sf0001, scratch):
    rows = pq.read_table(os.path.join(sf0001, "pitch_redeliveries.parquet")).slice(0, 40)
    rows = rows.filter(pc.is_valid(rows.column("game_date")))
    inbox, out, ckpt = (os.path.join(scratch, n) for n in ("inbox", "landed", "ckpt"))
    os.makedirs(inbox)
    pq.write_table(rows.slice(0, 20), os.path.join(inbox, "first.parquet"))
    land_inbox(spark, inbox, out, ckpt)
    late = os.path.join(inbox, "late.parquet")
    pq.write_table(rows.slice(20), late)
    month_ago = os.path.getmtime(late) - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    land_inbox(spark, inbox, out, ckpt)
    assert read_landed(spark, out).count() == rows.num_rows
