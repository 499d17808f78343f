"""Assemble at-bats from a stream of single pitches, so that games under way can be searched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqdex.functions.fingerprint import sequence_fingerprint
from seqdex.operators.conform import has_at_bat_key
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN

LIVE_KEY = [BATCH_COLUMN, *AT_BAT_KEY]
_PITCH_FIELDS = "is_unnumbered boolean, pitch_number long, is_untyped boolean, pitch_type string, is_undescribed boolean, description string"
_STORED = f"source_batch string, game_pk long, at_bat_number long, pitches array<struct<{_PITCH_FIELDS.replace(' ', ':').replace(',:', ',')}>>, is_over boolean, micro_batch long"


def _in_order() -> Column:
    """A pitch that sorts by number, type and outcome, each with nulls last."""
    return F.struct(F.col("pitch_number").isNull().alias("is_unnumbered"), F.col("pitch_number").cast("long").alias("pitch_number"),
                    F.col("pitch_type").isNull().alias("is_untyped"), "pitch_type",
                    F.col("description").isNull().alias("is_undescribed"), "description")


def start_live_stream(pitches: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Keep the at-bats of a stream of single pitches current in ``folder``, until the stream is caught up.

    Pitches may come in any order, an at-bat's far apart.  Spark's state store holds each at-bat's
    pitches so far; every at-bat that gets one is written again, whole, to the folder of its
    micro-batch.  A micro-batch that runs again after a stop replaces its own
    folder with the same rows, so no pitch is lost or doubled.  A folder belongs to one checkpoint.

    Pitches can come late without limit, so no state expires: for long
    streams choose Spark's RocksDB state store, which keeps it on disk.
    """
    at_bats = (pitches.where(has_at_bat_key()).groupBy(*LIVE_KEY)
               .agg(F.collect_list(_in_order()).alias("pitches"), F.max(F.col("events").isNotNull()).alias("is_over")))

    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/micro_batch={number}")

    return (at_bats.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_live_at_bats(spark: SparkSession, folder: str) -> DataFrame:
    """Each at-bat as last written: number of pitches, ordered sequence, its fingerprint, and whether it is over."""
    stored = spark.read.schema(_STORED).parquet(folder)
    latest = (stored.groupBy(*LIVE_KEY)
              .agg(F.max_by(F.struct("pitches", "is_over"), "micro_batch").alias("_last")).select(*LIVE_KEY, "_last.*"))
    pairs = F.transform(F.sort_array("pitches"), lambda p: F.struct(p["pitch_type"].alias("pitch_type"),
                                                                    p["description"].alias("description")))
    return (latest.select(*LIVE_KEY, F.size("pitches").alias("pitches"), pairs.alias("pitch_sequence"), "is_over")
            .select(*LIVE_KEY, "pitches", "pitch_sequence",
                    sequence_fingerprint(F.col("pitch_sequence")).alias("pitch_sequence_hash"), "is_over"))
