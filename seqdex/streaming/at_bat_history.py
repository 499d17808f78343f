"""Keep every delivered version of each at-bat, so that corrections can be traced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqdex.operators import atbats
from seqdex.operators.conform import ROW_ORDER
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN, DELIVERY_COLUMN
from seqdex.streaming.landing_stream import read_inbox

_STORED = f"{BATCH_COLUMN} string, {DELIVERY_COLUMN} string, game_pk long, at_bat_number long, pitch_sequence_hash string"
_VERSION = [BATCH_COLUMN, DELIVERY_COLUMN]


def write_copies(pitches: DataFrame, folder: str) -> None:
    """Fold whole-at-bat pitches and store the fingerprint of every copy, in place of what ``folder`` held.

    Copies are told apart by batch and, where the pitches have one, delivery.
    """
    versions = [c for c in _VERSION if c in pitches.columns]
    atbats.index_at_bats(pitches, versions, columns=["pitch_sequence_hash"]).write.mode("overwrite").parquet(folder)


def start_history_stream(spark: SparkSession, inbox: str, history_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the copies that files of whole at-bats bring, until the inbox is caught up.

    Each micro-batch has its own folder, which it replaces when it runs again after a stop.
    """
    def keep(batch: DataFrame, number: int) -> None:
        write_copies(batch.withColumn(DELIVERY_COLUMN, F.col(ROW_ORDER)["file"]), f"{history_dir}/part=stream-{number}")

    return (read_inbox(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(keep)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_history(pitches: DataFrame, history_dir: str) -> None:
    """Begin a history with pitches that were there before the stream; at equal batches their copies come first."""
    write_copies(pitches, f"{history_dir}/part=start")


def at_bat_versions(copies: DataFrame) -> DataFrame:
    """Turn the copies of each at-bat, ordered by batch and delivery, into numbered versions.

    Neighbouring copies with the same sequence are one version; a sequence that
    comes back after another is a new one.  Copies are few for each at-bat.
    """
    in_order = Window.partitionBy(*AT_BAT_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in _VERSION])
    changed = ~F.col("pitch_sequence_hash").eqNullSafe(F.lag("pitch_sequence_hash").over(in_order))
    numbered = (copies.withColumn("_new", changed.cast("int"))
                .withColumn("version", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    versions = numbered.groupBy(*AT_BAT_KEY, F.col("version").cast("int").alias("version")).agg(
        F.first("pitch_sequence_hash").alias("pitch_sequence_hash"), F.min(BATCH_COLUMN).alias("first_batch"),
        F.max(BATCH_COLUMN).alias("last_batch"), F.count(F.lit(1)).cast("int").alias("copies"))
    last = F.max("version").over(Window.partitionBy(*AT_BAT_KEY))
    return versions.withColumn("is_current", F.col("version") == last)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The versions of every at-bat whose copies were stored so far."""
    return at_bat_versions(spark.read.schema(_STORED).parquet(history_dir))
