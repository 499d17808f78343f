"""Land an inbox of delivered pitch files with a checkpointed file stream.

The Parquet file sink commits every micro-batch in its own log under the
output folder, and the checkpoint records which inbox files were consumed,
so a stopped and restarted stream neither loses nor doubles rows, and
readers of the folder see only committed files.  Because readers go through
that log, a folder written by this stream should not also receive batch
landings (their files would not be listed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqdex.operators import atbats
from seqdex.plans.upserts import upsert_into
from seqdex.operators.conform import ROW_ORDER
from seqdex.schema import BATCH_COLUMN, DELIVERY_COLUMN, RAW_SCHEMA
from seqdex.sources.landing import monthly_rows
from seqdex.sources.pitch_files import row_order_column
from seqdex.sources.seasons import VERSION_COLUMNS

ANY_AGE = "36500d"


def read_inbox(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The inbox as a stream of immutable Parquet files in delivery layout.

    Each row carries its position in its file, so a fold of a micro-batch
    orders repeated pitch numbers exactly as a batch build does.  Files are read
    whatever their age, so a late delivery with an old timestamp isn't skipped.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(inbox).select("*", row_order_column())


def start_landing_stream(spark: SparkSession, inbox: str, folder: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land every dated inbox row under its month, each file as a delivery of its own;
    runs until the inbox is caught up."""
    rows = monthly_rows(read_inbox(spark, inbox, max_files_per_trigger))
    rows = rows.withColumn(DELIVERY_COLUMN, F.col(ROW_ORDER)["file"])
    return (rows.writeStream.format("parquet").partitionBy(BATCH_COLUMN, DELIVERY_COLUMN)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(folder))


def land_inbox(spark: SparkSession, inbox: str, folder: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Run the landing stream to the end of the inbox and wait for it."""
    query = start_landing_stream(spark, inbox, folder, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_refresh_stream(spark: SparkSession, inbox: str, index_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the season index current from an inbox of whole-at-bat files.

    Each micro-batch is folded and upserted with the batch and file its at-bats
    came from, and an older copy never replaces a newer one.  So files may arrive
    in any order and grouping: the index ends up as a full build of all of them makes
    it, and a replayed micro-batch leaves it unchanged.
    """
    def upsert_batch(batch: DataFrame, _epoch: int) -> None:
        copies = batch.withColumn(DELIVERY_COLUMN, F.col(ROW_ORDER)["file"])
        upsert_into(batch.sparkSession, index_dir, atbats.versioned_index(copies, VERSION_COLUMNS))

    return (read_inbox(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(upsert_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
