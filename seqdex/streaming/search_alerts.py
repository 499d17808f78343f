"""Tell saved searches about newly delivered at-bats that match them, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqdex.operators import atbats, search
from seqdex.operators.joins import maybe_broadcast
from seqdex.schema import AT_BAT_KEY
from seqdex.streaming.landing_stream import read_inbox

ALERT_COLUMNS = ["search_id", "game_pk", "at_bat_number"]


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts so far, with the ``micro_batch`` that raised them."""
    return spark.read.schema("search_id long, game_pk long, at_bat_number long, micro_batch long").parquet(alerts_dir)


def without_known(found: DataFrame, known: DataFrame, delivered: DataFrame) -> DataFrame:
    """The (request, at-bat) pairs of ``found`` that ``known`` doesn't list.

    ``delivered`` has the keys of all at-bats in ``found``.  Known pairs stream past them
    first, so only those of delivered at-bats are shuffled and sorted, however many there are.
    """
    keys, _ = maybe_broadcast(delivered)
    # pairs compress so well that Spark would take many millions for a small table to broadcast
    of_delivered = known.select(*ALERT_COLUMNS).join(keys, AT_BAT_KEY, "left_semi").hint("merge")
    return found.join(of_delivered, ALERT_COLUMNS, "left_anti")


def start_alert_stream(spark: SparkSession, inbox: str, requests: DataFrame, answered: DataFrame, alerts_dir: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Search each delivered file of whole at-bats; runs until the inbox is caught up.

    ``answered`` lists (request, at-bat) pairs that need no alert, such as the
    matches of the index; it is read again for each micro-batch, so it should be a
    stored table.  Each micro-batch writes its own folder of ``alerts_dir`` and
    leaves out what earlier ones hold, so one that runs again after a stop
    replaces its own alerts with the same ones.  An alert is never withdrawn.
    A folder of alerts belongs to one checkpoint.
    """
    def alert(batch: DataFrame, number: int) -> None:
        at_bats = atbats.index_at_bats(batch, columns=[*search.MATCH_COLUMNS, *atbats.SEQUENCE_COLUMNS])
        found = search.batch_search(at_bats, requests).select(*ALERT_COLUMNS).distinct()
        known = answered.select(*ALERT_COLUMNS)
        if number:
            earlier = read_alerts(batch.sparkSession, alerts_dir).where(F.col("micro_batch") < number)
            known = known.union(earlier.select(*ALERT_COLUMNS))
        found = without_known(found, known, batch.select(*AT_BAT_KEY).distinct())
        found.write.mode("overwrite").parquet(f"{alerts_dir}/micro_batch={number}")

    return (read_inbox(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(alert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
