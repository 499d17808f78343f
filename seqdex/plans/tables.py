"""Readers for the delivered tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqdex.operators.atbats import AT_BAT_COLUMNS, build_season_index, index_at_bats
from seqdex.schema import RAW_COLUMN_NAMES
from seqdex.sources.pitch_files import read_pitch_table

# Batch rank of each delivery when both are folded together: a later
# delivery of the same month file wins over the first one.
EVENTS_DELIVERY = 0
REDELIVERY = 1


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pitch deliveries, with the hidden row-order column."""
    return read_pitch_table(spark, table_path(data_dir, "pitch_events"))


def pitch_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later downloads: re-sent at-bats and new games, with the hidden row-order column."""
    return read_pitch_table(spark, table_path(data_dir, "pitch_redeliveries"))


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "players"))


def sequence_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sequence_searches"))


def raw_columns(df: DataFrame) -> DataFrame:
    """The 53 delivery columns in delivery order (drops helper columns)."""
    return df.select(*RAW_COLUMN_NAMES)


def events_at_bats(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Per-batch at-bats folded from ``pitch_events``; with ``columns``, only those and the keys."""
    return index_at_bats(pitch_events(spark, data_dir), columns=columns or AT_BAT_COLUMNS)


def events_index(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The season index a full build makes from ``pitch_events``; with ``columns``, only those,
    the keys, the date and the season."""
    return build_season_index(pitch_events(spark, data_dir), columns=columns or AT_BAT_COLUMNS)


def events_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """That index with its pitch records only, and of these at least ``fields``."""
    return build_season_index(pitch_events(spark, data_dir), columns=["pitch_level_data"], record_fields=fields)


def incoming_index(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The at-bats an upsert of ``pitch_redeliveries`` brings, newest copy per key."""
    return build_season_index(pitch_redeliveries(spark, data_dir), columns=columns or AT_BAT_COLUMNS)
