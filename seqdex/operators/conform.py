"""Raw pitch rows -> typed, conformed pitch rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqdex.schema import BATCH_COLUMN, INDEX_COLUMNS

# Hidden column carrying each row's position in its file, used to break ties
# between pitches with the same pitch_number ("table order").
ROW_ORDER = "_row_order"
ROW_ORDER_TYPE = "struct<file:string,row:bigint>"


def game_date_as_date(df: DataFrame, name: str = "game_date") -> Column:
    """The calendar date of ``df[name]`` with no time-zone shift.

    Accepts a date, a timestamp without time zone, a timestamp (read as its
    UTC instant), ``yyyy-MM-dd`` text (anything after the tenth character is
    ignored) or nanoseconds since the epoch as a long, which is how
    nanosecond Parquet timestamps read when taken as longs.
    """
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(col)
    if isinstance(dtype, T.TimestampType):
        return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))
    if isinstance(dtype, T.StringType):
        return F.try_to_date(F.substring(F.trim(col), 1, 10), "yyyy-MM-dd")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        micros = F.floor(col / F.lit(1000))
        return F.to_date(F.to_utc_timestamp(F.timestamp_micros(micros), F.current_timezone()))
    raise TypeError(f"cannot read {name} of type {dtype.simpleString()} as a date")


def normalize_dates(df: DataFrame, name: str = "game_date") -> DataFrame:
    """Replace ``df[name]`` by its calendar date (see :func:`game_date_as_date`)."""
    return df.withColumn(name, game_date_as_date(df, name))


def conformed_column(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """One of the 34 index columns from ``df``: cast to its index type, or typed null."""
    if name not in df.columns:
        return F.lit(None).cast(dtype).alias(name)
    if name == "game_date":
        return game_date_as_date(df, name).alias(name)
    src = df.schema[name].dataType
    if src == dtype:
        return F.col(name)
    # try_cast: an out-of-range count or a NaN zone becomes null instead of
    # failing the whole job.
    return F.col(name).try_cast(dtype).alias(name)


def conform_columns(df: DataFrame, keep_row_order: bool = False,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Project raw rows onto ``source_batch`` plus the 34 index columns, in order.

    Extra raw columns are dropped, absent ones become typed nulls; the row
    count is unchanged.  ``carry`` names extra columns to pass through.
    """
    cols = [F.col(BATCH_COLUMN).cast("string").alias(BATCH_COLUMN)]
    cols += [conformed_column(df, n, t) for n, t in INDEX_COLUMNS]
    cols += [F.col(c) for c in carry]
    if keep_row_order:
        cols.append(F.col(ROW_ORDER) if ROW_ORDER in df.columns
                    else F.lit(None).cast(ROW_ORDER_TYPE).alias(ROW_ORDER))
    return df.select(*cols)


def has_at_bat_key() -> Column:
    return F.col("game_pk").isNotNull() & F.col("at_bat_number").isNotNull()


def bad_row_reason() -> Column:
    """Why a raw row cannot belong to any at-bat, or null for a good row."""
    return (F.when(F.col("game_pk").isNull(), F.lit("null_game_pk"))
            .when(F.col("at_bat_number").isNull(), F.lit("null_at_bat_number")))


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column); no row is lost or doubled."""
    good = raw.where(has_at_bat_key())
    bad = raw.where(~has_at_bat_key()).withColumn("reason", bad_row_reason())
    return good, bad


def quarantine_bad_rows(raw: DataFrame, folder: str) -> DataFrame:
    """Write rows without an at-bat key to ``folder`` with a ``reason``; return the good rows.

    The bad rows are added to their own Parquet dataset, so a build that
    continues with the returned rows never sees them and they stay available
    for inspection.
    """
    good, bad = split_bad_rows(raw)
    bad.drop(ROW_ORDER).write.mode("append").parquet(folder)
    return good


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate pitch batches by column name, keeping duplicates; a column
    missing on one side is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def label_pitch_types(df: DataFrame) -> DataFrame:
    """Add ``pitch_type_label`` next to ``pitch_type``."""
    from seqdex.functions.text import label_pitch_type

    return df.withColumn("pitch_type_label", label_pitch_type(F.col("pitch_type")))


def label_outcomes(df: DataFrame) -> DataFrame:
    """Add ``description_label`` next to ``description``."""
    from seqdex.functions.text import label_outcome

    return df.withColumn("description_label", label_outcome(F.col("description")))
