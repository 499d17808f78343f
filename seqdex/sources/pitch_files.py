"""Reading raw pitch files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqdex.operators.conform import ROW_ORDER, ROW_ORDER_TYPE
from seqdex.schema import BATCH_COLUMN
from seqdex.session import checkpoint_base, is_missing


def row_order_column() -> Column:
    """Position of a row in its table, as (file name, row index).

    Spark numbers the files of a table in row order, and a name, unlike a path,
    stays the same when the folder is copied elsewhere.  Must be selected directly on a Parquet scan, where ``_metadata`` exists.
    """
    return F.struct(F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.row_index").alias("row")).alias(ROW_ORDER)


def read_pitch_table(spark: SparkSession, path: str, only_months: bool = False) -> DataFrame:
    """A Parquet table of raw pitch rows that already carries ``source_batch``.

    Positions stored when the rows were landed are kept.  With ``only_months``
    only its subfolders by month are read, not files beside them.
    """
    folder = path.rstrip("/")
    df = (spark.read.option("basePath", folder).parquet(f"{folder}/{BATCH_COLUMN}=*") if only_months
          else spark.read.parquet(path))
    if ROW_ORDER not in df.columns:
        return df.select("*", row_order_column())
    stored = F.coalesce(F.col(ROW_ORDER), row_order_column()).alias(ROW_ORDER)
    return df.select(*[c for c in df.columns if c != ROW_ORDER], stored)


def holds_monthly_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds files named by month (``2024-05.parquet``); no file is opened."""
    from pyspark.errors import AnalysisException

    month = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"
    try:
        spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{month}.parquet")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return False
    return True


def batch_from_file_name() -> Column:
    """``2024-05.parquet`` -> ``2024-05``."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.parquet$", 1).alias(BATCH_COLUMN)


def scan_pitch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.parquet`` file directly inside ``folder``.

    Other files and subfolders are ignored.  Each row gets ``source_batch``
    from its file name, followed by the stored columns unchanged, plus the
    hidden row-order column used to break pitch-number ties.
    """
    from pyspark.errors import AnalysisException

    from seqdex.schema import RAW_SCHEMA

    try:
        df = spark.read.parquet(f"{folder.rstrip('/')}/*.parquet")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        # No file matches: an empty delivery, in the delivery layout.
        empty = spark.createDataFrame([], RAW_SCHEMA)
        return empty.withColumn(ROW_ORDER, F.lit(None).cast(ROW_ORDER_TYPE))
    stored = [F.col(c) for c in df.columns]
    return df.select(batch_from_file_name(), *stored, row_order_column())


def _footer_reader(required: list[str]):
    """A per-partition function giving each file's schema signature, or why it cannot be loaded.

    It is built as a closure with its imports inside, so it ships to the
    Python workers by value and needs nothing from this package there.
    """
    def read_footers(batches):
        from urllib.parse import unquote, urlparse

        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for frame in batches:
            out = []
            for path in frame["path"]:
                name = path.rsplit("/", 1)[-1]
                parsed = urlparse(path)
                try:
                    if parsed.scheme in ("", "file"):
                        fs, inner = pafs.LocalFileSystem(), unquote(parsed.path)
                    else:
                        fs, inner = pafs.FileSystem.from_uri(path)
                    with fs.open_input_file(inner) as handle:
                        schema = pq.read_schema(handle)
                except Exception as exc:
                    # An unreadable footer rejects this file only, not the job.
                    out.append((path, name, None, None, f"unreadable: {type(exc).__name__}"))
                    continue
                missing = [c for c in required if c not in schema.names]
                if missing:
                    out.append((path, name, None, None, "missing required columns: " + ", ".join(missing)))
                else:
                    signature = ";".join(f"{f.name}:{f.type}" for f in schema)
                    out.append((path, name, signature, schema.serialize().to_pybytes(), None))
            yield pd.DataFrame(out, columns=["path", "file_name", "signature", "arrow_schema", "reason"])

    return read_footers


def _read_schema(serialized: bytes) -> T.StructType:
    """The Spark schema to read the kept columns of a file group with.

    Timestamps without a zone read as ``timestamp_ntz``; nanosecond
    timestamps, which Spark cannot read as timestamps, read as their raw
    longs and are turned into dates when conformed.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_type

    from seqdex.schema import INDEX_COLUMN_NAMES

    arrow = pa.ipc.read_schema(pa.py_buffer(serialized))
    fields = []
    for f in arrow:
        if f.name not in INDEX_COLUMN_NAMES:
            continue
        if pa.types.is_timestamp(f.type) and f.type.unit == "ns":
            dtype = T.LongType()
        elif pa.types.is_timestamp(f.type):
            dtype = T.TimestampType() if f.type.tz else T.TimestampNTZType()
        else:
            dtype = from_arrow_type(f.type)
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def scan_pitch_files_tolerant(spark: SparkSession, folder: str,
                              required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a folder of monthly files whose schemas may differ.

    Returns ``(pitches, rejected)``.  ``pitches`` holds ``source_batch`` and
    the 34 index columns (plus the hidden row order) of every readable file
    that has all required columns; ``rejected`` lists the other files with a
    reason.  Footers are read in Spark tasks; files are then grouped by
    schema, each group is scanned with its own schema and conformed, and the
    groups are unioned.  Each distinct schema reaches the driver once, with the
    paths to read by it.
    """
    from seqdex.operators.conform import conform_columns
    from seqdex.schema import REQUIRED_COLUMNS

    from pyspark.errors import AnalysisException

    required = list(required or REQUIRED_COLUMNS)
    try:
        listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet").select("path")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        listing = spark.createDataFrame([], "path string")
    footers = listing.mapInPandas(
        _footer_reader(required),
        "path string, file_name string, signature string, arrow_schema binary, reason string")
    checkpoint_base(spark)
    footers = footers.checkpoint()
    rejected = footers.where("reason IS NOT NULL").select("file_name", "path", "reason")
    groups = (footers.where("reason IS NULL").groupBy("signature")
              .agg(F.any_value("arrow_schema").alias("arrow_schema"), F.collect_list("path").alias("paths")).collect())
    parts = []
    for group in groups:
        df = spark.read.schema(_read_schema(bytes(group.arrow_schema))).parquet(*group.paths)
        df = df.select(batch_from_file_name(), *[F.col(c) for c in df.columns], row_order_column())
        parts.append(conform_columns(df, keep_row_order=True))
    if not parts:
        empty = spark.createDataFrame([], "source_batch string, game_pk bigint")
        return conform_columns(empty, keep_row_order=True), rejected
    pitches = parts[0]
    for p in parts[1:]:
        pitches = pitches.unionByName(p)
    return pitches, rejected
