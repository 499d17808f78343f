"""Run Python on text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``most`` bytes each; a larger row is a slice of its own."""
    rows = batch.num_rows
    step = max(1, min(rows, int(rows * most / max(batch.nbytes, 1))))
    for at in range(0, rows, step):
        piece = batch.slice(at, min(step, rows - at))
        if piece.num_rows > 1 and piece.nbytes > 2 * most:
            yield from pieces(piece, most)
        else:
            yield piece


def add_columns(df: DataFrame, new: str, start: Callable[[], Callable[..., Sequence]],
                inputs: Sequence[str]) -> DataFrame:
    """``df`` with the columns that DDL string ``new`` names, computed from ``inputs``.

    ``start`` runs once per task and returns the function that turns the lists
    of input values of some rows into one list or Arrow array per new column.
    An input column with the name of a new one is replaced.
    """
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = StructType([*kept, *added])
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in pieces(batch):
                made = compute(*(piece.column(c).to_pylist() for c in inputs))
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in kept), *made], schema.names)

    return df.mapInArrow(run, schema)


def text_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, named so; a null text is an empty one."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
