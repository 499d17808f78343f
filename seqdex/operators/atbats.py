"""Fold pitches into at-bats and keep one row per at-bat.

The fold groups pitches by ``(source_batch, game_pk, at_bat_number)``: a
monthly file holds whole at-bats, but the same at-bat can arrive again in
another file, and merging two copies would double its pitches.  Copies are
reconciled afterwards by keeping the one from the greatest batch.

Only one shuffle is needed: rows are hash-partitioned by game, and the per-batch
grouping, the per-key dedupe and the index's buckets of games all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqdex.functions.fingerprint import (
    fingerprint_of_text, pair_text, sequence_fingerprint, sequence_text, text_from_items,
)
from seqdex.operators.conform import ROW_ORDER, ROW_ORDER_TYPE, conform_columns, has_at_bat_key
from seqdex.schema import AT_BAT_KEY, BATCH_COLUMN, INDEX_COLUMN_NAMES

INDEX_OUTPUT = ["game_date", "game_pk", "at_bat_number", "batter", "pitcher", "inning",
                "pitch_sequence", "pitch_sequence_hash", "pitch_level_data", "game_year"]


FIRST_PITCH_COLUMNS = ["game_date", "batter", "pitcher", "inning"]
SEQUENCE_COLUMNS = ["pitch_sequence", "pitch_sequence_hash"]
AT_BAT_COLUMNS = ["game_date", *AT_BAT_KEY, "batter", "pitcher", "inning", *SEQUENCE_COLUMNS, "pitch_level_data"]


def _row_order(df: DataFrame) -> Column:
    if ROW_ORDER in df.columns:
        return F.col(ROW_ORDER)
    return F.lit(None).cast(ROW_ORDER_TYPE)


def pitch_order_key(df: DataFrame, pitch_number: str = "pitch_number") -> list[Column]:
    """Sort keys for pitches of one at-bat: pitch number ascending, nulls last, then table order."""
    return [F.col(pitch_number).isNull(), F.col(pitch_number), _row_order(df)]


def order_pitches(pitches: DataFrame, batch_cols: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """Rank each keyed pitch within its batch and at-bat (``pitch_order``, 1-based)."""
    keyed = pitches.where(has_at_bat_key())
    w = Window.partitionBy(*batch_cols, *AT_BAT_KEY).orderBy(*pitch_order_key(keyed))
    return keyed.withColumn("pitch_order", F.row_number().over(w).cast("int"))


def _pitch_pairs() -> Column:
    return F.transform(
        "pitch_level_data",
        lambda p: F.struct(p["pitch_type"].alias("pitch_type"), p["description"].alias("description")),
    )


def with_sequence(at_bats: DataFrame) -> DataFrame:
    """Add ``pitch_sequence``: the ``(pitch_type, description)`` pair of every record."""
    return at_bats.withColumn("pitch_sequence", _pitch_pairs())


def with_fingerprint(at_bats: DataFrame, with_text: bool = False) -> DataFrame:
    """Add ``pitch_sequence_hash`` (and optionally ``pitch_sequence_text``) from ``pitch_sequence``."""
    out = at_bats
    if with_text:
        out = out.withColumn("pitch_sequence_text", sequence_text(F.col("pitch_sequence")))
    return out.withColumn("pitch_sequence_hash", sequence_fingerprint(F.col("pitch_sequence")))


def first_pitch_attributes(at_bats: DataFrame, columns: Sequence[str] = FIRST_PITCH_COLUMNS) -> DataFrame:
    """Take date, batter, pitcher and inning from the first record, nulls included."""
    first = F.get(F.col("pitch_level_data"), 0)
    return at_bats.withColumns({c: first[c] for c in columns})


def collect_pitches(pitches: DataFrame, batch_cols: Sequence[str] = (BATCH_COLUMN,),
                    with_pair_texts: bool = False, columns: Sequence[str] = INDEX_COLUMN_NAMES) -> DataFrame:
    """Group conformed, keyed pitches into ``pitch_level_data`` arrays in pitch order.

    ``columns`` are the fields of a record; rows with a null key are
    dropped.  Repeated rows stay, and so does a repeated pitch number.  With
    ``with_pair_texts`` each pitch's fingerprint text is computed as a row
    expression before grouping (inside generated code, instead of a lambda
    over the collected array) and returned in order as ``pair_texts``.
    """
    keyed = pitches.where(has_at_bat_key()).repartition("game_pk")
    fields = [F.struct(*pitch_order_key(keyed)).alias("o"), F.struct(*columns).alias("r")]
    if with_pair_texts:
        fields.append(pair_text(F.col("pitch_type"), F.col("description")).alias("t"))
    grouped = keyed.groupBy(*batch_cols, *AT_BAT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_entries"))
    out = [*batch_cols, *AT_BAT_KEY, F.transform("_entries", lambda e: e["r"]).alias("pitch_level_data")]
    if with_pair_texts:
        out.append(F.transform("_entries", lambda e: e["t"]).alias("pair_texts"))
    return grouped.select(*out)


def first_pitches(pitches: DataFrame, batch_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of each at-bat's first pitch, one row per batch and at-bat.

    The smallest row by pitch order is found before the shuffle, so one row per
    task and at-bat moves, not every pitch.
    """
    keyed = pitches.where(has_at_bat_key())
    first = F.min(F.struct(F.struct(*pitch_order_key(keyed)).alias("o"), *columns)).alias("_first")
    return (keyed.groupBy(*batch_cols, *AT_BAT_KEY).agg(first)
            .select(*batch_cols, *AT_BAT_KEY, *[F.col("_first")[c].alias(c) for c in columns]))


def index_at_bats(pitches: DataFrame, batch_cols: Sequence[str] = (BATCH_COLUMN,),
                  columns: Sequence[str] = AT_BAT_COLUMNS,
                  record_fields: Sequence[str] = INDEX_COLUMN_NAMES) -> DataFrame:
    """Raw pitch rows -> one fingerprinted row per batch and at-bat.

    Columns: the batch columns, ``game_date``, ``game_pk``, ``at_bat_number``,
    ``batter``, ``pitcher``, ``inning``, ``pitch_sequence``,
    ``pitch_sequence_hash`` and ``pitch_level_data``.  With ``columns``, only
    those (and the keys) are made, from only the pitch columns they need:
    Spark cannot prune the fields of collected records by itself.  Records of
    ``pitch_level_data`` hold at least ``record_fields``.
    """
    extra = [c for c in batch_cols if c != BATCH_COLUMN]
    conformed = conform_columns(pitches, keep_row_order=True, carry=extra)
    first = [c for c in FIRST_PITCH_COLUMNS if c in columns]
    paired, hashed = not set(SEQUENCE_COLUMNS).isdisjoint(columns), "pitch_sequence_hash" in columns
    if not paired and "pitch_level_data" not in columns:
        return first_pitches(conformed, batch_cols, first).select(
            *batch_cols, *[c for c in AT_BAT_COLUMNS if c in first or c in AT_BAT_KEY])
    needed = {*first, *(record_fields if "pitch_level_data" in columns else ()),
              *(("pitch_type", "description") if paired else ())}
    folded = collect_pitches(conformed, batch_cols, with_pair_texts=hashed,
                             columns=[c for c in INDEX_COLUMN_NAMES if c in needed])
    at_bats = first_pitch_attributes(folded, first)
    if paired:
        at_bats = with_sequence(at_bats)
    if hashed:
        at_bats = at_bats.withColumn("pitch_sequence_hash",
                                     fingerprint_of_text(text_from_items(F.col("pair_texts"))))
    return at_bats.select(*batch_cols, *[c for c in AT_BAT_COLUMNS if c in columns or c in AT_BAT_KEY])


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for each key, the whole row that sorts last by ``order``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order_cols])
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def with_season(at_bats: DataFrame) -> DataFrame:
    """Add the partition column ``game_year`` = year of ``game_date``."""
    return at_bats.withColumn("game_year", F.year("game_date").cast("int"))


def latest_copies(at_bats: DataFrame, batch_order: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """One row per at-bat key: the copy from the greatest batch."""
    return dedupe_keep_last(at_bats, AT_BAT_KEY, list(batch_order))


def seasonal_index(at_bats: DataFrame) -> DataFrame:
    """Deduped at-bats -> index rows: derive the season, drop undated at-bats."""
    dated = with_season(at_bats).where(F.col("game_date").isNotNull())
    return dated.select(*[c for c in INDEX_OUTPUT if c in dated.columns])


def build_season_index(pitches: DataFrame, batch_cols: Sequence[str] = (BATCH_COLUMN,),
                       columns: Sequence[str] = AT_BAT_COLUMNS,
                       record_fields: Sequence[str] = INDEX_COLUMN_NAMES) -> DataFrame:
    """Full build: fold every batch, keep each at-bat's newest copy, add the season.

    ``batch_cols`` name the batch a row was delivered in, most significant
    first; the copy from the greatest batch wins.  At-bats whose kept copy has
    no date cannot be placed in a season and are left out.  ``columns`` limits
    the work to some columns besides keys, date and season, ``record_fields``
    to some fields of the pitch records.
    """
    at_bats = index_at_bats(pitches, batch_cols, ["game_date", *columns], record_fields)
    return seasonal_index(latest_copies(at_bats, batch_cols))


def versioned_index(pitches: DataFrame, batch_cols: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """The rows of :func:`build_season_index` with the batch columns of their copy, for a stored index.

    At-bats whose newest copy has no date are kept, without a season: merged
    into an index, they outdate older copies just as they do in a full build.
    """
    newest = latest_copies(index_at_bats(pitches, batch_cols), batch_cols)
    return with_season(newest).select(*INDEX_OUTPUT, *batch_cols)


def rejoin_split_at_bats(at_bats: DataFrame) -> DataFrame:
    """Put at-bats together whose first pitches came in one batch and whose last ones in another.

    Takes and returns the rows of :func:`index_at_bats`.  Two copies are halves of one at-bat if one
    holds the pitches from 1 to n and the other those from n + 1 on, without gaps; the
    newest such first half is taken.  The whole at-bat takes their places, in the newer
    batch.  Copies that repeat a pitch of each other are never joined.  All copies of an at-bat
    are looked at together, in the partitions of games that the fold leaves, so no pitches move again.
    """
    of_at_bat = Window.partitionBy(*AT_BAT_KEY)
    numbers = F.transform("pitch_level_data", lambda p: p["pitch_number"])
    first, last = F.array_min(numbers), F.array_max(numbers)
    is_start, is_end = F.col("_first") == 1, F.coalesce(F.col("_first") > 1, F.lit(False))
    start = F.struct(BATCH_COLUMN, "_last", "pitch_level_data")
    ranged = (at_bats.withColumns({"_first": F.when(F.size(F.array_distinct(numbers)) == last - first + 1, first), "_last": last})
              .withColumn("_ends", F.collect_set(F.when(is_end, F.col("_first"))).over(of_at_bat))
              .withColumn("_starts", F.collect_list(F.when(is_start & F.array_contains("_ends", F.col("_last") + 1), start)).over(of_at_bat)))
    before = F.when(is_end, F.col("_first") - 1).when(is_start, F.col("_last"))
    paired = ranged.withColumn("_start", F.array_max(F.filter("_starts", lambda s: s["_last"] == before)))
    joined = is_end & F.col("_start").isNotNull()
    used = ~is_end & F.col("_start").isNotNull() & F.col(BATCH_COLUMN).eqNullSafe(F.col("_start")[BATCH_COLUMN])
    whole = paired.where(~used).withColumn("_joined", joined).withColumns({
        BATCH_COLUMN: F.when(F.col("_joined"), F.greatest(BATCH_COLUMN, F.col("_start")[BATCH_COLUMN])).otherwise(F.col(BATCH_COLUMN)),
        "pitch_level_data": F.when(F.col("_joined"), F.concat(F.col("_start")["pitch_level_data"], "pitch_level_data"))
        .otherwise(F.col("pitch_level_data"))})
    whole = first_pitch_attributes(whole).withColumn(
        "pitch_sequence", F.when(F.col("_joined"), _pitch_pairs()).otherwise(F.col("pitch_sequence")))
    return whole.withColumn("pitch_sequence_hash", F.when(F.col("_joined"), sequence_fingerprint(F.col("pitch_sequence")))
                            .otherwise(F.col("pitch_sequence_hash"))).select(*at_bats.columns)
