"""A trie of conversations: which of them begin alike, how far, and what a prompt cache would save.

Conversations are first grouped by blocks of a few turns.  A digest stands for all
turns up to a block's end, so equal digests mean an equal beginning.  Single
turns are looked at once for each distinct block, not for each conversation, and are
only grouped again where several blocks follow the same beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seqdex.llm.hashing import WHITE_SPACE
from seqdex.session import checkpoint_base

#: Turns in a block.
BLOCK_TURNS = 4
#: Ids joined into one text at a time when a node's members are digested.
_ID_RANGE = 1 << 16
_WORD = "[^" + "".join(f"\\x{c:02X}" for c in WHITE_SPACE) + "]+"
_NODE = ["node", "before", "depth", "words", "total"]


def _placed_turns(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every turn with its depth, the digest ``node`` of all turns up to it, and the one ``before``.

    ``total`` is the number of words up to and including the turn.  Each conversation begins with a
    textless turn of depth 0.  A digest combines hashes of (depth, role, text)
    by exclusive or, so windows can run over conversations of any length.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(1).alias("_is_turn"), "turn", F.xxhash64(*said).alias("_a"), F.xxhash64(F.lit(1), *said).alias("_b"),
                        F.regexp_count(said[1], F.lit(_WORD)).cast("long").alias("words"))
    tops = ids.select("conv_id", *[F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]])
    order = Window.partitionBy("conv_id").orderBy("_is_turn", F.col("turn").asc_nulls_first(), "_a")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.unionByName(tops).withColumn("depth", F.row_number().over(order) - 1)
    digest = F.struct(*[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in ("_a", "_b")])
    return (placed.withColumns({"node": digest, "total": F.sum("words").over(so_far)})
            .withColumn("before", F.lag("node").over(order)))


def _nodes(blocks: DataFrame, sums: list[str], least: list[str] = []) -> DataFrame:
    """One row per distinct beginning, from distinct blocks (``end``, their ``turns``, and values to combine).

    A block that alone follows its beginning shares each of its turns with nobody
    else, so its turns are nodes as they are.  Only where siblings diverge
    are turns grouped.
    """
    values = [*sums, *least]
    alone = (blocks.groupBy(F.get("turns", F.lit(0))["before"].alias("before"))
             .agg(F.count(F.lit(1)).alias("_n"), F.any_value("end").alias("end")).where("_n = 1")
             .select("end", F.lit(True).alias("_alone")))
    turns = blocks.join(alone, "end", "left").select("_alone", *[c for c in values if c in blocks.columns], F.inline("turns")).checkpoint()
    combined = [F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in least]
    return (turns.where("_alone").select(*_NODE, *values)
            .unionByName(turns.where("_alone IS NULL").groupBy(*_NODE).agg(*combined)))


def _digests_of_members(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of the ``conv_id`` values that end there, ascending and comma-joined.

    Ids are joined by range first, so that a node where very many
    conversations end is digested from a few long texts, one after the other.
    """
    texts = (ends.groupBy("node", F.floor(F.col("conv_id") / _ID_RANGE).alias("_range"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("_ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (a, b) != at:
                    if at:
                        done.append((*at, running.hexdigest()))
                    at, running = (a, b), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abh", row)) for row in done], schema)
        if at:
            yield pa.RecordBatch.from_pylist([dict(zip("abh", (*at, running.hexdigest())))], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("h", pa.string())])
    return (texts.select(F.col("node._a").alias("a"), F.col("node._b").alias("b"), "_ids", "_range")
            .repartition("a", "b").sortWithinPartitions("a", "b", "_range").select("a", "b", "_ids")
            .mapInArrow(digest, "a long, b long, h string")
            .select(F.struct(F.col("a").alias("_a"), F.col("b").alias("_b")).alias("node"), F.col("h").alias("ends_sha256")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The beginning of depth 0 has no turns and every conversation.  ``conversations`` may add
    ids (``conv_id``) of conversations without turns.  Columns:

    * ``conv_id``: the smallest conversation that begins so; ``depth``: its number of turns;
      ``parent_conv_id``: the same of the beginning one turn shorter (null at depth 0);
    * ``n_convs``: conversations that begin so; ``n_children``: different next turns;
      ``n_leaves``: different whole conversations below that no other one continues;
    * ``saved_tokens``: words, here and below, that need no second processing if equal beginnings are kept;
    * ``ends_sha256``: a digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal ones by a hash of what is
    said.  A null role or text counts as empty, a repeated row as a repeated
    turn.  Ids are integers; rows without one are left out.  No conversations
    give no rows.
    """
    checkpoint_base(turns.sparkSession)
    known = turns.where("conv_id IS NOT NULL")
    ids = known.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    placed = _placed_turns(known, ids.distinct())
    blocks = (placed.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("_block"))
              .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "before", "words", "total"))).alias("turns"))
              .withColumn("_last", F.element_at("turns", -1)).withColumn("end", F.col("_last.node")).checkpoint())

    found = _nodes(blocks.groupBy("end").agg(F.any_value("turns").alias("turns"), F.count(F.lit(1)).alias("n_convs"),
                                             F.min("conv_id").alias("conv_id")), ["n_convs"], ["conv_id"]).checkpoint()
    children = found.where("before IS NOT NULL").groupBy(F.col("before").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, "node", "left").checkpoint()

    # The nodes named after a conversation are the end of its path: what comes before, a smaller one has said already.
    own = nodes.groupBy("conv_id").agg(F.min(F.col("total") - F.col("words")).alias("_shared"),
                                       F.max(F.col("n_children").isNull()).cast("long").alias("n_leaves"))
    whole = blocks.groupBy("conv_id").agg(F.max(F.struct("_last.depth", "_last.node", "_last.total")).alias("_end"))
    whole = whole.join(own, "conv_id", "left").select(
        "conv_id", F.col("_end.node").alias("node"), F.coalesce("_shared", "_end.total").alias("_shared"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves")).checkpoint()

    def saved(i: int) -> Column:
        turn = F.get("turns", F.lit(i))
        return F.sum(F.greatest(F.col("_shared") - turn["total"] + turn["words"], F.lit(0))).alias(f"_s{i}")

    members = (blocks.join(whole.select("conv_id", "_shared", "n_leaves"), "conv_id").groupBy("end")
               .agg(F.any_value("turns").alias("turns"), F.sum("n_leaves").alias("n_leaves"), *map(saved, range(BLOCK_TURNS)))
               .withColumn("_saved", F.array(*[f"_s{i}" for i in range(BLOCK_TURNS)]))
               .withColumn("turns", F.transform("turns", lambda t, i: t.withField("saved_tokens", F.get("_saved", i)))))
    below = _nodes(members, ["n_leaves", "saved_tokens"]).select("node", "n_leaves", "saved_tokens")

    top = nodes.where("depth = 0").select("conv_id").first()
    deep = nodes.where("depth > 1").join(
        nodes.select(F.col("node").alias("before"), F.col("conv_id").alias("parent_conv_id")), "before")
    high = nodes.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(top and top[0]).cast("long")))
    return (deep.unionByName(high).join(below, "node").join(_digests_of_members(whole), "node", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
