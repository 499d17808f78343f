"""Invariants of the fold: input order and partitioning never change the index."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from seqdex.operators import atbats
from seqdex.operators.conform import ROW_ORDER
from seqdex.plans import tables


def _unique_pitch_numbers(df):
    w = Window.partitionBy("source_batch", "game_pk", "at_bat_number", "pitch_number")
    return (df.where(F.col("pitch_number").isNotNull())
            .withColumn("_n", F.count(F.lit(1)).over(w)).where("_n = 1").drop("_n", ROW_ORDER))


def _index(df):
    return sorted(tuple(r) for r in atbats.build_season_index(df).select(
        "game_year", "game_pk", "at_bat_number", "pitch_sequence_hash", "pitcher", "game_date").collect())


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=23), seed=st.integers(min_value=0, max_value=10_000))
def test_order_and_partitions_do_not_matter(spark, sf0001, parts, seed):
    base = _unique_pitch_numbers(tables.pitch_events(spark, sf0001)).cache()
    expected = _index(base)
    shuffled = base.orderBy(F.rand(seed)).repartition(parts)
    assert _index(shuffled) == expected


def test_repeated_rows_stay_and_null_keys_go(spark, sf0001):
    pe = tables.pitch_events(spark, sf0001)
    at_bats = atbats.index_at_bats(pe)
    total = at_bats.select(F.sum(F.size("pitch_level_data"))).first()[0]
    keyed = pe.where(F.col("game_pk").isNotNull() & F.col("at_bat_number").isNotNull()).count()
    assert total == keyed
