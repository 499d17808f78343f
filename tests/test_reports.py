"""Estimates and reports checked against exact counts computed separately."""

import collections

import pytest
from pyspark.sql import functions as F

from seqdex.operators import reports
from seqdex.plans import tables


@pytest.fixture(scope="module")
def index_rows(spark, sf001):
    return tables.events_index(spark, sf001).select(
        "game_year", "game_pk", "at_bat_number", "pitch_sequence_hash").collect()


def test_approx_distinct_within_bounds(spark, sf001, index_rows):
    exact = collections.defaultdict(set)
    sizes = collections.Counter()
    for r in index_rows:
        exact[r.game_year].add(r.pitch_sequence_hash)
        sizes[r.game_year] += 1
    got = reports.approx_distinct_sequences(tables.events_index(spark, sf001)).collect()
    assert {r.game_year for r in got} == set(exact)
    for r in got:
        n = len(exact[r.game_year])
        assert r.at_bats == sizes[r.game_year]
        if n < 100:
            assert r.distinct_sequences == n
        else:
            assert abs(r.distinct_sequences - n) <= 0.05 * n


def _check_heavy(got, index_rows):
    counts = collections.Counter((r.game_year, r.pitch_sequence_hash) for r in index_rows)
    totals = collections.Counter(r.game_year for r in index_rows)
    for (year, h), c in counts.items():
        n = totals[year]
        if c >= 0.01 * n:
            assert (year, h) in got
        if (year, h) in got:
            assert c >= 0.009 * n
            assert 0 <= c - got[(year, h)] <= 0.001 * n
    assert set(got) <= set(counts)


def test_heavy_sequences_within_bounds(spark, sf001, index_rows):
    got = {(r.game_year, r.pitch_sequence_hash): r.approx_at_bats
           for r in reports.heavy_sequences(tables.events_index(spark, sf001)).collect()}
    _check_heavy(got, index_rows)


def test_top_sequences_keep_ties(spark):
    # Invented counts: season 2020 has a three-way tie at rank 9.
    freq = [(2020, f"h{i}", None, c) for i, c in enumerate([50, 40, 30, 20, 10, 9, 8, 7, 5, 5, 5, 1])]
    freq += [(2021, "x", None, 3)]
    df = spark.createDataFrame(freq, "game_year int, pitch_sequence_hash string, "
                               "pitch_sequence array<struct<pitch_type:string,description:string>>, at_bats bigint")
    got = sorted((r.game_year, r.rank, r.pitch_sequence_hash)
                 for r in reports.top_sequences_per_season(df).collect())
    assert [g for g in got if g[0] == 2020][-3:] == [(2020, 9, "h10"), (2020, 9, "h8"), (2020, 9, "h9")]
    assert len([g for g in got if g[0] == 2020]) == 11
    assert (2021, 1, "x") in got


def test_validate_index_finds_each_rule(spark, sf0001):
    index = tables.events_index(spark, sf0001)
    first = index.orderBy("game_pk", "at_bat_number").first()
    damaged = (index
               .withColumn("pitch_sequence_hash",
                           F.when(F.col("at_bat_number") == 7, F.lit("0" * 40)).otherwise(F.col("pitch_sequence_hash")))
               .withColumn("game_year", F.when(F.col("at_bat_number") == 13, F.col("game_year") + 1)
                           .otherwise(F.col("game_year"))))
    twice = damaged.where((F.col("game_pk") == first.game_pk) & (F.col("at_bat_number") == first.at_bat_number))
    got = {(r.game_pk, r.at_bat_number, r.rule)
           for r in reports.validate_index(damaged.unionByName(twice)).collect()}
    rows = damaged.select("game_pk", "at_bat_number").collect()
    want = {(r.game_pk, 7, "hash_mismatch") for r in rows if r.at_bat_number == 7}
    want |= {(r.game_pk, 13, "year_mismatch") for r in rows if r.at_bat_number == 13}
    want |= {(first.game_pk, first.at_bat_number, "duplicate_key")}
    assert got == want


def test_season_counts_total(spark, sf001, index_rows):
    got = {r.game_year: r.at_bats for r in reports.season_counts(tables.events_index(spark, sf001)).collect()}
    assert got[None] == len(index_rows)
    assert sum(v for k, v in got.items() if k is not None) == len(index_rows)


def test_heavy_sequences_across_many_tasks(spark, sf001, index_rows):
    spread = tables.events_index(spark, sf001).repartition(37)
    got = {(r.game_year, r.pitch_sequence_hash): r.approx_at_bats
           for r in reports.heavy_sequences(spread).collect()}
    _check_heavy(got, index_rows)


def test_heavy_sequences_estimate_bound_is_tight(spark):
    # Invented fingerprints: "hot" is 2% of a season spread thinly over 50 tasks.
    rows = [(2020, "hot" if i % 50 == 0 else f"u{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "game_year int, pitch_sequence_hash string").repartition(50)
    got = {r.pitch_sequence_hash: r.approx_at_bats for r in reports.heavy_sequences(df).collect()}
    assert set(got) == {"hot"} and 100 - 5 <= got["hot"] <= 100


def test_estimates_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    index = tables.events_index(spark, odd)
    rows = index.select("game_year", "game_pk", "at_bat_number", "pitch_sequence_hash").collect()
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r.game_year].add(r.pitch_sequence_hash)
    for r in reports.approx_distinct_sequences(index).collect():
        n = len(exact[r.game_year])
        assert r.distinct_sequences == n if n < 100 else abs(r.distinct_sequences - n) <= 0.05 * n
    got = {(r.game_year, r.pitch_sequence_hash): r.approx_at_bats
           for r in reports.heavy_sequences(index.repartition(11)).collect()}
    _check_heavy(got, rows)


def test_top_sequences_with_a_huge_tie(spark):
    # Invented counts: 5000 sequences of one season all occur once, so all share rank 1.
    rows = [(2020, f"s{i}", None, 1) for i in range(5000)]
    df = spark.createDataFrame(rows, "game_year int, pitch_sequence_hash string, "
                               "pitch_sequence array<struct<pitch_type:string,description:string>>, at_bats bigint")
    got = reports.top_sequences_per_season(df).collect()
    assert len(got) == 5000 and {r.rank for r in got} == {1}


def test_season_counts_of_an_empty_index(spark):
    from seqdex.operators.reports import season_counts

    empty = spark.createDataFrame([], "game_year int")
    assert [tuple(r) for r in season_counts(empty).collect()] == [(None, 0)]
