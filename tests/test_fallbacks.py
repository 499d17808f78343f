"""Paths taken when a side is too large to broadcast give the same rows as the broadcast ones."""

from seqdex.operators import increments, joins, reports, search
from seqdex.plans import tables
from seqdex.streaming import search_alerts
from tests.compare import rows_of


def _both(fn, monkeypatch):
    broadcast = rows_of(fn())
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    shuffled = rows_of(fn())
    return broadcast, shuffled


def test_salted_name_lookup(spark, sf001, monkeypatch):
    def named():
        out = search.attach_names(tables.events_index(spark, sf001), tables.players(spark, sf001))
        return out.select("game_pk", "at_bat_number", "pitcher", "batter", "pitcher_name", "batter_name")
    a, b = _both(named, monkeypatch)
    assert a == b and len(a) > 0


def test_batch_search_shuffled(spark, sf001, monkeypatch):
    a, b = _both(lambda: search.batch_search(tables.events_index(spark, sf001),
                                             tables.sequence_searches(spark, sf001)), monkeypatch)
    assert a == b and len(a) > 0


def test_exclude_and_merge_shuffled(spark, sf001, monkeypatch):
    def excluded():
        keys = increments.existing_keys(tables.events_index(spark, sf001))
        return increments.exclude_indexed(tables.raw_columns(tables.pitch_redeliveries(spark, sf001)), keys)
    a, b = _both(excluded, monkeypatch)
    assert a == b and len(a) > 0


def test_reports_shuffled(spark, sf001, monkeypatch):
    def combined():
        index = tables.events_index(spark, sf001)
        unknown = reports.unknown_players(index, tables.players(spark, sf001))
        return unknown.selectExpr("player_id", "at_bats")
    a, b = _both(combined, monkeypatch)
    assert a == b
    c, d = _both(lambda: reports.heavy_sequences(tables.events_index(spark, sf001)), monkeypatch)
    assert c == d and len(c) > 0


def test_change_report_shuffled(spark, sf001, monkeypatch):
    a, b = _both(lambda: increments.upsert_change_report(tables.events_index(spark, sf001),
                                                         tables.incoming_index(spark, sf001)), monkeypatch)
    assert a == b and len(a) > 0


def test_salted_lookup_with_a_hot_key(spark, monkeypatch):
    # Invented facts: key 1 holds a third of the rows, keys 2..400 the rest, key 999 is unknown.
    facts = spark.createDataFrame([(i, 1 if i % 3 == 0 else (999 if i % 97 == 0 else 2 + i % 399))
                                   for i in range(3000)], "id long, k long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 401)], "key long, name string")
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    got = sorted(tuple(r) for r in joins.lookup_join(facts, dim, "k", "key", salt_cols=["id"])
                 .select("id", "k", "name").collect())
    want = sorted((i, k, None if k == 999 else f"name{k}")
                  for i, k in (tuple(r) for r in facts.collect()))
    assert got == want
    assert {r.k for r in joins.hot_keys(facts, "k", 0.2).collect()} == {1}


def test_small_facts_are_broadcast_to_many_hot_rows(spark, monkeypatch):
    # Invented requests: all for one key, and many more than facts.
    facts = spark.createDataFrame([(i, 1) for i in range(5)], "id long, k long")
    asked = spark.range(3000).selectExpr("1L AS k", "id AS asked")
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1000)
    joined = joins.skew_safe_join(facts, asked, ["k"])
    assert joined.columns == ["k", "id", "asked"]
    assert "BuildLeft" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.distinct().count() == joined.count() == 15000


def test_what_is_too_large_is_not_broadcast_by_its_guessed_size(spark, monkeypatch):
    facts = spark.range(50).selectExpr("id", "id % 7 AS k")
    other = spark.createDataFrame([(k, f"name{k}") for k in range(7)], "k long, name string")
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    joined = joins.skew_safe_join(facts, other, ["k"])
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 50


def test_known_alerts_are_not_broadcast(spark):
    found = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (1, 11, 1)], "search_id long, game_pk long, at_bat_number long")
    known = spark.createDataFrame([(1, 10, 1), (2, 11, 1), (1, 12, 1)], found.schema)
    new = search_alerts.without_known(found, known, found.select("game_pk", "at_bat_number").distinct())
    assert "SortMergeJoin" in new._jdf.queryExecution().executedPlan().toString()
    assert rows_of(new) == rows_of(found.where("search_id = 2 OR game_pk = 11"))
