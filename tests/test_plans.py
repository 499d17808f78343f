"""Physical plans: shuffles, pruning, pushdown and broadcast where the jobs rely on them."""

import contextlib
import io
import os
import re

from seqdex.operators import atbats, search
from seqdex.plans import tables
from seqdex.sources.seasons import scan_seasons, write_seasons


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def test_build_uses_one_shuffle_and_no_python(spark, sf0001):
    plan = plan_of(tables.events_index(spark, sf0001))
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "EvalPython" not in plan
    scan = plan[plan.index("Scan parquet"):]
    assert "ReadSchema" in scan and "spin_axis" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_split_at_bats_are_rejoined_within_the_fold_s_shuffle(spark, sf0001):
    at_bats = atbats.rejoin_split_at_bats(atbats.index_at_bats(tables.pitch_events(spark, sf0001)))
    plan = plan_of(atbats.latest_copies(at_bats))
    assert plan.count("Arguments: hashpartitioning") == 1 and "Join" not in plan


def test_stored_search_prunes_seasons_and_pushes_fingerprint(spark, sf0001, scratch):
    folder = os.path.join(scratch, "index")
    write_seasons(tables.events_index(spark, sf0001), folder)
    index = scan_seasons(spark, folder, "2023-01-01", "2024-12-31")
    plan = plan_of(search.search(index, ["FF", "SL"], ["called_strike", "ball"], "2023-01-01", "2024-12-31"))
    assert "PartitionFilters: [isnotnull(game_year" in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(pitch_sequence_hash" in pushed and "game_date" in pushed


def test_lookups_are_broadcast(spark, sf0001):
    named = search.attach_names(tables.events_index(spark, sf0001), tables.players(spark, sf0001))
    plan = plan_of(named)
    assert nodes(plan, "BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_batch_search_never_shuffles_the_index(spark, sf0001):
    plan = plan_of(search.batch_search(tables.events_index(spark, sf0001),
                                       tables.sequence_searches(spark, sf0001)))
    assert "SortMergeJoin" not in plan
    assert nodes(plan, "BroadcastHashJoin") == 2
    # The fold's exchange is the only hash shuffle of pitch data.
    assert plan.count("Arguments: hashpartitioning(game_pk") == 1


def test_top_sequences_rank_count_values_not_sequences(spark, sf0001):
    from seqdex.operators import reports

    freq = reports.sequence_frequency(tables.events_index(spark, sf0001))
    plan = plan_of(reports.top_sequences_per_season(freq))
    window_args = re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", plan, re.M)
    ranking = [a for a in window_args if "game_year" in a and "at_bats" in a]
    assert len(ranking) == 1 and "sum(_n" in ranking[0]
    assert not any("rank(" in a for a in window_args)
    assert nodes(plan, "BroadcastHashJoin") == 1


def test_latest_date_reads_only_what_it_needs(spark, sf0001):
    from seqdex.plans import increment_jobs

    schema = re.search(r"ReadSchema: struct<(.*)>", plan_of(increment_jobs.latest_date(spark, sf0001))).group(1)
    # Spark makes the row's position in its file; it isn't stored.
    assert {c.split(":")[0] for c in schema.split(",")} - {"_tmp_metadata_row_index"} == {
        "source_batch", "game_pk", "at_bat_number", "pitch_number", "game_date"}


def test_match_counts_join_days_not_at_bats(spark):
    from pyspark.sql import functions as F

    # Made-up index and requests: 300 equal at-bats over 3 days, and 50 requests for them.
    index = spark.range(300).select(
        F.array(F.struct(F.lit("FF").alias("pitch_type"), F.lit("ball").alias("description"))).alias("pitch_sequence"),
        F.date_add(F.lit("2024-05-01").cast("date"), (F.col("id") % 3).cast("int")).alias("game_date"))
    from seqdex.operators.atbats import with_fingerprint

    requests = spark.range(50).select(
        F.col("id").alias("search_id"), F.array(F.lit("FF")).alias("pitch_types"), F.array(F.lit("ball")).alias("outcomes"),
        F.lit("2024-05-02").cast("date").alias("start_date"),
        F.when(F.col("id") == 0, F.lit("2024-05-01")).otherwise(F.lit("2024-05-03")).cast("date").alias("end_date"))
    got = {r.search_id: (r.is_valid, r.matches)
           for r in search.search_match_counts(with_fingerprint(index), requests).collect()}
    assert got == {0: (False, 0)} | {i: (True, 200) for i in range(1, 50)}
