"""Searches inside and near at-bats, frequent runs and predictions, against plain restatements."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from seqdex.operators import frequent_runs, meetings, run_search
from seqdex.operators.search import batch_search
from seqdex.plans.sequence_jobs import predict_next_pitch

INDEX = "game_year int, game_date date, game_pk long, at_bat_number long, pitcher long, batter long, pitch_sequence array<struct<pitch_type:string,description:string>>"
REQUESTS = "search_id long, start_date date, end_date date, pitch_types array<string>, outcomes array<string>"
PAIRS = [("FF", "ball"), ("FF", "foul"), ("SL", "ball"), (None, "ball"), ("ff", "ball"), ("UN", "foul")]


@pytest.fixture(scope="module")
def at_bats():
    """Made-up at-bats of few kinds of pitches, so that many nearly match."""
    pick = random.Random(4)
    day = lambda i: dt.date(2023, 1, 1) + dt.timedelta(days=i * 3)
    rows = [(day(i).year, day(i), i // 4, i % 4, pick.choice([1, 1, 1, 2, None]), pick.choice([7, 8]),
             pick.choices(PAIRS, [9, 6, 6, 1, 1, 1], k=pick.randint(1, 13))) for i in range(240)]
    return rows


@pytest.fixture(scope="module")
def index(spark, at_bats):
    columns = "game_pk, at_bat_number, game_date, pitcher, batter, pitch_sequence, game_year"
    return spark.createDataFrame(at_bats, INDEX).selectExpr(*columns.split(", ")).repartition(3)


@pytest.fixture(scope="module")
def asked():
    pick = random.Random(5)
    rows = []
    for i in range(60):
        pattern = pick.choices(PAIRS[:3], [3, 2, 2], k=i % 10 + 1)
        start = dt.date(2023, pick.randint(1, 12), 5)
        rows.append((i, start, start + dt.timedelta(days=pick.choice([-1, 0, 60, 700])), [t for t, _ in pattern], [d for _, d in pattern]))
    return [*rows, (60, dt.date(2023, 1, 1), dt.date(2025, 1, 1), ["UN"], ["foul"]), (61, dt.date(2023, 1, 1), dt.date(2025, 1, 1), None, None),
            (62, dt.date(2023, 1, 1), dt.date(2025, 1, 1), ["FF"], ["ball"]), (63, dt.date(2023, 1, 1), dt.date(2025, 1, 1), ["FF"], ["ball"])]


def _valid_pairs(at_bats, asked):
    for i, start, end, types, outcomes in asked:
        if types and "UN" not in types:
            for _, day, game, number, _, _, pitches in at_bats:
                if start <= day <= end:
                    yield (i, game, number), list(zip(types, outcomes)), pitches


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_matches_equal_brute_force(spark, index, at_bats, asked):
    got = {tuple(r)[:3]: r.differences for r in run_search.search_near_matches(index, spark.createDataFrame(asked, REQUESTS)).collect()}
    want = {key: d for key, pattern, pitches in _valid_pairs(at_bats, asked) if (d := _distance(pattern, pitches)) <= len(pattern) // 3}
    assert got == want and Counter(want.values())[2] > 5 and max(want.values()) == 3
    exact = {tuple(r)[:3] for r in batch_search(index.withColumn("pitch_sequence_hash", _hash(index)), spark.createDataFrame(asked, REQUESTS)).collect()}
    assert exact == {key for key, d in got.items() if d == 0} and exact


def _hash(index):
    from seqdex.functions.fingerprint import sequence_fingerprint

    return sequence_fingerprint(index["pitch_sequence"])


def test_runs_inside_at_bats_equal_brute_force(spark, index, at_bats, asked):
    got = {tuple(r) for r in run_search.search_pitch_runs(index, spark.createDataFrame(asked, REQUESTS)).collect()}
    want = set()
    for key, pattern, pitches in _valid_pairs(at_bats, asked):
        places = [p + 1 for p in range(len(pitches)) if pitches[p:p + len(pattern)] == pattern]
        if places:
            want.add((*key, places[0], len(places)))
    assert got == want and any(r[4] > 2 for r in want)
    nothing = index.limit(0)
    assert run_search.search_pitch_runs(nothing, spark.createDataFrame(asked, REQUESTS)).count() == 0
    assert run_search.search_near_matches(index, spark.createDataFrame([], REQUESTS)).count() == 0


def test_frequent_runs_equal_exhaustive_counts(index, at_bats):
    got = {(r.game_year, tuple(tuple(p) for p in r.run)): r.at_bats for r in frequent_runs.frequent_pitch_runs(index, percent=5).collect()}
    counts = Counter()
    for year, *_, pitches in at_bats:
        counts.update({(year, tuple(pitches[a:b])) for b in range(1, len(pitches) + 1) for a in range(b)})
    seasons = Counter(r[0] for r in at_bats)
    assert got == {k: n for k, n in counts.items() if 20 * n >= seasons[k[0]]}
    assert max(len(run) for _, run in got) > 3
    assert frequent_runs.frequent_pitch_runs(index.limit(0)).count() == 0


def test_meetings_continue_over_months(index, at_bats):
    got = {(r.game_pk, r.at_bat_number): tuple(r)[2:] for r in meetings.previous_meetings(index).collect()}
    last, want = {}, {}
    for _, day, game, number, pitcher, batter, _ in sorted(at_bats, key=lambda r: (r[1], r[2], r[3])):
        before = last.get((pitcher, batter))
        want[game, number] = (None,) * 4 if pitcher is None else (
            before[0] + 1 if before else 1, *(before[1:3] if before else (None, None)), (day - before[3]).days if before else None)
        last[pitcher, batter] = ((before[0] if before else 0) + 1, game, number, day)
    assert got == want


def test_predictions_beat_the_overall_shares(spark, data_root):
    rows = predict_next_pitch(spark, os.path.join(data_root, "sf0.1")).collect()
    first = {x.pitch_type for x in rows[0].probabilities}
    shares = Counter(r.pitch_type for r in spark.read.parquet(os.path.join(data_root, "sf0.1", "pitch_events.parquet"))
                     .where("game_year < 2026 AND pitch_type IS NOT NULL").select("pitch_type").collect())
    ours = plain = n = 0
    for r in rows:
        p = {x.pitch_type: x.probability for x in r.probabilities}
        assert set(p) == first and min(p.values()) > 0 and abs(sum(p.values()) - 1) < 1e-6
        assert p[r.predicted_type] == max(p.values())
        if r.actual_type in p:
            n += 1
            ours -= math.log(p[r.actual_type])
            plain -= math.log(shares[r.actual_type] / shares.total())
    print(ours / n, plain / n)
    assert n > 1000 and ours < 0.97 * plain


def test_distinct_sequences_of_any_span_of_seasons(spark, data_root):
    from seqdex.plans import tables
    from seqdex.plans.sequence_jobs import distinct_sequences_over_seasons

    data_dir = os.path.join(data_root, "sf0.01")
    seen = {}
    for year, found in tables.events_index(spark, data_dir, "pitch_sequence_hash").select("game_year", "pitch_sequence_hash").collect():
        seen.setdefault(year, []).append(found)
    rows = distinct_sequences_over_seasons(spark, data_dir).collect()
    assert len(rows) == len(seen) * (len(seen) + 1) // 2
    for first, last, at_bats, distinct in rows:
        inside = [h for year, found in seen.items() if first <= year <= last for h in found]
        assert at_bats == len(inside) and abs(distinct - len(set(inside))) <= 0.05 * len(set(inside))


def test_only_complementary_halves_are_joined(spark):
    from seqdex.operators.atbats import index_at_bats, latest_copies, rejoin_split_at_bats

    # Made-up deliveries: at-bat -> batch -> its pitch numbers.
    copies = {1: {"2024-05": [1, 2], "2024-06": [3, 4, 5]}, 2: {"2024-05": [3, 4], "2024-06": [1, 2]}, 3: {"2024-05": [1, 2, 3], "2024-06": [1, 2, 3]},
              4: {"2024-05": [1, 2, 3], "2024-06": [3, 4]}, 5: {"2024-05": [1], "2024-06": [3]}, 6: {"2024-05": [1, 2], "2024-06": [3], "2024-07": [1, 2, 3]},
              7: {"2024-05": [2, 3]}, 8: {"2024-04": [1], "2024-05": [1], "2024-06": [2, 2]}, 9: {"2024-05": [1, None], "2024-06": [3]}}
    rows = [(b, 1, n, p, f"T{p}{b[-1]}", "ball") for n, files in copies.items() for b, pitches in files.items() for p in pitches]
    pitches = spark.createDataFrame(rows, "source_batch string, game_pk long, at_bat_number long, pitch_number long, pitch_type string, description string")
    got = rejoin_split_at_bats(index_at_bats(pitches))
    assert got.groupBy("source_batch", "at_bat_number").count().where("count > 1").count() == 0
    newest = {r.at_bat_number: [p.pitch_type for p in r.pitch_sequence] for r in latest_copies(got).collect()}
    assert newest == {1: ["T15", "T25", "T36", "T46", "T56"], 2: ["T16", "T26", "T35", "T45"], 3: ["T16", "T26", "T36"], 4: ["T36", "T46"],
                      5: ["T36"], 6: ["T17", "T27", "T37"], 7: ["T25", "T35"], 8: ["T15", "T26", "T26"], 9: ["T36"]}
