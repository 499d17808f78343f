"""Display text rules: title case, labels, speeds, zones, links."""

import os
import re

from pyspark.sql import functions as F

from seqdex.functions.text import label_outcome, label_pitch_type, speed_text, title_case, zone_text


def py_title(s):
    return "".join(r[:1].upper() + r[1:].lower() if r[0].isalpha() else r
                   for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def test_title_case_examples(spark):
    names = ["t.j. o'dell", "min-ho seo", "JOSÉ", "de la cruz ", " peña", "sam  reed", "ñandú-ü", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.t for r in df.select(title_case(F.col("n")).alias("t")).collect()]
    assert got[:3] == ["T.J. O'Dell", "Min-Ho Seo", "José"]
    assert got[3:7] == ["De La Cruz ", " Peña", "Sam  Reed", "Ñandú-Ü"]
    assert got[7] is None


def test_title_case_matches_rule_on_register(spark, sf001):
    players = spark.read.parquet(os.path.join(sf001, "players.parquet"))
    name = F.concat(F.col("name_first"), F.lit(" "), F.col("name_last"))
    for r in players.select(name.alias("n"), title_case(name).alias("t")).collect():
        assert r.t == (None if r.n is None else py_title(r.n))


def test_labels(spark):
    df = spark.createDataFrame([("SL", "called_strike"), ("IN", "hit_into_play_no_out"), ("XX", "foul_tip"),
                                ("ff", None), (None, "BALL")], "t string, d string")
    got = [(r.a, r.b) for r in df.select(label_pitch_type(F.col("t")).alias("a"),
                                         label_outcome(F.col("d")).alias("b")).collect()]
    assert got == [("Slider (SL)", "Called Strike"), ("Intentional Ball", "Hit Into Play No Out"),
                   ("XX", "Foul Tip"), ("ff", None), (None, "Ball")]


def test_speed_text_is_shortest_repr(spark, sf001):
    pe = spark.read.parquet(os.path.join(sf001, "pitch_events.parquet"))
    rows = pe.select("release_speed", speed_text(F.col("release_speed")).alias("s")).distinct().collect()
    for r in rows:
        if r.release_speed is None:
            assert r.s is None
        else:
            assert r.s == f"{r.release_speed!r} mph"


def test_zone_text(spark):
    df = spark.createDataFrame([(5,), (None,), (14,)], "z int")
    assert [r.t for r in df.select(zone_text(F.col("z")).alias("t")).collect()] == ["Zone 5", None, "Zone 14"]
