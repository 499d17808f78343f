"""The fingerprint equals SHA-1 of Python's own printing of the tuple of pairs."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqdex.functions.fingerprint import sequence_fingerprint, sequence_text
from seqdex.schema import SEQUENCE_PAIR
from pyspark.sql import types as T

SEQ_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()),
                           T.StructField("seq", T.ArrayType(SEQUENCE_PAIR))])

token = st.one_of(
    st.none(),
    st.sampled_from(["FF", "SL", "called_strike", "hit_into_play", "UN", "ball"]),
    st.text(alphabet=st.sampled_from(list("ab'\"\\ _\t\n\r\x00\x1f\x7f\x85\xa0\xadé\u2028\u3000\ufeff😀\U000e0001")), max_size=6),
)
pairs = st.lists(st.tuples(token, token), min_size=0, max_size=5)


def python_digest(seq):
    text = str(tuple((a, b) for a, b in seq))
    return text, hashlib.sha1(text.encode("utf-8")).hexdigest()


def test_known_digests(spark):
    rows = [(0, [("FF", "called_strike"), ("SL", "ball")]), (1, [("FF", "hit_into_play")]),
            (2, [(None, "ball"), ("CH", "hit_into_play")]), (3, [])]
    df = spark.createDataFrame(rows, SEQ_SCHEMA)
    got = {r.i: r.h for r in df.select("i", sequence_fingerprint(F.col("seq")).alias("h")).collect()}
    assert got[0] == "4f93b54f5f8bd3fc1769e610401570fdd000b4b9"
    assert got[1] == "ec9f75ba6497fa1472fa0aeab97d0547cd271e4a"
    assert got[2] == "d08c8b8d93c1f1bc4b75dffdef351a4aa6ec6950"
    assert got[3] == hashlib.sha1(b"()").hexdigest()


@settings(max_examples=5, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=60))
def test_matches_python_repr(spark, seqs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], SEQ_SCHEMA)
    out = df.select("i", sequence_text(F.col("seq")).alias("t"),
                    sequence_fingerprint(F.col("seq")).alias("h")).collect()
    for r in out:
        assert (r.t, r.h) == python_digest(seqs[r.i])


@settings(max_examples=4, deadline=None)
@given(st.lists(pairs.filter(lambda s: len(s) > 0), min_size=1, max_size=40))
def test_fold_fingerprint_matches_python(spark, seqs):
    from seqdex.operators.atbats import index_at_bats

    rows = [("2024-04", i, 1, n + 1, t, d) for i, s in enumerate(seqs) for n, (t, d) in enumerate(s)]
    df = spark.createDataFrame(rows, "source_batch string, game_pk bigint, at_bat_number bigint, "
                                     "pitch_number bigint, pitch_type string, description string")
    got = {r.game_pk: r.pitch_sequence_hash for r in index_at_bats(df).collect()}
    assert got == {i: python_digest(s)[1] for i, s in enumerate(seqs)}
