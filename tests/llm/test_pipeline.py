"""The stages of the corpus pipeline, on documents made up for the tests."""

import random
import struct

import pytest
import tiktoken.load

import corpus_pipeline as pipeline

# columns named like those that the stages make for themselves
COLUMNS = "doc_id long, text string, score string, predicted string, contaminated string, spans string, component_id string, row string"
OTHERS = ("a", "b", "c", "d", "e", "f")
GOOD = "the river town market opens early and people walk along quiet streets to buy bread fruit and fresh flowers".split()
BAD = "click buy now free win $$$ !!! cheap pills xxx offer deal zzz casino bonus www".split()


def text(words, seed, n=60):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(f"question{i}" for i in range(20))
    rows = [(i, text(GOOD if i % 2 else BAD, i)) for i in range(1, 121)]
    rows += [(201, text(GOOD, 1)), (203, text(GOOD, 3) + " end"), (205, text(GOOD, 205) + " " + passage),
             (207, text(GOOD, 207) + " ask joan.bell@mail.example today"), (209, None), (211, ""), (None, text(GOOD, 5)), (None, None)]
    rows.append(rows[6])
    docs = spark.createDataFrame([(*r, *OTHERS) for r in rows], COLUMNS).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 121)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(rows):
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i or 0))


def stage(spark, tables, function):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = function(spark, docs, tables)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {tuple(r)[2:] for r in rows} == {OTHERS}
    return docs.collect(), rows


def test_bad_text_goes(spark, tables):
    _, rows = stage(spark, tables, pipeline.keep_good_text)
    kept = [i for i in ids(rows) if i is not None and i <= 120]
    assert kept == sorted([*range(1, 121, 2), 7])
    assert {201, 203, 205, 207} <= set(ids(rows))


def test_one_of_each_group_stays(spark, tables):
    before, rows = stage(spark, tables, pipeline.keep_one_of_each_group)
    assert ids(rows) == [i for i in ids(before) if i not in (201, 203)]


def test_benchmark_text_goes(spark, tables):
    before, rows = stage(spark, tables, pipeline.drop_benchmark_text)
    assert ids(rows) == [i for i in ids(before) if i != 205]


def test_personal_data_is_replaced(spark, tables):
    before, rows = stage(spark, tables, pipeline.remove_personal_data)
    assert ids(rows) == ids(before)
    changed = {r.text for r in rows} ^ {r.text for r in before}
    assert len(changed) == 2 and any("ask [EMAIL] today" in t for t in changed)


def test_all_stages_in_a_row(spark, tables):
    rows = pipeline.run(spark, tables).collect()
    kept = ids(rows)
    assert {1, 3, 119, 207} <= set(kept) and not {2, 120, 201, 203, 205} & set(kept)
    ranks = tiktoken.load.load_tiktoken_bpe(pipeline.vocabulary("byte_bpe_multi_50k.tiktoken"))
    token = {v: k for k, v in ranks.items()}
    for r in rows:
        found = struct.unpack(f"<{r.n_tokens}I", r.ids)
        if r.doc_id == 1:
            assert b"".join(token[t] for t in found).decode() == text(GOOD, 1)


def test_empty_table(spark, tables):
    docs = spark.createDataFrame([], COLUMNS)
    for _, function in pipeline.STAGES:
        assert function(spark, docs, tables).collect() == []
