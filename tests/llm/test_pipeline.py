"""Stages of the corpus pipeline on rows whose ids are missing or repeated; all texts are made up here."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import curriculum
from landfall.llm.common import saved
from tests.support import shuffled_bytes


def _text(seed):
    """An invented text of 60 words that passes the quality rules."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=2)) for _ in range(60))


@pytest.fixture(scope="module")
def kept(spark):
    near = _text(3) + " zz"
    rows = [(1, _text(1)), (1, _text(1)), (2, _text(1)),  # copies, two of them under one id
            (None, _text(2)), (None, _text(2)),  # copies without an id
            (5, _text(3)), (5, near), (None, near),  # near copies
            (7, _text(4)), (7, "too short"), (None, "short")]  # rejected, one under the id of a clean row
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows],
                                 "doc_id long, text string, lang string, source string")
    found = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = saved(stage(spark, docs, ""), "stage")
        found.append([(r.doc_id, r.text) for r in docs.collect()])
    return found


def test_only_rejected_rows_go(kept):
    assert len(kept[0]) == 9 and (7, _text(4)) in kept[0]
    assert not [t for _, t in kept[0] if "short" in t]


def test_one_row_of_each_group_of_copies_stays(kept):
    texts = [t for _, t in kept[1]]
    assert len(texts) == len(set(texts)) == 5
    assert (2, _text(1)) in kept[1] and (None, _text(2)) in kept[1]


def test_one_row_of_each_group_of_near_copies_stays(kept):
    assert sorted(str(i) for i, _ in kept[2]) == ["2", "5", "7", "None"]


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    # Invented rows of one small and one large source; the small one is repeated.
    rows = [(None, _text(i), "en", "b" if i < 20 else "a") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    plan = curriculum.mix_plan(docs.withColumn("n", F.monotonically_increasing_id()), "n")
    assert mix.count() == plan.agg(F.sum("repeats")).first()[0]
    taken = mix.groupBy("source").agg(F.sum(curriculum.n_words(F.col("text"))).alias("n"))
    target = {r.source_size: r.target for r in plan.collect()}
    # Both sources come within one document of their targets.
    assert {r.source: r.n for r in taken.collect()} == {
        "a": pytest.approx(target[60 * 60], abs=60), "b": pytest.approx(target[20 * 60], abs=60)}
    times = [r[corpus_pipeline.TIME] for r in mix.collect()]
    assert times == sorted(times)


def test_only_texts_that_may_be_dropped_are_shuffled(spark):
    r = random.Random(6)
    rows = [(i, r.randbytes(3_000).hex()) for i in range(1_000)]  # invented texts that hardly compress
    docs = spark.createDataFrame(rows, f"{corpus_pipeline.ROW} long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline._without(docs, docs.filter(F.col(corpus_pipeline.ROW) % 50 == 0))
        assert sorted(tuple(x) for x in left.collect()) == [x for x in rows if x[0] % 50]
        assert shuffled_bytes(left._jdf.queryExecution().executedPlan()) < 1_500_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
