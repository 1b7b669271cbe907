"""The noisy-or of sentence scores, and what the model is fitted on; all texts are made up here."""

import random

import pytest

from landfall.llm import queries, toxicity


def _labelled(spark):
    r = random.Random(2)
    rows = []
    for i in range(300):  # "zork" stands for an insult, "blip" for a milder one
        words = r.choices(["tree", "house", "river", "stone", "light"], k=12)
        words[r.randrange(12)] = "zork" if i % 4 == 0 else "blip" if i % 4 == 1 and i % 3 else "walk"
        rows.append((i, " ".join(words[:6]) + ". " + " ".join(words[6:]), int(i % 4 == 0 or i % 8 == 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_a_document_scores_the_noisy_or_of_its_sentences(spark):
    model = toxicity.fitted(_labelled(spark))
    lines = ["tree zork", "blip house", "river", "blip blip", "stone walk"]
    # The last column carries a name that the operator uses itself.
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(lines)), (9, "! ".join(lines), 1), (None, "", 1)],
                                 "doc_id long, text string, score int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    clean = 1.0
    for i in range(len(lines)):
        clean *= 1 - got[i]
    assert got[0] > 0.7 > got[2] and got[9] == pytest.approx(1 - clean) and got[None] == 0
    assert toxicity.toxicity_scores(docs.filter("false"), model).count() == 0


def test_the_sample_keeps_both_bounds(spark):
    docs = spark.createDataFrame([(i, "x" * (900 if i % 50 else 50_000)) for i in range(1_000)] + [(5_000, "y")] * 200 + [(None, "z")],
                                 "doc_id long, text string")
    by_bytes = toxicity.sampled(docs, max_bytes=100_000).collect()
    assert 100 <= len(by_bytes) <= 111 and sum(len(r.text) for r in by_bytes) <= 100_000
    by_rows = toxicity.sampled(docs, max_documents=300).collect()
    assert len(by_rows) == 300 and all(r.text[0] == "x" for r in by_rows)
    everything = toxicity.sampled(docs, max_documents=100_000, max_bytes=10**9).collect()
    assert len(everything) == 1_200


def test_only_sizes_are_shuffled_to_choose_the_sample(spark, tmp_path, monkeypatch):
    texts = [(i, f"tree house {'zork' if i % 4 == 0 else 'river'}. Stone.") for i in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    plans, saved = [], toxicity.saved

    def watched(df, label):
        plans.append(df._jdf.queryExecution().sparkPlan())
        return saved(df, label)

    def joined(plan):
        found = [plan.output().mkString(" ")] if "Join" in plan.nodeName() else []
        return found + [x for i in range(plan.children().size()) for x in joined(plan.children().apply(i))]

    monkeypatch.setattr(toxicity, "saved", watched)
    # Labels of a large corpus are too many to broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert queries.toxicity_scores(spark, str(tmp_path)).count() == 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    columns = [x for plan in plans for x in joined(plan)]
    assert columns and not any("text#" in x for x in columns)
