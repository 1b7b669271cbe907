"""Near duplicates among more text than one slice holds; all texts are made up here."""

import random
import tracemalloc

import pyarrow as pa

from landfall.llm import parity_join
from tests.support import shuffled_bytes

N = 2_400


def _texts():
    r = random.Random(4)
    word = ["".join(r.choices("abcdefgh", k=6)) for _ in range(2_000)]
    texts = [" ".join(r.choices(word, k=120)) for _ in range(N)]
    for i in range(0, 100, 2):  # a copy and a near copy, far behind the first text
        texts[N - 1 - i] = texts[i]
        texts[N // 2 + i] = texts[i] + " tail"
    return texts


def test_copies_are_found_across_slices_in_little_memory(spark, monkeypatch):
    texts, steps = _texts(), []
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    send = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, f, *a, **k: steps.append((df.columns, f)) or send(df, f, *a, **k))
    got = {r.doc_id: r.component_id for r in parity_join.near_duplicates(docs).collect()}
    wanted = {i: i for i in range(N)}
    for i in range(0, 100, 2):
        wanted[N - 1 - i] = wanted[N // 2 + i] = i
    assert got == wanted

    signing = [f for columns, f in steps if columns == ["text", "component"]]
    batch = pa.RecordBatch.from_pydict({"text": texts, "component": pa.nulls(N, pa.int64())})
    for sign in signing:
        list(sign(iter([batch])))  # tables of powers are made once
        tracemalloc.start()
        list(sign(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40_000_000
    assert len(signing) == 2


def test_texts_without_a_candidate_are_not_shuffled(spark, monkeypatch):
    r = random.Random(5)
    texts = [r.randbytes(2_000).hex(" ") for _ in range(1_000)]
    texts[-10:] = [text + " tail" for text in texts[:10]]  # near copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    save, found = parity_join.saved, []
    monkeypatch.setattr(parity_join, "saved", lambda df, label: found.append((label, df)) or save(df, label))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {x.doc_id: x.component_id for x in parity_join.near_duplicates(docs).collect()}
        sent = []
        for df in [df for label, df in found if label == "candidate-texts"]:
            df.collect()
            sent.append(shuffled_bytes(df._jdf.queryExecution().executedPlan()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: i - 990 if i >= 990 else i for i in range(1_000)}
    assert 0 < max(sent) < sum(map(len, texts)) / 5
