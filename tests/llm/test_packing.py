"""Packed sequences against whole-text token ids; all texts are made up here."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import packing

# Contractions, marks after letters, other white space, letters that lower-case to two characters.
ODD = [None, "", " \n", "it's, we'LL!! (ok). 12,3. dogs', 's, x's. 'll ll' don't.)", "\u0130stanbul \u0130, a\u00a0b \u2003 x\u0301, \u00e9.",
       "<|endoftext|>. a<|endoftext|>, </w> a</w>) \u2013dash\u2013 a&&& b***. c-, 100%", "\u00a0 \u0130 word", "\u65e5\u672c\u8a9e\u3002 \ufb01 \u01c5 \u00aa\u00b2"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    r = random.Random(3)
    word = ["".join(r.choices("abcdefgh\u00e9\u00df'-,.", k=r.randint(1, 12))) for _ in range(2_000)]
    return ODD + [" ".join(r.choices(word, k=r.randint(1, 900))) for _ in range(60)] + [" ".join(r.choices(word, k=9_000))]


def _ids(path, text):
    found = packing.tokenizer(path).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*found, packing.END_ID], "<u4")


def test_words_give_the_ids_of_whole_texts(path, monkeypatch):
    texts = _texts()
    want = [_ids(path, t)[:-1].tolist() for t in texts]
    own = packing.WordTokenizer(path)
    assert [ids.tolist() for ids in own.encode(pa.array(texts))] == want
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 500)  # forgets between batches
    assert [ids.tolist() for t in texts for ids in own.encode(pa.array([t], pa.string()))] == want


@pytest.mark.parametrize("in_order", [False, True])
def test_each_id_lies_in_one_piece(spark, path, monkeypatch, in_order):
    monkeypatch.setattr(packing, "SEQUENCES_PER_GROUP", 40)
    texts = _texts()
    rows = [(i if i % 3 else None, t, i / 100, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, time double, row string, place int").repartition(3)
    out = packing.packed_sequences(docs, path, sequence_tokens=512, order_col="time" if in_order else None).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for p in out:
        sequences[p.sequence_id].append((p.offset, p.length))
        pieces[p.doc_id].append(p)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    for i, text in enumerate(texts):
        if i % 3:
            ids, at = _ids(path, text), 0
            for p in sorted(pieces[i], key=lambda p: p.start):
                assert (p.start, p.doc_tokens) == (at, len(ids))
                assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
                at += p.length
            assert at == len(ids)
    assert sum(p.length for p in pieces[None]) == sum(len(_ids(path, t)) for t in texts[::3])
    if in_order:  # a group is a stretch of documents, and later groups hold later ones
        spans = defaultdict(list)
        for p in out:
            if p.doc_id:
                spans[p.sequence_id >> 32].append(p.doc_id)
        spans = [spans[part] for part in sorted(spans)]
        assert len(spans) > 2 and all(max(a) <= min(b) for a, b in zip(spans, spans[1:]))


def test_groups_keep_every_piece_in_order():
    import pandas as pd

    pieces = pd.DataFrame({"length": random.Random(1).choices(range(1, 90), k=3_000)})
    batches = [pieces[i:i + 700] for i in range(0, 3_000, 700)]
    groups = list(packing._groups(iter(batches), 5_000))
    assert pd.concat(groups)["length"].tolist() == pieces["length"].tolist()
    assert all(5_000 <= g["length"].sum() < 10_090 for g in groups) and len(groups) > 10


def test_an_empty_table_gives_no_sequences(spark, path):
    assert packing.packed_sequences(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
