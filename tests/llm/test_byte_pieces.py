"""Byte-level token ids against the vocabulary's own library."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from landfall.llm import byte_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_pieces.PATTERN, mergeable_ranks=byte_pieces.read_ranks(RANKS),
                             special_tokens={})


def _texts():
    """Invented texts: odd white space, many scripts, tokens run together, and very long parts."""
    r = random.Random(3)
    tokens = [t.decode("utf-8", "ignore") for t in byte_pieces.read_ranks(RANKS)]
    return [None, "", " ", "\n\n  a \t\x1f\x85 b", "It's we'll 'tis", "<|endoftext|> Ā ģ ǿ <unk>", "naïve 東京 🤖🏽 Ⅷ ½",
            "a" * 50_000, " " * 5_000 + "x", "\x00Āǿ", *("".join(r.choices(tokens, k=40)) for _ in range(200))]


def test_ids_equal_those_of_the_library(spark, library):
    texts = _texts()
    # The last columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, id string, ids int")
    found = byte_pieces.tokenised(docs, RANKS).withColumn("stored", byte_pieces.decoded("ids", RANKS)).collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.decoded == row.stored == text.encode()


def test_texts_are_encoded_in_slices():
    texts = [None, "a" * 60, "b" * 30, "c" * 20, "d" * 500, "", "e"]
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": texts})
    parts = [part.column(0).to_pylist() for part in byte_pieces._slices(batch, 100)]
    assert parts == [[0, 1, 2], [3], [4], [5, 6]]


def test_every_character_is_split_like_the_library_does(library):
    own = byte_pieces.tokenizer(RANKS)
    for start in range(0, 0x110000, 0x400):
        if not 0xD800 <= start < 0xE000:
            text = "".join(f"a{chr(c)}1 {chr(c)} b" for c in range(start, start + 0x400))
            assert own.encode(text) == library.encode_ordinary(text), hex(start)


def test_an_empty_table_has_no_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pieces.tokenised(docs, RANKS).collect() == []


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_pieces.serialised_model({b"a": 0, b"b": 2})
