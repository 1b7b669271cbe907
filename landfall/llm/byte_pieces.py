"""Byte-level BPE token ids of whole texts, and texts of token ids.

The vocabulary comes as ranks: each token's bytes, and its place in the order of merges.
It is written out as a sentencepiece model whose pieces are those bytes, each shown as one
character, with the negative rank as score, so that the best-scored merge is always the one
with the lowest rank.  Texts are split by a pattern and every part is encoded on its own.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits a text before its parts are encoded: endings such as 's, letters, numbers, other
# signs (each with one space before), and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One character for each byte, none of which has a meaning of its own in a model.
BYTE_CHARACTERS = "".join(map(chr, range(0x100, 0x200)))
_BYTE_CODES = codecs.charmap_build(BYTE_CHARACTERS)
UNKNOWN = "<unk>"
# A worker remembers the ids of this many parts, each of at most so many characters.
REMEMBERED_PARTS, REMEMBERED_LENGTH = 200_000, 32

# Texts of about this size are encoded before their ids leave the worker.
SLICE_BYTES = 2_000_000


def shown(data: bytes) -> str:
    """Bytes as characters of ``BYTE_CHARACTERS``."""
    return codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0]


def hidden(text: str) -> bytes:
    """The bytes that ``shown`` turned into characters."""
    return codecs.charmap_encode(text, "strict", _BYTE_CODES)[0]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece BPE model; a piece's id is its rank.

    Ranks run from 0 without gaps.  The unknown piece that every model needs comes last;
    texts never use it where the vocabulary has all 256 bytes.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    # Fields of a piece: 1 text, 2 score, 3 type (1 normal, 2 unknown).
    pieces = [_block(1, shown(t).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, 1)
              for rank, t in enumerate(tokens)]
    pieces.append(_block(1, UNKNOWN.encode()) + b"\x15" + struct.pack("<f", 0) + _number(3, 2))
    # Fields of the trainer: 3 model type (2 is BPE), 40 id of the unknown piece, 41 to 43 ids of
    # control pieces, here absent (-1).
    absent = (1 << 64) - 1
    trainer = _number(3, 2) + _number(40, len(tokens)) + b"".join(_number(f, absent) for f in (41, 42, 43))
    # The normaliser leaves texts alone: 1 name, 3 space in front, 4 fewer spaces, 5 escaped spaces.
    normaliser = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(_block(1, p) for p in pieces) + _block(2, trainer) + _block(3, normaliser)


class ByteTokenizer(dict):
    """Encodes texts and decodes ids with the model of one vocabulary file.

    As a dictionary it holds the ids of the parts it has met.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(pattern).findall
        self.ranks = read_ranks(path)
        self.model = SentencePieceProcessor(model_proto=serialised_model(self.ranks))
        self.pieces = [hidden(self.model.id_to_piece(i)) for i in range(len(self.ranks))]

    def __missing__(self, part: str) -> list[int]:
        data = part.encode()
        # A part that is a token is that token, whether or not merges lead there.
        whole = self.ranks.get(data)
        ids = self.model.encode(shown(data)) if whole is None else [whole]
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


_tokenizers: dict[tuple[str, str], ByteTokenizer] = {}


def tokenizer(path: str, pattern: str = PATTERN) -> ByteTokenizer:
    """The worker's own tokenizer of a vocabulary; it keeps what it has learnt between tasks."""
    if (path, pattern) not in _tokenizers:
        _tokenizers[path, pattern] = ByteTokenizer(path, pattern)
    return _tokenizers[path, pattern]


def _slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch (id, text) whose texts stay under a size; a longer text is a part of its own."""
    first = held = 0
    for row, size in enumerate(pc.binary_length(batch.column(1)).fill_null(0).to_pylist()):
        if held and held + size > most_bytes:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    yield batch.slice(first)


def tokenised(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
              pattern: str = PATTERN) -> DataFrame:
    """The id of each row, the token ids of its text (``ids``) and the bytes they stand for (``decoded``).

    Texts are encoded whole, whatever their length, and without special tokens: their
    strings in a text are ordinary text.  Null and empty texts have no ids.  Rows that repeat
    an id or lack one stay as they are, an empty table gives no rows, and columns besides the
    two named are never read.  ``ranks_path`` must exist on every executor.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(ranks_path, pattern)
        for part in (part for batch in batches for part in _slices(batch)):
            ids = [np.array(own.encode(t or ""), np.int32) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(own.decode, ids), pa.binary())],
                ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(tokens, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary")
    return found.withColumnRenamed("id", id_col)


def decoded(ids: Column | str, ranks_path: str, pattern: str = PATTERN) -> Column:
    """The bytes (binary) that stored token ids stand for; null ids stay null."""
    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = tokenizer(ranks_path, pattern).decode
        for lists in batches:
            yield pd.Series([None if x is None else decode(x) for x in lists], dtype=object)

    return data(ids)
