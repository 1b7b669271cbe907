"""Pack tokenised documents into training sequences of balanced cost.

The cost of a document in a sequence is linear in its tokens, for the layers that work
token by token, plus quadratic, for attention.  Documents are taken in descending order
of cost; each goes to the cheapest sequence that still has room for it.  What fits
nowhere whole is cut to fill the room that is left.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.common import saved

SEQUENCE_TOKENS = 4096
END_ID = 2
# Attention over n tokens costs as much as the other layers when n reaches this.
BALANCE_TOKENS = 8192
# Pieces up to this length carry their ids with them, so that they can still be cut.
CUTTABLE_TOKENS = 512
# Sequences packed together.
SEQUENCES_PER_GROUP = 2_000
# Groups are packed one after the other where there are more of them than this.
MAX_TASKS = 20_000
# A worker remembers the ids of this many words before it starts afresh.
REMEMBERED_WORDS = 2_000_000
WORDS_AT_ONCE = 100
# How the vocabulary marks a token that ends a word.
WORD_END = "</w>"
# Punctuation that is encoded alike after any letter or digit.
TAILS = np.zeros(256, bool)
TAILS[list(b".,;:!?)#$%&*-")] = True

PIECES = "place double, row long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
          " sequence_id long, offset long")


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Each distinct word is encoded once and remembered: with such a tokenizer a text's
    ids are those of its words, one after the other.  Punctuation that ends a word is
    remembered apart from it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _alone(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [word.decode("utf-8", "replace") for word in words], add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.array([i for x in found for i in x], np.uint32)

    def _encoded(self, words: list[bytes], n_letters: int) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words.

        The first ``n_letters`` words hold no ASCII but letters.  They are encoded many at a
        time: a word of letters alone has one id that ends a word.
        """
        parts = []
        groups = [words[i:min(i + WORDS_AT_ONCE, n_letters)] for i in range(0, n_letters, WORDS_AT_ONCE)]
        lines = [b" ".join(group).decode("utf-8", "replace") for group in groups]
        for group, line, found in zip(groups, lines, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            whole = len(ends) == len(group) and line.replace(" ", "").isalpha()
            parts.append((np.diff(ends, prepend=0), ids) if whole else self._alone(group))
        parts.append(self._alone(words[n_letters:]))
        return np.concatenate([sizes for sizes, _ in parts]), np.concatenate([ids for _, ids in parts])

    def _places(self, w: tokens.Words) -> np.ndarray:
        """Where the ids of each word are remembered; new words are encoded first."""
        keys, first, inverse = np.unique(w.key, return_index=True, return_inverse=True)
        known = np.zeros(len(keys), bool)
        if len(self.keys):
            known = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys
            if len(self.keys) + (~known).sum() > REMEMBERED_WORDS:
                self._forget()
                known[:] = False
        new = np.flatnonzero(~known)
        if len(new):
            others = np.concatenate([[0], np.cumsum(tokens.NOT_LETTER[w.data])])
            mixed = others[w.end[first[new]]] > others[w.start[first[new]]]
            new = np.concatenate([new[~mixed], new[mixed]])
            data = w.data.tobytes()
            sizes, ids = self._encoded([data[a:b] for a, b in zip(w.start[first[new]].tolist(), w.end[first[new]].tolist())],
                                       int((~mixed).sum()))
            places = len(self.sizes) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
            self.keys, self.places = np.concatenate([self.keys, keys[new]]), np.concatenate([self.places, places])
            order = np.argsort(self.keys, kind="stable")  # quick where most keys are in order already
            self.keys, self.places = self.keys[order], self.places[order]
        return self.places[np.searchsorted(self.keys, keys)][inverse]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        for w in tokens.words(column, tails=TAILS):
            place = self._places(w)
            sizes = self.sizes[place]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[place] - (ends - sizes), sizes) + np.arange(sizes.sum())]
            per_doc = np.bincount(w.doc, sizes, w.n_docs).astype(np.int64)
            yield from np.split(ids, np.cumsum(per_doc)[:-1])


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer of a file; it keeps what it has learnt between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, order_col: str | None = None) -> DataFrame:
    """Tokenise documents, end each with the end id, and cut them into pieces of a sequence at most.

    ``place`` is the document's value of ``order_col``, else null, and ``row`` numbers the documents.
    """
    schema = pa.schema([("place", pa.float64()), *((c, pa.int64()) for c in (
        "row", "doc_id", "start", "length", "ids_crc32", "doc_tokens")), ("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            known = zip(*(c.to_pylist() for c in batch.columns[:3]))
            for doc, ids in zip(known, tokenizer(tokenizer_path).encode(batch.column(3))):
                ids = np.append(ids, np.uint32(END_ID))
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start:start + sequence_tokens]
                    kept = piece.astype("<u4").tobytes() if len(piece) <= CUTTABLE_TOKENS else None
                    rows.append((*doc, start, len(piece), crc(piece), len(ids), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows
                else [pa.array([], f.type) for f in schema], schema=schema)

    place = F.col(order_col) if order_col else F.lit(None)
    return (docs.select(place.cast("double"), F.monotonically_increasing_id(), F.col(id_col).cast("long"),
                        F.coalesce(F.col(text_col), F.lit("")))
            .mapInArrow(pieces, PIECES))


def packed(pieces: pd.DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Assign the pieces of one group to sequences numbered from 0."""
    pieces = pieces.sort_values(["length", "row", "start"], ascending=[False, True, True])
    n = math.ceil(pieces["length"].sum() / sequence_tokens)
    room, open_, full = [sequence_tokens] * n, [(0.0, i) for i in range(n)], []
    cost = [0.0] * n
    out = []

    def put(i: int, row, start: int, length: int, ids_crc32: int) -> None:
        out.append((None if pd.isna(row.doc_id) else int(row.doc_id), start, length, ids_crc32, row.doc_tokens, i, sequence_tokens - room[i]))
        room[i] -= length
        cost[i] += length + length * length / BALANCE_TOKENS
        if room[i]:
            heapq.heappush(open_, (cost[i], i))

    for row in pieces.itertuples(index=False):
        start, left = row.start, row.length
        while left:
            # Sequences too full for longer pieces come back as the pieces get shorter.
            while full and -full[0][0] >= left:
                i = heapq.heappop(full)[1]
                heapq.heappush(open_, (cost[i], i))
            while open_ and room[open_[0][1]] < left:
                i = heapq.heappop(open_)[1]
                heapq.heappush(full, (-room[i], i))
            if open_:
                i, length = heapq.heappop(open_)[1], left
            elif row.length <= CUTTABLE_TOKENS and full:
                i = heapq.heappop(full)[1]
                length = room[i]
            else:
                room.append(sequence_tokens)
                cost.append(0.0)
                i, length = len(room) - 1, left
            if length == row.length:
                put(i, row, start, length, row.ids_crc32)
            else:
                ids = np.frombuffer(row.ids, "<u4")[start - row.start:start - row.start + length]
                put(i, row, start, length, crc(ids))
            start, left = start + length, left - length
    return pd.DataFrame(out, columns=[c.split()[0] for c in PACKED.split(",")]).astype({"doc_id": "Int64"})


def _groups(batches: Iterator[pd.DataFrame], group_tokens: int) -> Iterator[pd.DataFrame]:
    """Consecutive pieces of about ``group_tokens`` tokens; what is left at the end joins the last ones."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["length"].sum())
        while size >= 2 * group_tokens:
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.searchsorted(np.cumsum(rows["length"].to_numpy()), group_tokens)) + 1
            yield rows[:cut]
            held, size = [rows[cut:]], int(rows["length"][cut:].sum())
    if size:
        yield pd.concat(held, ignore_index=True)


def packed_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     sequence_tokens: int = SEQUENCE_TOKENS, order_col: str | None = None) -> DataFrame:
    """One row per piece of a document: where it starts, its length and its place in a sequence.

    Pieces are packed in groups of about 2,000 sequences.  With ``order_col``, groups follow
    that column: sequences with a smaller id hold earlier documents, but within a group the
    order is free.  Otherwise pieces are dealt at random, so neither a source nor a very long
    document meets in one group.

    Null and empty texts are one end token.  Rows that repeat an id are packed one by one; a
    null id stays null.  Rows without a value in ``order_col`` come first.  An empty table
    gives no sequences.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, id_col, text_col, sequence_tokens, order_col), "token-pieces")
    group_tokens = sequence_tokens * SEQUENCES_PER_GROUP
    groups = math.ceil((pieces.agg(F.sum("length")).first()[0] or 0) / group_tokens)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for group in _groups(batches, group_tokens):
            done = packed(group, sequence_tokens)
            yield done.assign(sequence_id=done["sequence_id"] + first)
            first += int(done["sequence_id"].max()) + 1

    order = ["place", "row", "start"] if order_col else [F.xxhash64("row", "start"), "row", "start"]
    return (pieces.repartitionByRange(max(1, min(groups, MAX_TASKS)), *order).sortWithinPartitions(*order)
            .mapInPandas(pack, PACKED))
