"""Language-model scores by deleted interpolation.

The model starts from smoothed word frequencies.  Each higher order mixes in the
maximum-likelihood estimate of the next word given the one or two before it.  How much
weight the estimate gets depends on how often its context was seen: contexts are put in
buckets by frequency, and each bucket's weight is learned by expectation-maximisation
on a part of the corpus that is deleted from the estimates meanwhile.

Every word, pair and triple of the corpus is counted.  The counts have no bound, so they
stay distributed: chunks of texts send each distinct sequence once to the group that
counts it, and get the corpus's count back.  Only the weights of the buckets are gathered.
Chunks are stored in buckets, so their texts stay where they are when the counts come back,
and deleted texts have chunks of their own, so weights are learned without the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.common import saved, saved_in_buckets

SMOOTHING = 0.1
EM_STEPS = 30
# Sequences are counted in groups of about this many, and in this many groups at least.
GROUP_SEQUENCES, MIN_GROUPS = 4_000_000, 64
# Words are far fewer than pairs and triples: so many groups' words are counted as one.
WORD_GROUPS = 8
# Steps between the sorted keys of a chunk in one group are random in this many bytes.
RANDOM_BYTES = 4
# Larger chunks repeat fewer sequences, but take more memory.
CHUNK_BYTES = 6_000_000
# Texts are stored until their counts are back; this level takes a sixth less disk than the fastest.
TEXT_LEVEL = 6
# While weights are learned, ratios of probabilities are told apart by this part of a power of two.
RATIO_STEPS = 64
END = np.uint64(0x5D0C0E4D5D0C0E4D)
_PAIR, _TRIPLE = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)

HELD_OUT, KEPT, DELETED = 0, 1, 2
_TEXT = np.dtype([("id", "<i8"), ("has_id", "i1"), ("part", "i1"), ("bytes", "<i8"), ("tokens", "<i8")])


def _squeezed(values: np.ndarray, raw: int = 0) -> bytes:
    """Whole numbers of 64 bits, compressed; their first bytes stand together, as those are mostly 0.

    The ``raw`` last bytes of each are stored as they are, for numbers that are random there.
    """
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    packed = pa.compress(planes[raw:].tobytes(), codec="zstd", asbytes=True)
    return len(values).to_bytes(8, "little") + planes[:raw].tobytes() + packed


def _restored(data: bytes, raw: int = 0) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    packed = 8 + raw * n
    planes = data[8:packed] + pa.decompress(data[packed:], decompressed_size=(8 - raw) * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<i8")[:, 0]


def _sequence(w: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, each text closed by the end token, and the text of each."""
    keys = np.full(len(w.key) + w.n_docs, END)
    keys[np.arange(len(w.key)) + w.doc] = w.key
    sizes = np.bincount(w.doc, minlength=w.n_docs) + 1
    return keys, np.repeat(np.arange(w.n_docs), sizes)


def _starts(doc: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], doc[1:] != doc[:-1]])


def _before(values: np.ndarray, starts: np.ndarray, at_start: int | np.uint64) -> np.ndarray:
    """The value of the token before each token."""
    return np.where(starts, at_start, np.roll(values, 1))


def _sequences(texts: np.ndarray, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, pairs and triples that end at each token of a chunk, and the text of each token.

    A text's first token ends a pair with the end before it, but no triple.  Keys come as
    the distinct ones and the place of each among them: words, pairs, then triples.
    """
    offsets = np.concatenate([[0], np.cumsum(texts["bytes"])]).astype(np.int64)
    data = pa.decompress(packed, decompressed_size=int(offsets[-1]), codec="zstd", asbytes=True) if offsets[-1] else b""
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    slices = [(w.first, *_sequence(w)) for w in tokens.words(column)]
    word, doc = np.concatenate([keys for _, keys, _ in slices]), np.concatenate([first + doc for first, _, doc in slices])
    starts = _starts(doc)
    pair = tokens.mixed(_before(word, starts, END) * _PAIR + word)
    triple = tokens.mixed(_before(pair, starts, END) * _TRIPLE + word)[~starts]
    keys, place = np.unique(np.concatenate([word, pair, triple]), return_inverse=True)
    return keys, place, doc


def _grouped(keys: np.ndarray, words: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key, and the keys' order by group; those at ``words`` have groups below 0."""
    group = (keys % np.uint64(groups)).astype(np.int64)
    group[words] = -1 - group[words] // WORD_GROUPS
    return group, np.argsort(group, kind="stable")


def chunks_of(rows: DataFrame) -> DataFrame:
    """Texts (``doc_id``, ``text``, ``part``) packed into chunks: what is known of them, and their bytes.

    A chunk holds either ``deleted`` texts or others.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = pa.Codec("zstd", compression_level=TEXT_LEVEL).compress
        for whole in batches:
            deleted = whole.column(2).to_numpy() == DELETED
            for batch, kind in ((whole.filter(pa.array(~deleted)), False), (whole.filter(pa.array(deleted)), True)):
                row, ids, part = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
                for first, offsets, data in tokens.text_chunks(batch.column(3), CHUNK_BYTES):
                    here = slice(first, first + len(offsets) - 1)
                    texts = np.zeros(len(offsets) - 1, _TEXT)
                    texts["id"] = ids[here].fill_null(0).to_numpy()
                    texts["has_id"] = ids[here].is_valid().to_numpy(zero_copy_only=False)
                    texts["part"], texts["bytes"] = part[here], np.diff(offsets)
                    yield pa.RecordBatch.from_pydict({
                        "chunk": row[first:first + 1], "deleted": [kind], "texts": pa.array([texts.tobytes()], pa.binary()),
                        "data": pa.array([squeeze(data.tobytes(), asbytes=True)], pa.binary())})

    return (rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part", "text")
            .mapInArrow(pack, "chunk long, deleted boolean, texts binary, data binary"))


def sequence_counts(chunks: DataFrame, groups: int) -> DataFrame:
    """How often the corpus has the sequences of each chunk, by ``chunk`` and ``group``.

    ``total`` counts all texts that are learnt from; ``kept`` leaves out the deleted ones and
    is there for deleted chunks only.  ``n_words``, ``n_tokens`` and ``n_kept_tokens`` add up
    to the distinct words and the tokens of these texts.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, deleted, texts, data in zip(*(c.to_pylist() for c in batch.columns)):
                texts = np.frombuffer(texts, _TEXT)
                keys, place, doc = _sequences(texts, data)
                learnt = texts["part"][doc] != HELD_OUT
                n = np.bincount(place[np.concatenate([learnt, learnt, learnt[~_starts(doc)]])], minlength=len(keys))
                group, order = _grouped(keys, place[:len(doc)], groups)
                # A group holds few enough keys to tell them apart by 48 bits; in order, steps between them are small.
                short = (keys >> np.uint64(16)).astype(np.int64)
                present, first = np.unique(group[order], return_index=True)
                cuts = list(zip(first, np.append(first[1:], len(keys))))
                steps = [np.diff(short[order[a:b]], prepend=0) for a, b in cuts]
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array(present, pa.int32()), "chunk": pa.array([chunk] * len(present), pa.int64()),
                    "deleted": pa.array([deleted] * len(present)),
                    "keys": pa.array([_squeezed(s, RANDOM_BYTES) for s in steps], pa.binary()),
                    "n": pa.array([_squeezed(n[order[a:b]]) for a, b in cuts], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_restored(k, RANDOM_BYTES)) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        n, deleted = np.concatenate([_restored(x) for x in table["n"].to_pylist()]), table["deleted"].to_numpy()
        total = np.bincount(place, n).astype(np.int64)
        kept = np.bincount(place, np.where(np.repeat(deleted, np.diff(ends, prepend=0)), 0, n)).astype(np.int64)
        parts = [place[a:b] for a, b in zip(np.append(0, ends[:-1]), ends)]
        sizes = np.zeros((3, len(parts)), np.int64)
        if table["group"][0].as_py() < 0:
            sizes[:, 0] = np.count_nonzero(total), total.sum(), kept.sum()
        return pa.table({"chunk": table["chunk"], "group": table["group"], "deleted": table["deleted"],
                         "total": pa.array([_squeezed(total[p]) for p in parts], pa.binary()),
                         "kept": pa.array([_squeezed(kept[p]) if d else None for p, d in zip(parts, deleted)], pa.binary()),
                         "n_words": sizes[0], "n_tokens": sizes[1], "n_kept_tokens": sizes[2]})

    return (chunks.select("chunk", "deleted", "texts", "data")
            .mapInArrow(send, "group int, chunk long, deleted boolean, keys binary, n binary")
            .groupBy("group").applyInArrow(count, "chunk long, group int, deleted boolean, total binary, kept binary, "
                                                  "n_words long, n_tokens long, n_kept_tokens long"))


def with_counts(chunks: DataFrame, found: DataFrame, groups: int, use: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table],
                schema: str) -> DataFrame:
    """What ``use`` makes of each chunk's texts, the text of each token, and the counts of the word, the
    pair and the triple that end there.  ``found`` has these by ``chunk`` and ``group``."""
    def receive(chunk: pa.Table, found: pa.Table) -> pa.Table:
        texts = np.frombuffer(chunk["texts"][0].as_py(), _TEXT).copy()
        keys, place, doc = _sequences(texts, chunk["data"][0].as_py())
        n, starts = len(doc), _starts(doc)
        total = np.zeros(len(keys), np.int64)
        total[_grouped(keys, place[:n], groups)[1]] = np.concatenate(
            [_restored(x) for x in found.sort_by("group")["found"].to_pylist()])
        texts["tokens"] = np.bincount(doc, minlength=len(texts))
        counts = np.zeros((3, n), np.int64)
        counts[:2] = total[place[:2 * n]].reshape(2, n)
        counts[2, ~starts] = total[place[2 * n:]]
        return use(texts, doc, counts)

    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(receive, schema)


class Model(NamedTuple):
    """Sizes of the corpus that is learnt from, and the weight of each bucket after one and two words."""

    n_texts: int
    n_tokens: int
    n_words: int
    weights: tuple[np.ndarray, ...] = ()

    def orders(self, counts: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each higher order the bucket of every token's context, the estimate's ratio to the
        probability in the order below, and that probability."""
        below = self.probability(counts[0])
        for order in (1, 2):
            # Every word but an end is followed by one token, so a context's count is that of its words.
            seen = _before(counts[order - 1], starts, self.n_texts if order == 1 else 0)
            bucket = np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(int) + 1, 0)
            ratio = counts[order] / np.maximum(seen, 1) / below
            yield bucket, ratio, below
            if len(self.weights) < order:
                return
            weight = self.weights[order - 1][bucket]
            below = below * (weight * ratio + 1 - weight)
        yield bucket, ratio, below

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.n_words + 1))


def mixture_weights(bucket: np.ndarray, ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weight of the estimate in each of 64 buckets, from ``n`` deleted tokens with each ratio."""
    weight = np.full(64, 0.5)
    total = np.bincount(bucket, n, 64)
    for _ in range(EM_STEPS):
        w = weight[bucket]
        ours = np.bincount(bucket, n * w * ratio / (w * ratio + 1 - w), 64)
        weight = np.where(total > 0, np.minimum(ours / np.maximum(total, 1), 0.999), weight)
    # Nothing was seen after contexts of the first bucket; others without a token to learn from
    # take the weight of the next rarer contexts.
    weight[0] = 0.0
    for i in range(1, 64):
        if not total[i]:
            weight[i] = weight[i - 1]
    return weight


def _ratios(counted: DataFrame, model: Model) -> DataFrame:
    """How many deleted tokens have which ratio (``step``) in which bucket, in the first order without weights."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sizes = _restored(sizes)
                starts = _starts(np.repeat(np.arange(len(sizes)), sizes))
                bucket, ratio, _ = list(model.orders(_restored(counts).reshape(3, -1), starts))[-1]
                step = np.round(np.log2(np.maximum(ratio, 2.0 ** -200)) * RATIO_STEPS).astype(np.int64)
                cells, n = np.unique(np.stack([bucket, step]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"bucket": cells[0], "step": cells[1], "n": n})

    return (counted.mapInArrow(measure, "bucket long, step long, n long")
            .groupBy("bucket", "step").agg(F.sum("n").alias("n")))


def language_model_scores(docs: DataFrame, held_out: Column, deleted: Column, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Score every document by a model learned from those that are not ``held_out``.

    ``held_out`` and ``deleted`` are conditions on the id.

    Learning documents that are ``deleted`` only count towards estimates once the weights
    are learned.  Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (log10 probability by single words) and
    ``score`` (log10 probability by the whole model).  Null, empty and blank texts are one
    end token.  Rows are scored one by one, also where they repeat an id.  Without any
    document to learn from, all tokens are unknown and equally likely.
    """
    # A row whose id is null is neither held out nor learnt from.
    part = F.when(~held_out, F.when(deleted, DELETED).otherwise(KEPT)).otherwise(HELD_OUT)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       part.alias("part"))
    n_bytes, n_texts, n_kept = rows.agg(F.sum(F.octet_length("text")), F.count_if(F.col("part") != HELD_OUT),
                                        F.count_if(F.col("part") == KEPT)).first()
    groups = max(MIN_GROUPS, math.ceil(3 * (n_bytes or 0) / 8 / GROUP_SEQUENCES))
    chunks = saved_in_buckets(chunks_of(rows), "chunk", "text-chunks")
    found = saved(sequence_counts(chunks, groups), "sequence-counts")
    n_words, n_tokens, n_kept_tokens = (n or 0 for n in found.agg(*map(F.sum, ("n_words", "n_tokens", "n_kept_tokens"))).first())

    def as_counted(texts: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pa.table({"sizes": pa.array([_squeezed(texts["tokens"])], pa.binary()),
                         "counts": pa.array([_squeezed(counts.ravel())], pa.binary())})

    without_deleted = found.filter("deleted").select("chunk", "group", F.col("kept").alias("found"))
    counted = saved(with_counts(chunks.filter("deleted"), without_deleted, groups, as_counted, "sizes binary, counts binary"),
                    "deleted-counts")
    learning = Model(n_kept, n_kept_tokens, n_words)
    for _ in range(2):
        cells = _ratios(counted, learning).toPandas()
        weights = mixture_weights(cells["bucket"].to_numpy(np.int64), 2.0 ** (cells["step"].to_numpy(float) / RATIO_STEPS),
                                  cells["n"].to_numpy(float))
        learning = learning._replace(weights=(*learning.weights, weights))
    model = Model(n_texts, n_tokens, n_words, learning.weights)

    def score(texts: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> pa.Table:
        *_, (_, _, whole) = model.orders(counts, _starts(doc))
        return pa.table({
            id_col: pa.array(texts["id"], mask=texts["has_id"] == 0), "n_tokens": texts["tokens"].copy(),
            "n_known": np.bincount(doc, counts[0] > 0, len(texts)).astype(np.int64),
            "base_score": np.bincount(doc, np.log10(model.probability(counts[0])), len(texts)),
            "score": np.bincount(doc, np.log10(whole), len(texts))})

    scored = with_counts(chunks, found.select("chunk", "group", F.col("total").alias("found")), groups, score,
                         f"`{id_col}` long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        id_col, held_out.alias("held_out"), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
