"""Remove passages that occur more than once, by suffix arrays.

A passage of 200 bytes is removed wherever it starts a second time, in the same text or
another.  Comparing all suffixes of a corpus is needless: in every 200-byte window the
32-byte string with the smallest hash is its anchor, so equal windows have equal anchors.
The windows of one anchor form a snippet.  Snippets that are equal as a whole are
repeated as a whole; only snippets that share an anchor and differ elsewhere are compared
window by window.  They are dealt into shards by anchor, and each shard gets a suffix
array (Larsson-Sadakane refinement) with common prefixes (Kasai's bound).  An anchor with
more snippets than a shard takes is split over several, whose windows are merged by
binary search.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.common import saved

PASSAGE_BYTES = 200
ANCHOR_BYTES = 32
SHARD_BYTES = 4_000_000
# An anchor with more different snippets than this is split over shards.
SHARD_SNIPPETS = 10_000
_PLACE = np.uint64((1 << 30) - 1)


def snippets_of(offsets: np.ndarray, data: np.ndarray, size: int = PASSAGE_BYTES) -> dict[str, np.ndarray]:
    """The snippets of some texts: ``doc``, first and last window, and keys of anchor and content."""
    sums = tokens.prefix_sums(data)
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - size + 1, 0)
    total = int(n_windows.sum())
    if not total:
        return {c: np.zeros(0, np.int64) for c in ("doc", "first", "last", "anchor", "snippet")}
    doc = np.repeat(np.arange(len(lengths)), n_windows)
    start = np.arange(total) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + offsets[:-1][doc]
    grams = tokens.range_keys(sums, slice(None, -ANCHOR_BYTES), slice(ANCHOR_BYTES, None))
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, size - ANCHOR_BYTES + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    place = (np.minimum(low[start], low[start + span - width]) & _PLACE).astype(np.int64)
    new = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(doc) != 0)])
    first = start[new]
    last = start[np.concatenate([new[1:], [True]])]
    content = tokens.range_keys(sums, first, last + size) + (last - first).astype(np.uint64)
    begin = offsets[:-1][doc[new]]
    return {"doc": doc[new], "first": first - begin, "last": last - begin,
            "anchor": grams[place[new]].view(np.int64), "snippet": tokens.mixed(content).view(np.int64)}


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order.

    Ranks by the first 8 bytes are refined by the rank of what follows, doubling the
    length each time; suffixes whose place is settled are left alone.  Long ties are
    sorted out too, for Kasai's bound only holds in the full order.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(key)
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    h = 8
    while True:
        tied = ~(new & np.concatenate([new[1:], [True]]))
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        suffix = order[at]
        behind = np.where(suffix + h < n, rank[np.minimum(suffix + h, n - 1)] + 1, 0)
        both = rank[suffix] * (n + 1) + behind
        inner = np.argsort(both)
        order[at], both = suffix[inner], both[inner]
        new[at] = np.concatenate([[True], np.diff(both) != 0])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, ``most`` at most.

    A suffix shares at least as much as the one d bytes before it in the text, less d.
    Every 64th suffix is compared from its start, then those halfway between, and so on,
    each from the bound that its neighbour gives.
    """
    n, step = len(text), 64
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words |= padded[i:i + n].astype(np.uint64) << np.uint64(8 * i)
    shared = np.zeros(n, np.int64)
    for first, every in [(0, step)] + [(step >> i, step >> (i - 1)) for i in range(1, 7)]:
        at = np.arange(first, n, every)
        length = np.maximum(shared[at - first] - first, 0) if first else np.zeros(len(at), np.int64)
        length[before[at] < 0] = 0
        going = np.flatnonzero((before[at] >= 0) & (length < most))
        while len(going):
            a, b = at[going] + length[going], before[at[going]] + length[going]
            room = n - np.maximum(a, b)
            differ = words[np.minimum(a, n - 1)] ^ words[np.minimum(b, n - 1)]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
            equal = np.minimum(equal, np.maximum(room, 0))
            length[going] += equal
            going = going[(equal == 8) & (length[going] < most)]
        shared[at] = np.minimum(length, most)
    return shared[order]


def repeated_windows(texts: list[bytes], size: int = PASSAGE_BYTES) -> list[np.ndarray]:
    """For each text, which of its windows of ``size`` bytes stand elsewhere in the texts too."""
    lengths = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(lengths) - lengths
    whole = np.zeros(len(text), bool)
    for start, length in zip(starts, lengths):
        whole[start:start + max(length - size + 1, 0)] = True
    order = suffix_array(text)
    shared = common_prefixes(text, order, size)
    # Windows that run over the end of a text are passed over.
    at = np.flatnonzero(whole[order])
    found = np.zeros(len(text), bool)
    if len(at) > 1:
        same = np.minimum.reduceat(shared, at[:-1] + 1)
        # The last stretch runs to the end of the array; it ends at the last whole window.
        same[-1] = shared[at[-2] + 1:at[-1] + 1].min()
        same = same >= size
        found[order[at[1:][same]]] = True
        found[order[at[:-1][same]]] = True
    return [found[s:s + max(n - size + 1, 0)] for s, n in zip(starts, lengths)]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    yield from zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = PASSAGE_BYTES,
                      shard_snippets: int = SHARD_SNIPPETS) -> DataFrame:
    """Every document without the passages of ``size`` bytes that start anywhere else as well.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the kept
    bytes as ``kept``.  All copies of a passage go, the first one too; matches never run
    over the end of a text.  Null texts are empty; texts under ``size`` bytes stay whole.
    Rows that repeat an id are texts of their own, so equal rows of enough bytes go.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            for first, offsets, data in tokens.text_chunks(batch.column(1)):
                found = snippets_of(offsets, data, size)
                yield pa.RecordBatch.from_pydict({"row": row[first:][found.pop("doc")], **found})

    snippets = saved(docs.select("row", "text").mapInArrow(
        cut, "row long, first long, last long, anchor long, snippet long"), "snippets")
    one = F.struct("row", "first", "last")
    contents = (snippets.groupBy("anchor", "snippet").agg(F.count("*").alias("n"), F.min(one).alias("one")))
    contents = saved(contents.join(
        snippets.groupBy("anchor").agg(F.count("*").alias("uses")).filter("uses > 1"), "anchor"), "repeated-anchors")
    whole = contents.filter("n > 1").select(F.col("anchor").alias("a"), F.col("snippet").alias("s"))
    removed = snippets.join(whole, (F.col("anchor") == F.col("a")) & (F.col("snippet") == F.col("s"))).select(
        "row", F.col("first").alias("start"), (F.col("last") + size).alias("end"))

    # Anchors with different snippets: one text of each goes to the anchor's shard.
    mixed = saved(contents.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "mixed-anchors")
    edges = contents.join(mixed, "anchor")
    n_edges = mixed.agg(F.sum("kinds")).first()[0] or 0
    shards = max(1, math.ceil(n_edges * 1.5 * size / SHARD_BYTES))
    split = F.ceil(F.col("kinds") / shard_snippets)
    places = edges.select(F.col("one.row").alias("row"), F.struct(
        "anchor", "snippet", F.col("one.first").alias("first"), F.col("one.last").alias("last"),
        (F.col("n") > 1).alias("known"), (split > 1).alias("split"),
        F.pmod(F.xxhash64("anchor", F.pmod("snippet", split)), F.lit(shards)).cast("int").alias("shard")).alias("place"))
    wanted = saved(places.groupBy("row").agg(F.collect_list("place").alias("places")), "wanted-snippets")
    pieces = (docs.select("row", F.col("text").cast("binary").alias("data")).join(wanted, "row")
              .select("row", "data", F.explode("places").alias("p"))
              .select("row", "p.*", F.substring("data", (F.col("p.first") + 1).cast("int"),
                                                (F.col("p.last") - F.col("p.first") + size).cast("int")).alias("piece")))

    def compare(table: pa.Table) -> pa.Table:
        part = table.to_pandas().drop_duplicates(["anchor", "snippet"])
        out = []
        for p, found in zip(part.itertuples(index=False), repeated_windows(part["piece"].tolist(), size)):
            if not p.known:  # snippets found whole elsewhere are removed already
                out += [(p.row, p.first + a, p.first + b - 1 + size, None) for a, b in _runs(found)]
            if p.split:
                keys = [hashlib.blake2b(p.piece[i:i + size], digest_size=8).digest() for i in range(len(found))]
                out += [(p.row, p.first + i, p.first + i + size, int.from_bytes(k, "little", signed=True))
                        for i, k in enumerate(keys)]
        row, start, end, key = zip(*out) if out else ((), (), (), ())
        return pa.table({"row": pa.array(row, pa.int64()), "start": pa.array(start, pa.int64()),
                         "end": pa.array(end, pa.int64()), "window": pa.array(key, pa.int64())})

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("window")
        keys = table["window"].to_numpy()
        n = np.searchsorted(keys, keys, "right") - np.searchsorted(keys, keys, "left")
        return table.filter(pa.array(n > 1)).select(["row", "start", "end"])

    compared = saved(pieces.groupBy("shard").applyInArrow(compare, "row long, start long, end long, window long"),
                     "compared-snippets")
    across = compared.filter("window is not null").withColumn("part", F.pmod("window", F.lit(64 * shards)))
    removed = (removed.union(compared.filter("window is null").select("row", "start", "end"))
               .union(across.groupBy("part").applyInArrow(merge, "row long, start long, end long")))
    spans = saved(removed.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "removed-spans")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, n_spans = [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > at or not n_spans:
                        kept.append(data[at:span[0]])
                        n_spans += 1
                    at = max(at, span[1])
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest))
            n, gone, n_spans, sha, kept = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()), "kept_sha256": pa.array(sha, pa.string()),
                "kept": pa.array(kept, pa.binary())})

    return (docs.join(spans, "row", "left").select("id", F.col("text").cast("binary"), "spans")
            .mapInArrow(strip, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))
