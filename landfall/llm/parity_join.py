"""Near duplicates by a join of parity sketches.

Each distinct word shingle of a text flips one bit of the text's sketch.  Two sketches
then differ in at most as many bits as the texts have shingles apart, so texts as
similar as asked for have sketches within a known distance d.  Sketches are cut into
groups of five words of 64 bits, more than d / 3 groups in all: one group differs in at
most two bits, so three of its five words are equal (more where d leaves fewer bits a
group).  Texts that share such words are candidates, and their shingles are compared in
full.

The distance depends on the texts' sizes, so sketches are made and joined per window of
sizes: one for the sizes of each band and one for pairs on both sides of its start.  Few
groups a text keep many shingles in each signature, so unrelated texts rarely share one.
Texts with equal sets of shingles are one node from the start.

A first join on a tenth of the signatures finds most groups of near copies; the full one
then skips signatures whose texts are all linked already.  Nothing is capped: what shares
a signature is compared until all of it is in one component or every pair is settled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import tokens
from landfall.llm.common import parted, saved
from landfall.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BAND_GROWTH = 1.4
# Sketch words in a group, and how many of them may differ.
GROUP_WORDS, SPARE_WORDS = 5, 2
# Texts are cut into shingles in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 500_000
# Signatures compared in one task, about.
GROUP_SIGNATURES = 2_000_000
# Words of the short sketch that every text has, whatever its size.
SHORT_WORDS = 8
# Texts under one signature that are compared in one step, and such texts in one task.
CELL_TEXTS, TASK_TEXTS = 4_000, 200_000
_WORD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingle_sets(w: tokens.Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct shingles of each text, and the text of each, in order of text.

    A text with fewer than ``k`` words has one shingle, all of its words.
    """
    n_words = np.bincount(w.doc, minlength=w.n_docs)
    length = np.minimum(n_words, k)[w.doc]
    first = np.concatenate([[0], np.cumsum(n_words)])[w.doc]
    place = np.arange(len(w.key)) - first
    starts = np.flatnonzero(place + length <= n_words[w.doc])
    key = length[starts].astype(np.uint64)
    for i in range(k):
        inside = i < length[starts]
        word = w.key[np.minimum(starts + i, max(len(w.key) - 1, 0))]
        key = np.where(inside, tokens.mixed(key * _WORD[0] + word), key)
    doc = w.doc[starts]
    _, one = np.unique(key ^ tokens.mixed(doc.astype(np.uint64) * _WORD[1] + _WORD[2]), return_index=True)
    one.sort()
    return key[one], doc[one]


class Windows:
    """Ranges of set sizes that are joined on their own, with the number of sketch groups of each.

    Smaller sets than the first start are only similar to equal ones or to sets beyond it.
    """

    def __init__(self, percent: int, largest: int):
        starts = [(100 + percent) // max(2 * (100 - percent), 1) + 1]
        growth = max(BAND_GROWTH, 100 / percent + 0.01)
        while starts[-1] <= largest:
            starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * growth)))
        self.starts = np.array(starts)
        self.low = -(-self.starts * percent // 100)
        self.high = (self.starts - 1) * 100 // percent
        # The largest sum of two sizes: on both sides of each start, then within each band.
        both = np.concatenate([self.starts - 1 + self.high, 2 * (self.starts[1:] - 1)])
        apart = both * (100 - percent) // (100 + percent)
        self.groups = apart // (SPARE_WORDS + 1) + 1
        # In one group at most this many bits differ, and so at most as many words.
        self.spare = apart // self.groups

    def entries(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, window) of every window in which a text takes part; texts without shingles have none."""
        band = np.searchsorted(self.starts, size, "right") - 1
        inside = np.flatnonzero(band >= 0)
        above = inside[size[inside] <= self.high[band[inside]]]
        below = np.flatnonzero((size > 0) & (size >= self.low[np.minimum(band + 1, len(self.starts) - 1)]))
        return (np.concatenate([above, below, inside]),
                np.concatenate([band[above], band[below] + 1, len(self.starts) + band[inside]]))


def signatures(key: np.ndarray, doc: np.ndarray, n_docs: int, windows: Windows,
               first_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each text's sketches, or only the first of each group, and the text of each."""
    size = np.bincount(doc, minlength=n_docs)
    start = np.concatenate([[0], np.cumsum(size)])
    of, window = windows.entries(size)
    groups = windows.groups[window]
    offset = np.concatenate([[0], np.cumsum(GROUP_WORDS * groups)])
    # One row per shingle and window in which its text takes part.
    entry = np.repeat(np.arange(len(of)), size[of])
    row = np.arange(len(entry)) - np.repeat(np.cumsum(size[of]) - size[of], size[of]) + start[of][entry]
    bits = key[row]
    word = ((bits >> np.uint64(32)) * (GROUP_WORDS * groups[entry]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    sketch = np.zeros(offset[-1], np.uint64)
    np.bitwise_xor.at(sketch, offset[entry] + word, np.uint64(1) << (bits & np.uint64(63)))
    sketch = sketch.reshape(-1, GROUP_WORDS)
    at = np.repeat(np.arange(len(of)), groups)
    number = np.arange(len(at)) - np.repeat(np.cumsum(groups) - groups, groups)
    tag = tokens.mixed((window[at].astype(np.uint64) << np.uint64(40)) + (number.astype(np.uint64) << np.uint64(8)))
    signs, owners = [], []
    for spare in range(SPARE_WORDS + 1):
        own = np.flatnonzero(windows.spare[window[at]] == spare)
        for i, chosen in enumerate(combinations(range(GROUP_WORDS), GROUP_WORDS - spare)):
            sign = tag[own] + np.uint64(i)
            for column in chosen:
                sign = tokens.mixed(sign * _WORD[0] + sketch[own, column])
            signs.append(sign)
            owners.append(of[at[own]])
            if first_only:
                break
    return np.concatenate(signs), np.concatenate(owners)


def _set_keys(key: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """One 64-bit key per set of shingles, whatever their order."""
    total = np.zeros(n_docs, np.uint64)
    np.add.at(total, doc, tokens.mixed(key * _WORD[3]))
    return tokens.mixed(total + np.bincount(doc, minlength=n_docs).astype(np.uint64)).view(np.int64)


def whole_sketches(key: np.ndarray, doc: np.ndarray, n_docs: int) -> list[bytes]:
    """One sketch per text, of at least two bits a shingle and a power of two in all.

    Such sketches can be folded: the exclusive or of two halves is the sketch of half the size.
    """
    size = np.bincount(doc, minlength=n_docs)
    words = 1 << np.maximum(np.ceil(np.log2(np.maximum(2 * size, 1))).astype(int) - 6, 0)
    end = np.cumsum(words)
    sketch = np.zeros(end[-1] if n_docs else 0, np.uint64)
    bits = tokens.mixed(key + _WORD[2])
    word = ((bits >> np.uint64(6)) % words[doc].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(sketch, (end - words)[doc] + word, np.uint64(1) << (bits & np.uint64(63)))
    data = sketch.tobytes()
    return [data[8 * (b - n):8 * b] for b, n in zip(end.tolist(), words.tolist())]


def short_sketches(key: np.ndarray, doc: np.ndarray, n_docs: int) -> list[bytes]:
    """One sketch of ``SHORT_WORDS`` words per text."""
    sketch = np.zeros((n_docs, SHORT_WORDS), np.uint64)
    bits = tokens.mixed(key + _WORD[3])
    np.bitwise_xor.at(sketch, (doc, (bits >> np.uint64(6)) % np.uint64(SHORT_WORDS)), np.uint64(1) << (bits & np.uint64(63)))
    return [row.tobytes() for row in sketch]


def distance(a: bytes, b: bytes) -> int:
    """In how many bits two whole sketches differ, the larger one folded to the size of the smaller."""
    a, b = sorted((a, b), key=len)
    x, y, n = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while n > 8 * len(a):
        n //= 2
        y = (y >> n) ^ (y & ((1 << n) - 1))
    return (x ^ y).bit_count()


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    """Size, node, whole and short sketch of every document's set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in tokens.words(batch.column(1), chunk_bytes=SLICE_BYTES):
                key, doc = shingle_sets(w, k)
                size = np.bincount(doc, minlength=w.n_docs)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0)[w.first:w.first + w.n_docs],
                    "text_key": batch.column(2)[w.first:w.first + w.n_docs], "n_shingles": size,
                    "node": pa.array(_set_keys(key, doc, w.n_docs), mask=size == 0),
                    "sketch": pa.array(whole_sketches(key, doc, w.n_docs), pa.binary()),
                    "short": pa.array(short_sketches(key, doc, w.n_docs), pa.binary())})

    return docs.select("id", "text", F.xxhash64("text")).mapInArrow(
        measure, "id long, text_key long, n_shingles long, node long, sketch binary, short binary")


def _packed_runs(node: np.ndarray, component: np.ndarray, n: np.ndarray) -> bytes:
    """Texts with how many signatures each has; a text linked with nothing is its own component, which packs to zeros."""
    return node.astype("<i8").tobytes() + (component ^ node).astype("<i8").tobytes() + n.astype("<i4").tobytes()


def _unpacked_runs(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(row) // 20 for row in rows]
    node, other = (np.concatenate([np.frombuffer(row, "<i8", n, i * 8 * n) for row, n in zip(rows, sizes)]) for i in (0, 1))
    return node, node ^ other, np.concatenate([np.frombuffer(row, "<i4", n, 16 * n) for row, n in zip(rows, sizes)])


def shared_signatures(docs: DataFrame, k: int, percent: int, first_only: bool) -> DataFrame:
    """Which nodes share which signatures, where not all of them are in one ``component`` already.

    Only half of a signature's bits travel.  Among the signatures of one task that joins a
    few unlike texts by chance, which the later steps tell apart.
    """
    largest, n_bytes = docs.agg(F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    windows = Windows(percent, (largest or 0) // 2 + 1)
    per_group = 1 if first_only else math.comb(GROUP_WORDS, SPARE_WORDS)
    per_byte = per_group / (SPARE_WORDS + 1) * 2 * (100 - percent) / (100 + percent) / 3
    n_groups = max(1, math.ceil((n_bytes or 0) * per_byte / GROUP_SIGNATURES))

    def dealt(slices: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        node, component, sign, of = (np.concatenate(x) for x in zip(*slices))
        group = ((sign >> np.uint64(32)) % np.uint64(n_groups)).astype(np.int32)
        sign = sign.astype(np.uint32)
        order = np.lexsort((of, group))
        sign, of, group = sign[order], of[order], group[order]
        present, starts = np.unique(group, return_index=True)
        runs, signs = [], []
        for a, b in zip(starts, np.append(starts[1:], len(group))):
            own, sizes = np.unique(of[a:b], return_counts=True)
            runs.append(_packed_runs(node[own], component[own], sizes))
            signs.append(sign[a:b].tobytes())
        return pa.RecordBatch.from_pydict({"group": pa.array(present, pa.int32()),
                                           "runs": pa.array(runs, pa.binary()), "signs": pa.array(signs, pa.binary())})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(1)
            linked = np.asarray(known.is_valid())
            known = known.fill_null(0).to_numpy()
            slices, n_docs, n_bytes = [], 0, 0
            for w in tokens.words(batch.column(0), chunk_bytes=SLICE_BYTES):
                key, doc = shingle_sets(w, k)
                node = _set_keys(key, doc, w.n_docs)
                here = slice(w.first, w.first + w.n_docs)
                component = np.where(linked[here], known[here], node)
                # Copies in one slice are signed once.
                first = np.zeros(w.n_docs, bool)
                first[np.unique(node, return_index=True)[1]] = True
                sign, of = signatures(key[first[doc]], doc[first[doc]], w.n_docs, windows, first_only)
                slices.append((node, component, sign, (of + n_docs).astype(np.int32)))
                n_docs, n_bytes = n_docs + w.n_docs, n_bytes + len(w.data)
                # Several slices leave together, as each row that is sent has a cost of its own.
                if n_bytes >= tokens.CHUNK_BYTES or here.stop == len(batch):
                    yield dealt(slices)
                    slices, n_docs, n_bytes = [], 0, 0

    def meet(table: pa.Table) -> pa.Table:
        nodes, components, n = _unpacked_runs(table["runs"].to_pylist())
        sign = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint32)
        run = np.repeat(np.arange(len(nodes), dtype=np.int32), n)
        order = np.argsort(sign)
        sign, run = sign[order], run[order]
        new = np.concatenate([[True], sign[1:] != sign[:-1]])
        starts = np.flatnonzero(new)
        component = components[run]
        apart = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
        keep = apart[np.cumsum(new) - 1]
        sign, node = sign[keep], nodes[run[keep]]
        order = np.lexsort((node, sign))
        sign, node = sign[order], node[order]
        once = np.ones(len(sign), bool)
        once[1:] = (sign[1:] != sign[:-1]) | (node[1:] != node[:-1])
        return pa.table({"sign": sign[once] + (np.int64(table["group"][0].as_py()) << 32), "node": node[once]})

    return (docs.select("text", "component").mapInArrow(sign, "group int, runs binary, signs binary")
            .groupBy("group").applyInArrow(meet, "sign long, node long"))


def _exact_set(text: str, k: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1))))


def close_enough(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that their sizes and whole sketches do not rule out."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [distance(x, y) * (100 + percent) <= n * (100 - percent)
                    for n, x, y in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    one, two = (sketches.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(two, "b").filter(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return both.select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b").mapInArrow(check, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose texts are as similar as asked for, by their shingles themselves."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(64)(lambda text: _exact_set(text, k))
        for batch in batches:
            a, b = (batch.column(i).to_pylist() for i in (2, 3))
            linked = []
            for x, y in zip(a, b):
                x, y = shingles(x), shingles(y)
                both = len(x & y)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    one, two = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return (pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(check, "a long, b long"))


def similar_members(signed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes under one signature, but in two components, that their short sketches do not rule out.

    Texts are compared where they meet and only close pairs leave the task.  A large group is
    cut into parts, and every two parts meet in a step of their own.
    """
    parts = F.ceil(F.col("n") / CELL_TEXTS).cast("int")
    own = F.pmod(F.hash("node"), "parts")
    cells = (signed.join(sketches.select("node", "n_shingles", "short"), "node").withColumn("parts", parts)
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("sign", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "node", "component", "n_shingles", "short"))
    tasks = max(1, math.ceil(signed.count() / TASK_TEXTS))

    def compare(table: pa.Table) -> pa.Table:
        cell, node, component, size = (table[c].to_numpy() for c in ("cell", "node", "component", "n_shingles"))
        short = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint64).reshape(-1, SHORT_WORDS)
        order = np.argsort(cell, kind="stable")
        cell, node, component, size, short = (x[order] for x in (cell, node, component, size, short))
        end = np.searchsorted(cell, cell, "right")
        one, found, step = np.arange(len(cell)), [np.zeros((0, 2), np.int64)], 0
        while len(one):  # compare each text with the next one of its cell, then the one after that
            step += 1
            one = one[one + step < end[one]]
            a, b = one, one + step
            near = (component[a] != component[b]) & (
                100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
            a, b = a[near], b[near]
            apart = np.bitwise_count(short[a] ^ short[b]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
            found.append(np.sort(np.stack([node[a[near]], node[b[near]]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (cells.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
            .applyInArrow(compare, "a long, b long").distinct())


def _links(docs: DataFrame, shared: DataFrame, sketches: DataFrame, links: DataFrame | None,
           every_pair: bool, k: int, percent: int) -> DataFrame:
    """Links between nodes that share a signature and that ``links`` leaves apart.

    Unless ``every_pair`` is set, each candidate is held against the most central text of
    its signatures, which settles whole groups of near copies; then what is still apart is
    compared pair by pair.
    """
    grouped = shared.withColumn("component", F.col("node"))
    if links is not None:
        now = components(links).withColumnRenamed("component", "known")
        grouped = shared.join(now, "node", "left").withColumn("component", F.coalesce("known", "node")).drop("known")
    # Similar texts share many signatures; those that the same texts share are compared once.
    members = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members{i}") for i in range(2)]
    apart = (grouped.groupBy("sign").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n"), *members)
             .filter("low < high").groupBy("n", "members0", "members1")
             .agg(F.min("sign").alias("sign"), F.count("*").alias("times")))
    open_ = saved(grouped.join(apart.select("sign", "n", (F.col("n") * F.col("times")).alias("company")), "sign"),
                  "open-signatures")
    if every_pair:
        pairs = similar_members(open_, sketches, percent)
    else:
        # Texts that share signatures with many others are nearest to the origin of their group.
        central = open_.groupBy("node").agg(F.sum("company").alias("weight"))
        leader = open_.join(central, "node").groupBy("sign").agg(
            F.max(F.struct("weight", "node", "component")).alias("l"))
        one = leader.select("sign", "l.weight", F.col("l.node").alias("a"), F.col("l.component").alias("component_a"))
        two = open_.select("sign", F.col("node").alias("b"), F.col("component").alias("component_b"))
        # One candidate for each text is enough here.
        pairs = (one.join(two, "sign").filter("component_a != component_b").groupBy("b")
                 .agg(F.max(F.struct("weight", "a"))["a"].alias("a")).select("a", "b"))
    near = saved(close_enough(pairs, sketches, percent), "close-pairs")
    wanted = near.select(F.col("a").alias("node")).union(near.select("b")).distinct().join(sketches, "node")
    wanted = saved(wanted.select("node", F.col("id").alias("first"), "text_key"), "wanted-texts")
    # An id may have several texts; the key tells which one the node stands for.
    own = (F.col("id") == F.col("first")) & (F.xxhash64("text") == F.col("text_key"))
    likely, _ = parted(docs, wanted.select(F.col("first").alias("id")), "id")
    texts = saved(likely.join(wanted, own).select("node", "text")
                  .dropDuplicates(["node"]), "candidate-texts")
    return saved(verified(near, texts, k, percent), "verified-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    A document's set holds its distinct ``k``-word shingles, A-Z lower-cased; documents
    are linked when their sets' Jaccard similarity is at least ``percent``.  Documents
    without words are linked with nothing.  Rows that repeat an id each get a row; they
    are one document for the links.  A null id joins no component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    nodes = saved(_shingle_sets(docs, k), "shingle-sets")
    sets = nodes.filter("node is not null and id is not null")
    # One document stands for each set.
    sketches = saved(sets.groupBy("node").agg(F.min(F.struct("id", "text_key", "n_shingles", "sketch", "short")).alias("first"))
                     .select("node", "first.*"), "set-sketches")
    unlinked = docs.withColumn("component", F.lit(None).cast("long"))
    shared = saved(shared_signatures(unlinked, k, percent, first_only=True), "first-signatures")
    links = _links(docs, shared, sketches, None, False, k, percent)
    linked = saved(components(links).join(sets.select("node", "id"), "node").groupBy("id")
                   .agg(F.min("component").alias("component")), "linked-documents")
    likely, others = parted(docs, linked, "id")
    known = likely.join(linked, "id", "left").unionByName(others.withColumn("component", F.lit(None).cast("long")))
    shared = saved(shared_signatures(known, k, percent, first_only=False), "shared-signatures")
    for every_pair in (False, True):
        links = links.union(_links(docs, shared, sketches, links, every_pair, k, percent))
    # An id with several texts ties their sets together.
    tied = saved(sets.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b"), "tied-sets")
    links = links.union(sets.join(tied.select("id", "a"), "id").select("a", F.col("node").alias("b")))
    joined = sets.select("node", "id").join(components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = saved(joined.select("node", "component").distinct().join(smallest, "component")
                  .groupBy("node").agg(F.min("component_id").alias("component_id")), "set-components")
    return nodes.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
