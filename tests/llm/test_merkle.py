"""The manifest against a plain Merkle tree, on small rows that are made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm import merkle


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields):
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([_sha("".join(found[-1][i:i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def _beside(levels, i):
    for level in levels[:-1]:
        first = i // 8 * 8
        yield "".join(level[first:i]), "".join(level[i + 1:first + 8])
        i //= 8


def _plain(rows):
    """(id, leaf, subroot, root, proof digest, folded root) of rows (id, text, lang)."""
    trees = {}
    for i, text, lang in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, _leaf(i, text), i, _leaf(i, text and text.lower())))
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    leaves = {x: sorted(trees[x], key=lambda r: r[:3]) for x in names}
    levels = {x: _levels([r[2] for r in leaves[x]]) for x in names}
    top = _levels([levels[x][-1][0] for x in names])
    for t, name in enumerate(names):
        for k, (_, _, leaf, i, shown) in enumerate(leaves[name]):
            steps = [*_beside(levels[name], k), *_beside(top, t)]
            proof = _sha("".join(a + b for a, b in steps))
            for a, b in steps:
                shown = _sha(a + shown + b)
            yield i, leaf, levels[name][-1][0], top[-1][0], proof, shown, shown == top[-1][0]


def _manifest(spark, rows, **kw):
    # The last columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, lang string, tree string, position int")
    docs = docs.withColumns({"leaf": merkle.row_digest(F.col("doc_id"), F.col("text")),
                             "shown": merkle.row_digest(F.col("doc_id"), F.lower("text"))})
    return merkle.manifest(docs.repartition(3), **kw).collect()


@pytest.mark.parametrize("block_leaves", [8, 64, 4096])
def test_manifest_equals_a_plain_tree(spark, block_leaves):
    # 777 rows make blocks of 8 exchange over three rounds, with a ragged end in each.
    rows = [(i * 7 % 1000, f"Text {i}" if i % 3 else f"text {i}", "en") for i in range(777)]
    rows += [(i, None if i == 3 else "é" * i, "de") for i in range(9)] + [(1, "Alone", None), (2, "", "")]
    rows += [(5, "same", "fr"), (5, "same", "fr"), (5, "Other", "fr"), (None, "no id", "fr"), (None, None, "fr")]
    rows += [(i, "one", f"tree {i}") for i in range(10)]
    got = _manifest(spark, rows, block_leaves=block_leaves)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain(rows)))
    assert {r.verified for r in got} == {True, False}


def test_a_single_row_is_its_own_root(spark):
    (row,) = _manifest(spark, [(1, "a", "en")])
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _sha("")


def test_an_empty_table_has_no_manifest(spark):
    assert _manifest(spark, []) == []
