"""A Merkle manifest of a dataset: digests that prove each row belongs to it.

The rows of each tree are put in order and cut into aligned blocks.  Once a block knows its
own root, the blocks exchange roots in rounds, like a butterfly network: in round r, eight
blocks whose numbers differ in one base-8 digit meet, and each of them hashes their common
ancestor for itself.  After the last round every block holds the tree's root and all
digests beside its way up, so no pass from the root back down is needed.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import saved

FANOUT = 8
# Leaves of a block, a power of the fanout; one task hashes a whole block at a time.
BLOCK_LEAVES = FANOUT ** 4
DIGEST_CHARACTERS = 64

BLOCK = "tree string, block long, blocks long, digest string"
PROVEN = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def positioned(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each ``tree`` by ``id`` and ``leaf``; ``leaves`` is the tree's size.

    Rows are sorted by range, so a tree may span many tasks, and even equal rows can part.
    """
    order = ["tree", "id", "leaf", "row"]
    rows = saved(leaves.withColumn("row", F.monotonically_increasing_id())
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("row", F.monotonically_increasing_id())
                 .withColumn("part", F.spark_partition_id()), "sorted-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"),
                          F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return rows.join(starts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift")


class Step(NamedTuple):
    """The digests before and after one's own in a run that is hashed together."""

    left: str
    right: str


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """Digests of some aligned leaves and of every level above them."""
    found = [leaves]
    for _ in range(height):
        below = found[-1]
        found.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def way_up(tree: list[list[str]], leaf: int) -> list[Step]:
    """What stands beside a leaf and its ancestors, below the top level."""
    steps = []
    for level in tree[:-1]:
        first = leaf - leaf % FANOUT
        steps.append(Step("".join(level[first:leaf]), "".join(level[leaf + 1:first + FANOUT])))
        leaf //= FANOUT
    return steps


def height_of(leaves: int) -> int:
    """Levels above so many leaves."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def block_tree(block: pa.Table) -> list[list[str]]:
    return levels(block["leaf"].to_pylist(), height_of(block["block_leaves"][0].as_py()))


def block_root(block: pa.Table) -> pa.Table:
    """The digest of a block and the number of blocks in its tree."""
    blocks = -(-block["leaves"][0].as_py() // block["block_leaves"][0].as_py())
    root = block_tree(block.sort_by("position"))[-1][0]
    return block.select(["tree", "block"]).slice(0, 1).append_column("blocks", pa.array([blocks])).append_column(
        "digest", pa.array([root]))


def exchanged(blocks: DataFrame, step: int) -> DataFrame:
    """One round: raise every block's digest by a level, after ``step`` blocks share each digest.

    ``path`` gains what stood beside the block's digest.  The last digest of a level may be
    held by fewer blocks than the others; those then also send it to the partners of the
    missing ones.  Trees that have reached their root stay as they are.
    """
    node, low = F.expr(f"block div {step}"), F.expr(f"block % {step}")
    holders = F.least(F.lit(step), F.col("blocks") - F.col("node") * step)
    partners = F.when(F.col("node") % FANOUT == 0, F.array("low")).otherwise(
        F.sequence(F.col("low"), F.lit(step - 1).cast("long"), holders))
    sent = (blocks.withColumns({"node": node, "low": low})
            .select("tree", "blocks", F.expr(f"node div {FANOUT}").alias("parent"), F.explode(partners).alias("partner"),
                    F.struct("node", "low", "block", "digest", "path").alias("sender")))
    # At most eight senders meet: one for each digest under a parent.
    met = (sent.groupBy("tree", "blocks", "parent", "partner")
           .agg(F.sort_array(F.collect_list("sender")).alias("senders"))
           .withColumn("run", F.array_join("senders.digest", ""))
           .select("*", F.posexplode("senders").alias("i", "own")).filter("own.low = partner"))
    beside = F.struct(F.substring("run", F.lit(1), F.col("i") * DIGEST_CHARACTERS).alias("left"),
                      F.substring("run", (F.col("i") + 1) * DIGEST_CHARACTERS + 1, F.length("run")).alias("right"))
    rises = F.col("blocks") > step
    return met.select("tree", "own.block", "blocks",
                      F.when(rises, F.sha2("run", 256)).otherwise(F.col("own.digest")).alias("digest"),
                      F.when(rises, F.array_append("own.path", beside)).otherwise(F.col("own.path")).alias("path"))


def with_roots(blocks: DataFrame) -> DataFrame:
    """Give every block its tree's root as ``digest``, and the ``path`` to it."""
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    blocks = blocks.withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    step = 1
    while step < most:
        blocks = exchanged(blocks, step)
        step *= FANOUT
    return saved(blocks, "block-proofs")


def prove(block: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every leaf of a block, and the root that the leaf now shown leads to."""
    block, top = block.sort_by("position"), above.to_pylist()[0]
    tree, path = block_tree(block), [Step(**s) for s in top["path"]]
    proofs, folded = [], []
    for i, shown in enumerate(block["shown"].to_pylist()):
        steps = way_up(tree, i) + path
        proofs.append(digest("".join(s.left + s.right for s in steps)))
        for s in steps:
            shown = digest(s.left + shown + s.right)
        folded.append(shown)
    return pa.table({"id": block["id"], "leaf": block["leaf"], "subroot": [top["subroot"]] * len(block),
                     "root": [top["root"]] * len(block), "proof_sha256": proofs, "folded_root": folded})


def manifest(rows: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", leaf_col: str = "leaf",
             shown_col: str = "shown", block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Prove every row's digest against the roots of its tree and of the whole dataset.

    ``leaf_col`` holds the row's digest when the manifest is made, ``shown_col`` the digest
    that a reader now finds.  Returns the id, the leaf, ``subroot`` (the tree's root),
    ``root``, ``proof_sha256`` (of all digests beside the way up), ``folded_root`` (what the
    shown digest and the proof lead to) and ``verified`` (that this is the root).

    Leaves stand in order of their id, those without one first, and rows that repeat an id in
    order of their digests.  Rows without a tree value form the first tree.  A dataset of one
    row has its leaf as root, and an empty table gives no rows.
    """
    # The prefix tells a missing value from an empty one and keeps the order of the others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = positioned(rows.select(tree.alias("tree"), F.col(id_col).alias("id"),
                                    F.col(leaf_col).alias("leaf"), F.col(shown_col).alias("shown")))
    # A tree that fits into one block is only as high as its leaves need.
    leaves = leaves.withColumns({"block": F.expr(f"position div {block_leaves}"),
                                 "block_leaves": F.least("leaves", F.lit(block_leaves))})
    blocks = with_roots(saved(leaves.groupBy("tree", "block").applyInArrow(block_root, BLOCK), "block-roots"))

    # The trees' roots are the leaves of one more tree, in which each is a block of its own.
    subroots = positioned(blocks.filter("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("digest").alias("leaf")))
    top = with_roots(subroots.select("tree", F.col("position").alias("block"), F.col("leaves").alias("blocks"),
                                     F.col("leaf").alias("digest")))
    top = top.join(subroots.select(F.col("position").alias("block"), "id"), "block").select(
        F.col("id").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("last_steps"))
    above = blocks.join(top, "tree").select("tree", "block", F.col("digest").alias("subroot"), "root",
                                            F.concat("path", "last_steps").alias("path"))
    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        prove, f"id {leaves.schema['id'].dataType.simpleString()}, {PROVEN}")
    return proven.select(F.col("id").alias(id_col), *proven.columns[1:],
                         (F.col("folded_root") == F.col("root")).alias("verified"))
