"""Exact duplicates by naming fixed-size blocks.

Every text is cut into fixed-size blocks of bytes.  Blocks are sorted by a 64-bit key
and, under one key, by content; a block's integer name is its key and its place among
the different contents that share the key.  Adjacent names are paired and the pairs
named the same way, level by level, until each document has one name.  Two documents
have the same name exactly when their bytes are equal: a clash of keys only adds a
second place under the key, it never merges two contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import saved

BLOCK_BYTES = 16_384


def _key(content: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(content), 64 - key_bits)


def with_names(rows: DataFrame, key_bits: int = 64) -> DataFrame:
    """Replace the column ``content`` by its integer ``name`` (key, place).

    Copies collapse to one content per key inside each task before the shuffle, so a
    content held by a third of all rows costs one row per task.  Only contents whose
    key is shared with a different content are written out and joined back; that
    table is normally empty and Spark broadcasts it by its size.
    """
    rows = rows.withColumn("key", _key(F.col("content"), key_bits))
    clashes = (rows.groupBy("key").agg(F.collect_set("content").alias("contents"))
               .filter(F.size("contents") > 1)
               .select("key", F.posexplode(F.array_sort("contents")).alias("place", "content")))
    return (rows.join(saved(clashes, "name-clashes"), ["key", "content"], "left")
            .withColumn("name", F.struct("key", F.coalesce("place", F.lit(0)).alias("place")))
            .drop("key", "content", "place"))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """One row per document: ``id``, ``text_sha256`` and its ``identity``.

    Equal texts, and only they, have equal identities.  Null counts as the empty text.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    texts = (docs.select(F.col(id_col).alias("id"), data.alias("data"))
             .withColumn("row", F.monotonically_increasing_id())
             .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("data") / block_bytes)).cast("int")))
    starts = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = texts.select(
        "row", "id", "n_blocks", F.sha2("data", 256).alias("text_sha256"),
        F.posexplode(F.transform(starts, lambda i: F.substring(
            F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "content"))
    level = saved(with_names(blocks, key_bits), "block-names")
    done = level.filter("n_blocks = 1").select("id", "text_sha256", "n_blocks", "name")
    firsts = level.filter("n_blocks > 1 and pos = 0").select("row", "id", "text_sha256")
    level = level.filter("n_blocks > 1").select("row", "n_blocks", "pos", "name")
    blocks_left = level.agg(F.max("n_blocks")).first()[0] or 1
    while blocks_left > 1:
        pairs = (level.groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).cast("int").alias("pair"))
                 .agg(F.min_by("name", "pos").alias("left"),
                      F.when(F.count("*") > 1, F.max_by("name", "pos")).alias("right"))
                 .select("row", "n_blocks", F.col("pair").alias("pos"),
                         F.struct("left", "right").alias("content")))
        level = saved(with_names(pairs, key_bits), "pair-names")
        blocks_left = (blocks_left + 1) // 2
    # Short documents reach one name early and keep pairing it with nothing, so names
    # of the last level are comparable between documents of the same block count.
    long = firsts.join(level, "row").select("id", "text_sha256", "n_blocks", "name")
    return done.union(long).select("id", "text_sha256", F.struct("n_blocks", "name").alias("identity"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """Group documents with equal texts; the largest id of each group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null and empty texts are equal to each other.  Rows that repeat an
    id are separate members of their groups.  An empty table gives an empty result;
    columns besides the two named are never read.
    """
    named = saved(document_names(docs, id_col, text_col, block_bytes, key_bits), "document-names")
    groups = saved(named.groupBy("identity").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                   .filter("group_size > 1"), "copy-groups")
    keep = F.coalesce("keep_id", "id")
    return named.join(groups, "identity", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("id") == keep, F.lit(True)).alias("kept"), "text_sha256")
