"""From raw documents to training sequences, in five stages.

Each stage takes what the one before kept.  A stage's output is written as Parquet and
read again before the next stage, so a failure never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import block_names, curriculum, divergence, packing, parity_join
from landfall.llm.common import parted, saved
from landfall.llm.queries import tokenizer_path
from landfall.plans.tables import read_table


# Ids may be missing or repeated, so decisions name rows by a key of their own.  The first
# stage writes it beside its input and the stages that drop documents pass it on.
ROW = "pipeline_row"
# When a document is trained on; the mix adds it, so that sequences are packed in that order.
TIME = "training_time"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a unique, stored key for each row."""
    if ROW in docs.columns:
        return docs
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row is not among the dropped ones.

    Only documents that may be dropped are joined with that list; the texts of all others stay
    where they are.
    """
    dropped = saved(dropped.select(ROW), "dropped-documents")
    likely, others = parted(docs, dropped, ROW)
    return others.unionByName(likely.join(dropped, ROW, "left_anti").select(docs.columns))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like language."""
    docs = _keyed(docs)
    return _without(docs, divergence.quality_verdicts(docs, id_col=ROW).filter("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts, the one with the largest id."""
    docs = _keyed(docs)
    named = docs.select(F.struct("doc_id", ROW).alias("name"), "text")
    copies = block_names.exact_duplicates(named, id_col="name").filter("not kept")
    return _without(docs, copies.select(f"name.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar texts, the one with the smallest id."""
    docs = _keyed(docs)
    groups = parity_join.near_duplicates(docs, id_col=ROW).select(F.col(ROW).alias("member"), "component_id")
    members = saved(groups.join(docs.select("doc_id", ROW), F.col("member") == F.col(ROW)), "group-members")
    # A row without an id only stays where no row of its group has one.
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return _without(docs, members.join(first.select(F.col(f"first.{ROW}").alias("stays")),
                                       F.col(ROW) == F.col("stays"), "left_anti"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return curriculum.mixed(_keyed(docs), ROW, TIME).drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_sequences(docs, tokenizer_path(), order_col=TIME if TIME in docs.columns else None)


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
