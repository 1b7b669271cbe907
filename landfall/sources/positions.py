"""Saved read positions per shard, and what a restarted job still has to read.

A lease row records, for one application and shard, the last sequence number it
processed, or one of the markers ``TRIM_HORIZON`` (start at the oldest record),
``LATEST`` (only records arriving after the restart) and ``SHARD_END`` (the
closed shard is finished).  A shard without a lease row starts at the oldest
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sequence import seq_after, seq_order_key

TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
SHARD_END = "SHARD_END"
MARKERS = (TRIM_HORIZON, LATEST, SHARD_END)


def start_positions(leases: DataFrame, application_name: str, stream_name: str) -> DataFrame:
    """``shard_id, checkpoint`` rows of one application on one stream."""
    return (leases.where((F.col("application_name") == application_name)
                         & (F.col("stream_name") == stream_name))
                  .select(F.col("lease_key").alias("shard_id"), "checkpoint"))


def _still_to_read(seq, checkpoint):
    """Whether a record with ``seq`` lies after a saved ``checkpoint``."""
    return (F.when(checkpoint.isNull() | (checkpoint == TRIM_HORIZON), F.lit(True))
             .when(checkpoint.isin(LATEST, SHARD_END), F.lit(False))
             .otherwise(seq_after(seq, checkpoint)))


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records a restarted job still has to read, given per-shard start positions.

    The positions table holds one row per leased shard, so it is small; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    shuffles otherwise.  Works on a streaming ``records`` frame too.
    """
    pos = positions.select(F.col("shard_id").alias("_pos_shard"), F.col("checkpoint").alias("_pos_checkpoint"))
    joined = records.join(pos, records["shard_id"] == pos["_pos_shard"], "left")
    return (joined.where(_still_to_read(F.col("sequence_number"), F.col("_pos_checkpoint")))
                  .drop("_pos_shard", "_pos_checkpoint"))


def end_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``shard_id, checkpoint`` after all of ``records`` is processed from the given positions.

    A shard's checkpoint becomes its last sequence number.  Finished shards stay finished,
    and a shard without later records keeps its position.
    """
    last = records.groupBy("shard_id").agg(F.max(seq_order_key("sequence_number"))["seq"].alias("last"))
    moved = ~F.coalesce(F.col("checkpoint") == SHARD_END, F.lit(False)) & (
        F.coalesce(F.col("checkpoint").isin(*MARKERS), F.lit(True)) | seq_after(F.col("last"), F.col("checkpoint")))
    return (positions.join(last, "shard_id", "full")
                     .select("shard_id", F.when(F.col("last").isNotNull() & moved, F.col("last"))
                             .otherwise(F.col("checkpoint")).alias("checkpoint")))


def up_to_positions(records: DataFrame, ends: DataFrame) -> DataFrame:
    """Records that do not lie after the end position of their shard; shards without one give none."""
    end = ends.select(F.col("shard_id").alias("_end_shard"), F.col("checkpoint").alias("_end_checkpoint"))
    beyond = ~end["_end_checkpoint"].isin(*MARKERS) & seq_after(records["sequence_number"], end["_end_checkpoint"])
    within = F.coalesce(~beyond, F.lit(True))
    return records.join(end, records["shard_id"].eqNullSafe(end["_end_shard"]) & within, "left_semi")


def pending_per_lease(leases: DataFrame, records_by_stream: dict[str, DataFrame]) -> DataFrame:
    """For each lease row, how many deliveries of its shard lie after its position.

    Deliveries meet the (small) lease table in an inner join that Spark can
    broadcast, and are counted with a partial aggregate per lease, so a hot
    shard is never shuffled as raw rows.  Leases without any pending delivery
    are added back with 0 by a join of two small tables.
    """
    lease = leases.select("application_name", "lease_key", "stream_name", "checkpoint")
    records = None
    for stream_name, df in records_by_stream.items():
        part = df.select(F.lit(stream_name).alias("_stream"), F.col("shard_id").alias("_shard"),
                         "sequence_number")
        records = part if records is None else records.unionByName(part)
    matched = records.join(
        lease, (lease["stream_name"] == records["_stream"]) & (lease["lease_key"] == records["_shard"]))
    pending = (matched.where(_still_to_read(F.col("sequence_number"), F.col("checkpoint")))
                      .groupBy("application_name", "lease_key")
                      .agg(F.count(F.lit(1)).alias("pending_records")))
    return (lease.select("application_name", "lease_key")
                 .join(pending, ["application_name", "lease_key"], "left")
                 .select("application_name", "lease_key",
                         F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records")))
