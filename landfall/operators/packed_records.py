"""User records that a producer packed into one stream record."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.kinesis import AGGREGATE_MAGIC, user_records

UNPACKED = "shard_id string, sequence_number string, sub_sequence bigint, partition_key string, data binary"


def unpack_records(records: DataFrame) -> DataFrame:
    """The original records, each with its place (``sub_sequence``) in the stream record it came in.

    Only records that begin like a packed one leave the JVM.  Those whose digest or content
    is broken pass unchanged, like ordinary records, with place 0.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One packed record at a time: its originals may be many.
            for record in batch.to_pylist():
                found = user_records(record["partition_key"], record["data"])
                yield pa.RecordBatch.from_pydict({
                    "shard_id": [record["shard_id"]] * len(found),
                    "sequence_number": [record["sequence_number"]] * len(found),
                    "sub_sequence": pa.array(range(len(found)), pa.int64()),
                    "partition_key": pa.array([key for key, _ in found], pa.string()),
                    "data": pa.array([data for _, data in found], pa.binary())})

    packed = F.startswith("data", F.lit(AGGREGATE_MAGIC))
    columns = ["shard_id", "sequence_number", "partition_key", "data"]
    ordinary = records.where(~packed).select("shard_id", "sequence_number", F.lit(0).cast("bigint").alias("sub_sequence"),
                                             "partition_key", "data")
    return ordinary.union(records.where(packed).select(columns).mapInArrow(unpack, UNPACKED))
