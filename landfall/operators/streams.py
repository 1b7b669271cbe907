"""Combining record streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_streams(streams: dict[str, DataFrame], columns=("shard_id", "sequence_number", "data")) -> DataFrame:
    """Deliveries of several streams as one frame tagged with ``stream_name``.

    A union all: duplicates are kept and no order is promised.  Works on batch
    and streaming frames alike (one streaming query then reads every source).
    """
    parts = [df.select(F.lit(name).alias("stream_name"), *columns) for name, df in streams.items()]
    if not parts:
        raise ValueError("no streams to union")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
