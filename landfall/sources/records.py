"""Delivery records of a sharded stream, read from Parquet as a table or a stream.

A delivery is one record as the stream handed it out: ``sequence_number``,
``shard_id``, ``partition_key``, ``arrival_ts`` and the payload ``data`` bytes.
Archives of deliveries (one file or a folder of files) are read with Spark's
file sources; read as a stream, each new file becomes part of a micro-batch and
the checkpoint remembers which files were consumed, so a restarted job resumes
after the last committed batch and a new job starts at the oldest record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a delivery archive (a Parquet file or folder)."""
    return spark.read.parquet(path)


def stream_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a delivery archive, oldest files first.

    ``path`` may be a folder that producers keep adding files to, or a single
    file (the stream then watches its folder for that file name only).
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def record_stream(spark: SparkSession, source: str = "kinesis", **options) -> DataFrame:
    """Open a stream of delivery records.

    ``source="kinesis"`` reads a live stream (options of the ``kinesis`` format:
    ``stream``, ``region``, ``role_arn``, ``starting_positions`` ...);
    ``source="archive"`` streams delivery files under ``path``, with an optional
    ``max_files_per_trigger`` bounding each micro-batch.
    """
    if source == "kinesis":
        from landfall.sources.kinesis import register

        register(spark)
        return spark.readStream.format("kinesis").options(**{k: str(v) for k, v in options.items()}).load()
    if source == "archive":
        limit = options.get("max_files_per_trigger")
        return stream_records(spark, options["path"], max_files_per_trigger=int(limit) if limit else None)
    raise ValueError(f"unknown record source {source!r}; use kinesis or archive")
