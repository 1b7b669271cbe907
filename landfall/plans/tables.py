"""Table locations, stream names and the scratch area of landing runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.records import stream_records

# Names of the two record streams of the catalog API and the archive table of each.
JSON_STREAM = "catalog-query-logs"
CSV_STREAM = "catalog-query-logs-csv"
STREAM_TABLES = {JSON_STREAM: "log_records", CSV_STREAM: "csv_records"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivery table read as a stream from its oldest record."""
    return stream_records(spark, table_path(folder, name))


def records_by_stream(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {stream: read_table(spark, folder, table) for stream, table in STREAM_TABLES.items()}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    ``spark.checkpoint.dir`` (or the context's checkpoint dir) is used as is.
    Only a local-mode session without one gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="landfall-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one landing run."""
    return f"{checkpoint_root(spark)}/landfall/{label}-{uuid.uuid4().hex[:12]}"


def run_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """(output path, checkpoint path) of a new landing run."""
    base = run_folder(spark, label)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")
