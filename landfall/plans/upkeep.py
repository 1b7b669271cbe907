"""Upkeep jobs on a landed dataset: each starts from the landed table as date-partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.time import date_parts
from landfall.operators.masking import credential_scheme, pseudonym
from landfall.operators.parse import parse_json
from landfall.operators.schema import infer_schema
from landfall.plans.samples import QUERY_LOG_SAMPLE
from landfall.plans.tables import read_table, run_folder
from landfall.sinks.files import read_landed, write_partitioned
from landfall.sinks.upkeep import erase_rows, merge_small_files, replace_folder

# Users who asked for the erasure of their calls.
ERASED_USERS = ("u-5e1f0a93c2", "u-00000003d1")
# The processing day that is landed again.
DAMAGED_DAY = ("2026", "03", "05")
# Files that a day of small batches leaves in a date folder.
BATCHES_A_DAY = 20


def landed_dataset(spark: SparkSession, folder: str, label: str, files_a_day: int | None = None) -> tuple[str, DataFrame]:
    """The landed table written as a dataset of its own: its path and the table."""
    path, landed = run_folder(spark, label), read_table(spark, folder, "landed_logs")
    write_partitioned(landed, "PARQUET", path, num_partitions=files_a_day)
    return path, landed


def compact_landed_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the many small files of every date folder; the rows stay the same."""
    path, landed = landed_dataset(spark, folder, "compacted", files_a_day=BATCHES_A_DAY)
    merge_small_files(spark, path)
    return read_landed(spark, path, "PARQUET", landed.schema)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every row of the users who asked for it; only files that hold such rows are rewritten."""
    path, landed = landed_dataset(spark, folder, "erased")
    erase_rows(spark, path, spark.createDataFrame([(u,) for u in ERASED_USERS], "userId string"), "userId")
    return read_landed(spark, path, "PARQUET", landed.schema)


def rebuild_landed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land one processing day again from the records that arrived on it; other days stay untouched."""
    path, landed = landed_dataset(spark, folder, "rebuilt")
    records = read_table(spark, folder, "log_records")
    arrived = date_parts("arrival_ts")
    same_day = F.lit(True)
    for part, value in zip(("year", "month", "day"), DAMAGED_DAY):
        same_day &= arrived[part] == value
    rows = parse_json(records.where(same_day), infer_schema(spark, sample=QUERY_LOG_SAMPLE), keep=())
    replace_folder(spark, path, rows, DAMAGED_DAY)
    return read_landed(spark, path, "PARQUET", landed.schema)


def publish_masked_logs(spark: SparkSession, folder: str, secret: str = "demo-pepper") -> DataFrame:
    """A copy of the landed dataset for analysts, without credentials and with pseudonyms for user ids."""
    path, landed = run_folder(spark, "masked"), read_table(spark, folder, "landed_logs")
    masked = landed.withColumns({"authorization": credential_scheme("authorization"),
                                 "userId": pseudonym("userId", secret)})
    write_partitioned(masked, "PARQUET", path)
    return read_landed(spark, path, "PARQUET", landed.schema)
