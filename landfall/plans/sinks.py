"""Round trips of the landed dataset through each file sink, and a one-day read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.tables import read_table, run_folder
from landfall.sinks.files import read_landed, write_partitioned

# The processing day read back by the one-day report.
REPORT_DAY = ("2026", "03", "01")


def of_day(landed: DataFrame, date: tuple[str, str, str] = REPORT_DAY) -> DataFrame:
    """The rows of one processing date; on a landed folder this reads that date's folder only."""
    year, month, day = date
    return landed.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def _round_trip(spark: SparkSession, table: DataFrame, output_format: str, label: str) -> DataFrame:
    out = run_folder(spark, label)
    write_partitioned(table, output_format, out)
    data_schema = table.drop("year", "month", "day").schema
    return read_landed(spark, out, output_format, data_schema)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The landed dataset written as partitioned Snappy Parquet and read back."""
    return _round_trip(spark, read_table(spark, folder, "landed_logs"), "PARQUET", "sink-parquet")


def sink_json(spark: SparkSession, folder: str) -> DataFrame:
    """The landed dataset written as partitioned line-delimited JSON and read back."""
    return _round_trip(spark, read_table(spark, folder, "landed_logs"), "JSON", "sink-json")


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The landed dataset, without its array column, written as header-less CSV and read back."""
    flat = read_table(spark, folder, "landed_logs").drop("host")
    return _round_trip(spark, flat, "CSV", "sink-csv")


def landed_day_read(spark: SparkSession, folder: str) -> DataFrame:
    """One processing day of the landed dataset, written to and read from that day's folder alone."""
    landed = read_table(spark, folder, "landed_logs")
    return of_day(_round_trip(spark, of_day(landed), "PARQUET", "landed-day"))


# DuckDB SQL stating the results: the Parquet and JSON round trips return the table unchanged,
# and the one-day read returns that day's rows.

LANDED_ROWS_SQL = "SELECT * FROM landed_logs"

LANDED_DAY_SQL = "SELECT * FROM landed_logs WHERE year = '2026' AND month = '03' AND day = '01'"
