"""Analytics tables made from the raw record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import calls
from landfall.operators.schema import infer_schema
from landfall.operators.stamp import DATE_PARTS
from landfall.plans.samples import QUERY_LOG_SAMPLE
from landfall.plans.tables import read_table, run_folder
from landfall.sinks.files import read_landed, write_partitioned
from landfall.streaming.job import cluster_by_folder


def clean_query_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of the JSON stream once, with its event time, as Parquet by event date."""
    path = run_folder(spark, "clean-query-logs")
    rows = calls.clean_calls(read_table(spark, folder, "log_records"), infer_schema(spark, sample=QUERY_LOG_SAMPLE))
    write_partitioned(cluster_by_folder(rows, DATE_PARTS), "PARQUET", path)
    return read_landed(spark, path, "PARQUET", rows.schema)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user: when they began and ended, their calls and the products looked at."""
    return calls.visits(clean_query_logs(spark, folder))


def next_products(spark: SparkSession, folder: str) -> DataFrame:
    """Which product people look at next within a visit, to recommend it."""
    return calls.product_moves(clean_query_logs(spark, folder))


def popular_searches(spark: SparkSession, folder: str) -> DataFrame:
    """What people search the catalog for each day."""
    return calls.searches_by_day(clean_query_logs(spark, folder))
