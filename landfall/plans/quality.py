"""Data-quality reports: delivery delay per shard, duplicates and spellings in the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import deliveries, landed, parse, profile, schema as schemas
from landfall.plans.samples import QUERY_LOG_SAMPLE
from landfall.plans.tables import read_table


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and arrival day: median and 99th percentile of delivery delay in seconds."""
    schema = schemas.infer_schema(spark, sample=QUERY_LOG_SAMPLE)
    rows = parse.parse_json(read_table(spark, folder, "log_records"), schema, keep=("shard_id", "arrival_ts"))
    return deliveries.arrival_lag(rows)


def landed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per processing date of the landed data: rows, distinct rows and repeated rows."""
    return landed.duplicate_rows(read_table(spark, folder, "landed_logs"))


def environment_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Per processing date: each environmentName spelling, its normalised form and count."""
    return landed.value_spellings(read_table(spark, folder, "landed_logs"), "environmentName")


def stream_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that the JSON stream carries, in the job's sample or not."""
    schema = schemas.infer_schema(spark, sample=QUERY_LOG_SAMPLE)
    return profile.field_profile(read_table(spark, folder, "log_records"), schema.names)


# DuckDB SQL stating the results of the landed-data reports, over the tables registered as views.

LANDED_DUPLICATES_SQL = """
SELECT year, month, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT *, count(*) AS n FROM landed_logs GROUP BY ALL)
GROUP BY year, month, day
"""

ENVIRONMENT_SPELLINGS_SQL = """
SELECT year, month, day, environmentName,
       lower(regexp_replace(environmentName, '^\\s+|\\s+$', '', 'g')) AS normalised, count(*) AS rows
FROM landed_logs GROUP BY year, month, day, environmentName
"""
