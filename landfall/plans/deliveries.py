"""Reports on the deliveries of the record streams: scans, shards, buffers, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import deliveries, streams
from landfall.plans.tables import (
    CSV_STREAM,
    JSON_STREAM,
    STREAM_TABLES,
    read_table,
    records_by_stream,
    run_paths,
    stream_table,
)
from landfall.sources.positions import pending_per_lease


def _drain_stream(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Read the JSON stream from its oldest record until caught up; return what was read."""
    out, checkpoint = run_paths(spark, label)
    records = stream_table(spark, folder, STREAM_TABLES[JSON_STREAM])
    query = (records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.schema(records.schema).parquet(out)


def stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of the JSON stream, read as a stream from its oldest record."""
    return _drain_stream(spark, folder, "stream-scan").select("shard_id", "sequence_number", "data")


def backlog_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the backlog from the oldest record, then report each shard's span."""
    return deliveries.backlog_bounds(_drain_stream(spark, folder, "backlog-replay"))


def shard_parallel_read(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per shard of the JSON stream, however its files are split over tasks."""
    return deliveries.deliveries_per_shard(_drain_stream(spark, folder, "shard-read"))


def shard_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every shard of both streams with lineage, open state and deliveries."""
    return deliveries.shard_catalog(read_table(spark, folder, "shards"), records_by_stream(spark, folder))


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """For every saved shard position, the deliveries a restarted job must still read."""
    return pending_per_lease(read_table(spark, folder, "lease_checkpoints"), records_by_stream(spark, folder))


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of both streams as one stream, duplicates kept."""
    return streams.union_streams({JSON_STREAM: read_table(spark, folder, "log_records"),
                                  CSV_STREAM: read_table(spark, folder, "csv_records")})


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Re-deliveries and producer retries per shard."""
    return deliveries.delivery_duplicates(read_table(spark, folder, "log_records"))


def timed_buffering(spark: SparkSession, folder: str) -> DataFrame:
    """Records per non-empty five-minute receive buffer."""
    return deliveries.buffers(read_table(spark, folder, "log_records"))


def empty_buffer_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: buffers written and five-minute intervals left empty."""
    return deliveries.buffers_per_day(read_table(spark, folder, "log_records"))


# DuckDB SQL stating the results of the reports above, over the tables registered as views.

STREAM_SCAN_SQL = "SELECT shard_id, sequence_number, data FROM log_records"

SHARD_DELIVERIES_SQL = "SELECT shard_id, count(*) AS deliveries FROM log_records GROUP BY shard_id"

BACKLOG_BOUNDS_SQL = """
SELECT shard_id, count(*) AS deliveries,
       arg_min(sequence_number, lpad(sequence_number, 128, '0')) AS first_sequence_number,
       arg_max(sequence_number, lpad(sequence_number, 128, '0')) AS last_sequence_number
FROM log_records GROUP BY shard_id
"""

SHARD_CATALOG_SQL = """
WITH counts AS (
  SELECT 'catalog-query-logs' AS stream_name, shard_id, count(*) AS n FROM log_records GROUP BY shard_id
  UNION ALL
  SELECT 'catalog-query-logs-csv' AS stream_name, shard_id, count(*) AS n FROM csv_records GROUP BY shard_id)
SELECT s.stream_name, s.shard_id, s.parent_shard_id, s.ending_sequence_number IS NULL AS is_open,
       CAST(coalesce(c.n, 0) AS BIGINT) AS deliveries
FROM shards s LEFT JOIN counts c ON c.stream_name = s.stream_name AND c.shard_id = s.shard_id
"""

PENDING_PER_LEASE_SQL = """
WITH r AS (
  SELECT 'catalog-query-logs' AS stream_name, shard_id, sequence_number FROM log_records
  UNION ALL
  SELECT 'catalog-query-logs-csv' AS stream_name, shard_id, sequence_number FROM csv_records)
SELECT l.application_name, l.lease_key,
       CAST(count(r.shard_id) FILTER (
         WHERE l.checkpoint = 'TRIM_HORIZON'
            OR (l.checkpoint NOT IN ('LATEST', 'SHARD_END', 'TRIM_HORIZON')
                AND lpad(r.sequence_number, 128, '0') > lpad(l.checkpoint, 128, '0'))) AS BIGINT)
         AS pending_records
FROM lease_checkpoints l
LEFT JOIN r ON r.stream_name = l.stream_name AND r.shard_id = l.lease_key
GROUP BY l.application_name, l.lease_key
"""

UNION_STREAMS_SQL = """
SELECT 'catalog-query-logs' AS stream_name, shard_id, sequence_number, data FROM log_records
UNION ALL
SELECT 'catalog-query-logs-csv' AS stream_name, shard_id, sequence_number, data FROM csv_records
"""

DELIVERY_DUPLICATES_SQL = """
WITH per AS (
  SELECT shard_id, sequence_number, count(*) AS copies, any_value(data) AS data
  FROM log_records GROUP BY shard_id, sequence_number),
agg AS (
  SELECT shard_id, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS distinct_records
  FROM per GROUP BY shard_id),
retried AS (
  SELECT shard_id, count(*) AS retried_payloads
  FROM (SELECT shard_id, data FROM per GROUP BY shard_id, data HAVING count(*) >= 2)
  GROUP BY shard_id)
SELECT a.shard_id, a.deliveries, a.distinct_records, a.deliveries - a.distinct_records AS redeliveries,
       CAST(coalesce(r.retried_payloads, 0) AS BIGINT) AS retried_payloads
FROM agg a LEFT JOIN retried r ON r.shard_id = a.shard_id
"""

BUFFERS_SQL = """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 300000000) * 300) AS buffer_start, count(*) AS records
FROM log_records GROUP BY 1
"""

BUFFERS_PER_DAY_SQL = """
WITH b AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day,
         floor(epoch_us(arrival_ts) / 300000000) AS slot
  FROM log_records),
w AS (SELECT day, count(DISTINCT slot) AS buffers_written FROM b GROUP BY day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM w)
SELECT d.day, CAST(coalesce(w.buffers_written, 0) AS BIGINT) AS buffers_written,
       CAST(288 - coalesce(w.buffers_written, 0) AS BIGINT) AS empty_intervals
FROM days d LEFT JOIN w ON w.day = d.day
"""
