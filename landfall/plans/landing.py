"""Landing jobs over the record streams, each run into a new folder and read back.

The runs pin the processing clock so their output is reproducible; in
production the clock is each batch's own processing time.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.samples import FLAT_QUERY_LOG_SAMPLE, QUERY_LOG_SAMPLE, WIDER_QUERY_LOG_SAMPLE
from landfall.plans.tables import JSON_STREAM, read_table, run_folder, run_paths, stream_table
from landfall.sinks.files import read_landed, write_partitioned
from landfall.sources.positions import after_positions, end_positions, start_positions, up_to_positions
from landfall.streaming.job import drain, land_batch, read_output, read_quarantine, start_landing_shared
from landfall.streaming.spec import LandingSpec

# Fixed run clock of reproducible landing runs: noon UTC on the last day of the month.
RUN_CLOCK = dt.datetime(2026, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
# Run clock of the append onto the already-landed dataset.
APPEND_CLOCK = dt.datetime(2026, 3, 8, 12, 0, 0, tzinfo=dt.timezone.utc)
# Application whose saved shard positions a restarted JSON-to-Parquet job resumes from.
RESUMED_APPLICATION = "qlogs-to-parquet"


def _spec(spark: SparkSession, label: str, input_format: str, output_format: str, **kw) -> LandingSpec:
    out, checkpoint = run_paths(spark, label)
    kw.setdefault("sample", QUERY_LOG_SAMPLE)
    kw.setdefault("clock", RUN_CLOCK)
    return LandingSpec(application_name=label, input_format=input_format, output_format=output_format,
                       output_path=out, checkpoint_path=checkpoint, stream_name=JSON_STREAM,
                       interval_minutes=5, **kw)


def _land_stream(spark: SparkSession, folder: str, table: str, spec: LandingSpec) -> DataFrame:
    drain(spark, spec, stream_table(spark, folder, table))
    return read_output(spark, spec)


def land_json_as_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries into date-partitioned Snappy Parquet."""
    spec = _spec(spark, "json-to-parquet", "JSON", "PARQUET")
    return _land_stream(spark, folder, "log_records", spec)


def land_json_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries into date-partitioned line-delimited JSON."""
    spec = _spec(spark, "json-to-json", "JSON", "JSON")
    return _land_stream(spark, folder, "log_records", spec)


def land_json_as_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries into date-partitioned header-less CSV (flat schema)."""
    spec = _spec(spark, "json-to-csv", "JSON", "CSV", sample=FLAT_QUERY_LOG_SAMPLE)
    return _land_stream(spark, folder, "log_records", spec)


def land_csv_as_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV deliveries into date-partitioned Snappy Parquet."""
    spec = _spec(spark, "csv-to-parquet", "CSV", "PARQUET", sample=FLAT_QUERY_LOG_SAMPLE)
    return _land_stream(spark, folder, "csv_records", spec)


def land_csv_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV deliveries into date-partitioned line-delimited JSON."""
    spec = _spec(spark, "csv-to-json", "CSV", "JSON", sample=FLAT_QUERY_LOG_SAMPLE)
    return _land_stream(spark, folder, "csv_records", spec)


def land_csv_as_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV deliveries into date-partitioned header-less CSV."""
    spec = _spec(spark, "csv-to-csv", "CSV", "CSV", sample=FLAT_QUERY_LOG_SAMPLE)
    return _land_stream(spark, folder, "csv_records", spec)


def land_query_logs_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries with the preset typed query-log schema into Parquet."""
    spec = _spec(spark, "typed-query-logs", "JSON", "PARQUET", sample=None, schema="query_log")
    return _land_stream(spark, folder, "log_records", spec)


def land_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries into Parquet partitioned by each record's own event hour."""
    spec = _spec(spark, "event-time", "JSON", "PARQUET", clock=None, partition_by="event_time")
    return _land_stream(spark, folder, "log_records", spec)


def event_time_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed by event time, per event date and environment."""
    landed = land_by_event_time(spark, folder)
    return (landed.groupBy("year", "month", "day", "environmentName")
                  .agg(F.count(F.lit(1)).alias("rows")))


def backfill_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the JSON deliveries once as a bounded batch into the Parquet layout."""
    spec = _spec(spark, "backfill", "JSON", "PARQUET")
    land_batch(spark, spec, read_table(spark, folder, "log_records"))
    return read_output(spark, spec)


def repartition_output(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON deliveries into Parquet spread over 10 write tasks per batch."""
    spec = _spec(spark, "repartitioned", "JSON", "PARQUET", num_partitions=10)
    return _land_stream(spark, folder, "log_records", spec)


def land_from_positions(spark: SparkSession, folder: str, spec: LandingSpec, positions: DataFrame) -> DataFrame:
    """Land the JSON deliveries after the given shard positions; returns the new positions.

    Where each shard's run ends is fixed first, so the positions name exactly what was
    landed.  They are saved beside the output once it is complete.
    """
    planned = run_folder(spark, "planned-positions")
    end_positions(read_table(spark, folder, "log_records"), positions).write.parquet(planned)
    ends = spark.read.parquet(planned)
    pending = after_positions(stream_table(spark, folder, "log_records"), positions)
    drain(spark, spec, up_to_positions(pending, ends))
    reached = run_folder(spark, "shard-positions")
    ends.write.parquet(reached)
    return spark.read.parquet(reached)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the JSON-to-Parquet job from its saved shard positions; land only what is new."""
    spec = _spec(spark, "resumed", "JSON", "PARQUET")
    positions = start_positions(read_table(spark, folder, "lease_checkpoints"), RESUMED_APPLICATION, JSON_STREAM)
    land_from_positions(spark, folder, spec, positions)
    return read_output(spark, spec)


def land_both_streams(spark: SparkSession, folder: str) -> DataFrame:
    """One query landing both streams, each parsed by its own format, under one checkpoint."""
    spec = _spec(spark, "both-streams", "JSON", "PARQUET", sample=FLAT_QUERY_LOG_SAMPLE)
    drain(spark, spec, {"JSON": stream_table(spark, folder, "log_records"),
                        "CSV": stream_table(spark, folder, "csv_records")})
    return read_output(spark, spec)


def partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a new batch onto the already-landed dataset; rows per date folder afterwards."""
    out, _ = run_paths(spark, "append")
    existing = read_table(spark, folder, "landed_logs")
    write_partitioned(existing, "PARQUET", out)
    spec = _spec(spark, "append-batch", "JSON", "PARQUET", clock=APPEND_CLOCK)
    spec = dataclasses.replace(spec, output_path=out)
    land_batch(spark, spec, read_table(spark, folder, "log_records"))
    landed = read_landed(spark, out, "PARQUET", existing.schema)
    return landed.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def land_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Land the usable rows of the JSON stream and return the deliveries put aside, with the reason."""
    spec = _spec(spark, "quarantining", "JSON", "PARQUET")
    records = stream_table(spark, folder, "log_records").select("shard_id", "sequence_number", "arrival_ts", "data")
    aside = run_folder(spark, "quarantine")
    start_landing_shared(spark, spec, records, available_now=True, quarantine_path=aside).awaitTermination()
    return read_quarantine(spark, aside, records)


def land_after_sample_change(spark: SparkSession, folder: str) -> DataFrame:
    """Append the JSON stream, parsed with a wider sample, to the landed dataset; old and new rows as one table."""
    spec = _spec(spark, "wider-sample", "JSON", "PARQUET", sample=WIDER_QUERY_LOG_SAMPLE)
    write_partitioned(read_table(spark, folder, "landed_logs"), "PARQUET", spec.output_path)
    start_landing_shared(spark, spec, stream_table(spark, folder, "log_records"), available_now=True).awaitTermination()
    return read_output(spark, spec)
