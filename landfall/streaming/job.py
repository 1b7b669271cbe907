"""The landing job as a Structured Streaming query, and as a bounded backfill.

``readStream`` of delivery records -> decode and parse (JSON or CSV) -> stamp
partition columns -> ``writeStream`` to date-partitioned files.  The query is
triggered every ``interval_minutes`` (each trigger is one buffer), or with
``availableNow`` to drain what is there and stop.  The file sink and the
checkpoint together land each delivery exactly once across stops and restarts:
a batch's files only become visible once the batch is committed in the sink's
log, and a restarted query re-runs an uncommitted batch with the same input.
An empty trigger writes no data file.

Landing by processing date has no shuffle: decoding, parsing, stamping and
writing run in one stage per input split.  Landing by event time adds one
exchange that groups rows by output folder.  ``num_partitions`` replaces it
with a round-robin shuffle of the raw payloads that bounds the files per folder.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.decode import decode_payload
from landfall.operators.parse import INPUT_FORMATS, is_null_row, normalise_format, payload_rows, records_to_table
from landfall.operators.schema import resolve_schema
from landfall.operators.stamp import DATE_PARTS, HOUR_PARTS, with_event_time_parts, with_processing_date
from landfall.sinks.files import check_writable, read_landed, write_partitioned, writer_options
from landfall.sinks.journal import change_files
from landfall.streaming.spec import LandingSpec, SpecError, check_spec, interval_minutes


@dataclass(frozen=True)
class LandingJob:
    """A validated spec with its resolved schema, formats and partition columns."""

    spec: LandingSpec
    schema: T.StructType
    input_format: str
    output_format: str
    interval_minutes: int
    partition_cols: tuple[str, ...]


def prepare(spark: SparkSession, spec: LandingSpec) -> LandingJob:
    """Validate the spec and fix the schema once, before any record is read."""
    check_spec(spec)
    schema = resolve_schema(spark, schema=spec.schema, sample=spec.sample, sample_path=spec.sample_path)
    if spark.conf.get("spark.sql.caseSensitive") != "true":
        names = Counter(n.lower() for n in schema.names)
        clashing = [n for n in schema.names if names[n.lower()] > 1]
        if clashing:
            raise SpecError("ambiguous_fields", f"fields differ only in case: {', '.join(clashing)}")
    fmt_in = spec.input_format.strip().upper()
    fmt_out = check_writable(schema, spec.output_format)
    if fmt_in == "CSV":
        check_writable(schema, "CSV")
    if spec.partition_by == "event_time":
        parts = HOUR_PARTS if spec.event_time_hour else DATE_PARTS
    else:
        parts = DATE_PARTS
    return LandingJob(spec, schema, fmt_in, fmt_out, interval_minutes(spec.interval_minutes), tuple(parts))


Records = DataFrame | Mapping[str, DataFrame]


def _parsed(records: Records, job: LandingJob) -> DataFrame:
    if isinstance(records, DataFrame):
        return records_to_table(records, job.schema, job.input_format, keep=())
    parts = [records_to_table(df, job.schema, fmt, keep=()) for fmt, df in records.items()]
    if not parts:
        raise ValueError("no input records")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_rows(records: Records, job: LandingJob) -> DataFrame:
    """Parsed and stamped rows of a batch or stream of delivery records.

    ``records`` is one frame in the spec's input format, or a mapping of input
    format to frame: several streams parsed by their own format and landed by
    one query under one checkpoint.
    """
    spec = job.spec
    spread_before_parse = spec.num_partitions is not None and isinstance(records, DataFrame)
    if spread_before_parse:
        # Round-robin the raw payloads: parsing then runs in num_partitions tasks
        # even when a source gives few splits (a hot shard is one split).
        records = records.repartition(spec.num_partitions)
    if not isinstance(records, DataFrame):
        for fmt in records:
            normalise_format(fmt, INPUT_FORMATS, "input")
            if fmt.strip().upper() == "CSV":
                check_writable(job.schema, "CSV")
    return stamped(_parsed(records, job), job, spread=spread_before_parse)


def stamped(rows: DataFrame, job: LandingJob, spread: bool = False) -> DataFrame:
    """Parsed rows with their partition columns, dealt out for writing unless they are ``spread`` already."""
    spec = job.spec
    if spec.partition_by == "event_time":
        rows = with_event_time_parts(rows, spec.event_time_field, spec.event_time_pattern,
                                     hour=spec.event_time_hour, tz=spec.time_zone)
    else:
        rows = with_processing_date(rows, clock=spec.clock, tz=spec.time_zone, names=job.partition_cols)
    if spec.num_partitions is not None:
        if not spread:
            rows = rows.repartition(spec.num_partitions)
    elif spec.partition_by == "event_time":
        rows = cluster_by_folder(rows, job.partition_cols)
    return rows


def cluster_by_folder(rows: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Group rows by their output folder before writing.

    Every write task otherwise opens one file per folder it meets, so event-time
    folders (one per hour) would get one file per input split each.  The
    rebalance hint hash-partitions by folder; with adaptive execution on, Spark
    also splits a hot folder over several tasks and merges small ones, so files
    stay near one per folder and no task holds a whole hot hour.
    """
    return rows.hint("rebalance", *partition_cols)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _check_output_owner(spark: SparkSession, spec: LandingSpec) -> None:
    """Refuse a fresh checkpoint pointed at output already logged by another query.

    The file sink would silently skip batch ids it finds in the output's log.
    """
    sink_log = spec.output_path.rstrip("/") + "/_spark_metadata"
    commits = spec.checkpoint_path.rstrip("/") + "/commits"
    if _exists(spark, sink_log) and not _exists(spark, commits):
        raise SpecError("foreign_output",
                        f"{spec.output_path} is owned by another streaming checkpoint; "
                        "use its checkpoint or a new output path")


def start_landing(spark: SparkSession, spec: LandingSpec, records: Records,
                  available_now: bool = False, trigger_interval: str | None = None) -> StreamingQuery:
    """Start the landing query over a streaming frame of delivery records.

    With ``available_now`` the query lands everything available and stops;
    otherwise it runs one buffer every ``interval_minutes`` (or every
    ``trigger_interval``, such as ``"10 seconds"``) until stopped.
    """
    if not spec.checkpoint_path:
        raise SpecError("missing_checkpoint", "a streaming landing job needs a checkpoint_path")
    job = prepare(spark, spec)
    _check_output_owner(spark, spec)
    rows = landing_rows(records, job)
    writer = (rows.writeStream
                  .queryName(spec.application_name)
                  .outputMode("append")
                  .format(job.output_format.lower())
                  .options(**writer_options(job.output_format, len(job.schema)))
                  .partitionBy(*job.partition_cols)
                  .option("checkpointLocation", spec.checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger_interval or f"{job.interval_minutes} minutes")
    return writer.start(spec.output_path)


def drain(spark: SparkSession, spec: LandingSpec, records: Records) -> StreamingQuery:
    """Land everything the stream holds now, then stop (backlog replay)."""
    query = start_landing(spark, spec, records, available_now=True)
    query.awaitTermination()
    return query


def land_batch(spark: SparkSession, spec: LandingSpec, records: Records) -> None:
    """Land a bounded set of delivery records once, appending to the output.

    The layout and rows are those of the streaming job; existing files are
    never replaced.
    """
    job = prepare(spark, spec)
    rows = landing_rows(records, job)
    write_partitioned(rows, job.output_format, spec.output_path, partition_cols=job.partition_cols)


# Why a delivery is put aside: its payload gives no row, or a row without a single value.
NO_ROW, NULL_ROW = "no_row", "null_row"


def start_landing_shared(spark: SparkSession, spec: LandingSpec, records: DataFrame,
                         available_now: bool = False, quarantine_path: str | None = None) -> StreamingQuery:
    """Landing query for an output folder shared with other writers.

    Each micro-batch is one change in the output's journal, so it is landed exactly once and
    the files of other writers, earlier or later, stay visible to every reader.  The output
    may hold rows of a narrower sample; read with the new one, they have nulls in the fields
    that it adds.

    With ``quarantine_path``, a delivery whose payload gives no row, or a row without any
    value, is put aside there with its bytes and a ``reason``; rows without any value are
    then not landed.  Both outputs get every batch exactly once, also when a run stops
    between the two.
    """
    if not spec.checkpoint_path:
        raise SpecError("missing_checkpoint", "a streaming landing job needs a checkpoint_path")
    job = prepare(spark, spec)

    def land(rows: DataFrame, change: str) -> None:
        change_files(spark, spec.output_path, change,
                     lambda staged: write_partitioned(rows, job.output_format, staged, job.partition_cols))

    def land_batch_of_rows(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_name(spark, batch_id))

    def land_batch_of_records(batch: DataFrame, batch_id: int) -> None:
        change = batch_name(spark, batch_id)
        # Both outputs need the parsed rows; a live source should be read only once.
        parsed = parsed_records(batch, job).persist()
        try:
            land(stamped(usable_rows(parsed, job.schema), job), change)
            change_files(spark, quarantine_path, change, lambda staged: write_partitioned(
                unusable_records(parsed), "PARQUET", staged, ["reason"]))
        finally:
            parsed.unpersist()

    if quarantine_path is None:
        stream, write = landing_rows(records, job), land_batch_of_rows
    else:
        stream, write = records, land_batch_of_records
    writer = (stream.writeStream.queryName(spec.application_name)
                    .foreachBatch(write)
                    .option("checkpointLocation", spec.checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{job.interval_minutes} minutes")
    return writer.start()


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name that a micro-batch keeps when it is run again, and that no other query's batch has."""
    return f"batch-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def parsed_records(records: DataFrame, job: LandingJob) -> DataFrame:
    """The parsed ``_rows`` of each record and, where it gives no row or a row without any value, ``_aside``.

    That is the record itself with the reason.  Other records are not kept beside their rows,
    which would double what a batch takes in memory.
    """
    reason = (F.when(F.size("_rows") == 0, NO_ROW)
               .when(F.exists("_rows", lambda row: is_null_row(row, job.schema)), NULL_ROW))
    return (records.withColumn("_rows", payload_rows(decode_payload("data"), job.schema, job.input_format))
                   .withColumn("reason", reason)
                   .select("_rows", F.when(F.col("reason").isNotNull(), F.struct(*records.columns, "reason")).alias("_aside")))


def usable_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with at least one value, from records whose parsed ``_rows`` are at hand."""
    return (parsed.select(F.explode("_rows").alias("_row")).where(~is_null_row(F.col("_row"), schema))
                  .select(*[F.col("_row").getField(f.name).alias(f.name) for f in schema.fields]))


def unusable_records(parsed: DataFrame) -> DataFrame:
    """Records that give no row or a row without any value, with the reason."""
    return parsed.where("_aside is not null").select("_aside.*")


def read_quarantine(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """What a landing job of these ``records`` has put aside, ready to be repaired and landed again."""
    return read_landed(spark, path, "PARQUET", records.schema, partition_cols=["reason"])


def read_output(spark: SparkSession, spec: LandingSpec) -> DataFrame:
    """The job's output folder read back with its schema and string partition columns."""
    job = prepare(spark, spec)
    return read_landed(spark, spec.output_path, job.output_format, job.schema,
                       partition_cols=job.partition_cols)
