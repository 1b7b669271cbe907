"""Table schemas: inference from a record sample, and the preset query-log schema.

A landing job fixes its table schema once, before it starts, from an example
record.  Inference follows Spark's JSON rules: fields sorted by name (code-point
order, case-sensitive), integers as bigint (decimal(P,0) when too large for a
long), fractions as double, ``null`` and text as string, arrays by their merged
element type, objects as structs, and ``{}`` fields dropped.  Single-quoted JSON
is accepted, as Spark's JSON reader accepts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions._cols import as_col
from landfall.operators.sample_inference import fields_udf, sample_fields

# The typed query-log record of the catalog API, in its declared field order.
# ``host`` is text here: an array value lands as its compact JSON text.
QUERY_LOG_SCHEMA = T.StructType([
    T.StructField("authorization", T.StringType()),
    T.StructField("breadcrumb", T.StringType()),
    T.StructField("environmentName", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("documentversion", T.LongType()),
    T.StructField("skuid", T.LongType()),
    T.StructField("styleid", T.LongType()),
    T.StructField("requestUriQuery", T.StringType()),
    T.StructField("requestUriStem", T.StringType()),
    T.StructField("timeStamp", T.StringType()),
    T.StructField("traceContext", T.StringType()),
    T.StructField("userId", T.StringType()),
])

PRESET_SCHEMAS = {"query_log": QUERY_LOG_SCHEMA}

# Schemas already inferred from inline samples in this process (inference is a
# pure function of the sample text).
_INLINE_SCHEMAS: dict[str, T.StructType] = {}

class SampleError(ValueError):
    """The record sample is not one JSON object giving at least one field."""


def sample_schema_fields(sample: Column | str) -> Column:
    """Array of (field_name, field_type) structs inferred from a sample column.

    Null when the sample is invalid.  Vectorised over Arrow batches, so a table
    of job specs is inferred row by row in parallel.
    """
    return fields_udf(as_col(sample))


def infer_schema(spark: SparkSession, sample: str | None = None,
                 sample_path: str | None = None) -> T.StructType:
    """Infer a job's table schema from an inline sample or a file of samples.

    An inline sample must be exactly one JSON object; Spark's ``schema_of_json``
    then gives the schema.  A sample file is read with Spark's JSON reader.
    """
    if (sample is None) == (sample_path is None):
        raise SampleError("give exactly one of sample and sample_path")
    if sample_path is not None:
        schema = spark.read.json(sample_path).schema
        if "_corrupt_record" in schema.fieldNames() or not schema.fields:
            raise SampleError(f"sample file {sample_path} holds no valid JSON object")
        return schema
    if sample in _INLINE_SCHEMAS:
        return _INLINE_SCHEMAS[sample]
    fields = sample_fields(sample)
    if not fields:
        raise SampleError("record sample must be one JSON object with at least one field")
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample)).alias("s")).first()["s"]
    schema = T._parse_datatype_string(ddl)
    if not isinstance(schema, T.StructType) or not schema.fields:
        raise SampleError("record sample gave no fields")
    _INLINE_SCHEMAS[sample] = schema
    return schema


def resolve_schema(spark: SparkSession, schema: T.StructType | str | None = None,
                   sample: str | None = None, sample_path: str | None = None) -> T.StructType:
    """An explicit schema (StructType, DDL or preset name) wins over a sample."""
    if schema is not None:
        if isinstance(schema, T.StructType):
            return schema
        if schema in PRESET_SCHEMAS:
            return PRESET_SCHEMAS[schema]
        parsed = T._parse_datatype_string(schema)
        if not isinstance(parsed, T.StructType):
            raise SampleError(f"schema {schema!r} is not a struct")
        return parsed
    return infer_schema(spark, sample=sample, sample_path=sample_path)


def is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.StructType, T.MapType))


def nested_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if is_nested(f.dataType)]


def schema_field_rows(df: DataFrame, id_col: str, sample_col: str) -> DataFrame:
    """One row per top-level field of each valid sample: id, position, name, type."""
    fields = sample_schema_fields(sample_col)
    return (df.select(as_col(id_col).alias(id_col), fields.alias("fields"))
              .select(id_col, F.posexplode("fields").alias("pos", "f"))
              .select(id_col,
                      (F.col("pos") + 1).cast("int").alias("position"),
                      F.col("f.field_name").alias("field_name"),
                      F.col("f.field_type").alias("field_type")))
