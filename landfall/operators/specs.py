"""Validation of a whole table of submitted landing job configurations.

Each configuration gets the first rule it breaks (rule order and meaning as in
``landfall.streaming.spec``), so bad jobs are refused before they start.  Text
is trimmed before every check.  All rules but the sample check are JVM column
expressions; the sample is inferred by a vectorised per-row helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.parse import INPUT_FORMATS
from landfall.operators.schema import sample_schema_fields, schema_field_rows
from landfall.operators.stamp import DATE_PARTS
from landfall.sinks.files import OUTPUT_FORMATS
from landfall.streaming.spec import INTERVAL_PATTERN, REGION_PATTERN, ROLE_ARN_PATTERN


def _trimmed(name: str) -> Column:
    return F.regexp_replace(F.col(name), r"^\s+|\s+$", "")


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def spec_reasons(specs: DataFrame) -> DataFrame:
    """``spec_id, valid, reason`` for every configuration row."""
    fields = sample_schema_fields(_trimmed("record_sample"))
    fmt_in = F.upper(_trimmed("input_format"))
    fmt_out = F.upper(_trimmed("output_format"))
    role = _trimmed("role_arn")
    interval = _trimmed("interval_minutes")
    nested = F.exists(F.col("_fields"),
                      lambda f: f["field_type"].startswith("array<") | f["field_type"].startswith("struct<")
                      | f["field_type"].startswith("map<"))
    collision = F.exists(F.col("_fields"), lambda f: F.lower(f["field_name"]).isin(*DATE_PARTS))
    positive_whole = interval.rlike(INTERVAL_PATTERN) & interval.rlike("[1-9]")
    reason = (F.when(_empty(_trimmed("application_name")), "missing_name")
               .when(_empty(_trimmed("stream_name")), "missing_stream")
               .when(~F.coalesce(_trimmed("region").rlike(REGION_PATTERN), F.lit(False)), "bad_region")
               .when(~_empty(role) & ~F.coalesce(role.rlike(ROLE_ARN_PATTERN), F.lit(False)), "bad_role")
               .when(F.col("_fields").isNull() | (F.size("_fields") == 0), "bad_sample")
               .when(~F.coalesce(fmt_in.isin(*INPUT_FORMATS), F.lit(False)), "bad_input_format")
               .when(~F.coalesce(fmt_out.isin(*OUTPUT_FORMATS), F.lit(False)), "bad_output_format")
               .when(~_empty(interval) & ~positive_whole, "bad_interval")
               .when(_empty(_trimmed("output_path")), "missing_path")
               .when(((fmt_in == "CSV") | (fmt_out == "CSV")) & nested, "nested_for_csv")
               .when(collision, "partition_collision"))
    return (specs.withColumn("_fields", fields)
                 .select("spec_id", reason.isNull().alias("valid"), reason.alias("reason")))


def spec_schema_fields(specs: DataFrame) -> DataFrame:
    """``spec_id, position, field_name, field_type`` of every valid record sample."""
    return schema_field_rows(specs, "spec_id", "record_sample")
