"""Which fields and JSON types a stream of payloads carries, without a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.decode import decode_payload

# First word of a variant's schema, by the JSON type it comes from; all others are numbers.
JSON_TYPES = {"VOID": "null", "STRING": "text", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}


def payload_objects(text: Column) -> Column:
    """Array of the objects of a payload that parses into rows, each a map of names to variants.

    An array that holds anything but objects and nulls is broken as a whole, as it is for the
    parser of the landing job.
    """
    one = F.from_json(text, "map<string,variant>")
    several = F.from_json(text, "array<map<string,variant>>")
    parses = F.from_json(text, "array<struct<`any`:string>>").isNotNull()
    return F.when(parses, F.when(text.rlike(r"\A\s*\["), several).otherwise(F.array(one)))


def last_of_each_name(fields: Column) -> Column:
    """Entries (key, value) of an object; of a repeated name, only the last one."""
    entries, names = F.map_entries(fields), F.map_keys(fields)
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return F.when(repeated, last).otherwise(entries)


def json_type(value: Column) -> Column:
    """text, number, boolean, array, object or null."""
    kind = F.regexp_extract(F.schema_of_variant(value), r"\A[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.when(value.isNull(), "null").otherwise(F.coalesce(F.try_element_at(names, kind), F.lit("number")))


def field_profile(records: DataFrame, sample_fields: Sequence[str]) -> DataFrame:
    """Per top-level field name and JSON type: the objects holding it, and its first and last arrival.

    ``in_sample`` tells whether the job's record sample has the name.  Counts are combined
    inside each task, so only one row per task, name and type is shuffled.
    """
    objects = records.select("arrival_ts", F.explode(payload_objects(decode_payload("data"))).alias("fields"))
    found = objects.select("arrival_ts", F.explode(last_of_each_name(F.col("fields"))).alias("field"))
    return (found.groupBy(F.col("field.key").alias("field_name"), json_type(F.col("field.value")).alias("json_type"))
            .agg(F.count("*").alias("records"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .select("field_name", "json_type", F.col("field_name").isin(*sample_fields).alias("in_sample"),
                    "records", "first_arrival", "last_arrival"))
