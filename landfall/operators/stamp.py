"""Partition stamps: the processing date of a batch, or the event time of a row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.time import UTC, date_parts, parse_time, part

DATE_PARTS = ("year", "month", "day")
HOUR_PARTS = ("year", "month", "day", "hour")

# Event-time text layout of the catalog query logs: ISO-8601 seconds with a
# Z or +-HH:MM offset.
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


class PartitionCollision(ValueError):
    """A payload field would be overwritten by a partition column."""


def check_partition_names(schema: T.StructType, names: Sequence[str] = DATE_PARTS) -> None:
    """Refuse a schema holding a field named like a partition column, case ignored."""
    taken = {n.lower() for n in names}
    clash = [f.name for f in schema.fields if f.name.lower() in taken]
    if clash:
        raise PartitionCollision(
            f"fields {clash} collide with partition columns {list(names)} (case ignored)")


def clock_column(clock: dt.datetime | Column | None) -> Column:
    """The batch clock: a fixed instant, a given column, or the batch's processing time.

    ``current_timestamp()`` is evaluated once per query, and once per micro-batch
    in Structured Streaming, so every row of a batch shares one reading.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    if clock.tzinfo is None:
        raise ValueError("a fixed clock must carry a time zone")
    return F.lit(clock.astimezone(dt.timezone.utc)).cast("timestamp")


def with_processing_date(df: DataFrame, clock: dt.datetime | Column | None = None,
                         tz: str = UTC, names: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Append ``year``, ``month``, ``day`` strings of one clock reading to every row."""
    check_partition_names(T.StructType([df.schema[c] for c in df.columns]), names)
    parts = date_parts(clock_column(clock), tz=tz)
    return df.withColumns(dict(zip(names, (parts["year"], parts["month"], parts["day"]))))


def event_time_column(df: DataFrame, col: str, pattern: str = ISO_SECONDS_PATTERN,
                      strict: bool = False) -> Column:
    """The event time of a row: a text field parsed with ``pattern``, or a timestamp field."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.col(col)
    return parse_time(col, pattern, strict=strict)


def with_event_time_parts(df: DataFrame, text_col: str, pattern: str = ISO_SECONDS_PATTERN,
                          hour: bool = True, tz: str = UTC, strict: bool = False) -> DataFrame:
    """Append zero-padded year, month, day (and hour) parts of each row's event time.

    A text field is parsed with ``pattern`` and rendered in ``tz``; an instant
    (timestamp) field is rendered in ``tz``; a wall-clock (timestamp_ntz) field
    keeps its own date, with no zone shift.  Rows whose event time is null or
    does not match get null parts and are kept; with ``strict`` a mismatch
    fails the batch instead.
    """
    names = HOUR_PARTS if hour else DATE_PARTS
    check_partition_names(df.schema, names)
    event = event_time_column(df, text_col, pattern, strict)
    if isinstance(df.schema[text_col].dataType, T.TimestampNTZType):
        parts = {n: part(event, n) for n in names}
    else:
        parts = date_parts(event, tz=tz, hour=hour)
    return df.withColumns({n: parts[n] for n in names})
