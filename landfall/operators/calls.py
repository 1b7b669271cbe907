"""Catalog calls for analysis: each record once, with its event time, grouped into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.time import date_parts, parse_time
from landfall.operators.parse import is_null_row, parse_json
from landfall.operators.stamp import ISO_SECONDS_PATTERN, check_partition_names

# A longer pause between two calls of a user starts a new visit.
VISIT_PAUSE_MINUTES = 30


def event_instant(text: Column) -> Column:
    """The instant that an event time names, in any of the layouts that producers send.

    These are ISO seconds with an offset, ``yyyy-MM-dd HH:mm:ss`` in UTC, and 13 digits of
    milliseconds since 1970.  Other texts give null.
    """
    millis = F.when(text.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(text.try_cast("long")))
    utc = parse_time(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ssXXX", strict=False)
    return F.coalesce(parse_time(text, ISO_SECONDS_PATTERN, strict=False), F.when(~text.rlike("[Z+]"), utc), millis)


def event_day(text: Column) -> Column:
    """The start in UTC of a bare date such as ``2026-3-7``; null for other texts."""
    day = parse_time(F.concat(text, F.lit("Z")), "yyyy-M-dXXX", strict=False)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), day)


def clean_calls(records: DataFrame, schema: T.StructType, time_field: str = "timeStamp") -> DataFrame:
    """Rows of each distinct JSON payload, with their times.

    Deliveries with equal bytes are one record, whatever their shard or sequence number, and
    ``arrival_ts`` is the earliest of theirs; delivering a record again changes nothing.
    Copies are merged inside each task before the shuffle.  Rows without any value go;
    equal rows inside one payload stay.  ``event_ts`` is the event's instant, and ``year``,
    ``month`` and ``day`` are its date in UTC, which a bare date gives too.
    """
    check_partition_names(schema)
    once = records.groupBy("data").agg(F.min("arrival_ts").alias("arrival_ts"))
    rows = parse_json(once, schema, keep=("arrival_ts",))
    rows = rows.where(~is_null_row(F.struct(*schema.names), schema))
    text = F.col(time_field)
    parts = date_parts(F.coalesce("event_ts", event_day(text)))
    return rows.select(*schema.names, "arrival_ts", event_instant(text).alias("event_ts")).withColumns(parts)


def _slot(time: str, pause_minutes: int) -> Column:
    """Number of the stretch of ``pause_minutes`` that an instant lies in; its calls belong to one visit."""
    return F.floor(F.unix_micros(time) / F.lit(pause_minutes * 60_000_000))


def visit_slots(calls: DataFrame, user: str, time: str, pause_minutes: int) -> DataFrame:
    """Each user's slots with their calls summed up, and the ``session_start`` of the visit they belong to.

    A user has at most 48 half-hour slots a day, however many calls, so no task ever holds
    all calls of a busy user.
    """
    slots = (calls.where(F.col(user).isNotNull() & F.col(time).isNotNull())
             .groupBy(user, _slot(time, pause_minutes).alias("slot"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("calls")))
    by_time = Window.partitionBy(user).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.when(pause.isNull() | (pause > pause_minutes * 60_000_000), F.col("first"))
    return slots.withColumn("start", starts).withColumn(
        "session_start", F.last("start", ignorenulls=True).over(by_time)).drop("start")


def visits(calls: DataFrame, user: str = "userId", time: str = "event_ts", product: str = "skuid",
           pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """Group each user's calls into visits that a pause of more than ``pause_minutes`` ends.

    Returns the user, ``session_start``, ``session_end``, ``calls`` and ``products`` (distinct
    non-null ones).  Calls without a user or time are left out.
    """
    slots = visit_slots(calls, user, time, pause_minutes)
    totals = slots.groupBy(user, "session_start").agg(F.max("last").alias("session_end"), F.sum("calls").alias("calls"))
    seen = (calls.where(F.col(product).isNotNull())
            .select(user, _slot(time, pause_minutes).alias("slot"), product).distinct()
            .join(slots.select(user, "slot", "session_start"), [user, "slot"])
            .groupBy(user, "session_start").agg(F.count_distinct(product).alias("products")))
    return totals.join(seen, [user, "session_start"], "left").select(
        user, "session_start", "session_end", "calls", F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def product_moves(calls: DataFrame, user: str = "userId", time: str = "event_ts", product: str = "skuid",
                  pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """How often people go from one product straight to another within a visit.

    Returns the product, ``next_<product>``, ``moves``, ``users`` (distinct ones) and ``share``
    (of all moves that leave the product).  Calls are put in order slot by slot; a slot's
    first product follows the last one of the user's slot before.
    """
    slots = visit_slots(calls, user, time, pause_minutes).select(user, "slot", "session_start")
    viewed = (calls.where(F.col(user).isNotNull() & F.col(time).isNotNull() & F.col(product).isNotNull())
              .select(user, time, product, _slot(time, pause_minutes).alias("slot")))
    inside = F.lag(product).over(Window.partitionBy(user, "slot").orderBy(time, product))
    ends = (viewed.groupBy(user, "slot").agg(F.min(F.struct(time, product))[product].alias("to"),
                                             F.max(F.struct(time, product))[product].alias("end"))
            .join(slots, [user, "slot"]))
    between = F.lag("end").over(Window.partitionBy(user, "session_start").orderBy("slot"))
    steps = (viewed.select(user, inside.alias("from"), F.col(product).alias("to"))
             .union(ends.select(user, between.alias("from"), "to"))
             .where(F.col("from") != F.col("to")))
    moves = steps.groupBy("from", "to").agg(F.count("*").alias("moves"), F.count_distinct(user).alias("users"))
    left = steps.groupBy("from").agg(F.count("*").alias("left"))
    return moves.join(left, "from").select(F.col("from").alias(product), F.col("to").alias(f"next_{product}"),
                                           "moves", "users", (F.col("moves") / F.col("left")).alias("share"))


def form_text(text: Column) -> Column:
    """Form-encoded text decoded: ``+`` is a space, ``%XX`` a byte of UTF-8, and any other ``%`` stays."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def search_phrases(query: Column, parameter: str = "q") -> Column:
    """The distinct phrases that a request's query text searches for, in lower case and evenly spaced."""
    pairs = F.transform(F.split(query, "&"), lambda p: F.split(p, "=", 2))
    values = F.transform(F.filter(pairs, lambda p: (F.size(p) == 2) & (form_text(p[0]) == parameter)),
                         lambda p: F.lower(form_text(p[1])))
    phrases = F.transform(values, lambda v: F.trim(F.regexp_replace(v, r"[ \t\r\n]+", " ")))
    return F.array_distinct(F.filter(phrases, lambda v: v != ""))


def searches_by_day(calls: DataFrame, query: str = "requestUriQuery", user: str = "userId") -> DataFrame:
    """Per event date and phrase: the calls that search for it and their distinct users."""
    found = calls.select("year", "month", "day", user, F.explode(search_phrases(F.col(query))).alias("phrase"))
    return found.groupBy("year", "month", "day", "phrase").agg(
        F.count("*").alias("searches"), F.count_distinct(user).alias("users"))
