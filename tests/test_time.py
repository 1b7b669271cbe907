import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.functions.time import clock_day, clock_month, clock_year, date_parts, parse_time
from landfall.operators.stamp import (
    ISO_SECONDS_PATTERN,
    PartitionCollision,
    with_event_time_parts,
    with_processing_date,
)
from tests import rules

TEXTS = ["2026-03-05T23:30:00-08:00", "2026-03-05T23:30:00Z", "2026-02-30T01:00:00Z", "2026-3-5T01:00:00Z",
         "2026-03-05 23:30:00", "1774737701000", "", "2026-03-05T23:30:00+0530", "2026-03-05T24:00:00Z",
         "2026-03-05T23:30:00.123Z", " 2026-03-05T23:30:00Z", "2026-03-05T23:30:00+05:30x", None,
         "2024-02-29T12:00:00+05:30"]


def test_parse_time_matches_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_time("t", ISO_SECONDS_PATTERN, strict=False).alias("ts")).collect()}
    assert got == {t: rules.iso_instant(t) for t in TEXTS}


def test_parse_time_takes_the_pattern_letter_for_letter(spark):
    texts = ["2026-03-05T23:30:00Z", "2026-03-05t23:30:00Z", "2026-03-05T23:30:00z", "+12026-03-05T23:30:00Z",
             "2026-03-05T23:30:00Z\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.where(parse_time("t", ISO_SECONDS_PATTERN, strict=False).isNotNull())
    assert [r.i for r in parsed.collect()] == [0]


def test_parse_time_strict_fails(spark):
    df = spark.createDataFrame([("2026-03-05 23:30:00",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_time("t", ISO_SECONDS_PATTERN)).collect()
    ok = spark.createDataFrame([("2026-03-05T23:30:00Z",), (None,)], "t string")
    assert ok.select(parse_time("t", ISO_SECONDS_PATTERN).alias("x")).count() == 2


def test_parts_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-05T23:30:00-08:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = parse_time("t", ISO_SECONDS_PATTERN)
        parts = date_parts(ts, hour=True)
        row = df.select(*[parts[n].alias(n) for n in parts], clock_year(ts).alias("y"),
                        clock_month(ts).alias("m"), clock_day(ts).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026", "03", "06", "07", "2026", "03", "06")


def test_processing_date_one_reading(spark):
    clk = dt.datetime(2026, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.range(1000).withColumnRenamed("id", "n")
    out = with_processing_date(df, clock=clk).select("year", "month", "day").distinct().collect()
    assert [tuple(r) for r in out] == [("2026", "03", "31")]


def test_processing_date_refuses_collisions(spark):
    df = spark.createDataFrame([(1, "x")], "n int, Day string")
    with pytest.raises(PartitionCollision):
        with_processing_date(df)
    with pytest.raises(PartitionCollision):
        with_event_time_parts(spark.createDataFrame([("x", 1)], "t string, hour int"), "t")


def test_current_timestamp_is_one_value_per_query(spark):
    out = with_processing_date(spark.range(100000)).select("year", "month", "day").distinct().count()
    assert out == 1


def _parsed_event_texts(folder):
    texts = set()
    for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist():
        for row in rules.json_rows(r["data"], rules.QUERY_LOG_FIELDS):
            if row[9] is not None:
                texts.add(row[9])
    return texts


def test_parts_do_not_follow_the_session_zone(spark):
    """02:30 UTC does not exist as local time on this day in Los Angeles."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1772937000)).alias("t"),
                                    F.lit("2026-03-08 02:30:00").cast("timestamp_ntz").alias("wall"))
        for column in ("t", "wall"):
            got = with_event_time_parts(row, column, hour=True).first()
            assert (got.year, got.month, got.day, got.hour) == ("2026", "03", "08", "02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
