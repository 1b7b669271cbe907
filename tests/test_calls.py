"""The clean call table and visits against plain statements of their rules."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.operators import calls
from landfall.operators.schema import infer_schema
from landfall.plans import calls as jobs
from landfall.plans.samples import QUERY_LOG_SAMPLE
from tests import rules
from tests.support import data_folder, diff, normalised, spark_rows

HALF_HOUR = dt.timedelta(minutes=30)


def _times(text):
    """(instant, date) of an event time text."""
    instant = rules.iso_instant(text)
    if text is None:
        return None, None
    if instant is None and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        instant = rules.iso_instant(text.replace(" ", "T") + "Z")
    if re.fullmatch(r"\d{13}", text, re.ASCII):
        instant = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    if instant is None and (m := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII)):
        try:
            return None, dt.date(*map(int, m.groups()))
        except ValueError:
            return None, None
    return instant, instant and instant.date()


def _clean(folder):
    earliest = {}
    for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist():
        arrived = r["arrival_ts"].replace(tzinfo=None)
        earliest[r["data"]] = min(arrived, earliest.get(r["data"], arrived))
    for data, arrived in earliest.items():
        for row in rules.json_rows(data, rules.QUERY_LOG_FIELDS):
            if any(v is not None for v in row):
                instant, day = _times(row[9])
                yield (*row, arrived, instant, *(day.strftime("%Y-%m-%d").split("-") if day else (None,) * 3))


def _moves(rows):
    """(product, next, moves, users, share) of rows (user, instant, product)."""
    steps, users = collections.Counter(), collections.defaultdict(set)
    by_user = collections.defaultdict(list)
    for user, instant, product in rows:
        if user is not None and instant is not None:
            by_user[user].append((instant, product is not None, product or 0, product))
    for user, seen in by_user.items():
        before = last = None
        for instant, _, _, product in sorted(seen, key=lambda c: c[:3]):
            if before is not None and instant - before > HALF_HOUR:
                last = None
            before = instant
            if product is not None:
                if last is not None and last != product:
                    steps[last, product] += 1
                    users[last, product].add(user)
                last = product
    left = collections.Counter()
    for (a, _), n in steps.items():
        left[a] += n
    return [(a, b, n, len(users[a, b]), n / left[a]) for (a, b), n in steps.items()]


def _form(text):
    data = re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), text.replace("+", " ").encode())
    return data.decode("utf-8", "replace")


def _searches(rows):
    """(date, phrase, searches, users) of rows (query, user, date)."""
    found, users = collections.Counter(), collections.defaultdict(set)
    for query, user, day in rows:
        pairs = [p.split("=", 1) for p in (query or "").split("&")]
        phrases = {re.sub("[ \t\r\n]+", " ", _form(p[1]).lower()).strip(" ") for p in pairs if len(p) == 2 and _form(p[0]) == "q"}
        for phrase in phrases - {""}:
            found[day, phrase] += 1
            users[day, phrase] |= {user} - {None}
    return [(*day, phrase, n, len(users[day, phrase])) for (day, phrase), n in found.items()]


def _visits(rows):
    """Plain visits of rows (user, instant, product)."""
    users = collections.defaultdict(list)
    for user, instant, product in rows:
        if user is not None and instant is not None:
            users[user].append((instant, product))
    for user, seen in users.items():
        visit = []
        for instant, product in [*sorted(seen, key=lambda c: c[0]), (dt.datetime.max, None)]:
            if visit and instant - visit[-1][0] > HALF_HOUR:
                yield user, visit[0][0], visit[-1][0], len(visit), len({p for _, p in visit} - {None})
                visit = []
            visit.append((instant, product))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_table_and_visits(spark, scale):
    expected = list(_clean(data_folder(scale)))
    got = spark_rows(jobs.clean_query_logs(spark, data_folder(scale)))
    assert got == normalised(expected), diff(normalised(expected), got)
    moves = normalised(_moves((r[11], r[13], r[7]) for r in expected))
    got = spark_rows(jobs.next_products(spark, data_folder(scale)))
    assert got == moves, diff(moves, got)
    searches = normalised(_searches((r[5], r[11], r[14:]) for r in expected))
    got = spark_rows(jobs.popular_searches(spark, data_folder(scale)))
    assert got == searches, diff(searches, got)
    expected = normalised(_visits((r[11], r[13], r[7]) for r in expected))
    got = spark_rows(jobs.user_sessions(spark, data_folder(scale)))
    assert got == expected, diff(expected, got)


def test_delivering_again_changes_nothing(spark):
    records = spark.read.parquet(f"{data_folder('odd')}/log_records.parquet")
    later = records.withColumns({"arrival_ts": F.col("arrival_ts") + F.expr("interval 2 days"), "shard_id": F.lit("other")})
    schema = infer_schema(spark, sample=QUERY_LOG_SAMPLE)
    once, twice = (spark_rows(calls.clean_calls(r, schema)) for r in (records, records.union(later)))
    assert once == twice


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_times_of_every_layout(spark, zone):
    texts = ["2026-03-08T02:30:00Z", "2026-03-08T02:30:00+05:30", "2026-03-08 02:30:00", "1772937000123", "2026-3-8",
             "2026-03-08", "2026-02-30", "2026-02-30 00:00:00", "2026-003-8", "2026-3-8Z", "2026-03-08 02:30:00Z", "", None,
             "2026-03-08 02:30", "177293700012", "٢٠٢٦-3-8", "2026-03-08T02:30:00", " 2026-3-8", "2026-3-8\n"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
            "i", F.unix_micros(calls.event_instant(F.col("t"))), F.unix_micros(calls.event_day(F.col("t")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch, one = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)
    for i, instant, day in rows:
        at, date = _times(texts[i])
        assert instant == (at and (at - epoch) // one), texts[i]
        if at is None:
            assert day == (date and (dt.datetime(date.year, date.month, date.day) - epoch) // one), texts[i]


def test_visits_end_after_half_an_hour(spark):
    start = dt.datetime(2026, 3, 7, 23, 45)
    micro = dt.timedelta(microseconds=1)
    rows = [("exact", start + i * HALF_HOUR, i % 2) for i in range(5)]
    rows += [("late", start + i * (HALF_HOUR + micro), None) for i in range(3)]
    rows += [("busy", start + i * dt.timedelta(seconds=7), i % 40) for i in range(2000)] * 2
    rows += [("old", dt.datetime(1969, 12, 31, 23, 59), 1), ("old", dt.datetime(1970, 1, 1), 2), (None, start, 1), ("x", None, 1)]
    frame = spark.createDataFrame(rows, "userId string, event_ts timestamp_ntz, skuid long").withColumn(
        "event_ts", F.col("event_ts").cast("timestamp"))
    got, expected = spark_rows(calls.visits(frame)), normalised(_visits(rows))
    assert got == expected, diff(expected, got)
    got, expected = spark_rows(calls.product_moves(frame)), normalised(_moves(rows))
    assert got == expected, diff(expected, got)
    assert calls.visits(frame.limit(0)).collect() == [] == calls.product_moves(frame.limit(0)).collect()


def test_search_phrases(spark):
    """Query texts made up for this test."""
    texts = ["q=Red++Shoes%20&q=red shoes", "%71=a%26b&Q=no&q", "q=100%&q=%zz%C3%A9", "q=%C3&q=%09x%0D%0A", "q=a=b", "", None,
             "x=1", "q=+", "q=%E2%82", "=q&q="]
    day = ("2026", "03", "08")
    rows = [(t, f"u{i % 3}", *day) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "requestUriQuery string, userId string, year string, month string, day string")
    expected = normalised(_searches((t, u, day) for t, u, *_ in rows))
    got = spark_rows(calls.searches_by_day(frame))
    assert got == expected, diff(expected, got)


def test_calls_of_one_user_are_summed_up_before_they_meet(spark):
    """A single user's calls reach the step that orders them as one row per half hour."""
    frame = spark.range(100_000).selectExpr("'u' userId", "timestamp_seconds(id) event_ts", "id % 3 skuid")
    plan = calls.visits(frame)._jdf.queryExecution().executedPlan().toString()
    window = plan.index("Window")
    assert "partial_count" in plan[window:] and "partial_min" in plan[window:]
