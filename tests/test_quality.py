import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from landfall.operators import landed, profile
from landfall.plans import quality
from tests import rules
from tests.support import data_folder, diff, duckdb_rows, normalised, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(quality.landed_duplicate_rows, quality.LANDED_DUPLICATES_SQL),
                                        (quality.environment_spellings, quality.ENVIRONMENT_SPELLINGS_SQL)])
def test_landed_reports(spark, scale, query, sql):
    folder = data_folder(scale)
    df = query(spark, folder)
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(expected, got)


def _objects(payload):
    """Top-level objects of a payload, as lists of (name, value), by the plain parsing rules."""
    if not rules.json_rows(payload, []):
        return []
    text = rules._requote(payload.decode("utf-8", "replace"))
    try:
        value, _ = json.JSONDecoder(object_pairs_hook=Pairs).raw_decode(text, len(text) - len(text.lstrip()))
    except ValueError:
        return []
    if isinstance(value, Pairs):
        return [value]
    whole = isinstance(value, list) and all(isinstance(v, Pairs | None) for v in value)
    return [v for v in value if v is not None] if whole else []


class Pairs(list):
    pass


KINDS = [(Pairs, "object"), (list, "array"), (bool, "boolean"), (int | float, "number"), (str, "text"), (type(None), "null")]


def _profile(records):
    found = {}
    for arrived, payload in records:
        for fields in _objects(payload):
            for name, value in dict(fields).items():
                kind = next(k for t, k in KINDS if isinstance(value, t))
                n, first, last = found.get((name, kind), (0, arrived, arrived))
                found[name, kind] = n + 1, min(first, arrived), max(last, arrived)
    names = {n for n, _ in rules.QUERY_LOG_FIELDS}
    return normalised((name, kind, name in names, *rest) for (name, kind), rest in found.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile(spark, scale):
    folder = data_folder(scale)
    expected = _profile((r["arrival_ts"], r["data"]) for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist())
    got = spark_rows(quality.stream_field_profile(spark, folder))
    assert got == expected, diff(expected, got)


def test_field_profile_of_odd_payloads(spark):
    """Payloads made up for this test."""
    now = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    payloads = ['{"a":1,"a":"x"}', '{"a":1.5e300} tail', "{'a':[1],'A ':{}}", '[{"a":null},{"a":true},null]', '[{"a":1},2]', "[]",
                "{}", '{"a":', "3", '""', "null", "", '{"":-0.5,"a":{"a":1}}', '{"a":12345678901234567890123}', ' [{"b":0}]{"c":1}']
    frame = spark.createDataFrame([(now, p.encode()) for p in payloads], "arrival_ts timestamp, data binary")
    expected, got = _profile((now, p.encode()) for p in payloads), spark_rows(profile.field_profile(frame, ["skuid"]))
    assert got == expected, diff(expected, got)


def test_rows_lost_and_landed_twice(spark):
    schema = "a string, h array<string>"
    expected = spark.createDataFrame([("x", ["p"]), ("x", ["p"]), (None, None), ("y", []), ("same", None)], schema)
    found = spark.createDataFrame([("x", ["p"]), ("y", []), ("y", []), ("z", None), ("same", None)], schema)
    assert spark_rows(landed.differing_rows(expected, found)) == normalised(
        [("x", ["p"], 2, 1), (None, None, 1, 0), ("y", [], 1, 2), ("z", None, 0, 1)])
