import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from landfall.functions.decode import decode_payload
from landfall.operators import parse
from landfall.operators.schema import QUERY_LOG_SCHEMA, infer_schema
from landfall.plans.samples import FLAT_QUERY_LOG_SAMPLE, QUERY_LOG_SAMPLE
from tests import rules

AN = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])


def _records(spark, payloads):
    data = [(f"s{i % 2}", str(i), p.encode("utf-8") if isinstance(p, str) else p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, "shard_id string, sequence_number string, data binary")


def _rows(df):
    return collections.Counter(tuple(r)[2:] for r in df.collect())


JSON_CASES = {
    '{"a":"x","n":1}': [("x", 1)],
    '{"a":["t1","t2"],"n":2}': [('["t1","t2"]', 2)],
    '{"a":"y","n":"oops"}': [("y", None)],
    '{"A":"up","n":3}': [(None, 3)],
    "{broken": [(None, None)],
    "null": [(None, None)],
    "7": [(None, None)],
    "[1,2]": [(None, None)],
    "[null]": [(None, None)],
    "": [],
    "  ": [],
    "\n": [],
    "[]": [],
    '[{"a":"p","n":4},{"a":"q","n":5}]': [("p", 4), ("q", 5)],
    '[{"a":"p","n":"bad"},{"a":"q","n":5}]': [("p", None), ("q", 5)],
    '{"a":"c1"}{"a":"c2"}': [("c1", None)],
    '{"a":"l1"}\n{"a":"l2"}': [("l1", None)],
    "{'a':'single','n':6}": [("single", 6)],
    '{"a":{"k": [1, 2]},"n":7}': [('{"k":[1,2]}', 7)],
    '{"a":"big","n":123456789012345678901}': [("big", None)],
    '{"a":"frac","n":1.5}': [("frac", None)],
    '[{"a":"p"}, 5]': [(None, None)],
    '{"a":" spaced  ","n":8}\n': [(" spaced  ", 8)],
}


@pytest.mark.parametrize("payload", list(JSON_CASES))
def test_json_edge_cases(spark, payload):
    got = _rows(parse.parse_json(_records(spark, [payload]), AN))
    assert got == collections.Counter(JSON_CASES[payload])
    assert got == collections.Counter(rules.json_rows(payload.encode(), [("a", "string"), ("n", "bigint")]))


def test_json_matches_the_json_reader(spark):
    """The permissive JSON reader over the same texts gives the same rows."""
    texts = [p for p in JSON_CASES if p.strip()]
    reader = spark.read.schema(AN).json(spark.createDataFrame([(t,) for t in texts], "value string")
                                        .select("value").rdd.map(lambda r: r[0]))
    ours = parse.parse_json(_records(spark, texts), AN)
    assert collections.Counter(tuple(r) for r in reader.collect()) == _rows(ours)


CSV_CASES = {
    "x,1": [("x", 1)],
    "x,1,extra": [("x", 1)],
    "x,1\n": [("x", 1)],
    "x": [("x", None)],
    "x,oops": [("x", None)],
    "": [],
    "  ": [],
    '"a,b",2': [("a,b", 2)],
    ",3": [(None, 3)],
    '"",4': [(None, 4)],
    '"a\nb",5': [("a\nb", 5)],
    '"a\\"b",6': [('a"b', 6)],
    "x,1\r\n": [("x", 1)],
    " padded ,7": [(" padded ", 7)],
}


@pytest.mark.parametrize("payload", list(CSV_CASES))
def test_csv_edge_cases(spark, payload):
    got = _rows(parse.parse_csv(_records(spark, [payload]), AN))
    assert got == collections.Counter(CSV_CASES[payload])
    assert got == collections.Counter(rules.csv_rows(payload.encode(), [("a", "string"), ("n", "bigint")]))


def test_reference_test_records(spark):
    """Two query-log records parsed with a one-field sample keep only that field."""
    payloads = [
        '{"authorization":"auth%d","breadcrumb":"String","environmentName":"String","host":["test1","test2"],'
        '"documentversion":%d,"skuid":%d,"styleid":%d,"requestUriQuery":"String","requestUriStem":"String",'
        '"timeStamp":"String","traceContext":"String","userId":"%s"}' % (i, i, 100 * i, 1000 * i, u)
        for i, u in ((1, "a"), (2, "b"))
    ]
    schema = infer_schema(spark, sample='{"authorization" : ""}')
    assert schema.simpleString() == "struct<authorization:string>"
    out = parse.parse_json(_records(spark, payloads), schema)
    assert sorted(r.authorization for r in out.collect()) == ["auth1", "auth2"]
    typed = parse.parse_json(_records(spark, payloads), QUERY_LOG_SCHEMA)
    assert {r.host for r in typed.collect()} == {'["test1","test2"]'}


def test_decode_replaces_invalid_bytes(spark):
    cases = [b"abc", b"\xc3\xa9", b"a\xff", b"\xed\xa0\x80x", b"\xc0\x80", b"\xe2\x82", b"\xf0\x9f\x98", b"",
             b"caf\xe9"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, data binary")
    got = {r.i: r.t for r in df.select("i", decode_payload("data").alias("t")).collect()}
    assert got == {i: c.decode("utf-8", "replace") for i, c in enumerate(cases)}


def test_unknown_input_format_refused_before_reading(spark):
    df = _records(spark, ["{}"])
    with pytest.raises(parse.FormatError):
        parse.records_to_table(df, AN, "XML")
    with pytest.raises(parse.FormatError):
        parse.records_to_table(df, AN, "parquet")
    assert parse.records_to_table(df, AN, " json ").count() == 1


def test_csv_refuses_nested_schema(spark):
    nested = T.StructType([T.StructField("h", T.ArrayType(T.StringType()))])
    with pytest.raises(parse.FormatError):
        parse.parse_csv(_records(spark, ["x"]), nested)


def _expected(folder, table, fn, fields, keep=True):
    out = collections.Counter()
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        for row in fn(r["data"], fields):
            out[((r["shard_id"], r["sequence_number"]) if keep else ()) + row] += 1
    return out


def _as_tuples(df):
    out = collections.Counter()
    for r in df.collect():
        out[tuple(tuple(v) if isinstance(v, list) else v for v in r)] += 1
    return out


def test_sample_schemas(spark):
    assert infer_schema(spark, sample=QUERY_LOG_SAMPLE)["host"].dataType == T.ArrayType(T.StringType())
    assert infer_schema(spark, sample=FLAT_QUERY_LOG_SAMPLE)["host"].dataType == T.StringType()
    assert infer_schema(spark, sample=QUERY_LOG_SAMPLE).fieldNames() == sorted(
        infer_schema(spark, sample=QUERY_LOG_SAMPLE).fieldNames())


def test_decode_other_charsets(spark):
    df = spark.createDataFrame([(b"caf\xe9",)], "data binary")
    assert df.select(decode_payload("data", charset="ISO-8859-1").alias("t")).first().t == "café"
    assert df.select(decode_payload("data").alias("t")).first().t == "caf�"
