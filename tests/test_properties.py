"""Property tests: generated payloads parse as Spark's JSON reader and the written rules say."""

import collections
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from landfall.operators import parse
from tests import rules

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("h", T.ArrayType(T.StringType()))])
FIELDS = [("a", "string"), ("n", "bigint"), ("h", "array<string>")]

# Floats and astral characters are kept to forms that Spark and Python render the
# same way when a nested value is kept as JSON text (Spark writes 1.5E300 and
# \uD800\uDC00 where Python writes 1.5e+300 and the character itself, and Spark
# escapes control characters with upper-case hex digits).
text = st.text(alphabet=st.characters(max_codepoint=0xFFFF, exclude_categories=("Cs", "Cc")), max_size=8)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-2 ** 70, 2 ** 70), text,
                    st.sampled_from([0.5, 1.0, -2.25, 1234.5]))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.sampled_from("anhx"), inner, max_size=3)),
                      max_leaves=6)
objects = st.dictionaries(st.sampled_from(["a", "n", "h", "A", "x"]), values, max_size=4)


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "array", "scalar", "cut", "blank", "spaced", "trailing"]))
    obj = draw(objects)
    if kind == "object":
        return json.dumps(obj, ensure_ascii=draw(st.booleans()))
    if kind == "array":
        return json.dumps(draw(st.lists(objects, max_size=3)))
    if kind == "scalar":
        return json.dumps(draw(scalars))
    if kind == "cut":
        text = json.dumps(obj)
        return text[: draw(st.integers(0, len(text)))]
    if kind == "blank":
        return draw(st.sampled_from(["", " ", "\n", "\t \r\n"]))
    if kind == "spaced":
        return json.dumps(obj, indent=1)
    return json.dumps(obj) + draw(st.sampled_from(["\n", " {}", "garbage", "\r\n"]))


@settings(max_examples=5, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_generated_payloads(spark, texts):
    data = [("s", str(i), t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(data, "shard_id string, sequence_number string, data binary")
    ours = collections.Counter()
    for r in parse.parse_json(df, SCHEMA).collect():
        ours[(r.sequence_number, r.a, r.n, tuple(r.h) if r.h is not None else None)] += 1
    expected = collections.Counter()
    for i, t in enumerate(texts):
        for row in rules.json_rows(t.encode("utf-8"), FIELDS):
            expected[(str(i),) + row] += 1
    assert ours == expected
    reader_input = spark.sparkContext.parallelize([t for t in texts if t.strip()], 1)
    got = collections.Counter((r.a, r.n, tuple(r.h) if r.h is not None else None)
                              for r in spark.read.schema(SCHEMA).json(reader_input).collect())
    as_reader = collections.Counter((a, n, tuple(h) if h is not None else None) for _, a, n, h in ours.elements())
    if got != as_reader:
        per_text = {t: spark.read.schema(SCHEMA).json(spark.sparkContext.parallelize([t], 1)).count()
                    for t in texts if t.strip()}
        ours_per = collections.Counter(seq for seq, *_ in ours.elements())
        odd = [t for i, t in enumerate(texts) if t in per_text and per_text[t] != ours_per[str(i)]]
        assert got == as_reader, odd


CSV_SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("b", T.StringType())])
CSV_FIELDS = [("a", "string"), ("n", "bigint"), ("b", "string")]
csv_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\té字x1')), max_size=6)


def _quoted(value: str) -> str:
    if any(c in value for c in ',"\n\r') or value == "":
        return '"' + value.replace('"', '\\"') + '"'
    return value


@st.composite
def csv_payloads(draw):
    fields = draw(st.lists(st.one_of(csv_text, st.integers(-2 ** 64, 2 ** 64).map(str), st.just("oops"),
                                     st.just("")), min_size=0, max_size=5))
    line = ",".join(_quoted(f) if draw(st.booleans()) or any(c in f for c in ',"\n\r') else f for f in fields)
    return line + draw(st.sampled_from(["", "\n", "\r\n", "\n\n"]))


@settings(max_examples=5, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(csv_payloads(), min_size=20, max_size=60))
def test_generated_csv_payloads(spark, texts):
    data = [("s", str(i), t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(data, "shard_id string, sequence_number string, data binary")
    ours = collections.Counter((r.sequence_number, r.a, r.n, r.b) for r in parse.parse_csv(df, CSV_SCHEMA).collect())
    expected = collections.Counter()
    for i, t in enumerate(texts):
        for row in rules.csv_rows(t.encode("utf-8"), CSV_FIELDS):
            expected[(str(i),) + row] += 1
    assert ours == expected


SPEC_COLS = ["spec_id", "application_name", "stream_name", "region", "role_arn", "record_sample",
             "input_format", "output_format", "interval_minutes", "output_path"]
pad = st.sampled_from(["", " ", "\t", "\n", "\u00a0"])


def _padded(values):
    return st.one_of(st.none(), st.builds(lambda a, v, b: a + v + b, pad, st.sampled_from(values), pad))


spec_rows = st.tuples(
    _padded(["app", ""]), _padded(["catalog-query-logs", ""]),
    _padded(["us-east-1", "US-EAST-1", "us-gov-west-1", "mars-north-1", "eu-west-10", ""]),
    _padded(["", "arn:aws:iam::123456789012:role/lander-read", "arn:aws:iam::12345:role/x", "not-an-arn"]),
    _padded(['{"a": ""}', '{"h": ["x"]}', '{"Day": ""}', '{"e": {}}', "{'a' : ''}", '[{"a": 1}]', '{"a": 1']),
    _padded(["JSON", "csv", "Parquet", "XML", ""]), _padded(["PARQUET", "json", "Csv", "ORC", ""]),
    _padded(["5", "0", "-3", "5m", "2.5", "007", ""]), _padded(["/out", ""]))


@settings(max_examples=4, deadline=None, phases=[Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(spec_rows, min_size=30, max_size=60))
def test_table_rules_equal_job_rules(spark, rows):
    from landfall.operators.specs import spec_reasons
    from landfall.streaming.spec import LandingSpec, spec_reason

    data = [(i,) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'spec_id' else 'string'}" for c in SPEC_COLS))
    got = {r.spec_id: r.reason for r in spec_reasons(df).collect()}
    for i, r in enumerate(rows):
        spec = LandingSpec(application_name=r[0], stream_name=r[1], region=r[2] if r[2] is not None else "",
                           role_arn=r[3], sample=r[4], input_format=r[5], output_format=r[6],
                           interval_minutes=r[7], output_path=r[8])
        assert got[i] == spec_reason(spec, require_stream=True), r
