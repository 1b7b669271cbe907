import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.operators.schema import SampleError, infer_schema, sample_fields
from landfall.streaming.spec import LandingSpec, spec_reason
from tests.support import data_folder


@pytest.mark.parametrize("sample, fields", [
    ("{'authorization' : '', 'host' : ['abc', 'def']}", [("authorization", "string"), ("host", "array<string>")]),
    ('{"b": 1, "a": 1.5, "C": true, "z": null}',
     [("C", "boolean"), ("a", "double"), ("b", "bigint"), ("z", "string")]),
    ('{"big": 123456789012345678901234, "e": 1e5, "neg": -9223372036854775808}',
     [("big", "decimal(24,0)"), ("e", "double"), ("neg", "bigint")]),
    ('{"empty": {}, "arr": [], "mixed": [1, "a"], "nums": [1, 2.5], "geo": {"lat": 1.0, "cc": "x"}}',
     [("arr", "array<string>"), ("geo", "struct<cc:string,lat:double>"), ("mixed", "array<string>"),
      ("nums", "array<double>")]),
    ('{"Day": "", "day": ""}', [("Day", "string"), ("day", "string")]),
    ('  {"a": "x"}  \n', [("a", "string")]),
    ('{"a": "it\'s"}', [("a", "string")]),
    ("{'a': 'say \"hi\"'}", [("a", "string")]),
])
def test_sample_fields(sample, fields):
    assert sample_fields(sample) == fields


@pytest.mark.parametrize("sample", [
    "{'authorization' : '', 'host' : '['abc', 'def']'}",
    '{"a": 1} {"b": 2}',
    '[{"a": 1}]',
    '{"a": 1',
    "",
    "   ",
    None,
    "7",
    '{"a": 01}',
])
def test_invalid_samples(sample):
    assert sample_fields(sample) is None


def test_empty_object_gives_no_fields(spark):
    assert sample_fields('{"a": {}}') == []
    with pytest.raises(SampleError):
        infer_schema(spark, sample='{"a": {}}')
    with pytest.raises(SampleError):
        infer_schema(spark, sample="{'a' : '', 'host' : '['abc', 'def']'}")


def test_helper_agrees_with_spark_inference(spark):
    """For every valid submitted sample, the per-row helper and schema_of_json agree."""
    samples = {r["record_sample"] for scale in ("sf0.01", "odd")
               for r in pq.read_table(f"{data_folder(scale)}/lander_specs.parquet").to_pylist()}
    checked = 0
    for s in samples:
        fields = sample_fields(s)
        if not fields:
            continue
        ddl = spark.range(1).select(F.schema_of_json(F.lit(s)).alias("d")).first()["d"]
        schema = infer_schema(spark, sample=s)
        assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == fields, (s, ddl)
        checked += 1
    assert checked > 3


def test_every_rule_fires(spark):
    good = dict(application_name="app", input_format="JSON", output_format="PARQUET", output_path="/out",
                stream_name="s", region="us-east-1", role_arn="", sample='{"a": ""}', interval_minutes="5")
    cases = {
        "missing_name": dict(application_name="  "),
        "missing_stream": dict(stream_name=None),
        "bad_region": dict(region="US-EAST-1"),
        "bad_role": dict(role_arn="not-an-arn"),
        "bad_sample": dict(sample="{'a': '['x']'}"),
        "bad_input_format": dict(input_format="PARQUET"),
        "bad_output_format": dict(output_format="ORC"),
        "bad_interval": dict(interval_minutes="5m"),
        "missing_path": dict(output_path=""),
        "nested_for_csv": dict(output_format="csv", sample='{"h": ["x"]}'),
        "partition_collision": dict(sample='{"DAY": ""}'),
    }
    rows = [dict(good, spec_id=i, **change) for i, change in enumerate(cases.values())]
    # Made-up account id and role name for the test.
    rows.append(dict(good, spec_id=99, role_arn="arn:aws:iam::123456789012:role/lander-read", interval_minutes=" 15"))
    cols = ["spec_id", "application_name", "stream_name", "region", "role_arn", "record_sample", "input_format",
            "output_format", "interval_minutes", "output_path"]
    data = [tuple(r.get("sample") if c == "record_sample" else r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'spec_id' else 'string'}" for c in cols))
    from landfall.operators.specs import spec_reasons
    got = {r.spec_id: r.reason for r in spec_reasons(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases)
    assert got[99] is None


def test_trimming_is_the_same_in_both_rule_sets(spark):
    """A no-break space is not trimmed by either rule set; ASCII white space is."""
    from landfall.operators.specs import spec_reasons

    cols = ["spec_id", "application_name", "stream_name", "region", "role_arn", "record_sample", "input_format",
            "output_format", "interval_minutes", "output_path"]
    rows = [(1, "app", "s", "\u00a0us-east-1", "", '{"a": ""}', "JSON", "PARQUET", "5", "/o"),
            (2, "app", "s", "\tus-east-1 ", "", '{"a": ""}', " json\n", "PARQUET", "\u00a05", "/o"),
            (3, "app", "s", "us-east-1", "", '{"a": ""}', "JSON", "PARQUET", " 5\t", "/o")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'spec_id' else 'string'}" for c in cols))
    got = {r.spec_id: r.reason for r in spec_reasons(df).collect()}
    for row in rows:
        spec = LandingSpec(application_name=row[1], stream_name=row[2], region=row[3], role_arn=row[4],
                           sample=row[5], input_format=row[6], output_format=row[7], interval_minutes=row[8],
                           output_path=row[9])
        assert got[row[0]] == spec_reason(spec, require_stream=True)
    assert got == {1: "bad_region", 2: "bad_interval", 3: None}
