import collections
import dataclasses
import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from landfall.plans import landing
from landfall.plans.samples import FLAT_QUERY_LOG_SAMPLE, QUERY_LOG_SAMPLE
from landfall.sinks.files import UnwritableSchema
from landfall.sources.records import stream_records
from landfall.streaming.job import drain, land_batch, prepare, read_output, start_landing
from landfall.streaming.spec import LandingSpec, SpecError
from tests import rules
from tests.support import data_folder

CLOCK = dt.datetime(2026, 3, 31, 12, 0, tzinfo=dt.timezone.utc)
DATE = ("2026", "03", "31")


def _parsed(folder, table, fields):
    fn = rules.json_rows if table == "log_records" else rules.csv_rows
    out = collections.Counter()
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        for row in fn(r["data"], fields):
            out[row] += 1
    return out


def _csv_text(v):
    if v is None:
        return None
    i, j = 0, len(v)
    while i < j and v[i] <= " ":
        i += 1
    while j > i and v[j - 1] <= " ":
        j -= 1
    return v[i:j] or None


def _through_csv(counter):
    out = collections.Counter()
    for row, n in counter.items():
        out[tuple(_csv_text(v) if isinstance(v, str) else v for v in row)] += n
    return out


def _landed(df):
    out = collections.Counter()
    for r in df.collect():
        out[tuple(tuple(v) if isinstance(v, list) else v for v in r)] += 1
    return out


def _with_date(counter, date=DATE):
    return collections.Counter({row + date: n for row, n in counter.items()})


FORMAT_PAIRS = [
    (landing.land_json_as_parquet, "log_records", rules.QUERY_LOG_FIELDS, False),
    (landing.land_json_as_json, "log_records", rules.QUERY_LOG_FIELDS, False),
    (landing.land_json_as_csv, "log_records", rules.FLAT_QUERY_LOG_FIELDS, True),
    (landing.land_csv_as_parquet, "csv_records", rules.FLAT_QUERY_LOG_FIELDS, False),
    (landing.land_csv_as_json, "csv_records", rules.FLAT_QUERY_LOG_FIELDS, False),
    (landing.land_csv_as_csv, "csv_records", rules.FLAT_QUERY_LOG_FIELDS, True),
]


@pytest.mark.parametrize("job, table, fields, csv_out", FORMAT_PAIRS, ids=[p[0].__name__ for p in FORMAT_PAIRS])
def test_format_pairs(spark, job, table, fields, csv_out):
    folder = data_folder("odd")
    expected = _parsed(folder, table, fields)
    if csv_out:
        expected = _through_csv(expected)
    got = _landed(job(spark, folder))
    assert got == _with_date(expected)


def test_typed_and_repartitioned_and_backfill(spark):
    folder = data_folder("sf0.001")
    typed = [(n, "bigint" if n in ("documentversion", "skuid", "styleid") else "string")
             for n in ("authorization", "breadcrumb", "environmentName", "host", "documentversion", "skuid",
                       "styleid", "requestUriQuery", "requestUriStem", "timeStamp", "traceContext", "userId")]
    assert _landed(landing.land_query_logs_typed(spark, folder)) == _with_date(_parsed(folder, "log_records", typed))
    base = _with_date(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS))
    assert _landed(landing.repartition_output(spark, folder)) == base
    assert _landed(landing.backfill_landing(spark, folder)) == base


def test_both_streams_one_query(spark):
    folder = data_folder("sf0.001")
    expected = _parsed(folder, "log_records", rules.FLAT_QUERY_LOG_FIELDS) + _parsed(
        folder, "csv_records", rules.FLAT_QUERY_LOG_FIELDS)
    assert _landed(landing.land_both_streams(spark, folder)) == _with_date(expected)


def test_event_time_layout(spark):
    folder = data_folder("odd")
    got = landing.land_by_event_time(spark, folder)
    expected = collections.Counter()
    for row, n in _parsed(folder, "log_records", rules.QUERY_LOG_FIELDS).items():
        t = rules.iso_instant(row[9])
        parts = (t.strftime("%Y"), t.strftime("%m"), t.strftime("%d"), t.strftime("%H")) if t else (None,) * 4
        expected[row + parts] += n
    assert _landed(got) == expected
    counts = {tuple(r)[:4]: r[4] for r in landing.event_time_daily_counts(spark, folder).collect()}
    exp_counts = collections.Counter()
    for row, n in expected.items():
        exp_counts[row[12:15] + (row[3],)] += n
    assert counts == dict(exp_counts)


def test_resume_from_saved_positions(spark):
    folder = data_folder("odd")
    leases = {r["lease_key"]: r["checkpoint"] for r in pq.read_table(f"{folder}/lease_checkpoints.parquet").to_pylist()
              if r["application_name"] == "qlogs-to-parquet" and r["stream_name"] == "catalog-query-logs"}
    expected = collections.Counter()
    for r in pq.read_table(f"{folder}/log_records.parquet").to_pylist():
        cp = leases.get(r["shard_id"], "TRIM_HORIZON")
        seq = r["sequence_number"]
        if cp == "TRIM_HORIZON" or (cp not in ("LATEST", "SHARD_END") and (len(seq), seq) > (len(cp), cp)):
            for row in rules.json_rows(r["data"], rules.QUERY_LOG_FIELDS):
                expected[row] += 1
    assert _landed(landing.resume_after_stop(spark, folder)) == _with_date(expected)


def test_second_run_from_saved_positions_lands_nothing(spark, scratch):
    folder = data_folder("odd")
    positions = spark.createDataFrame([], "shard_id string, checkpoint string")
    landed = []
    for run in ("first", "second"):
        spec = LandingSpec(application_name=run, input_format="JSON", output_format="PARQUET", sample=QUERY_LOG_SAMPLE,
                           output_path=f"{scratch}/{run}", checkpoint_path=f"{scratch}/{run}-checkpoint")
        positions = landing.land_from_positions(spark, folder, spec, positions)
        landed.append(read_output(spark, spec).count())
    assert landed == [sum(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS).values()), 0]


def test_partitioned_append_counts(spark):
    folder = data_folder("sf0.001")
    existing = collections.Counter((r["year"], r["month"], r["day"])
                                   for r in pq.read_table(f"{folder}/landed_logs.parquet").to_pylist())
    existing[("2026", "03", "08")] += sum(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS).values())
    got = {tuple(r)[:3]: r[3] for r in landing.partitioned_append(spark, folder).collect()}
    assert got == dict(existing)


def _spec(base, **kw):
    return LandingSpec(application_name=kw.pop("name", "test-job"), input_format=kw.pop("input_format", "JSON"),
                       output_format=kw.pop("output_format", "PARQUET"), output_path=os.path.join(base, "out"),
                       checkpoint_path=os.path.join(base, "checkpoint"), sample=kw.pop("sample", QUERY_LOG_SAMPLE),
                       clock=kw.pop("clock", CLOCK), **kw)


def _write_part(spark, records, path, n):
    records.write.mode("overwrite").parquet(path + f"/.staging-{n}")
    os.rename(glob.glob(path + f"/.staging-{n}/part-*.parquet")[0], f"{path}/batch-{n}.parquet")


def _data_files(path):
    return sorted(p for p in glob.glob(f"{path}/**/part-*", recursive=True))


def test_restart_lands_each_delivery_once(spark, scratch):
    folder = data_folder("sf0.001")
    records = spark.read.parquet(f"{folder}/log_records.parquet")
    first, second = records.randomSplit([0.5, 0.5], seed=7)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _write_part(spark, first, inbox, 1)
    spec = _spec(scratch)
    schema = records.schema
    drain(spark, spec, stream_records(spark, inbox, schema=schema))
    after_first = len(_data_files(spec.output_path))
    _write_part(spark, second, inbox, 2)
    drain(spark, spec, stream_records(spark, inbox, schema=schema))
    files = _data_files(spec.output_path)
    drain(spark, spec, stream_records(spark, inbox, schema=schema))
    assert _data_files(spec.output_path) == files, "an empty restart wrote data files"
    assert len(files) > after_first
    expected = _with_date(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS))
    assert _landed(read_output(spark, spec)) == expected


def test_processing_time_trigger_writes_only_non_empty_buffers(spark, scratch):
    folder = data_folder("sf0.001")
    records = spark.read.parquet(f"{folder}/log_records.parquet")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    spec = _spec(scratch, clock=None)
    query = start_landing(spark, spec, stream_records(spark, inbox, schema=records.schema),
                          trigger_interval="1 second")
    try:
        query.processAllAvailable()
        assert _data_files(spec.output_path) == []
        _write_part(spark, records, inbox, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    today = dt.datetime.now(dt.timezone.utc)
    landed = read_output(spark, spec)
    assert landed.count() == sum(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS).values())
    days = {tuple(r) for r in landed.select("year", "month", "day").distinct().collect()}
    assert len(days) == 1 and next(iter(days))[0] == today.strftime("%Y")


def test_folders_are_zero_padded(spark, scratch):
    folder = data_folder("sf0.001")
    spec = _spec(scratch, clock=dt.datetime(2026, 3, 7, 1, tzinfo=dt.timezone.utc))
    land_batch(spark, spec, spark.read.parquet(f"{folder}/log_records.parquet"))
    assert os.path.isdir(os.path.join(spec.output_path, "year=2026", "month=03", "day=07"))
    before = {p: os.path.getmtime(p) for p in _data_files(spec.output_path)}
    land_batch(spark, spec, spark.read.parquet(f"{folder}/log_records.parquet"))
    after = _data_files(spec.output_path)
    assert set(before) < set(after)
    assert all(os.path.getmtime(p) == t for p, t in before.items())
    assert all(p.endswith(".snappy.parquet") for p in after)


def test_repartition_bounds_files(spark, scratch):
    folder = data_folder("sf0.01")
    spec = _spec(scratch, num_partitions=3)
    drain(spark, spec, stream_records(spark, f"{folder}/log_records.parquet"))
    day = os.path.join(spec.output_path, "year=2026", "month=03", "day=31")
    assert 1 <= len(glob.glob(day + "/part-*")) <= 3


def test_bad_specs_refused_before_start(spark, scratch):
    with pytest.raises(SpecError) as e:
        prepare(spark, _spec(scratch, output_format="CSV"))
    assert e.value.reason == "nested_for_csv"
    with pytest.raises(SpecError):
        prepare(spark, _spec(scratch, sample="{'authorization' : '', 'host' : '['abc', 'def']'}"))
    with pytest.raises(SpecError):
        prepare(spark, _spec(scratch, input_format="PARQUET"))
    with pytest.raises(SpecError):
        prepare(spark, _spec(scratch, interval_minutes="-3"))
    with pytest.raises(SpecError):
        prepare(spark, _spec(scratch, sample='{"a": "", "Year": ""}'))
    with pytest.raises((SpecError, UnwritableSchema)):
        prepare(spark, _spec(scratch, output_format="csv", sample=None, schema="id bigint, v array<float>"))
    assert prepare(spark, _spec(scratch, output_format=" csv ", sample=FLAT_QUERY_LOG_SAMPLE)).output_format == "CSV"
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_new_checkpoint_on_owned_output_refused(spark, scratch):
    folder = data_folder("sf0.001")
    spec = _spec(scratch)
    drain(spark, spec, stream_records(spark, f"{folder}/log_records.parquet"))
    other = dataclasses.replace(spec, checkpoint_path=os.path.join(scratch, "other-checkpoint"))
    with pytest.raises(SpecError):
        start_landing(spark, other, stream_records(spark, f"{folder}/log_records.parquet"), available_now=True)


def test_replayed_uncommitted_batch_lands_once(spark, scratch):
    """A batch whose commit was never recorded is re-run on restart without duplicating rows."""
    folder = data_folder("sf0.001")
    spec = _spec(scratch)
    drain(spark, spec, stream_records(spark, f"{folder}/log_records.parquet"))
    commits = sorted(glob.glob(os.path.join(spec.checkpoint_path, "commits", "[0-9]*")))
    assert commits
    os.remove(commits[-1])
    sidecar = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(sidecar):
        os.remove(sidecar)
    drain(spark, spec, stream_records(spark, f"{folder}/log_records.parquet"))
    expected = _with_date(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS))
    assert _landed(read_output(spark, spec)) == expected


def test_shared_output_appends_each_non_empty_batch(spark, scratch):
    """The shared-output mode appends with the batch writer; other writers' files stay visible."""
    from landfall.streaming.job import start_landing_shared

    folder = data_folder("sf0.001")
    records = spark.read.parquet(f"{folder}/log_records.parquet")
    spec = _spec(scratch)
    land_batch(spark, dataclasses.replace(spec, clock=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)), records)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    query = start_landing_shared(spark, spec, stream_records(spark, inbox, schema=records.schema), available_now=True)
    query.awaitTermination()
    assert not os.path.exists(os.path.join(spec.output_path, "year=2026", "month=03", "day=31"))
    _write_part(spark, records, inbox, 1)
    query = start_landing_shared(spark, spec, stream_records(spark, inbox, schema=records.schema), available_now=True)
    query.awaitTermination()
    days = collections.Counter((r.year, r.month, r.day) for r in read_output(spark, spec).collect())
    n = sum(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS).values())
    assert days == {("2026", "03", "01"): n, ("2026", "03", "31"): n}


def test_schema_from_a_sample_file(spark, scratch):
    path = os.path.join(scratch, "samples.json")
    with open(path, "w") as f:
        f.write('{"a": "x", "n": 1}\n{"a": "y", "h": ["p"]}\n')
    spec = _spec(scratch, sample=None, sample_path=path)
    job = prepare(spark, spec)
    assert job.schema.simpleString() == "struct<a:string,h:array<string>,n:bigint>"


def test_landing_plan_has_no_shuffle_or_python(spark, scratch):
    from landfall.streaming.job import landing_rows

    folder = data_folder("sf0.001")
    job = prepare(spark, _spec(scratch))
    rows = landing_rows(spark.read.parquet(f"{folder}/log_records.parquet"), job)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<data:binary>" in plan
    spread = landing_rows(spark.read.parquet(f"{folder}/log_records.parquet"),
                          prepare(spark, _spec(scratch, num_partitions=4)))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "RoundRobinPartitioning(4)" in plan


def test_backlog_lands_in_bounded_batches(spark, scratch):
    folder = data_folder("sf0.001")
    records = spark.read.parquet(f"{folder}/log_records.parquet")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    parts = records.randomSplit([1.0] * 4, seed=3)
    for i, part in enumerate(parts):
        _write_part(spark, part, inbox, i)
    spec = _spec(scratch)
    query = drain(spark, spec, stream_records(spark, inbox, schema=records.schema, max_files_per_trigger=1))
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 4
    assert _landed(read_output(spark, spec)) == _with_date(_parsed(folder, "log_records", rules.QUERY_LOG_FIELDS))
