import collections
import hashlib
import json
import os
import time

import pytest
from pyspark import cloudpickle

import tests.shard_stub as stub
from landfall.plans.samples import QUERY_LOG_SAMPLE
from landfall.sources.kinesis import AGGREGATE_MAGIC, KinesisDataSource, ShardStreamReader, register, user_records
from landfall.streaming.job import drain, read_output
from landfall.streaming.spec import LandingSpec

cloudpickle.register_pickle_by_value(stub)
FACTORY = "tests.shard_stub:StubShardClient"


def _record(shard, n, ms, user):
    # Made-up query-log payloads for the test.
    payload = json.dumps({"authorization": "", "userId": user, "skuid": n, "timeStamp": "2026-03-01T00:00:00Z"})
    return {"shard_id": shard, "seq": str(10 ** 20 + n), "key": user, "ms": ms, "data": payload}


def _shards(*ids, closed=(), parents=None):
    parents = parents or {}
    return [{"shard_id": s, "parent_shard_id": parents.get(s), "ending_sequence_number": "9" if s in closed else None}
            for s in ids]


def _reader(path, **options):
    opts = {"stream": "s", "stub_path": path, "lag_seconds": "0", **options}
    return ShardStreamReader(opts, stub.StubShardClient)


def test_one_partition_per_shard_and_refreshed_shard_list(scratch):
    path = os.path.join(scratch, "stream.json")
    now = int(time.time() * 1000)
    stub.write_stream(path, _shards("a", "b"), [_record("a", 1, now - 5000, "u1"), _record("b", 2, now - 4000, "u2")])
    reader = _reader(path)
    start = reader.initialOffset()
    end = reader.latestOffset()
    parts = reader.partitions(start, end)
    assert sorted(p.shard_id for p in parts) == ["a", "b"]
    assert sum(len(list(reader.read(p))) for p in parts) == 2
    stub.write_stream(path, _shards("a", "b", "c", closed=("b",), parents={"c": "b"}),
                      [_record("a", 1, now - 5000, "u1"), _record("b", 2, now - 4000, "u2"),
                       _record("c", 3, now - 10, "u3")])
    reader = _reader(path)
    time.sleep(0.01)
    later = reader.latestOffset()
    parts = reader.partitions(end, later)
    assert sorted(p.shard_id for p in parts) == ["a", "b", "c"]
    rows = [r for p in parts for r in reader.read(p)]
    assert [(r[1], r[2]) for r in rows] == [("c", str(10 ** 20 + 3))]


def test_saved_positions(scratch):
    path = os.path.join(scratch, "stream.json")
    now = int(time.time() * 1000)
    records = [_record("a", i, now - 10000 + i, "u") for i in range(5)] + [_record("b", 10, now - 9000, "u")]
    stub.write_stream(path, _shards("a", "b", "c"), records + [_record("c", 20, now - 8000, "u")])
    positions = {"a": str(10 ** 20 + 2), "b": "LATEST", "c": "TRIM_HORIZON"}
    reader = _reader(path, starting_positions=json.dumps(positions))
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    got = sorted((r[1], r[2]) for p in parts for r in reader.read(p))
    assert got == [("a", str(10 ** 20 + 3)), ("a", str(10 ** 20 + 4)), ("c", str(10 ** 20 + 20))]


def test_landing_job_over_the_stream(spark, scratch):
    register(spark)
    path = os.path.join(scratch, "stream.json")
    now = int(time.time() * 1000)
    first = [_record(s, i, now - 60000 + i, f"u{i}") for i, s in enumerate(["a", "b"] * 5)]
    stub.write_stream(path, _shards("a", "b"), first)
    spec = LandingSpec(application_name="kinesis-landing", input_format="JSON", output_format="PARQUET",
                       output_path=os.path.join(scratch, "out"), checkpoint_path=os.path.join(scratch, "cp"),
                       sample=QUERY_LOG_SAMPLE)

    def source():
        return (spark.readStream.format("kinesis").option("stream", "catalog-query-logs")
                .option("region", "us-east-1").option("client_factory", FACTORY)
                .option("stub_path", path).option("lag_seconds", "0").load())

    drain(spark, spec, source())
    second = [_record("c", 100 + i, int(time.time() * 1000) - 100 + i, "late") for i in range(3)]
    stub.write_stream(path, _shards("a", "b", "c"), first + second)
    drain(spark, spec, source())
    drain(spark, spec, source())
    landed = collections.Counter(r.skuid for r in read_output(spark, spec).collect())
    assert landed == collections.Counter(list(range(10)) + [100, 101, 102])


def test_stream_option_required(spark):
    with pytest.raises(ValueError):
        KinesisDataSource({}).streamReader(None)


def _land_in_batches(path, shards, records, clocks):
    """Sequence numbers read by one batch for each time of the service's clock."""
    start, got = None, []
    for now in clocks:
        stub.write_stream(path, shards, records, now)
        reader = _reader(path, lag_seconds="60")
        start = start or reader.initialOffset()
        end = reader.latestOffset()
        got.append([r[2] for p in reader.partitions(start, end) for r in reader.read(p)])
        start = end
    return got


def test_service_clock_behind_the_local_one_loses_nothing(scratch):
    """Batches end by the service's clock, here ten minutes behind this machine's."""
    service = int(time.time() * 1000) - 600_000
    records = [_record("a", 1, service - 90_000, "u"), _record("a", 2, service + 5_000, "u")]
    records[1]["visible"] = service + 5_000
    got = _land_in_batches(os.path.join(scratch, "stream.json"), _shards("a"), records, [service, service + 120_000])
    assert got == [[records[0]["seq"]], [records[1]["seq"]]]


def test_record_visible_late_is_read_once(scratch):
    """A record that can be read only 40 seconds after its arrival time is not skipped."""
    now = int(time.time() * 1000) - 600_000
    records = [_record("a", 1, now - 90_000, "u"), _record("a", 2, now - 5_000, "u"), _record("a", 3, now - 4_000, "u")]
    records[1]["visible"] = now + 35_000
    got = _land_in_batches(os.path.join(scratch, "stream.json"), _shards("a"), records,
                           [now, now + 40_000, now + 120_000])
    assert sorted(s for batch in got for s in batch) == [r["seq"] for r in records]


@pytest.mark.parametrize("position", ["LATEST", "SHARD_END"])
def test_records_from_before_the_start_stay_out(scratch, position):
    """Also when the query is restarted while its start is younger than the lag."""
    path, now = os.path.join(scratch, "stream.json"), int(time.time() * 1000)
    records = [_record("a", 1, now - 500, "u")]
    start, got = None, []
    for _ in range(3):  # each round is a new start of the query
        stub.write_stream(path, _shards("a"), records)
        reader = _reader(path, lag_seconds="1", starting_positions=json.dumps({"a": position}))
        start = start or reader.initialOffset()
        for _ in range(2):
            end = reader.latestOffset()
            assert end["a"]["after_ms"] >= start["a"]["after_ms"]
            got += [r[2] for p in reader.partitions(start, end) for r in _reader(path).read(p)]
            start = end
            records.append(_record("a", 1 + len(records), int(time.time() * 1000), "u"))
            stub.write_stream(path, _shards("a"), records)
    assert got == [r["seq"] for r in records[1:1 + len(got)]] and len(got) >= 3


class FakeKinesis:
    """A made-up stand-in for the service API: two pages of shards, records in pages of two."""

    def __init__(self, records):
        self.records = records
        self.iterator_requests = []

    def list_shards(self, **kw):
        if "NextToken" not in kw:
            return {"ResponseMetadata": {"HTTPHeaders": {"date": "Sun, 01 Mar 2026 00:00:00 GMT"}},
                    "Shards": [{"ShardId": "a", "SequenceNumberRange": {"StartingSequenceNumber": "1"}}],
                    "NextToken": "page-2"}
        return {"Shards": [{"ShardId": "b", "ParentShardId": "a",
                            "SequenceNumberRange": {"StartingSequenceNumber": "5", "EndingSequenceNumber": "9"}}]}

    def get_shard_iterator(self, StreamName, ShardId, ShardIteratorType, **kw):
        self.iterator_requests.append((ShardId, ShardIteratorType, kw))
        if ShardIteratorType == "AFTER_SEQUENCE_NUMBER":
            start = next(i for i, r in enumerate(self.records) if r["SequenceNumber"] == kw["StartingSequenceNumber"]) + 1
        else:
            start = 0
        return {"ShardIterator": str(start)}

    def get_records(self, ShardIterator, Limit):
        i = int(ShardIterator)
        page = self.records[i:i + 2]
        nxt = i + len(page)
        return {"Records": page, "NextShardIterator": str(nxt),
                "MillisBehindLatest": 0 if nxt >= len(self.records) else 1000}


def _service_records(now_ms):
    import datetime as dt

    return [{"SequenceNumber": str(10 + i), "PartitionKey": "k",
             "ApproximateArrivalTimestamp": dt.datetime.fromtimestamp((now_ms - 5000 + i * 1000) / 1000,
                                                                      dt.timezone.utc),
             "Data": b"{}"} for i in range(5)]


def test_service_client_pages_and_ranges():
    from landfall.sources.kinesis import Boto3ShardClient

    now = int(time.time() * 1000)
    fake = FakeKinesis(_service_records(now))
    client = Boto3ShardClient({"stream": "s", "lag_seconds": "1"}, service=fake)
    assert client.now_ms() == 1_772_323_200_000
    assert client.list_shards() == [
        {"shard_id": "a", "parent_shard_id": None, "ending_sequence_number": None},
        {"shard_id": "b", "parent_shard_id": "a", "ending_sequence_number": "9"}]
    everything = [r[0] for r in client.read("a", None, None, now)]
    assert everything == ["10", "11", "12", "13", "14"]
    assert [r[0] for r in client.read("a", None, None, now - 2500)] == ["10", "11", "12"]
    assert [r[0] for r in client.read("a", "11", None, now)] == ["12", "13", "14"]
    list(client.read("a", None, now - 3000, now))
    fake.records[1], fake.records[3] = fake.records[3], fake.records[1]
    client.lag_ms = 5000  # records may stand out of order by that much
    assert sorted(r[0] for r in client.read("a", None, None, now - 2500)) == ["10", "11", "12"]
    assert sorted(r[0] for r in client.read("a", None, now - 2500, now)) == ["13", "14"]
    kinds = [k for _, k, _ in fake.iterator_requests]
    assert kinds == ["TRIM_HORIZON", "TRIM_HORIZON", "AFTER_SEQUENCE_NUMBER", "AT_TIMESTAMP",
                     "TRIM_HORIZON", "AT_TIMESTAMP"]


def test_packed_records_are_unpacked():
    """Bytes packed by hand: two keys, and three records of which one is longer than 127 bytes."""
    def field(number, value):
        size = bytes([len(value)]) if len(value) < 128 else bytes([len(value) & 127 | 128, len(value) >> 7])
        return bytes([number << 3 | 2]) + size + value

    def record(key, data):
        return field(3, bytes([1 << 3, key]) + field(3, data))

    message = field(1, b"k0") + field(1, b"k1") + record(0, b'{"a":1}') + record(1, b"x" * 200) + record(0, b"")
    packed = AGGREGATE_MAGIC + message + hashlib.md5(message).digest()
    assert user_records("a", packed) == [("k0", b'{"a":1}'), ("k1", b"x" * 200), ("k0", b"")]

    def sealed(message):
        return AGGREGATE_MAGIC + message + hashlib.md5(message).digest()

    # Other records stay as they are, also those that only begin like a packed one, lack a key
    # index, name a key that is not there, or end too early.
    broken = [sealed(field(1, b"k0") + field(3, field(3, b"x"))), sealed(record(0, b"x")),
              sealed(field(1, b"\xff") + record(0, b"x")), sealed(message + b"\x1a"), sealed(b"\x0d\x01\x01")]
    for data in (b'{"a":1}', b"", packed[:-1] + bytes([packed[-1] ^ 1]), *broken):
        assert user_records("a", data) == [("a", data)]
