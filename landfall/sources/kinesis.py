"""Streaming source of a sharded record stream (Amazon Kinesis) for Structured Streaming.

Register once per session, then read::

    spark.dataSource.register(KinesisDataSource)
    records = (spark.readStream.format("kinesis")
               .option("stream", "catalog-query-logs").option("region", "us-east-1")
               .option("role_arn", "arn:aws:iam::123456789012:role/lander-read")  # optional
               .load())

Each micro-batch is planned on the driver and read on executors: the shard list
is fetched again for every batch (so shards created by a split are picked up and
closed ones drain), and every shard with new records becomes one input
partition, read by one task.  A batch of a shard is the records whose arrival time
lies after the previous batch's cut-off and at or before this batch's, so a failed
batch is re-read with exactly the same records.  The cut-off is the service's own
clock minus ``lag_seconds`` (60 by default): a record may become readable, or stand
out of order in its shard, up to that long after its arrival time.  A new query starts
at the oldest retained record of each shard; the ``starting_positions`` option (JSON
``{"shardId-...": checkpoint}``) resumes from saved positions instead, where a checkpoint
is a sequence number, or ``TRIM_HORIZON``, ``LATEST`` or ``SHARD_END``.  With one of the
last two, the first batch after each start waits ``lag_seconds``, so that no record from
before the start slips in.

Rows: ``stream_name, shard_id, sequence_number, partition_key, arrival_ts, data``.
Records that a producer packed into one come back as they were before, each with the
sequence number of the record that carried them.

The client is built on executors. The default one uses boto3,
imported only when a client is first needed; any other client is named by
``client_factory``, an import path ``module:callable`` taking the options dict.
The boto3 client is untested against the real service here; the tests drive the
reader with an in-memory client.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SCHEMA = ("stream_name string, shard_id string, sequence_number string, partition_key string, "
          "arrival_ts timestamp, data binary")

TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
SHARD_END = "SHARD_END"


def _load_factory(path: str):
    module, _, attr = path.partition(":")
    return getattr(importlib.import_module(module), attr)


def lag_ms(options: dict) -> int:
    return int(float(options.get("lag_seconds", "60")) * 1000)


@dataclass(frozen=True)
class ShardRange(InputPartition):
    """Records of one shard after a position and up to a cut-off arrival time (ms)."""

    shard_id: str
    after_sequence: str | None
    after_ms: int | None
    until_ms: int


# Producers may pack several user records into one: these bytes, a protocol-buffer message
# (1: partition keys, 3: records of 1: key index and 3: data) and the message's MD5 digest.
AGGREGATE_MAGIC = b"\xf3\x89\x9a\xc2"
DIGEST_BYTES = 16


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 127) << shift
        at, shift = at + 1, shift + 7
        if byte < 128:
            return value, at


def _message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol-buffer message of numbers and byte strings."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        value, at = _varint(data, at)
        if tag & 7 == 2:
            value, at = data[at:at + value], at + value
        elif tag & 7:
            raise ValueError(f"unexpected wire type {tag & 7}")
        yield tag >> 3, value


def user_records(partition_key: str, data: bytes) -> list[tuple[str, bytes]]:
    """(partition key, data) of each user record in a stream record, which is mostly one.

    A packed record that cannot be read passes unchanged, as any other payload does.
    """
    message = data[len(AGGREGATE_MAGIC):-DIGEST_BYTES]
    if not data.startswith(AGGREGATE_MAGIC) or hashlib.md5(message).digest() != data[-DIGEST_BYTES:]:
        return [(partition_key, data)]
    try:
        fields = list(_message_fields(message))
        keys = [value.decode() for number, value in fields if number == 1]
        packed = [dict(_message_fields(value)) for number, value in fields if number == 3]
        return [(keys[record[1]], record.get(3, b"")) for record in packed]
    except (LookupError, TypeError, ValueError):
        return [(partition_key, data)]


class Boto3ShardClient:
    """Kinesis access through boto3, with an optional assumed role."""

    def __init__(self, options: dict, service=None):
        self.stream = options["stream"]
        self.lag_ms = lag_ms(options)
        if service is not None:
            self.client = service
            return
        try:
            import boto3
        except ImportError as e:
            raise RuntimeError("the kinesis source needs boto3 on the driver and executors") from e
        session = boto3.session.Session(region_name=options.get("region"))
        role = options.get("role_arn")
        if role:
            creds = session.client("sts").assume_role(RoleArn=role, RoleSessionName="landfall")["Credentials"]
            session = boto3.session.Session(aws_access_key_id=creds["AccessKeyId"],
                                            aws_secret_access_key=creds["SecretAccessKey"],
                                            aws_session_token=creds["SessionToken"],
                                            region_name=options.get("region"))
        self.client = session.client("kinesis", endpoint_url=options.get("endpoint") or None)

    def now_ms(self) -> int:
        """The service's clock, from the date of a response."""
        response = self.client.list_shards(StreamName=self.stream, MaxResults=1)
        return int(parsedate_to_datetime(response["ResponseMetadata"]["HTTPHeaders"]["date"]).timestamp() * 1000)

    def list_shards(self) -> list[dict]:
        shards, token = [], None
        while True:
            kw = {"NextToken": token} if token else {"StreamName": self.stream}
            page = self.client.list_shards(**kw)
            for s in page["Shards"]:
                shards.append({"shard_id": s["ShardId"], "parent_shard_id": s.get("ParentShardId"),
                               "ending_sequence_number": s["SequenceNumberRange"].get("EndingSequenceNumber")})
            token = page.get("NextToken")
            if not token:
                return shards

    def read(self, shard_id: str, after_sequence: str | None, after_ms: int | None,
             until_ms: int) -> Iterator[tuple]:
        """Records after a position whose arrival time is at most ``until_ms``."""
        if after_sequence is not None:
            kw = {"ShardIteratorType": "AFTER_SEQUENCE_NUMBER", "StartingSequenceNumber": after_sequence}
        elif after_ms is not None:
            kw = {"ShardIteratorType": "AT_TIMESTAMP",
                  "Timestamp": dt.datetime.fromtimestamp((after_ms + 1) / 1000, dt.timezone.utc)}
        else:
            kw = {"ShardIteratorType": "TRIM_HORIZON"}
        iterator = self.client.get_shard_iterator(StreamName=self.stream, ShardId=shard_id, **kw)["ShardIterator"]
        while iterator:
            page = self.client.get_records(ShardIterator=iterator, Limit=10000)
            for r in page["Records"]:
                arrived = r["ApproximateArrivalTimestamp"]
                arrived_ms = int(arrived.timestamp() * 1000)
                if arrived_ms > until_ms + self.lag_ms:
                    return
                if arrived_ms > until_ms or (after_ms is not None and arrived_ms <= after_ms):
                    continue
                yield r["SequenceNumber"], r["PartitionKey"], arrived, r["Data"]
            if not page["Records"] and page.get("MillisBehindLatest", 0) == 0:
                return
            iterator = page.get("NextShardIterator")


class ShardStreamReader(DataSourceStreamReader):
    """Plans one partition per shard per micro-batch; offsets are per-shard positions."""

    def __init__(self, options: dict, client_factory):
        self.options = options
        self.client_factory = client_factory
        self.lag_ms = lag_ms(options)
        self.saved = json.loads(options.get("starting_positions") or "{}")
        self._client = self._started = None

    def _client_now(self):
        if self._client is None:
            self._client = self.client_factory(self.options)
        return self._client

    def _started_ms(self) -> int:
        """The service's clock when this reader was first asked for an offset."""
        if self._started is None:
            self._started = self._client_now().now_ms()
        return self._started

    def initialOffset(self) -> dict:
        offsets = {}
        for shard in self._client_now().list_shards():
            sid = shard["shard_id"]
            checkpoint = self.saved.get(sid, TRIM_HORIZON)
            if checkpoint == TRIM_HORIZON:
                offsets[sid] = {}
            elif checkpoint in (LATEST, SHARD_END):
                offsets[sid] = {"after_ms": self._started_ms()}
            else:
                offsets[sid] = {"after_sequence": checkpoint}
        return offsets

    def latestOffset(self) -> dict:
        started, until = self._started_ms(), self._client_now().now_ms() - self.lag_ms
        # A shard that starts at a clock reading must not end before it, or the next batch would
        # bring older records.  The query may also have been restarted since, so wait for any such
        # start to pass.
        while until < started and {LATEST, SHARD_END} & set(self.saved.values()):
            time.sleep((started - until) / 1000)
            until = self._client_now().now_ms() - self.lag_ms
        return {shard["shard_id"]: {"after_ms": until} for shard in self._client_now().list_shards()}

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        parts = []
        for sid, stop in sorted(end.items()):
            begin = start.get(sid, {})
            if begin.get("after_ms") is not None and begin["after_ms"] >= stop["after_ms"]:
                continue
            parts.append(ShardRange(sid, begin.get("after_sequence"), begin.get("after_ms"), stop["after_ms"]))
        return parts

    def read(self, partition: ShardRange) -> Iterator:
        stream = self.options.get("stream")
        client = self.client_factory(self.options)
        for seq, key, arrived, data in client.read(partition.shard_id, partition.after_sequence,
                                                   partition.after_ms, partition.until_ms):
            for user_key, user_data in user_records(key, bytes(data)):
                yield stream, partition.shard_id, seq, user_key, arrived, user_data

    def commit(self, end: dict) -> None:
        """Positions live in the query checkpoint; nothing to release."""


class KinesisDataSource(DataSource):
    """``format("kinesis")``: options ``stream``, ``region``, ``role_arn``, ``starting_positions``,
    ``lag_seconds``, ``endpoint``, and ``client_factory`` (an import path) for another client."""

    @classmethod
    def name(cls) -> str:
        return "kinesis"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> ShardStreamReader:
        if not self.options.get("stream"):
            raise ValueError("the kinesis source needs a stream option")
        if self.options.get("client_factory"):
            factory = _load_factory(self.options["client_factory"])
        else:
            factory = Boto3ShardClient
        return ShardStreamReader(dict(self.options), factory)


def register(spark) -> None:
    """Make ``format("kinesis")`` available in a session."""
    spark.dataSource.register(KinesisDataSource)


# Ship this module's code with the source instead of importing it on executors.
cloudpickle.register_pickle_by_value(importlib.import_module(__name__))
