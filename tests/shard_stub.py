"""An in-memory stand-in for the stream service, for driving the stream reader in tests.

Records are made up for the test.  They live in a JSON file named by the
``stub_path`` option, so the driver and the executors see the same stream.
"""

from __future__ import annotations

import datetime as dt
import json
import time


def write_stream(path: str, shards: list[dict], records: list[dict], now: int | None = None) -> None:
    """``now`` stops the service's clock; a record can be read from its ``visible`` time on."""
    with open(path, "w") as f:
        json.dump({"shards": shards, "records": records, "now": now}, f)


class StubShardClient:
    def __init__(self, options: dict):
        with open(options["stub_path"]) as f:
            state = json.load(f)
        self.shards = state["shards"]
        self.stopped = state["now"]
        self.records = [r for r in state["records"] if r.get("visible", 0) <= self.now_ms()]

    def now_ms(self) -> int:
        return self.stopped or int(time.time() * 1000)

    def list_shards(self) -> list[dict]:
        return self.shards

    def read(self, shard_id, after_sequence, after_ms, until_ms):
        rows = sorted((r for r in self.records if r["shard_id"] == shard_id),
                      key=lambda r: (len(r["seq"]), r["seq"]))
        for r in rows:
            if after_sequence is not None and (len(r["seq"]), r["seq"]) <= (len(after_sequence), after_sequence):
                continue
            if after_ms is not None and r["ms"] <= after_ms:
                continue
            if r["ms"] > until_ms:
                continue
            yield (r["seq"], r["key"], dt.datetime.fromtimestamp(r["ms"] / 1000, dt.timezone.utc),
                   r["data"].encode("utf-8"))
