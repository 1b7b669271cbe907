"""Helpers of the test suite: table folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("log_records", "csv_records", "shards", "lease_checkpoints", "lander_specs", "landed_logs",
          "events", "orders", "documents", "embeddings")


def data_folder(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def normalised(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> collections.Counter:
    """Rows of a Spark frame as a multiset of normalised tuples (timestamps read as UTC)."""
    return normalised(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalised(cur.fetchall())


def diff(expected: collections.Counter, got: collections.Counter, limit: int = 5) -> str:
    missing, extra = expected - got, got - expected
    lines = [f"missing {sum(missing.values())}, extra {sum(extra.values())}"]
    lines += [f"  missing {k}" for k in list(missing)[:limit]]
    lines += [f"  extra   {k}" for k in list(extra)[:limit]]
    return "\n".join(lines)


def shuffled_bytes(plan):
    """What all exchanges of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("shuffleBytesWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))
