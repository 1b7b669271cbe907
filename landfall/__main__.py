"""Run a landing job from a JSON spec file.

    spark-submit --py-files landfall.zip landfall/__main__.py spec.json
    python -m landfall spec.json [--available-now]

The spec file holds the fields of ``LandingSpec`` plus a ``source`` object:
``{"format": "kinesis", "options": {...}}`` for a live stream, or ``{"format": "archive", "path": ...,
"max_files_per_trigger": N}`` for a folder of delivery files (a backlog is then
landed in batches of at most N files).  The spec is checked before the query starts; the
process exits non-zero naming the first broken rule.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.records import record_stream
from landfall.streaming.job import prepare, start_landing
from landfall.streaming.spec import LandingSpec, SpecError


def build_source(spark: SparkSession, source: dict) -> DataFrame:
    fmt = source.get("format", "kinesis")
    options = dict(source.get("options", {}))
    if fmt == "archive":
        options.setdefault("path", source.get("path"))
        if source.get("max_files_per_trigger"):
            options.setdefault("max_files_per_trigger", source["max_files_per_trigger"])
    try:
        return record_stream(spark, fmt, **options)
    except ValueError as e:
        raise SpecError("bad_source", str(e)) from e


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landfall", description="Land a record stream as date-partitioned files.")
    parser.add_argument("spec", help="JSON file with the landing spec and its source")
    parser.add_argument("--available-now", action="store_true", help="land what is there now, then stop")
    args = parser.parse_args(argv)
    with open(args.spec) as f:
        config = json.load(f)
    source = config.pop("source", {})
    spec = LandingSpec(**config)
    spark = SparkSession.builder.appName(spec.application_name or "landfall").getOrCreate()
    try:
        prepare(spark, spec)
    except (SpecError, ValueError) as e:
        print(f"landing job refused: {e}", file=sys.stderr)
        return 2
    query = start_landing(spark, spec, build_source(spark, source), available_now=args.available_now)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
