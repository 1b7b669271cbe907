"""landfall: land raw record streams as date-partitioned analytics tables on Spark.

A landing job reads byte payloads from a sharded record stream (or an archive of
one), decodes them, parses each as JSON or CSV against a schema inferred from a
sample record, stamps every row with a processing date and appends the rows as
Parquet, JSON or CSV files under ``year=/month=/day=`` folders.  Every step is a
DataFrame transformation, so the same code serves Structured Streaming and
bounded batch input.
"""

__version__ = "0.1.0"

from landfall.sources.records import record_stream
from landfall.streaming.job import drain, land_batch, read_output, start_landing
from landfall.streaming.spec import LandingSpec, SpecError

__all__ = ["LandingSpec", "SpecError", "drain", "land_batch", "read_output", "record_stream", "start_landing"]
