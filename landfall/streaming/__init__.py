"""The landing job: validated spec, Structured Streaming query, bounded backfill."""

from landfall.streaming.job import (
    LandingJob,
    drain,
    land_batch,
    landing_rows,
    prepare,
    read_output,
    start_landing,
)
from landfall.streaming.spec import LandingSpec, SpecError, spec_reason

__all__ = [
    "LandingJob",
    "LandingSpec",
    "SpecError",
    "drain",
    "land_batch",
    "landing_rows",
    "prepare",
    "read_output",
    "spec_reason",
    "start_landing",
]
