"""Landing job configuration and the rules a configuration must pass before start.

The rules are checked in a fixed order and the first one broken is reported,
so a submitted job either starts with a usable configuration or not at all.
The same rules, as column expressions, validate a whole table of submitted
configurations (see ``landfall.operators.specs``).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import types as T

from landfall.operators.parse import INPUT_FORMATS
from landfall.operators.schema import sample_fields
from landfall.operators.stamp import DATE_PARTS, ISO_SECONDS_PATTERN
from landfall.sinks.files import OUTPUT_FORMATS

# AWS region names such as us-east-1 or us-gov-west-1.
REGION_PATTERN = r"^[a-z]{2}(-gov)?-[a-z]+-[0-9]$"
# IAM role ARNs: account id of 12 digits, role name of letters, digits and +=,.@_-
ROLE_ARN_PATTERN = r"^arn:aws:iam::[0-9]{12}:role/[A-Za-z0-9+=,.@_-]+$"
INTERVAL_PATTERN = r"^[0-9]+$"
DEFAULT_INTERVAL_MINUTES = 5

# Rule names, in the order they are checked.
RULES = (
    "missing_name",
    "missing_stream",
    "bad_region",
    "bad_role",
    "bad_sample",
    "bad_input_format",
    "bad_output_format",
    "bad_interval",
    "missing_path",
    "nested_for_csv",
    "partition_collision",
)


class SpecError(ValueError):
    """A landing job configuration that must not start."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class LandingSpec:
    """Configuration of one landing job.

    ``sample`` (one JSON object), ``sample_path`` (a file of samples) or
    ``schema`` (StructType, DDL text or a preset name such as ``query_log``)
    fixes the table schema.  ``clock`` pins the processing date for a
    reproducible run; by default each batch uses its own processing time.
    ``partition_by`` is ``processing`` (year/month/day of the batch clock) or
    ``event_time`` (year/month/day/hour of each record's own time field).
    """

    application_name: str
    input_format: str
    output_format: str
    output_path: str
    checkpoint_path: str | None = None
    stream_name: str | None = None
    region: str | None = None
    role_arn: str | None = None
    sample: str | None = None
    sample_path: str | None = None
    schema: T.StructType | str | None = None
    interval_minutes: int | str | None = DEFAULT_INTERVAL_MINUTES
    num_partitions: int | None = None
    partition_by: str = "processing"
    event_time_field: str = "timeStamp"
    event_time_pattern: str = ISO_SECONDS_PATTERN
    event_time_hour: bool = True
    clock: dt.datetime | None = None
    time_zone: str = "UTC"


# White space trimmed before every check: the ASCII set, as in the table-wide rules.
WHITESPACE = " \t\n\r\f\v"


def _clean(value) -> str:
    return "" if value is None else str(value).strip(WHITESPACE)


def interval_minutes(value) -> int:
    """Buffer interval in whole minutes; empty means the 5-minute default."""
    text = _clean(value)
    if not text:
        return DEFAULT_INTERVAL_MINUTES
    if not re.match(INTERVAL_PATTERN, text) or int(text) <= 0:
        raise SpecError("bad_interval", f"interval must be a positive whole number of minutes, got {value!r}")
    return int(text)


def _top_level_types(spec: LandingSpec) -> list[tuple[str, bool]] | None:
    """(field name, nested?) pairs of the spec's schema; None when it has none."""
    if spec.schema is not None:
        from landfall.operators.schema import PRESET_SCHEMAS, is_nested

        schema = spec.schema
        if isinstance(schema, str):
            schema = PRESET_SCHEMAS.get(schema) or T._parse_datatype_string(schema)
        return [(f.name, is_nested(f.dataType)) for f in schema.fields]
    if spec.sample_path is not None:
        return []
    fields = sample_fields(_clean(spec.sample) or None)
    if not fields:
        return None
    return [(n, t.startswith(("array<", "struct<", "map<"))) for n, t in fields]


def spec_reason(spec: LandingSpec, require_stream: bool = False) -> str | None:
    """The first rule the configuration breaks, or None when it may start."""
    if not _clean(spec.application_name):
        return "missing_name"
    if require_stream and not _clean(spec.stream_name):
        return "missing_stream"
    if spec.region is not None and not re.match(REGION_PATTERN, _clean(spec.region)):
        return "bad_region"
    role = _clean(spec.role_arn)
    if role and not re.match(ROLE_ARN_PATTERN, role):
        return "bad_role"
    fields = _top_level_types(spec)
    if fields is None:
        return "bad_sample"
    fmt_in = _clean(spec.input_format).upper()
    if fmt_in not in INPUT_FORMATS:
        return "bad_input_format"
    fmt_out = _clean(spec.output_format).upper()
    if fmt_out not in OUTPUT_FORMATS:
        return "bad_output_format"
    try:
        interval_minutes(spec.interval_minutes)
    except SpecError:
        return "bad_interval"
    if not _clean(spec.output_path):
        return "missing_path"
    if "CSV" in (fmt_in, fmt_out) and any(nested for _, nested in fields):
        return "nested_for_csv"
    taken = set(DATE_PARTS) | ({"hour"} if spec.partition_by == "event_time" and spec.event_time_hour else set())
    if any(name.lower() in taken for name, _ in fields):
        return "partition_collision"
    return None


def check_spec(spec: LandingSpec, require_stream: bool = False) -> None:
    """Raise ``SpecError`` naming the first broken rule."""
    reason = spec_reason(spec, require_stream=require_stream)
    if reason is not None:
        raise SpecError(reason, f"landing job {spec.application_name!r} refused before start")
    if spec.partition_by not in ("processing", "event_time"):
        raise SpecError("bad_partitioning", f"partition_by must be processing or event_time, got {spec.partition_by!r}")
    if spec.num_partitions is not None and spec.num_partitions < 1:
        raise SpecError("bad_partitions", "num_partitions must be positive")
