"""Clock and event-time expressions.

The processing-date partition of a landed row comes from one clock instant per
batch; event-time partitions come from a timestamp text parsed with a caller's
pattern.  Parts are rendered as zero-padded strings in an explicit time zone
(UTC by default) whatever the session time zone is.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions._cols import as_col

UTC = "UTC"

# Each zero-padded partition part with its width.
PARTS = {"year": (F.year, 4), "month": (F.month, 2), "day": (F.dayofmonth, 2), "hour": (F.hour, 2)}


def in_zone(ts: Column | str, tz: str = UTC) -> Column:
    """The wall-clock time (timestamp_ntz) that an instant has in ``tz``.

    It is counted from the epoch, so gaps and overlaps of the session's zone play no part.
    """
    seconds = (F.unix_micros(as_col(ts).cast("timestamp")) / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit(UTC), F.lit(tz), utc)


def part(wall: Column, name: str) -> Column:
    """One zero-padded part of a wall-clock time."""
    take, width = PARTS[name]
    return F.lpad(take(wall).cast("string"), width, "0")


def date_parts(ts: Column | str, tz: str = UTC, hour: bool = False) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` (and ``hour``) strings of an instant."""
    local = in_zone(ts, tz)
    return {n: part(local, n) for n in PARTS if hour or n != "hour"}


def clock_year(ts: Column | str, tz: str = UTC) -> Column:
    """Four-digit year of an instant."""
    return part(in_zone(ts, tz), "year")


def clock_month(ts: Column | str, tz: str = UTC) -> Column:
    """Two-digit month, 01 to 12, of an instant."""
    return part(in_zone(ts, tz), "month")


def clock_day(ts: Column | str, tz: str = UTC) -> Column:
    """Two-digit day of the month, 01 to 31, of an instant."""
    return part(in_zone(ts, tz), "day")


def exact_shape(pattern: str) -> str | None:
    """Regular expression of the texts that a numeric datetime pattern describes, letter for letter.

    Spark's parser takes literals and ``Z`` in any case and years of more digits than the
    pattern has.  None for patterns with other parts than numbers, offsets and literals.
    """
    shape = ""
    for m in re.finditer(r"'((?:[^']|'')*)'|(([A-Za-z])\3*)|(.)", pattern, re.DOTALL):
        literal, run, letter, other = m.groups()
        if run == "XXX":
            shape += "(Z|[+-][0-9]{2}:[0-9]{2})"
        elif run and letter in "yMdHms" and not (letter == "M" and len(run) > 2):
            shape += f"[0-9]{{{len(run)}}}" if len(run) > 1 else "[0-9]+"
        elif run or other in ("[", "]"):
            return None
        else:
            shape += re.escape(other or literal.replace("''", "'") or "'")
    return rf"\A{shape}\z"


def parse_time(text: Column | str, pattern: str, strict: bool = True) -> Column:
    """Parse timestamp text with a Spark datetime pattern.

    The whole text must match.  With ``strict`` a non-null text that does not
    match fails the query; otherwise it gives null.
    """
    c = as_col(text)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    shape = exact_shape(pattern)
    if shape:
        parsed = F.when(c.rlike(shape), parsed)
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("event time does not match pattern: "), c))
                  ).otherwise(parsed)
