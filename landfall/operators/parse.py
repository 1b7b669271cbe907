"""Parsing decoded payloads into table rows.

JSON binds fields by exact (case-sensitive) name and is permissive: an object
gives one row, a top-level array one row per element (none for ``[]``), and any
other payload (broken, truncated, scalar, ``null``, an array holding a
non-object) one row with every field null.  A blank payload gives no row.  A
value of the wrong type nulls only its field, and a string field given an array
or object keeps that value's compact JSON text.

CSV binds fields by position to the schema's field order: one record per
payload, comma separated, double-quote quoting with backslash escapes, quoted
newlines kept, missing trailing fields null and extra ones ignored.

Both parsers are single JVM expressions (``from_json``/``from_csv``), so a batch
is decoded, parsed and written in one pipelined stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions._cols import as_col
from landfall.functions.decode import decode_payload, is_blank

INPUT_FORMATS = ("JSON", "CSV")

# Options of the CSV payload format: comma separated, double-quote quoting,
# backslash escaping a quote inside quotes, surrounding spaces kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

DEFAULT_KEEP = ("shard_id", "sequence_number")


class FormatError(ValueError):
    """A format name that the job cannot read or write."""


def normalise_format(name: str | None, allowed: Sequence[str], direction: str) -> str:
    """Upper-case, trimmed format name; raises unless it is one of ``allowed``."""
    fmt = (name or "").strip().upper()
    if fmt not in allowed:
        raise FormatError(f"{direction} format must be one of {', '.join(allowed)}; got {name!r}")
    return fmt


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, with every field name quoted."""
    return ", ".join(
        "`" + f.name.replace("`", "``") + "` " + f.dataType.simpleString() for f in schema.fields
    )


def decode_records(df: DataFrame, keep: Sequence[str] = DEFAULT_KEEP, data_col: str = "data",
                   text_col: str = "text") -> DataFrame:
    """``keep`` columns and the decoded text of each payload."""
    return df.select(*_keep_cols(df, keep), decode_payload(data_col).alias(text_col))


def json_payload_rows(text: Column | str, schema: T.StructType) -> Column:
    """Array of parsed rows of one JSON payload text (see module doc)."""
    c = as_col(text)
    rows = F.from_json(c, T.ArrayType(schema))
    null_row = F.array(F.lit(None).cast(schema))
    return (F.when(is_blank(c), F.array().cast(T.ArrayType(schema)))
             .otherwise(F.coalesce(rows, null_row)))


def csv_record_text(text: Column | str) -> Column:
    """Payload text with its trailing run of CR and LF characters removed."""
    return F.regexp_replace(as_col(text), r"[\r\n]+\z", "")


def csv_payload_row(text: Column | str, schema: T.StructType) -> Column:
    """Parsed row (a struct) of one CSV payload text; null for a blank payload."""
    c = as_col(text)
    return F.when(~is_blank(c), F.from_csv(csv_record_text(c), ddl(schema), CSV_OPTIONS))


def payload_rows(text: Column | str, schema: T.StructType, input_format: str) -> Column:
    """Array of the rows that one payload text of either format gives."""
    if normalise_format(input_format, INPUT_FORMATS, "input") == "JSON":
        return json_payload_rows(text, schema)
    return F.filter(F.array(csv_payload_row(text, schema)), lambda row: row.isNotNull())


def is_null_row(row: Column, schema: T.StructType) -> Column:
    """Whether a parsed row has no field with a value."""
    return F.coalesce(*(F.when(row.getField(f.name).isNotNull(), F.lit(False)) for f in schema.fields), F.lit(True))


def _keep_cols(df: DataFrame, keep: Sequence[str]) -> list[str]:
    return [k for k in keep if k in df.columns]


def parse_json(df: DataFrame, schema: T.StructType, data_col: str = "data",
               keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Decode and parse JSON payloads: ``keep`` columns, then the schema's fields."""
    kept = _keep_cols(df, keep)
    rows = json_payload_rows(decode_payload(data_col), schema)
    # posexplode_outer plus a filter on the generated position keeps the
    # payload-to-rows expansion of inline; the filter references generated
    # output, so it stays above the generator and the parse runs once per payload.
    return (df.select(*kept, rows.alias("_rows"))
              .select(*kept, F.posexplode_outer("_rows").alias("_pos", "_row"))
              .where(F.col("_pos").isNotNull())
              .select(*kept, *[F.col("_row").getField(f.name).alias(f.name) for f in schema.fields]))


def parse_csv(df: DataFrame, schema: T.StructType, data_col: str = "data",
              keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Decode and parse CSV payloads: ``keep`` columns, then the schema's fields."""
    bad = [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    if bad:
        raise FormatError(f"CSV input cannot hold nested fields: {', '.join(bad)}")
    kept = _keep_cols(df, keep)
    text = decode_payload(data_col)
    return (df.select(*kept, text.alias("_text"))
              .where(~is_blank("_text"))
              .select(*kept, F.from_csv(csv_record_text("_text"), ddl(schema), CSV_OPTIONS).alias("_row"))
              .select(*kept, *[F.col("_row").getField(f.name).alias(f.name) for f in schema.fields]))


def records_to_table(df: DataFrame, schema: T.StructType, input_format: str,
                     data_col: str = "data", keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Parse payloads with the parser of the stream's input format.

    The format is checked before any row is read: only JSON and CSV are accepted,
    names are matched ignoring case and surrounding spaces.
    """
    fmt = normalise_format(input_format, INPUT_FORMATS, "input")
    if fmt == "JSON":
        return parse_json(df, schema, data_col=data_col, keep=keep)
    return parse_csv(df, schema, data_col=data_col, keep=keep)
