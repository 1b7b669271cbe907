"""Date-partitioned append of a table as Parquet, JSON or CSV files.

Layout: ``<path>/year=YYYY/month=MM/day=DD/part-*``.  Writes only ever append;
existing files are never replaced.  Parquet is Snappy-compressed; JSON is one
object per line with null fields left out; CSV has no header and cannot hold
array, struct or map columns, so such tables are refused before writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.operators.parse import normalise_format
from landfall.operators.schema import nested_fields
from landfall.operators.stamp import DATE_PARTS

OUTPUT_FORMATS = ("PARQUET", "JSON", "CSV")


class UnwritableSchema(ValueError):
    """The table cannot be written in the requested format."""


def writer_options(output_format: str, n_columns: int) -> dict[str, str]:
    """Writer options of a format for that many data columns (also used by the streaming file sink)."""
    fmt = normalise_format(output_format, OUTPUT_FORMATS, "output")
    if fmt == "PARQUET":
        return {"compression": "snappy"}
    if fmt == "CSV":
        options = {"header": "false", "sep": ",", "quote": '"', "escape": "\\", "lineSep": "\n"}
        # A null alone in its row would leave an empty line, which readers skip.
        return options | {"nullValue": '""'} if n_columns == 1 else options
    return {}


def check_writable(schema: T.StructType, output_format: str) -> str:
    """Normalised format name; raises when CSV is asked to hold nested columns."""
    fmt = normalise_format(output_format, OUTPUT_FORMATS, "output")
    if fmt == "CSV":
        nested = nested_fields(schema)
        if nested:
            raise UnwritableSchema(f"CSV cannot hold array, struct or map columns: {', '.join(nested)}")
    return fmt


def write_partitioned(df: DataFrame, output_format: str, path: str,
                      partition_cols: Sequence[str] = DATE_PARTS,
                      num_partitions: int | None = None) -> None:
    """Append ``df`` under ``path`` partitioned by ``partition_cols``.

    ``num_partitions`` spreads the rows round-robin over that many tasks first,
    which bounds the files written per partition folder.
    """
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in partition_cols])
    fmt = check_writable(data_schema, output_format)
    if num_partitions is not None:
        if num_partitions < 1:
            raise ValueError("num_partitions must be positive")
        df = df.repartition(num_partitions)
    (df.write.mode("append")
       .format(fmt.lower())
       .options(**writer_options(fmt, len(data_schema)))
       .partitionBy(*partition_cols)
       .save(path))


def read_landed(spark: SparkSession, path: str | list[str], output_format: str, schema: T.StructType,
                partition_cols: Sequence[str] = DATE_PARTS, base_path: str | None = None) -> DataFrame:
    """Read a landed dataset back with its data schema and string partition columns.

    Partition values stay text (``03`` is not read as 3), and a filter on them
    prunes folders before any file is opened.  ``path`` may name some files of the
    dataset instead, which then lies at ``base_path``.
    """
    fmt = normalise_format(output_format, OUTPUT_FORMATS, "output")
    full = T.StructType(
        [f for f in schema.fields if f.name not in partition_cols]
        + [T.StructField(c, T.StringType()) for c in partition_cols])
    reader = spark.read.schema(full).format(fmt.lower())
    if fmt == "CSV":
        reader = reader.options(header="false", sep=",", quote='"', escape="\\", multiLine="true", lineSep="\n")
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.load(path)
