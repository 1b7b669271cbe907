"""Quality measurements over an already-landed dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.stamp import DATE_PARTS


def duplicate_rows(landed: DataFrame, partition_cols: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Per date folder: rows, distinct rows, and rows repeating another identical row.

    Identical rows are what at-least-once delivery leaves behind.  Rows are
    first counted per identical row (combined inside each task), so even one
    row repeated a third of the time is one group with a count.
    """
    cols = list(landed.columns)
    return (landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy(*partition_cols)
                  .agg(F.sum("_n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
                  .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


def value_spellings(landed: DataFrame, column: str, partition_cols: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Per date folder and raw value: its trimmed lower-case form and row count."""
    normalised = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return (landed.groupBy(*partition_cols, column)
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select(*partition_cols, column, normalised.alias("normalised"), "rows"))


def differing_rows(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct rows that two tables hold in different numbers, with the number of each.

    Nulls equal nulls.  Rows are counted inside each task first, and a table's copies of a
    row never meet as rows, so even one row repeated everywhere is a few counts.
    """
    columns = expected.columns
    both = (expected.withColumns({"expected": F.lit(1), "landed": F.lit(0)})
            .unionByName(landed.withColumns({"expected": F.lit(0), "landed": F.lit(1)})))
    return (both.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("landed").alias("landed"))
                .where("expected != landed"))
