"""Upkeep of a landed Parquet dataset: merge small files, erase rows, replace a day.

Every job rewrites only the files it has to and puts the new ones in place through the
dataset's journal, so a job that stops loses and doubles no row.  Files that differ in
their columns keep all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.stamp import DATE_PARTS
from landfall.sinks.files import read_landed, write_partitioned
from landfall.sinks.journal import change_files, finish_changes
from landfall.sinks.store import Store

# A folder may hold one file for each started amount of this many bytes.
FILE_BYTES = 128 * 1024 * 1024
# Files that one change replaces, roughly; their names pass through the driver.
FILES_AT_ONCE = 10_000
# Folder name of a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class StreamOwned(ValueError):
    """The files of a dataset are listed in the log of a streaming file sink."""


def _opened(spark: SparkSession, path: str) -> str:
    """The dataset's path, once nothing stands in the way of changing its files."""
    path = path.rstrip("/")
    if Store(spark, path).exists(f"{path}/_spark_metadata"):
        raise StreamOwned(f"readers of {path} go by the log of a streaming query, which would still name replaced "
                          "files; land into it with start_landing_shared instead")
    finish_changes(spark, path)
    return path


def data_files(spark: SparkSession, path: str, folders: Sequence[str] | None = None,
               partition_cols: Sequence[str] = DATE_PARTS) -> DataFrame:
    """``folder``, ``file`` (both relative to the dataset) and ``bytes`` of its data files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{path}/{f}" for f in folders] if folders is not None else path))
    file = F.substring_index("path", "/", -1 - len(partition_cols))
    return files.select(F.substring_index(file, "/", len(partition_cols)).alias("folder"), file.alias("file"),
                        F.col("length").alias("bytes"))


def folder_of(partition_cols: Sequence[str] = DATE_PARTS) -> Column:
    """The folder, relative to the dataset, that a row belongs to."""
    return F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(NO_VALUE))) for c in partition_cols))


def read_files(spark: SparkSession, path: str, files: Iterable[str],
               partition_cols: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Rows of some data files with the columns of all of them."""
    reader = spark.read.option("basePath", path)
    paths = [f"{path}/{f}" for f in files]
    schema = reader.option("mergeSchema", "true").parquet(*paths).drop(*partition_cols).schema
    return read_landed(spark, paths, "PARQUET", schema, partition_cols, base_path=path)


def _batches(folders: list[tuple[str, int]]) -> Iterator[list[str]]:
    """Folders in groups of about ``FILES_AT_ONCE`` files."""
    batch, held = [], 0
    for folder, files in sorted(folders):
        if batch and held + files > FILES_AT_ONCE:
            yield batch
            batch, held = [], 0
        batch.append(folder)
        held += files
    if batch:
        yield batch


def merge_small_files(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES,
                      partition_cols: Sequence[str] = DATE_PARTS, retired_path: str | None = None) -> int:
    """Leave at most one file for each started ``file_bytes`` in every folder; returns the files replaced.

    Files of that size or more stay as they are.  A dataset with nothing to merge is not
    touched.  A large folder is merged by many tasks, each writing one file.
    """
    path, total = _opened(spark, path), 0
    small = F.col("bytes") < file_bytes
    allowed = F.ceil(F.sum("bytes") / file_bytes).cast("int")

    def crowded(folders: Sequence[str] | None = None) -> DataFrame:
        return (data_files(spark, path, folders, partition_cols).filter(small).groupBy("folder")
                .agg(F.count("*").alias("files"), F.greatest(F.lit(1), allowed).alias("allowed"),
                     F.collect_list("file").alias("names")).filter("files > allowed"))

    # Merged files may compress better, so that fewer of them are allowed: look again.
    while found := [tuple(r) for r in crowded().select("folder", "files").collect()]:
        for folders in _batches(found):
            merged = crowded(folders).collect()
            files = [f for r in merged for f in r.names]
            shares = spark.createDataFrame([(r.folder, r.allowed) for r in merged], "_folder string, _files int")
            rows = read_files(spark, path, files, partition_cols).withColumn("_row", F.xxhash64(F.col("_metadata.row_index")))
            rows = (rows.join(shares, folder_of(partition_cols) == F.col("_folder"))
                    .repartition("_folder", F.pmod("_row", "_files")).drop("_row", "_folder", "_files"))
            change_files(spark, path, f"merge-{uuid.uuid4().hex}",
                         lambda staged: write_partitioned(rows, "PARQUET", staged, partition_cols), files, retired_path)
            total += len(files)
    return total


def erase_rows(spark: SparkSession, path: str, values: DataFrame, column: str,
               partition_cols: Sequence[str] = DATE_PARTS, retired_path: str | None = None) -> int:
    """Remove every row whose ``column`` equals one of ``values`` exactly; returns the files replaced.

    ``values`` has one column and may be long, repeat itself or hold nulls, which match
    nothing.  One column of the dataset is read to find the files that hold such rows, and
    only those are rewritten.  The replaced files, which still hold the erased rows, lie in
    ``retired_path`` (beside the dataset by default) until its owner deletes them.
    """
    path, total = _opened(spark, path), 0
    values = values.toDF("_value").filter("_value is not null")

    def holding(folders: Sequence[str] | None = None) -> DataFrame:
        schema = spark.read.parquet(path).select(column).schema
        rows = read_landed(spark, path, "PARQUET", schema, partition_cols).select(
            column, folder_of(partition_cols).alias("folder"), F.col("_metadata.file_name").alias("name"))
        if folders is not None:
            rows = rows.filter(F.col("folder").isin(*folders))
        return rows.join(values, F.col(column) == F.col("_value"), "left_semi").select("folder", "name").distinct()

    for folders in _batches([tuple(r) for r in holding().groupBy("folder").count().collect()]):
        files = [f"{r.folder}/{r.name}" for r in holding(folders).collect()]
        rows = read_files(spark, path, files, partition_cols)
        kept = rows.join(values, F.col(column) == F.col("_value"), "left_anti")
        change_files(spark, path, f"erase-{uuid.uuid4().hex}",
                     lambda staged: write_partitioned(kept, "PARQUET", staged, partition_cols), files, retired_path)
        total += len(files)
    return total


def replace_folder(spark: SparkSession, path: str, rows: DataFrame, values: Sequence[str],
                   partition_cols: Sequence[str] = DATE_PARTS, retired_path: str | None = None) -> None:
    """Put ``rows`` in place of all rows of one folder, named by its partition values.

    Without rows the folder ends up empty.  Until the new files are complete the old ones
    stay in place; other folders are never opened.
    """
    path = _opened(spark, path)
    folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values, strict=True))
    old = [f"{folder}/{f}" for f in Store(spark, path).data_files(f"{path}/{folder}")]
    rows = rows.withColumns({c: F.lit(v) for c, v in zip(partition_cols, values)})
    change_files(spark, path, f"replace-{uuid.uuid4().hex}",
                 lambda staged: write_partitioned(rows, "PARQUET", staged, partition_cols), old, retired_path)
