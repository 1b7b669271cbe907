"""What the corpus operators share: words, scratch tables and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.plans.tables import run_folder

# Words are runs of characters other than the six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Bits for each key of a filter, and the most in all (4 MB).
FILTER_BITS, MOST_FILTER_BITS = 16, 1 << 25


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table into a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what was written, and
    later plans see the table's true size.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``saved``, with rows in buckets by ``key``, so that grouping by it shuffles none of them.

    Spark keeps buckets only for tables with a name, which is dropped again; the files stay.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name, format="parquet")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def parted(rows: DataFrame, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose column ``name`` may be among the keys' one, and rows for which it is not.

    A join of wide rows with many keys shuffles every row; after this only the first part
    needs the join.  Keys are marked in one array of bits, so a few other rows come along,
    and more of them once there are more keys than the array has room for.
    """
    words = max(1, min(MOST_FILTER_BITS, FILTER_BITS * keys.count()) // 64)
    place = F.pmod(F.xxhash64(name), F.lit(64 * words))
    at, bit = (place / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marks = keys.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits"))
    every = keys.sparkSession.range(words).join(marks, F.col("id") == F.col("at"), "left").agg(F.array_sort(
        F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"].alias("marked_bits"))
    every = F.broadcast(saved(every, "key-filter"))
    among = F.col(name).isNotNull() & (F.get("marked_bits", at).bitwiseAND(bit) != 0)
    return rows.join(every, among, "left_semi"), rows.join(every, among, "left_anti")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null, empty and blank texts."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to folds - 1, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
