"""Mix sources to target weights that change over the course of training.

A source's weight follows a piecewise-linear schedule over training time 0 to 1.  Its
integral is the source's cumulative token demand; inverting it at a document's place
in the source's own token stream gives the time at which the document is trained on.
Sorting all documents by that time yields the training order: at every moment the
sources arrive in the proportions their schedules ask for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import WORD, saved

# Base weights dealt to the sources in code-point order, and for each the weight over
# training time as (time, factor): the first fades, the second holds, the third grows.
WEIGHTS = (1.0, 2.0, 3.0)
SCHEDULES = (((0.0, 1.6), (0.5, 1.0), (1.0, 0.4)),
             ((0.0, 1.0), (1.0, 1.0)),
             ((0.0, 0.4), (0.5, 1.0), (1.0, 1.6)))
MAX_REPEATS = 3
# A source's token stream is summed in this many ranges of the shuffle key, so that a
# source holding a third of all documents is still spread over many tasks.
RANGES = 4096


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source (``source``, ``source_size``): its ``place`` and ``target`` in words.

    Targets share the total of all sizes by weight.  A target stops at ``max_repeats``
    times its source's size and the excess is shared again by weight until none is above
    its limit.  The limits bind in order of limit / weight, so one pass in that order
    finds the final level.  The table has one row per source; it is ordered in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    by_source = everything.orderBy(F.col("source").asc_nulls_last())
    dealt = (sizes.withColumn("place", ((F.row_number().over(by_source) - 1) % len(weights)).cast("int"))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place") + 1))
             .withColumn("limit", (max_repeats * F.col("source_size")).cast("double")))
    tightest = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    onward = tightest.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # The share per unit of weight once all sources before this one are at their limit.
    # It rises while sources are held at their limits and falls from the first free one.
    reached = dealt.withColumn("level", level)
    free = F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everything)
    return (reached.withColumn("free", free)
            .select("source", "source_size", "place",
                    F.when(F.col("free").isNull(), F.col("limit"))
                    .otherwise(F.least("limit", F.col("weight") * F.col("free"))).alias("target")))


def _demand(schedule: Sequence[tuple[float, float]]) -> list[tuple[float, float, float, float]]:
    """Segments (demand before, start time, start weight, slope) of a schedule scaled to demand 1."""
    area = sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))
    if area <= 0 or schedule[0][0] != 0 or schedule[-1][0] != 1 or min(w for _, w in schedule) < 0:
        raise ValueError("a schedule runs from time 0 to 1 with weights of at least 0, some above it")
    out, done = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 <= t0:
            raise ValueError("times of a schedule must rise")
        out.append((done, t0, w0 / area, (w1 - w0) / area / (t1 - t0)))
        done += (t1 - t0) * (w0 + w1) / 2 / area
    return out


def training_time(share: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """The time at which a source has given the ``share`` (0 to 1) of its demand."""
    time = None
    for before, start, weight, slope in _demand(schedule):
        rest = F.greatest(share - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(weight * weight) + 2 * slope * rest, F.lit(0.0)))
        here = F.lit(start) + F.when(rest > 0, 2 * rest / (weight + root)).otherwise(0.0)
        time = here if time is None else F.when(share > before, here).otherwise(time)
    return F.least(time, F.lit(1.0))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[tuple[float, float]]] = SCHEDULES,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often and when each document is trained on, in order of first use.

    One row per document: its id, ``size`` in words, ``source_size``, ``target``,
    ``repeats``, ``taken`` (size times repeats) and ``positions``, the training time of
    each repeat.  A source's documents stand in a fixed pseudo-random order; the stream
    repeats it until the target is met, to the nearest whole document.

    Null texts have size 0.  Null sources form a source of their own.  Documents of
    size 0 are placed like others but take nothing.  Documents not taken have no
    positions and come last.  Reruns give the same plan; repeated rows keep their own
    places.  An empty table gives an empty plan.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              n_words(F.col(text_col)).alias("size"))
                  .withColumn("key", F.xxhash64("id"))
                  .withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES.bit_length() - 1)).cast("int")),
                  "document-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .drop("of", "range_size"))
    starts = saved(starts.withColumnsRenamed({"source": "of", "range": "in"}), "range-starts")
    within = (Window.partitionBy("source", "range").orderBy("key", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.withColumn("end", F.sum("size").over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
              .withColumn("middle", F.col("range_start") + F.col("end") - F.col("size") / 2))
    # Repeat k of a document is taken when its middle lies before the target.
    repeats = F.when(F.col("size") == 0, 0).otherwise(F.least(F.lit(max_repeats), F.greatest(
        F.lit(0), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))))
    placed = placed.withColumn("repeats", repeats.cast("int"))

    def position(k: Column) -> Column:
        share = F.least((F.col("middle") + k * F.col("source_size")) / F.col("target"), F.lit(1.0))
        by_place = F.lit(None).cast("double")
        for place in range(len(weights)):
            by_place = F.when(F.col("place") == place,
                              training_time(share, schedules[place % len(schedules)])).otherwise(by_place)
        return by_place

    positions = F.when(F.col("repeats") > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("repeats") - 1, F.lit(0))), position)).otherwise(
            F.array().cast("array<double>"))
    return (placed.withColumn("positions", positions)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_col))


def mixed(docs: DataFrame, id_col: str = "doc_id", time_col: str | None = None, **settings) -> DataFrame:
    """The documents in training order, each as often as the plan takes it.

    Returns the input's columns, and the training time as ``time_col`` where that is given;
    rows are range-sorted by it.  Rows that repeat an id follow one plan, so pass a column
    that names each row where ids are missing or repeated.
    """
    plan = (mix_plan(docs, id_col, **settings).groupBy(F.col(id_col).alias("planned"))
            .agg(F.max("positions").alias("times"))
            .select("planned", F.explode("times").alias("time")))
    row = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("row"))
    return (row.join(plan, F.col("id").eqNullSafe(F.col("planned")))
            .orderBy("time", "id").select("row.*", *([F.col("time").alias(time_col)] if time_col else [])))
