"""Cluster vectors around centroids by counting bits.

Vectors of 64 components are turned into integers and stored as bit planes: plane i packs
bit i of all components into one 64-bit word.  The dot product of two vectors is then the
weighted sum of the bits that their planes have in common, and distances follow from it
exactly, without a rounding error that could change the nearest centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import saved

COMPONENTS = 64
# Components are multiplied by this and rounded down.
SCALE = 64
# With more planes (the sign is one), distances could leave 64-bit integers.
MOST_PLANES = 28


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``components`` of the vectors that have 64 finite components."""
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.filter((F.size(vector_col) == COMPONENTS) & ~unusable)
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("components")))


def planes_needed(components: DataFrame) -> int:
    """Bits that hold every component of the table, with its sign."""
    widest = components.agg(F.max(F.greatest(F.array_max("components"), -1 - F.array_min("components")))).first()[0]
    planes = int(widest or 0).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components reach {widest} once scaled; distances would not fit into 64 bits")
    return planes


def weights(planes: int) -> np.ndarray:
    """What a set bit of each plane stands for; the last plane holds the sign."""
    w = np.int64(1) << np.arange(planes, dtype=np.int64)
    w[-1] *= -1
    return w


def packed(components: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes, one row of 64-bit words for each row of components."""
    bits = (components[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def component_sums(words: np.ndarray) -> np.ndarray:
    """Sum of each component over all rows of bit planes."""
    set_bits = np.unpackbits(words.view(np.uint8).reshape(*words.shape, 8), axis=2).sum(axis=0, dtype=np.int64)
    return weights(words.shape[1]) @ set_bits


def dot_products(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot product of each row with another vector, or with the same row of another table."""
    w = weights(words.shape[1])
    shared = np.zeros(words.shape, np.int64)
    for i, weight in enumerate(w):
        shared += weight * np.bitwise_count(words & other[..., i:i + 1])
    return shared @ w


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one in a tie, and the squared distance."""
    centres = packed(centroids, words.shape[1])
    to_each = np.stack([(c * c).sum() - 2 * dot_products(words, planes) for c, planes in zip(centroids, centres)], 1)
    cluster = to_each.argmin(axis=1)
    return cluster, to_each[np.arange(len(words)), cluster] + dot_products(words, words)


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def with_planes(components: DataFrame, planes: int) -> DataFrame:
    """Replace the column ``components`` by its bit planes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            words = [row.tobytes() for row in packed(values, planes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["id", "planes"])

    return components.mapInArrow(pack, f"id {components.schema['id'].dataType.simpleString()}, planes binary")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of the vectors nearest to each centroid, rounded down; one without vectors stays.

    Every task adds up its own vectors, so a single row per task and centroid is shuffled.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                words = _words(batch.column(0))
                cluster, _ = nearest(words, centroids)
                for c in np.unique(cluster):
                    count[c] += (cluster == c).sum()
                    total[c] += component_sums(words[cluster == c])
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids), dtype=np.int32), "n": count,
                                          "total": total.tolist()},
                                         pa.schema([("cluster", pa.int32()), ("n", pa.int64()),
                                                    ("total", pa.list_(pa.int64()))]))

    parts = vectors.select("planes").mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(20,0)")) for i in range(COMPONENTS)]
    moved = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *exact).filter("sum(n) > 0").collect():
        moved[cluster] = [int(t) // n for t in total]
    return moved


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id",
              vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Assign every vector to the nearest of some centroids after moving them for a few rounds.

    The first centroids are the vectors whose id, after the seed and a colon, has the
    smallest SHA-256.  Returns the id, ``cluster``, ``distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster and over all)
    and the cluster's ``centroid``.

    Left out are vectors that are null, have another number of components than 64, or hold
    a null or non-finite one.  Rows that repeat an id are clustered one by one, with the
    smaller vector first where they compete for a first centroid; rows without an id come
    last there.  Fewer vectors than clusters give fewer clusters, and an empty table gives
    no rows.  Components beyond some two million are refused, since 64-bit distances could
    not hold them.  Columns besides the two named are never read.
    """
    spark = vectors.sparkSession
    components = integer_vectors(vectors, id_col, vector_col, scale)
    planes = saved(with_planes(components, planes_needed(components)), "bit-planes")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = components.orderBy(rank.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([r.components for r in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(planes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_words(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    id_type = planes.schema["id"].dataType.simpleString()
    assigned = saved(planes.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect())
    # One row per cluster, so it is small whatever the table's size.
    facts = spark.createDataFrame(
        [(c, int(s), int(sum(sums.values())), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

