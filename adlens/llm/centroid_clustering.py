"""Clustering of vectors by Lloyd's algorithm with the dimensions dealt over shards.

Vectors are stored in blocks: some thousand vectors by some dozen of their components.  A shard is one range of
components with its slice of every centroid.  In each round, the task of a block computes exact squared distances
between its parts of the vectors and the centroid slices of its shard.  The parts of a vector's distances are
added up by key, and the smallest sum gives its cluster.  Then each shard adds up the members of every cluster and
moves its own slice.  So no task ever holds whole vectors or whole centroids, whatever their length.

Blocks and clusters are stored bucketed by the same key, so the blocks, the bulk of the data, are shuffled once, when
they are made.  Components are integers and all sums exact, so neither the order of rows nor a repeated task changes
the result.  Every round is stored, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens import session

BLOCK_VECTORS = 2048
SHARD_WIDTH = 32  # components of a shard
BUCKET_BYTES = 64_000_000
BROADCAST_NUMBERS = 4_000_000  # components of all centroids up to which their slices are sent to all tasks

#: Components stay below this size, so that squared distances of up to 128 of them fit 64 bits.
LARGEST = 1 << 27

_BLOCK = "block long, shard int, ids array<long>, cells binary"
_PARTIAL = "block long, vectors long, distances binary"
_LABELS = "block long, clusters array<int>, distances array<long>"
_MOVED = "shard int, cluster int, members long, totals array<long>"


class Clusters(NamedTuple):
    """Each vector's cluster and squared distance, and the final centroids."""

    members: DataFrame  # the id column, cluster, distance
    centroids: DataFrame  # cluster, centroid (array<long>)


def pack(values: np.ndarray) -> bytes:
    """Integers from 0 on as planes: all their lowest bytes, then the next, as far as they are in use.  Planes compress well."""
    planes = np.ascontiguousarray(values.astype("<i8")).reshape(-1).view(np.uint8).reshape(-1, 8).T
    used = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return planes[:used].tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    """The reverse of `pack`."""
    planes = np.zeros((8, count), np.uint8)
    planes[: len(data) // count] = np.frombuffer(data, np.uint8).reshape(-1, count)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of integers."""
    reach = int(np.abs(vectors).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    kind = np.float64 if reach * reach * vectors.shape[1] < 1 << 52 else np.int64  # floats are exact up to 2**53, and much faster
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cells(cells: pa.Scalar, width: int) -> np.ndarray:
    """The components of a block, a row for each vector."""
    return np.frombuffer(cells.as_buffer(), np.int32).astype(np.int64).reshape(-1, width)


def _slice_of(slices: pa.Scalar) -> np.ndarray:
    """The centroid slices of a shard as one matrix."""
    return np.array([s["part"] for s in slices.as_py()], np.int64)


def into_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of the columns id and cells (array<long>): `ids` stands in the first shard only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            cells = _lists(batch["cells"], dimensions).astype(np.int32)
            for low in range(0, len(cells), BLOCK_VECTORS):
                ids, rows = batch["id"][low : low + BLOCK_VECTORS].to_pylist(), cells[low : low + BLOCK_VECTORS]
                parts = [rows[:, first : first + SHARD_WIDTH].tobytes() for first in range(0, dimensions, SHARD_WIDTH)]
                held = [ids, *[None] * (len(parts) - 1)]
                yield pa.record_batch(
                    [pa.array([number] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array(held, pa.list_(pa.int64())), pa.array(parts, pa.binary())],
                    names=["block", "shard", "ids", "cells"],
                )
                number += 1

    return vectors.mapInArrow(run, _BLOCK)


def partial_distances(blocks: DataFrame, slices: DataFrame, dimensions: int) -> DataFrame:
    """Each block's share of the distances between its vectors and all centroids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shard, cells, slices in zip(*(batch[x] for x in ("block", "shard", "cells", "slices")), strict=True):
                rows = _cells(cells, min(SHARD_WIDTH, dimensions - shard.as_py() * SHARD_WIDTH))
                packed = pack(squared_distances(rows, _slice_of(slices)))
                yield pa.record_batch([pa.array([block.as_py()], pa.int64()), pa.array([len(rows)], pa.int64()), pa.array([packed], pa.binary())], names=["block", "vectors", "distances"])

    return blocks.select("block", "shard", "cells").join(slices, "shard").mapInArrow(run, _PARTIAL)


def nearest(partial: DataFrame, centroids: int) -> DataFrame:
    """Add up the shares of each block and take the nearest centroid, of equally near ones the first."""

    def run(parts: pa.Table) -> pa.Table:
        vectors = parts["vectors"][0].as_py()
        total = np.zeros(vectors * centroids, np.int64)
        for part in parts["distances"]:
            total += unpack(part.as_buffer(), len(total))
        total = total.reshape(vectors, centroids)
        clusters = total.argmin(axis=1).astype(np.int32)
        distances = total[np.arange(vectors), clusters]
        return pa.table([parts["block"][:1], pa.array([clusters], pa.list_(pa.int32())), pa.array([distances], pa.list_(pa.int64()))], names=["block", "clusters", "distances"])

    return partial.groupBy("block").applyInArrow(run, _LABELS)


def moved(blocks: DataFrame, labels: DataFrame, slices: DataFrame, dimensions: int, centroids: int) -> DataFrame:
    """The slices after each centroid moved to the mean of its members, rounded down; one without members stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        members: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, cells, clusters in zip(batch["shard"].to_pylist(), batch["cells"], batch["clusters"], strict=True):
                rows, own = _cells(cells, min(SHARD_WIDTH, dimensions - shard * SHARD_WIDTH)), clusters.values.to_numpy()
                order = np.argsort(own, kind="stable")
                used, first = np.unique(own[order], return_index=True)
                totals.setdefault(shard, np.zeros((centroids, rows.shape[1]), np.int64))[used] += np.add.reduceat(rows[order], first, axis=0)
                members[shard] = members.get(shard, 0) + np.bincount(own, minlength=centroids)
        for shard, sums in totals.items():
            yield pa.record_batch(
                [pa.array([shard] * centroids, pa.int32()), pa.array(range(centroids), pa.int32()), pa.array(members[shard], pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))],
                names=["shard", "cluster", "members", "totals"],
            )

    shares = blocks.select("block", "shard", "cells").join(labels.select("block", "clusters"), "block").select("shard", "cells", "clusters").mapInArrow(run, _MOVED)
    sums = shares.select("shard", "cluster", "members", F.posexplode("totals").alias("place", "total")).groupBy("shard", "cluster", "place").agg(F.sum("members").alias("n"), F.sum("total").alias("total"))
    held = slices.select("shard", F.explode("slices").alias("s")).select("shard", "s.cluster", F.posexplode("s.part").alias("place", "old"))
    mean = F.expr("CASE WHEN n > 0 THEN (total - pmod(total, n)) div n ELSE old END")
    return _as_slices(held.join(sums, ["shard", "cluster", "place"], "left").select("shard", "cluster", "place", mean.alias("value")))


def _as_slices(values: DataFrame) -> DataFrame:
    """Rows of shard, cluster, place and value as one row for each shard."""
    parts = values.groupBy("shard", "cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("part"))
    return parts.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("cluster", "part"))).alias("slices"))


def _first_slices(vectors: DataFrame, clusters: int, order: list[Column]) -> DataFrame:
    """Slices of the first vectors by `order`."""
    first = vectors.orderBy(*order, "cells").limit(clusters)
    ranked = first.withColumn("cluster", F.row_number().over(Window.orderBy(*order, "cells")) - 1)
    cells = ranked.select("cluster", F.posexplode("cells").alias("at", "value"))
    return _as_slices(cells.select(F.floor(F.col("at") / SHARD_WIDTH).cast("int").alias("shard"), "cluster", (F.col("at") % SHARD_WIDTH).alias("place"), "value"))


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int, rounds: int, first_by: Column, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> Clusters:
    """Assign vectors to `clusters` centroids after `rounds` rounds of Lloyd's algorithm on floor(scale * component).

    The vectors that come first by `first_by`, an expression over the columns of `vectors`, are the first
    centroids; equal ones follow by id and components.  With fewer vectors than clusters, each vector starts one.
    Vectors of another length, with a NULL or non-finite component, or with a scaled one of 2**27 or more have no
    cluster and are left out.  Repeated rows each count and get their row; rows with a NULL id too.  Without
    vectors, both results are empty.
    """
    spark = vectors.sparkSession
    fits = (F.size(embedding) == dimensions) & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = vectors.where(fits).select(F.col(vec_id).cast("long").alias("id"), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("cells"), first_by.alias("first_by"))

    folder, database = session.scratch_dir(spark, "clustering"), session.scratch_database(spark, "clustering")
    _first_slices(usable, clusters, [F.col("first_by").asc_nulls_last(), F.col("id").asc_nulls_last()]).write.parquet(f"{folder}/slices0")
    slices = spark.read.parquet(f"{folder}/slices0")
    centroids = slices.agg(F.max(F.size("slices"))).first()[0] or 0

    buckets = max(spark.sparkContext.defaultParallelism, usable.count() * dimensions * 4 // BUCKET_BYTES)

    def assigned() -> DataFrame:
        small = clusters * dimensions <= BROADCAST_NUMBERS
        return nearest(partial_distances(blocks, F.broadcast(slices) if small else slices, dimensions), centroids)

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.repartition(buckets, "block").write.bucketBy(buckets, "block").sortBy("block").saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    blocks = store(into_blocks(usable.select("id", "cells"), dimensions), "blocks")
    labels = store(assigned(), "labels0")
    for number in range(1, rounds + 1):
        moved(blocks, labels, slices, dimensions, centroids).write.parquet(f"{folder}/slices{number}")
        slices = spark.read.parquet(f"{folder}/slices{number}")
        labels = store(assigned(), f"labels{number}")

    rows = blocks.where("shard = 0").select("block", "ids").join(labels, "block").select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("row"))
    parts = slices.select("shard", F.explode("slices").alias("s")).groupBy("s.cluster").agg(F.array_sort(F.collect_list(F.struct("shard", "s.part"))).alias("parts"))
    return Clusters(
        rows.select(F.col("row.ids").alias(vec_id), F.col("row.clusters").alias("cluster"), F.col("row.distances").alias("distance")),
        parts.select("cluster", F.flatten(F.transform("parts", lambda x: x["part"])).alias("centroid")),
    )
