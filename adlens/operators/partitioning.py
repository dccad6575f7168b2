"""Spreading inputs that arrive in too few partitions.

A day of raw log landing as a few unsplittable files (compressed JSON, or
Parquet written as one row group) is read by as many tasks as there are
files, whatever the cluster size.  Before expensive per-row work
(address parsing, the range join, wide writes), such an input is spread
round-robin over the session's default parallelism.  A scan that keeps
more than a quarter of the cores busy, as any large input does, is left as
it is, so no shuffle is added at scale.  Spark sorts rows before a round-robin
repartition, so a recomputed task after a lost executor sends every row to
the same place again.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.lookup import row_bytes

#: An input is spread when its partitions would keep at most one core in this many busy.
IDLE_SHARE = 4

#: Uncompressed bytes of rows that one task gets when rows are dealt out for a write.
TASK_BYTES = 256 * 1024 * 1024


def spread_if_underpartitioned(df: DataFrame) -> DataFrame:
    """``df`` spread over the default parallelism when it would leave most cores idle; else unchanged.

    Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * IDLE_SHARE <= target:
        return df.repartition(target)
    return df


def bytes_by_value(df: DataFrame, column: str) -> dict:
    """Uncompressed bytes of the rows of each value of ``column``, which has few values."""
    return dict(df.groupBy(column).agg(F.sum(row_bytes(df))).collect())


def deal_by_value(df: DataFrame, column: str, task_bytes: int = TASK_BYTES, sizes: dict | None = None) -> DataFrame:
    """``df`` dealt so that each partition holds rows of one value of ``column`` only, for writes partitioned by it.

    Each value gets partitions by the measured bytes of its rows: about ``task_bytes`` go to each at most, and there are
    enough to keep all cores busy.  The files of a scan don't tell these bytes, as repeated values take next to no space
    in them.  So a task's share stays the same however large the input is, and a value with a third of all rows
    isn't written by one task.  ``column`` has few values, such as the days of a log.  ``sizes`` are their
    ``bytes_by_value``, when the caller has measured them already.
    """
    sizes = bytes_by_value(df, column) if sizes is None else sizes
    if not sizes:
        return df
    share = min(task_bytes, sum(sizes.values()) / df.sparkSession.sparkContext.defaultParallelism)
    parts = {value: max(1, ceil(size / task_bytes), round(size / share)) for value, size in sizes.items()}
    own, place = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(None).cast("int")
    for first, (value, n) in zip(accumulate(parts.values(), initial=0), parts.items(), strict=False):
        place = F.when(F.col(column).eqNullSafe(value), first + F.pmod(own, F.lit(n)).cast("int")).otherwise(place)
    return df.repartitionById(sum(parts.values()), place)
