"""Global positions for rows read back from an ordered set of files.

A globally sorted write produces part files whose names follow the sort.
Reading them back, each row's position is the number of rows in earlier
files plus its line number within its own file.

Both parts are independent of how Spark packs file splits into tasks, which
follows the cluster's parallelism and can change between jobs when executors
come and go: line numbers come from a window over each file ordered by
(split start, row order within the split), and per-file row counts from a
separate count per file.  A window partition holds one output file, so its
size is bounded by the writer's file size, not by the data.  The per-file
offsets are a running sum over the small per-file summary, which is
checkpointed and joined back, broadcast when it is measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.lookup import fits_broadcast
from adlens.session import checkpoint_root

_MAX_BROADCAST_FILES = 1_000_000


def with_file_position(df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Add a 1-based position following (file name, line order within the file).

    ``df`` must come straight from a file scan, so that the hidden
    ``_metadata`` column is available.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row_id"),
    )
    in_file = Window.partitionBy("__file").orderBy("__block", "__row_id")
    numbered = tagged.withColumn("__line", F.row_number().over(in_file))
    per_file = df.select(F.col("_metadata.file_name").alias("__file")).groupBy("__file").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(df.sparkSession)
    offsets = (
        per_file.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .select("__file", "__offset")
        .checkpoint(eager=True)
    )
    if fits_broadcast(offsets, _MAX_BROADCAST_FILES):
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, "__file")
    position = F.col("__offset") + F.col("__line")
    return joined.withColumn(pos_col, position.cast("long")).drop("__file", "__block", "__row_id", "__line", "__offset")
