"""Stream sources and sinks shared by the streaming jobs.

Aggregating streams run in update mode: each micro-batch writes only the
keys whose aggregate changed, into its own ``batch_id`` folder.  A replayed
batch overwrites its own folder, so output is exactly-once, and a reader
takes each key's row from the highest batch.  Output grows with the changes,
not with the number of keys times the number of triggers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from adlens.operators.lookup import one_row_per_key

BATCH_COLUMN = "batch_id"
COVERED_COLUMN = "covered"


def exact_path_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source only lists folders; a glob lets it also follow a
    table stored as a single file, and still works for a folder.  A path
    that already holds glob characters is returned unchanged.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table or landing folder as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_path_glob(path))


def _start(result: DataFrame, output_path: str, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COLUMN}={batch_id}")

    # An empty first batch gives readers a schema, also while no input has arrived.
    nothing = result.sparkSession.createDataFrame([], result.schema)
    nothing.write.mode("ignore").parquet(f"{output_path}/{BATCH_COLUMN}=-1")
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def start_updates(
    result: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start an aggregating stream in update mode and return it without waiting.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, such as
    ``{"processingTime": "1 minute"}`` for a continuously running job; by
    default the stream processes what is available and stops.
    """
    return _start(result, output_path, checkpoint, "update", trigger)


def start_append(
    result: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start a stream in append mode and return it without waiting."""
    return _start(result, output_path, checkpoint, "append", trigger)


def run_updates(result: DataFrame, output_path: str, checkpoint: str) -> None:
    """Run an aggregating stream over everything available, then stop (update mode)."""
    start_updates(result, output_path, checkpoint).awaitTermination()


def run_append(result: DataFrame, output_path: str, checkpoint: str) -> None:
    """Run a stream in append mode over everything available, then stop."""
    start_append(result, output_path, checkpoint).awaitTermination()


def latest_per_key(
    spark: SparkSession, output_path: str, keys: Sequence[str], snapshot_path: str | None = None
) -> DataFrame:
    """Current aggregate of an update-mode output: each key's row from its highest batch.

    With ``snapshot_path`` (written by ``compact_updates``), the newest
    snapshot is read together with only the batches after it, so readers
    need not scan the whole log.
    """
    rows = spark.read.parquet(output_path)
    if snapshot_path is not None:
        snapshot = _newest_snapshot(spark, snapshot_path)
        if snapshot is not None:
            covered, state = snapshot
            rows = state.unionByName(rows.where(F.col(BATCH_COLUMN) > covered))
    return one_row_per_key(rows, keys, [BATCH_COLUMN], largest=True).drop(BATCH_COLUMN)


def _newest_snapshot(spark: SparkSession, snapshot_path: str) -> tuple[int, DataFrame] | None:
    try:
        snapshots = spark.read.parquet(snapshot_path)
    except AnalysisException:
        return None
    covered = snapshots.agg(F.max(COVERED_COLUMN)).first()[0]
    if covered is None:
        return None
    state = snapshots.where(F.col(COVERED_COLUMN) == covered).withColumnRenamed(COVERED_COLUMN, BATCH_COLUMN)
    return int(covered), state


def compact_updates(spark: SparkSession, output_path: str, keys: Sequence[str], snapshot_path: str) -> int:
    """Write the current state of an update-mode output as a new snapshot; returns the last batch it covers.

    The snapshot goes to its own ``covered=<batch>`` folder under
    ``snapshot_path``; older batch folders are then no longer read by
    ``latest_per_key`` with that snapshot path, and may be expired by the
    storage's retention rules.  Nothing is written when the newest snapshot
    already covers the last batch.
    """
    covered = spark.read.parquet(output_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if covered is None:
        raise ValueError(f"no batches to compact under {output_path}")
    newest = _newest_snapshot(spark, snapshot_path)
    if newest is not None and newest[0] >= covered:
        return newest[0]
    state = latest_per_key(spark, output_path, keys, snapshot_path)
    state.write.mode("errorifexists").parquet(f"{snapshot_path}/{COVERED_COLUMN}={covered}")
    return int(covered)


def appended_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """All rows of an append-mode output."""
    return spark.read.parquet(output_path).drop(BATCH_COLUMN)
