"""Keyed tables in buckets: a catalog table with a primary key, laid out by a hash of it.

Queries that join or group such tables on the key read the buckets side by side, without a shuffle.
Tables that are changed in place are those of ``keyed_parts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.lookup import broadcast_if_small

DEFAULT_BUCKETS = 3


class KeyCheck(NamedTuple):
    """Rows with a usable, unique key, and the others with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def check_keys(rows: DataFrame, key: Sequence[str], required: Sequence[str] = ()) -> KeyCheck:
    """Split rows into those with non-NULL, unique keys (and non-NULL required columns) and rejects.

    Reasons: ``null_key``, ``null_value`` for a NULL required column, and
    ``duplicate_key`` for every row of a key that occurs more than once.
    """
    key = list(key)
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    null_value = F.lit(False)
    for c in required:
        if c not in key:
            null_value = null_value | F.col(c).isNull()
    tagged = rows.withColumn(
        "reason", F.when(null_key, "null_key").when(null_value, "null_value")
    )
    candidates = tagged.where(F.col("reason").isNull()).drop("reason")
    repeated = broadcast_if_small(
        candidates.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(*key)
    )
    good = candidates.join(repeated, key, "left_anti")
    duplicates = candidates.join(repeated, key, "left_semi").withColumn("reason", F.lit("duplicate_key"))
    rejects = tagged.where(F.col("reason").isNotNull()).unionByName(duplicates)
    return KeyCheck(good.select(*rows.columns), rejects)


def _write_bucketed(rows: DataFrame, name: str, key: Sequence[str], buckets: int) -> None:
    rows.write.mode("errorifexists").bucketBy(buckets, *key).sortBy(*key).saveAsTable(name)


def create_keyed_table(
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    quarantine: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Create ``name`` keyed on ``key``, hash-distributed into ``buckets`` buckets, and load it.

    Rows with a NULL or repeated key are not loaded; they are written to the
    ``quarantine`` folder with a reason.  Fails if the table exists.
    """
    checked = check_keys(rows, key)
    checked.rejects.write.mode("errorifexists").parquet(quarantine)
    _write_bucketed(checked.rows, name, key, buckets)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Publish the table under a new name; the old name stops resolving."""
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
