"""Postal-area jobs: filters, renames, top-k rankings, peeks and Parquet export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.ranking import top_k
from adlens.session import scratch_dir
from adlens.sources.files import read_table, write_parquet

DEFAULT_STATE = "QA"


def postal_filter_state(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Areas of one state, compared exactly (case and spaces count)."""
    return read_table(spark, data_dir, "postal_area").where(F.col("state") == state).select(
        "_id", "city", "pop", "state"
    )


def postal_large_renamed(spark: SparkSession, data_dir: str, min_pop: int = 40000) -> DataFrame:
    """Areas with population above ``min_pop``, ``_id`` renamed ``new_id``."""
    return read_table(spark, data_dir, "postal_area").where(F.col("pop") > min_pop).withColumnRenamed("_id", "new_id")


def postal_top_k(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, k: int = 5) -> DataFrame:
    """The ``k`` most populous areas of a state (ties by ``_id``), ranked from 1."""
    areas = read_table(spark, data_dir, "postal_area").where(
        (F.col("state") == state) & F.col("pop").isNotNull()
    )
    ranked = top_k(areas, [F.col("pop").desc(), F.col("_id").asc()], k)
    return ranked.select("rank", "_id", "city", "pop", "state")


def postal_top_k_sql(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, k: int = 10) -> DataFrame:
    """The same ranking stated in SQL over a named view of the areas."""
    view = f"postal_area_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "postal_area").createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT CAST(row_number() OVER (ORDER BY pop DESC, _id) AS INT) AS rank, _id, city, pop, state
        FROM (SELECT * FROM {view} WHERE state = :state AND pop IS NOT NULL
              ORDER BY pop DESC, _id LIMIT {int(k)})
        """,
        args={"state": state},
    )


def table_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the postal areas, unchanged; the scan stops once it has them."""
    return read_table(spark, data_dir, "postal_area").limit(n)


def postal_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the areas as uncompressed Parquet, replacing the target, and read them back."""
    target = scratch_dir(spark, "postal_parquet")
    write_parquet(read_table(spark, data_dir, "postal_area"), target, compression="none")
    return spark.read.parquet(target)


POSTAL_FILTER_STATE_SQL = "SELECT _id, city, pop, state FROM postal_area WHERE state = 'QA'"
POSTAL_LARGE_RENAMED_SQL = "SELECT _id AS new_id, city, loc, pop, state FROM postal_area WHERE pop > 40000"
POSTAL_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pop DESC, _id) AS INTEGER) AS rank, _id, city, pop, state
FROM postal_area WHERE state = 'QA' AND pop IS NOT NULL ORDER BY rank LIMIT 5"""
POSTAL_TOP_K_SQL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pop DESC, _id) AS INTEGER) AS rank, _id, city, pop, state
FROM postal_area WHERE state = 'QA' AND pop IS NOT NULL ORDER BY rank LIMIT 10"""
POSTAL_PARQUET_EXPORT_SQL = "SELECT _id, city, loc, pop, state FROM postal_area"
