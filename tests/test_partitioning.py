"""Rows dealt out by value: what one task gets follows from the bytes of the rows, not from their files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adlens.operators.partitioning import deal_by_value
from adlens.plans.daily_batch import load_all_days
from adlens.session import scratch_database


def _dealt(spark, folder, rows: int) -> tuple[dict[int, int], list]:
    """Rows of each partition, and the days of each, for a log whose files are tiny as its text repeats."""
    day = F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b")  # the others have none
    log = spark.range(rows).select("id", day.alias("day"), F.repeat(F.lit("x"), 1000).alias("text"))
    log.coalesce(1).write.parquet(folder)
    found = deal_by_value(spark.read.parquet(folder), "day", task_bytes=100_000).select(F.spark_partition_id(), "day").collect()
    return Counter(r[0] for r in found), [{r[1] for r in found if r[0] == part} for part in {r[0] for r in found}]


def test_a_task_gets_no_more_rows_of_a_larger_log(spark, tmp_path):
    for rows in (5_000, 50_000):
        sizes, days = _dealt(spark, f"{tmp_path}/{rows}", rows)
        assert sum(sizes.values()) == rows and max(sizes.values()) < 200  # about 95 rows have 100,000 bytes
        assert all(len(held) == 1 for held in days)


def test_loading_all_days_tells_which_they_are(spark, data_root):
    log, rules = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("ad_log", "ip_rule_line"))
    some = log.limit(4).withColumn("dt", F.element_at(F.array(F.lit("20260310"), F.lit("20260309"), F.lit(None)), F.pmod(F.monotonically_increasing_id(), F.lit(3)).cast("int") + 1))
    database = scratch_database(spark, "days_loaded")
    assert load_all_days(spark, database, some, rules, with_reports=False) == ["20260309", "20260310"]
    assert load_all_days(spark, database, log.limit(0), rules, with_reports=False) == []
