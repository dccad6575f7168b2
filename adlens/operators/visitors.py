"""Unique visitors of any period from small stored summaries of single days.

A summary is a HyperLogLog sketch: some kilobytes for any number of users, and
the union of two sketches is that of the users behind them, so a user seen on
several days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^14 buckets: a relative standard error near 0.8%.
LG_BUCKETS = 14


def daily_summaries(log: DataFrame, day: Column, user: str) -> DataFrame:
    """One row for each day: ``day`` and ``users``, the sketch of its non-NULL users.  Rows without a day are left out."""
    # Sketches pass over empty texts, so every text gets a character in front.
    users = F.hll_sketch_agg(F.concat(F.lit("="), F.col(user)), LG_BUCKETS)
    return log.select(day.alias("day"), user).where("day IS NOT NULL").groupBy("day").agg(users.alias("users"))


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of both tables, one for each day; adding the same events again changes nothing."""
    return stored.unionByName(new).groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def active_users(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimated users of the ``n`` calendar days that end with each day, as ``uv_n`` for each of ``spans``.

    Each summary goes to the days whose spans it lies in, so the work grows with the number of days.
    """
    reach = F.sequence(F.lit(0), F.lit(max(spans) - 1))
    sent = summaries.select("day", "users", F.explode(reach).alias("age")).select(F.date_add("day", F.col("age")).alias("day"), "users", "age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).cast("long").alias(f"uv_{n}") for n in spans
    ]
    return sent.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*estimates)
