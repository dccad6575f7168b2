"""Sessions of activity: a key's events split wherever it was silent for longer than a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merge(spans: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Join spans of the same keys that follow each other within the gap."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    silent = F.col("session_start") > F.lag("session_end").over(in_order) + gap
    numbered = spans.withColumn("__opens", silent.cast("int")).withColumn("__session", F.sum("__opens").over(in_order))
    return numbered.groupBy(*keys, F.coalesce("__session", F.lit(0)).alias("__session")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    ).drop("__session")


def sessions(events: DataFrame, key: str, time: str, gap_minutes: int = 30) -> DataFrame:
    """One row per session of ``key``: its first and last event time and its number of events.

    ``time`` is a zone-less timestamp in whole seconds; an event exactly the gap after the one before
    stays in its session.  Events of one second are counted together first, then joined to sessions
    within each day, then across days.  So no task holds more of one key than the seconds of a day or
    the sessions of its days, however many events the key has.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    seconds = events.groupBy(key, F.col(time).alias("session_start")).agg(F.count(F.lit(1)).alias("events"))
    spans = seconds.withColumns({"session_end": F.col("session_start"), "__day": F.to_date("session_start")})
    within_days = _merge(spans, [key, "__day"], gap).drop("__day")
    return _merge(within_days, [key], gap)
