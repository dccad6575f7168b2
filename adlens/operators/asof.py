"""As-of lookup: for each moment of a key, the latest marked moment up to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, marks: DataFrame, keys: Sequence[str], time: str, found: str) -> DataFrame:
    """``events`` with column ``found``: the largest ``time`` of ``marks`` with equal keys, at or before the event's.

    NULL keys and times equal nothing and find nothing.  ``time`` is a zone-less timestamp in whole
    seconds.  Both sides are first reduced to one row per key and second.  The latest mark is then
    carried along within each day, and from day to day over one row per key and day, so a key with
    a third of all events is never ordered in one task.
    """
    keys = list(keys)
    moment = [*keys, time]
    both = events.select(*moment, F.lit(False).alias("__mark")).unionByName(marks.select(*moment, F.lit(True).alias("__mark")))
    timeline = both.dropna(subset=moment).groupBy(*moment).agg(F.max("__mark").alias("__mark"))
    timeline = timeline.withColumns({"__day": F.to_date(time), "__marked": F.when(F.col("__mark"), F.col(time))})
    days = timeline.groupBy(*keys, "__day").agg(F.max("__marked").alias("__marked"))
    earlier = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "__day", F.max("__marked").over(earlier).alias("__carried"))
    so_far = Window.partitionBy(*keys, "__day").orderBy(time)
    latest = timeline.withColumn("__latest", F.max("__marked").over(so_far)).join(carried, [*keys, "__day"])
    answers = latest.select(*moment, F.coalesce("__latest", "__carried").alias(found)).where(F.col(found).isNotNull())
    return events.join(answers, moment, "left").select(*events.columns, found)
