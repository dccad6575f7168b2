"""Large sets of ranges, worked on interval by interval.

The number line is cut into intervals that hold about equally many values, by
quantiles of the data.  Each interval gets the values inside it and a copy of
every range that reaches into it, and is worked on in one sorted pass.  So a
range costs one row for each interval it touches, however wide it is, and no
task depends on how ranges are spread over the line.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values and range starts that an interval is cut for.
INTERVAL_VALUES = 1_000_000

_INTERVAL = "__interval"


def interval_cuts(values: DataFrame, per_interval: int) -> list[int]:
    """First values of all intervals but the first, for a table with one column; NULLs don't count."""
    (column,) = values.columns
    count = values.agg(F.count(column)).first()[0]
    parts = 1 + count // per_interval
    if parts == 1:
        return []
    shares = [i / parts for i in range(1, parts)]
    return sorted(set(values.agg(F.percentile_approx(column, shares, 20 * parts)).first()[0]))


def interval_of(value: Column, cuts: Sequence[int]) -> Column:
    """The number of the interval that holds a value, found by halving."""
    if not cuts:
        return F.when(value.isNotNull(), F.lit(0))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    starts = F.array(*[F.lit(c).cast("long") for c in cuts])
    search = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= value, at + step).otherwise(at))
    return F.when(value.isNotNull(), search)


def _into_intervals(ranges: DataFrame, start: str, end: str, cuts: Sequence[int]) -> DataFrame:
    """A copy of each range for every interval it touches; those with NULL or inverted bounds are dropped."""
    usable = ranges.where(F.col(start) <= F.col(end))
    return usable.withColumn(_INTERVAL, F.explode(F.sequence(interval_of(F.col(start), cuts), interval_of(F.col(end), cuts))))


def match_values(values: DataFrame, ranges: DataFrame, start: str, end: str, per_interval: int = INTERVAL_VALUES) -> DataFrame:
    """Every value (one column, distinct) with every range that holds it, both bounds inclusive.

    In each interval the values are sorted, and each range finds its run of them by binary search.
    """
    (column,) = values.columns
    cuts = interval_cuts(values.unionByName(ranges.select(F.col(start).alias(column))), per_interval)
    schema = T.StructType([T.StructField(column, T.LongType()), *ranges.schema.fields])

    def run(own: pa.Table, held: pa.Table) -> pa.Table:
        points = np.sort(own[column].to_numpy())
        first = np.searchsorted(points, held[start].to_numpy(), "left")
        count = np.searchsorted(points, held[end].to_numpy(), "right") - first
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        found = held.drop_columns([_INTERVAL]).take(pa.array(np.repeat(np.arange(len(count)), count)))
        return found.add_column(0, column, pa.array(points[place], pa.int64()))

    dealt = values.dropna().withColumn(_INTERVAL, interval_of(F.col(column), cuts))
    return dealt.groupBy(_INTERVAL).cogroup(_into_intervals(ranges, start, end, cuts).groupBy(_INTERVAL)).applyInArrow(run, schema)


def resolve_overlaps(ranges: DataFrame, start: str, end: str, per_interval: int = INTERVAL_VALUES) -> DataFrame:
    """Disjoint ranges that cover the same values, each value with the labels of the narrowest range that holds it.

    All columns but the bounds are labels (text).  Of equally narrow ranges the first by start and labels
    counts, text in the order of its code points and NULL last.  Neighbouring values with the same labels are in one row.
    """
    labels = [c for c in ranges.columns if c not in (start, end)]
    cuts = interval_cuts(ranges.select(start), per_interval)
    lows, highs = [None, *cuts], [*cuts, None]
    schema = T.StructType([*(ranges.schema[c] for c in (start, end, *labels)), T.StructField("at_edge", T.BooleanType())])

    def run(held: pa.Table) -> pa.Table:
        low, high = (x[held[_INTERVAL][0].as_py()] for x in (lows, highs))
        held = held.append_column("width", pc.subtract(held[end], held[start]))
        held = held.take(pc.sort_indices(held, [(c, "ascending") for c in ("width", start, *labels)]))
        first, after = held[start].to_numpy(), held[end].to_numpy() + 1
        if low is not None:
            first = np.maximum(first, low)
        if high is not None:
            after = np.minimum(after, high)
        bounds = np.unique(np.concatenate([first, after]))
        owner = np.full(len(bounds), -1)  # of the values from each bound up to the next
        for row, a, b in zip(range(len(first) - 1, -1, -1), np.searchsorted(bounds, first)[::-1], np.searchsorted(bounds, after)[::-1], strict=True):
            owner[a:b] = row  # the widest range paints first, the narrowest last
        names = [tuple(x) for x in zip(*(held[c].to_pylist() for c in labels), strict=True)] if labels else [()] * len(first)
        number = {name: i for i, name in enumerate(dict.fromkeys(names))}
        code = np.append(np.array([number[n] for n in names]), -1)[owner]
        begins = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        ends = np.append(begins[1:], len(bounds) - 1)
        kept = code[begins] >= 0
        begins, ends = begins[kept], ends[kept]
        edge = (bounds[begins] == low if low is not None else False) | (bounds[ends] == high if high is not None else np.zeros(len(ends), bool))
        rows = held.select(labels).take(pa.array(owner[begins]))
        return pa.table([pa.array(bounds[begins]), pa.array(bounds[ends] - 1), *rows.columns, pa.array(edge)], names=[start, end, *labels, "at_edge"])

    found = _into_intervals(ranges, start, end, cuts).groupBy(_INTERVAL).applyInArrow(run, schema)
    if not cuts:
        return found.drop("at_edge")
    # Runs that an interval's border cuts are put together again: at most two for each interval.
    found = found.checkpoint()
    line = Window.orderBy(start)
    goes_on = F.lag(end).over(line) == F.col(start) - 1
    for c in labels:
        goes_on = goes_on & F.lag(c).over(line).eqNullSafe(F.col(c))
    edges = found.where("at_edge").withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(line))
    joined = edges.groupBy("run", *labels).agg(F.min(start).alias(start), F.max(end).alias(end))
    return found.where("NOT at_edge").select(start, end, *labels).unionByName(joined.select(start, end, *labels))
