"""Range (interval) join of points against inclusive ``[start, end]`` ranges.

A join on ``start <= point <= end`` has no equality key, so Spark would plan
it as a nested loop over every point and range.  Here each range is expanded
to the fixed-width bins it touches and points join on their single bin, with
the ``between`` test kept in the join condition.  A point lies in exactly one
bin, so every matching range is found once, overlapping ranges still give one
row each, and left-join misses survive with NULL range columns.

A range too long for the narrowest bins takes a wider bin width, so it never
touches more than about a thousand bins.  When several widths are in use, the
ranges of a bin are gathered into an array, points look up their bin of each
width, and the arrays are filtered with the ``between`` test.

The expanded range side is measured (rows and bytes) before planning: within
the limits it is broadcast and the large point side is never
shuffled (so a hot address cannot skew anything).  Above them the ranges
aren't expanded: the distinct points meet the ranges interval by interval
(``match_values``), and the points take up their matches by an equi-join, where adaptive
execution splits hot points.  Streams keep the bins: the points of a bin are
dealt over a fixed number of parts, and each part gets a copy of the bin's ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.intervals import match_values
from adlens.operators.lookup import DEFAULT_MAX_BROADCAST_BYTES, measured_size

DEFAULT_BIN_BITS = 16
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Each bin width is 2^10 times the one before, which bounds the bins a range touches.
_WIDTH_STEP = 10

# Parts that the points of a bin are dealt over when a stream is shuffled for the join.
STREAM_PARTS = 16

_WIDTH = "__bin_bits"
_BIN = "__range_bin"
_POINT_BIN = "__point_bin"
_POINT = "__point_value"
_FOUND = "__found_value"


def expand_to_bins(ranges: DataFrame, start: str, end: str, bin_bits: int = DEFAULT_BIN_BITS) -> DataFrame:
    """One row per (range, bin) it covers; ranges with NULL or inverted bounds are dropped."""
    *widths, widest = range(bin_bits, 63, _WIDTH_STEP)
    length = F.try_subtract(F.col(end), F.col(start))
    bits = F.lit(widest)
    for width in reversed(widths):
        bits = F.when(length < 1 << (width + _WIDTH_STEP), width).otherwise(bits)
    sized = ranges.where(F.col(start) <= F.col(end)).withColumn(_WIDTH, bits)
    first, last = (F.call_function("shiftright", F.col(c), F.col(_WIDTH)) for c in (start, end))
    return sized.withColumn(_BIN, F.explode(F.sequence(first, last)))


def _bin_of_point(columns: list[str], width: int, parts: int) -> Column:
    """The bin of a point, with its part when bins are dealt over several."""
    own = F.shiftright(_POINT, width)
    if parts == 1:
        return own
    return F.struct(own.alias("bin"), F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int").alias("part"))


def _copy_bins(binned: DataFrame, column: str, parts: int) -> DataFrame:
    """The bins in ``column``, once for each part."""
    if parts == 1:
        return binned
    numbers = F.sequence(F.lit(0), F.lit(parts - 1))
    copies = F.transform(numbers, lambda part: F.struct(F.col(column).alias("bin"), part.alias("part")))
    return binned.withColumn(column, F.explode(copies))


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    point: Column | str,
    start: str = "start_ip",
    end: str = "end_ip",
    how: str = "left",
    bin_bits: int = DEFAULT_BIN_BITS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join every point to every range holding it (both bounds inclusive).

    ``how`` is ``left`` (unmatched points kept with NULL range columns) or
    ``inner``.  ``point`` is a column or expression of ``points``; the range
    columns are appended to the point columns.  Column names of the two sides
    must not collide.  ``bin_bits`` sets the narrowest bins.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"range_join supports 'left' and 'inner', not {how!r}")
    clash = set(points.columns) & set(ranges.columns)
    if clash:
        raise ValueError(f"column names on both sides: {sorted(clash)}")
    keyed = points.withColumn(_POINT, F.col(point) if isinstance(point, str) else point)
    binned = expand_to_bins(ranges, start, end, bin_bits)
    rows, size, widths = measured_size(binned, F.collect_set(_WIDTH))
    small = rows <= max_broadcast_rows and size <= max_broadcast_bytes
    if not small and not points.isStreaming:
        found = match_values(keyed.select(F.col(_POINT).cast("long").alias(_FOUND)).distinct(), ranges, start, end)
        return keyed.join(found, F.col(_POINT) == F.col(_FOUND), how).drop(_POINT, _FOUND)
    parts = STREAM_PARTS if not small else 1
    if len(widths) > 1:
        return _join_by_widths(keyed, binned, sorted(widths), start, end, how, small, parts)
    binned = _copy_bins(binned.drop(_WIDTH), _BIN, parts)
    if small:
        binned = F.broadcast(binned)
    keyed = keyed.withColumn(_POINT_BIN, _bin_of_point(points.columns, widths[0] if widths else bin_bits, parts))
    cond = (
        (keyed[_POINT_BIN] == binned[_BIN])
        & (keyed[_POINT] >= binned[start])
        & (keyed[_POINT] <= binned[end])
    )
    return keyed.join(binned, cond, how).drop(_POINT_BIN, _POINT, _BIN)


def _join_by_widths(
    keyed: DataFrame, binned: DataFrame, widths: list[int], start: str, end: str, how: str, small: bool, parts: int
) -> DataFrame:
    """The join for ranges of several bin widths: one lookup per width, then one row per range found."""
    columns = [c for c in binned.columns if c not in (_WIDTH, _BIN)]
    by_bin = binned.groupBy(_WIDTH, _BIN).agg(F.collect_list(F.struct(*columns)).alias("__ranges"))
    none = F.array().cast(by_bin.schema["__ranges"].dataType)
    points = [c for c in keyed.columns if c != _POINT]
    joined, found = keyed, []
    for width in widths:
        bins = by_bin.where(F.col(_WIDTH) == width).select(
            F.col(_BIN).alias(f"{_BIN}_{width}"), F.col("__ranges").alias(f"__ranges_{width}")
        )
        bins = _copy_bins(bins, f"{_BIN}_{width}", parts)
        own_bin = _bin_of_point(points, width, parts) == F.col(f"{_BIN}_{width}")
        joined = joined.join(F.broadcast(bins) if small else bins, own_bin, "left")
        found.append(F.coalesce(F.col(f"__ranges_{width}"), none))
    holding = F.filter(F.concat(*found), lambda r: (F.col(_POINT) >= r[start]) & (F.col(_POINT) <= r[end]))
    kept = [F.col(f"`{c}`") for c in points]
    matched = joined.select(*kept, (F.explode_outer if how == "left" else F.explode)(holding).alias("__range"))
    return matched.select(*kept, *[F.col("__range")[c].alias(c) for c in columns])
