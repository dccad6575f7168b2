"""Pairs of ranges that share at least one value.

Two inclusive ranges overlap exactly when the later-starting one begins
inside the other.  So the pairs come from a range join of every range's
start point against all ranges, which is exact, never forms all pairs of a
group, and only yields pairs that really overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.range_join import range_join


def overlapping_pairs(
    ranges: DataFrame, start: str, end: str, order_cols: Sequence[str]
) -> DataFrame:
    """Unordered pairs of distinct ranges sharing a value, as ``_a`` and ``_b`` columns.

    Side ``a`` is the range sorting first by ``(start, end, *order_cols)``;
    ``overlap_from`` and ``overlap_to`` bound the shared values.
    """
    cols = [start, end, *order_cols]
    left = ranges.select(*[F.col(c).alias(f"{c}_b") for c in cols])
    right = ranges.select(*[F.col(c).alias(f"{c}_a") for c in cols])
    pairs = range_join(left, right, f"{start}_b", start=f"{start}_a", end=f"{end}_a", how="inner")
    key_a = F.struct(*[F.col(f"{c}_a") for c in cols])
    key_b = F.struct(*[F.col(f"{c}_b") for c in cols])
    first_is_a = (F.col(f"{start}_a") < F.col(f"{start}_b")) | (
        (F.col(f"{start}_a") == F.col(f"{start}_b")) & (key_a < key_b)
    )
    return pairs.where(first_is_a).withColumns(
        {
            "overlap_from": F.col(f"{start}_b"),
            "overlap_to": F.least(F.col(f"{end}_a"), F.col(f"{end}_b")),
        }
    )
