"""Lookup joins against a small side, broadcast only after its size is checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Bytes counted per value of a column that is not text: enough for any
# fixed-width type, plus the per-row overhead of a hashed relation.
_FIXED_WIDTH_BYTES = 16


def one_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], largest: bool = False
) -> DataFrame:
    """Keep, for each key, the row with the smallest (or largest) ``by`` values.

    ``by`` columns compare in order; a NULL value never wins over a non-NULL
    one in either direction, as SQL ``min`` and ``max`` ignore NULLs.  This
    is an aggregation (``min_by`` / ``max_by`` over a struct), so it is
    combined on the map side: a key holding a third of all rows still
    shuffles one partial row per partition, never the rows themselves.
    """
    rest = [c for c in df.columns if c not in keys]
    if largest and set(rest) <= set(by):
        # The ordering already carries every column: the largest ordering struct is the row.
        picked = df.groupBy(*keys).agg(F.max(F.struct(*by)).alias("__row"))
        return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in rest]).select(*df.columns)
    if largest:
        # Struct order puts NULL first, so under max a NULL already loses.
        order = F.struct(*by)
        pick = F.max_by
    else:
        order = F.struct(*[part for c in by for part in (F.col(c).isNull(), F.col(c))])
        pick = F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*rest), order).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in rest]).select(*df.columns)


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row of ``df``: the UTF-8 length of every text value plus a fixed width for every other value.

    This is an upper estimate of what a broadcast or shuffle ships for flat rows.
    """
    text = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    other = len(df.columns) - len(text) + 1
    size = F.lit(other * _FIXED_WIDTH_BYTES)
    for c in text:
        size = size + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    return size


def measured_size(df: DataFrame, *also: Column) -> tuple:
    """(rows, bytes) of ``df``, by ``row_bytes``, and any further aggregates asked for, in one aggregation."""
    rows, size, *further = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df)), *also).first()
    return int(rows), int(size or 0), *further


def fits_broadcast(
    df: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` is measured within both broadcast limits."""
    rows, size = measured_size(df)
    return rows <= max_broadcast_rows and size <= max_broadcast_bytes


def broadcast_if_small(
    df: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``df`` marked for broadcast when it is measured within the limits, else unchanged.

    Used for the right side of a join whose left side is large, so that the
    large side is joined where it lies instead of being shuffled by key.
    """
    if fits_broadcast(df, max_broadcast_rows, max_broadcast_bytes):
        return F.broadcast(df)
    return df


def broadcast_lookup(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``, shipping ``small`` to every task when it is small.

    ``small`` is measured first; above ``max_broadcast_rows`` rows (or the
    byte limit) the join is left to a shuffle, where adaptive execution deals
    with skewed keys.
    """
    return large.join(broadcast_if_small(small, max_broadcast_rows), list(keys), how)
