"""Top-k and top-n-per-group rankings with a fully determined order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``order`` must end in a unique column so ties are decided.  The limit is
    planned as a per-partition top-k followed by a single merge of at most
    ``k`` rows per partition, so no full sort or large shuffle happens.
    """
    ranked = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(window).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Spark plans the ``rank <= n`` filter over ``row_number`` as a group limit
    applied before and after the shuffle, so only ``n`` rows per group and
    partition cross the network.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(F.col(rank_col) <= n)
