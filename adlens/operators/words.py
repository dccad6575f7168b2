"""Word counting over comma-separated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_tokens


def word_tokens(lines: DataFrame, line_col: str = "line", separator: str = ",") -> DataFrame:
    """One row per token, as written: no trimming, case folding or normalisation."""
    return lines.select(F.explode(split_tokens(F.col(line_col), separator)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", separator: str = ",") -> DataFrame:
    """Occurrences of each distinct token.

    The count is combined on the map side before the shuffle, so a very
    frequent word sends one partial count per partition, not its rows.
    """
    return word_tokens(lines, line_col, separator).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
