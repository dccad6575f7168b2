"""Word-count jobs over comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.ordering import with_file_position
from adlens.operators.ranking import top_k
from adlens.operators.words import word_count as count_words
from adlens.session import scratch_dir
from adlens.sources.files import pair_lines, read_lines, read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token of the word lines, tokens taken exactly as written."""
    return count_words(read_table(spark, data_dir, "word_line"))


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by the smaller token."""
    ranked = top_k(word_count(spark, data_dir), [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "count")


def write_sorted_counts(counts: DataFrame, target: str) -> None:
    """Write ``(word,count)`` lines, most frequent first, failing if ``target`` exists.

    The global sort range-partitions the rows, so part files follow the
    order and no single task receives all rows.
    """
    ordered = counts.orderBy(F.col("count").desc(), F.col("word").asc())
    ordered.select(pair_lines("word", "count").alias("value")).write.mode("errorifexists").text(target)


def word_count_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted counts as text and read the lines back with their global position."""
    target = scratch_dir(spark, "word_counts_text")
    write_sorted_counts(word_count(spark, data_dir), target)
    lines = with_file_position(read_lines(spark, target, line_sep="\n"))
    return lines.select("pos", F.col("value").alias("line"))


# Tokens of a line: split on commas with trailing empty tokens dropped.
_TOKENS_SQL = """
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ','), ',') END) AS word
FROM word_line"""

WORD_COUNT_SQL = f'SELECT word, count(*) AS "count" FROM ({_TOKENS_SQL}) GROUP BY word'

WORD_COUNT_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS "count"
FROM ({_TOKENS_SQL}) GROUP BY word ORDER BY rank LIMIT 20"""

WORD_COUNT_SORTED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS pos,
       '(' || word || ',' || count(*) || ')' AS line
FROM ({_TOKENS_SQL}) GROUP BY word"""
