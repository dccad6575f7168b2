"""Parsers for delimited text lines, each returning typed rows and rejected lines.

Every parser is a projection over the lines (no Python per row) and sets
invalid input aside with a reason instead of failing the whole job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import field_at, int32_or_null, is_int32_text, split_tokens, trim_control
from adlens.schemas import RAW_LOG_SCHEMA


class Parsed(NamedTuple):
    """Rows that parsed, and the lines set aside with a ``reason`` column."""

    rows: DataFrame
    rejects: DataFrame


def parse_ip_rules(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Parse pipe-separated IP geography rules.

    Zero-based fields 2 and 3 are the inclusive start and end as decimal
    numbers, 6 the province, 7 the city and 9 the ISP.  A usable line has at
    least ten fields, digit-only bounds and start <= end; repeated rules give
    one row.  Rejected lines carry the first failing reason: ``short``,
    ``not_numeric`` (which includes bounds too large for a 64-bit number) or
    ``inverted``.
    """
    fields = F.split(F.col(line_col), r"\|", -1)
    start_txt, end_txt = F.get(fields, 2), F.get(fields, 3)
    start, end = start_txt.try_cast("long"), end_txt.try_cast("long")
    numeric = (
        start_txt.rlike(r"\A[0-9]+\z") & end_txt.rlike(r"\A[0-9]+\z") & start.isNotNull() & end.isNotNull()
    )
    reason = (
        F.when(F.size(fields) < 10, "short")
        .when(~F.coalesce(numeric, F.lit(False)), "not_numeric")
        .when(start > end, "inverted")
    )
    tagged = lines.select(
        F.col(line_col).alias("line"),
        reason.alias("reason"),
        start.alias("start_ip"),
        end.alias("end_ip"),
        F.get(fields, 6).alias("province"),
        F.get(fields, 7).alias("city"),
        F.get(fields, 9).alias("isp"),
    )
    rows = (
        tagged.where(F.col("reason").isNull())
        .select("start_ip", "end_ip", "province", "city", "isp")
        .distinct()
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select("line", "reason")
    return Parsed(rows, rejects)


def parse_log_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Parse the raw log's JSON lines into its typed fields.

    A missing field is NULL, an unknown one is ignored, and blank lines are
    skipped.  A line that is no JSON object, or holds a value of the wrong
    type, is rejected as ``bad_json``.
    """
    bad = "__bad_json"
    schema = T.StructType([*RAW_LOG_SCHEMA, T.StructField(bad, T.StringType())])
    record = F.from_json(F.col(line_col), schema, {"columnNameOfCorruptRecord": bad})
    # Unpacking an array of the one record, if it is good, parses each line only once.
    good = F.filter(F.array(record), lambda r: r.isNotNull() & r[bad].isNull())
    rows = lines.select(F.inline(good)).drop(bad)
    rejects = lines.where(record[bad].isNotNull()).select(F.col(line_col).alias("line"), F.lit("bad_json").alias("reason"))
    return Parsed(rows, rejects)


def parse_person_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient ``name, age`` parse: name is field 0 as written, age an int or NULL."""
    fields = F.split(F.col(line_col), ",", -1)
    return lines.select(
        F.get(fields, 0).alias("name"),
        int32_or_null(trim_control(F.get(fields, 1))).alias("age"),
    )


def parse_person_lines_strict(lines: DataFrame, line_col: str = "line") -> Parsed:
    """Parse ``name, age`` against a schema whose age is required.

    A line is valid with exactly two fields and an int age (after trimming);
    others are rejected with ``field_count`` or ``bad_age``.
    """
    fields = F.split(F.col(line_col), ",", -1)
    age_txt = trim_control(F.get(fields, 1))
    reason = F.when(F.size(fields) != 2, "field_count").when(~is_int32_text(age_txt), "bad_age")
    tagged = lines.select(
        F.col(line_col).alias("line"),
        reason.alias("reason"),
        F.get(fields, 0).alias("name"),
        int32_or_null(age_txt).alias("age"),
    )
    rows = tagged.where(F.col("reason").isNull()).select("name", "age")
    rejects = tagged.where(F.col("reason").isNotNull()).select("line", "reason")
    return Parsed(rows, rejects)


def parse_hobby_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``name###h1,h2`` lines; ``hobby_num`` counts hobbies, trailing empties dropped.

    The name is the text before the first ``###`` (the whole line without
    one); the hobby list runs to the second ``###`` or the end, and is NULL
    when the line has no ``###``.
    """
    parts = F.split(F.col(line_col), "###", -1)
    hobbies = F.get(parts, 1)
    return lines.select(
        F.get(parts, 0).alias("name"),
        hobbies.alias("hobbies"),
        F.when(hobbies.isNotNull(), F.size(split_tokens(hobbies, ","))).cast("int").alias("hobby_num"),
    )


def person_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Field 0 of each comma-split line, trimmed, as a ``value`` text column."""
    return lines.select(field_at(F.col(line_col), ",", 0, trim=True).alias("value"))
