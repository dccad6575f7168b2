"""Small exact cases built in the test: word counts, lookups with repeated keys, inclusive bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators.lookup import broadcast_lookup, one_row_per_key
from adlens.operators.ordering import with_file_position
from adlens.operators.words import word_count
from adlens.plans.etl import log_etl
from adlens.plans.log_stats import approx_distinct
from adlens.plans.words import write_sorted_counts
from adlens.schemas import RAW_LOG_COLUMNS
from adlens.session import scratch_dir
from adlens.sources.parsers import parse_person_lines


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_word_count_and_sorted_pairs(spark):
    counts = word_count(_lines(spark, ["kiwi,fig,lime", "kiwi,fig", "kiwi"]))
    assert sorted(map(tuple, counts.collect())) == [("fig", 2), ("kiwi", 3), ("lime", 1)]
    target = scratch_dir(spark, "pairs")
    write_sorted_counts(counts, target)
    lines = with_file_position(spark.read.text(target)).orderBy("pos")
    assert [(r["pos"], r["value"]) for r in lines.collect()] == [(1, "(kiwi,3)"), (2, "(fig,2)"), (3, "(lime,1)")]


def test_repeated_small_side_key(spark):
    # made-up ids and schools for the test
    people = spark.createDataFrame([("100", "ann"), ("101", "bo")], "id string, name string")
    schools = spark.createDataFrame(
        [("100", "north", "x"), ("100", "east", "y"), ("103", "west", "z")], "id string, school string, city string"
    )
    relational = broadcast_lookup(people, schools, ["id"]).select("id", "name", "school")
    assert sorted(map(tuple, relational.collect())) == [("100", "ann", "east"), ("100", "ann", "north")]
    one_each = broadcast_lookup(people, one_row_per_key(schools, ["id"], ["school"]), ["id"])
    assert [tuple(r) for r in one_each.select("id", "name", "school").collect()] == [("100", "ann", "east")]


def test_inclusive_age_bounds_and_label(spark):
    # made-up names for the test
    parsed = parse_person_lines(_lines(spark, ["Ida, 29", "Oli, 30", "Uma, 19", "Eve, 18"]))
    kept = parsed.where(F.col("age").between(19, 29)).select(
        "name", F.concat(F.lit("Name:"), F.col("name")).alias("label")
    )
    assert sorted(map(tuple, kept.collect())) == [("Ida", "Name:Ida"), ("Uma", "Name:Uma")]


def test_detail_rows_keep_drop_or_refuse_unmatched_events(spark):
    # made-up rule lines and events for the test
    rules = _lines(spark, ["a|b|16909056|16909311|x|y|P|C|z|I"])
    rows = [tuple("1.2.3.4" if c == "ip" else None for c in RAW_LOG_COLUMNS),
            tuple("9.9.9.9" if c == "ip" else None for c in RAW_LOG_COLUMNS)]
    schema = ", ".join(f"{c} string" for c in RAW_LOG_COLUMNS)
    raw = spark.createDataFrame(rows, schema)
    kept = {r["ip"]: r["provincename"] for r in log_etl(raw, rules).collect()}
    assert kept == {"1.2.3.4": "P", "9.9.9.9": None}
    assert [r["ip"] for r in log_etl(raw, rules, how="inner").collect()] == ["1.2.3.4"]
    assert log_etl(raw.where("ip = '1.2.3.4'"), rules, how="strict").count() == 1
    with pytest.raises(Exception, match="no IP rule holds address: 9.9.9.9"):
        log_etl(raw, rules, how="strict").collect()


def test_one_row_per_key_never_picks_null(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, "y", "b"), (1, "x", "c"), (2, None, "d")], "k int, v string, w string")
    smallest = {r["k"]: r["w"] for r in one_row_per_key(df, ["k"], ["v"]).collect()}
    largest = {r["k"]: r["w"] for r in one_row_per_key(df, ["k"], ["v"], largest=True).collect()}
    assert smallest == {1: "c", 2: "d"} and largest == {1: "b", 2: "d"}


def test_approximate_distinct_of_only_nulls_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "u1"), ("b", "u1"), ("b", "u2")], "g string, u string")
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct("u").alias("n")).collect()}
    assert got == {"a": 0, "b": 2}
