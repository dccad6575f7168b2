"""Inputs that once broke a job: very long bad text, empty texts and carriage returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlens.functions.ip import ipv4_to_long
from adlens.functions.text import split_tokens, trim_control
from adlens.operators.partitioning import spread_if_underpartitioned
from adlens.plans import log_stats, people, words
from adlens.streaming.jobs import _hour_of


def test_long_bad_text_is_harmless(spark):
    texts = spark.createDataFrame([("1." * 100_000 + "1",), ("1.2.3.4",), ("1..2",), (".1",), ("1.",), ("",), ("1.2\n",), (None,)], "ip string")
    assert [r[0] for r in texts.select(ipv4_to_long("ip")).collect()][1:] == [16909060, None, None, None, None, None, None]
    commas = spark.createDataFrame([("," * 1_000_000 + "a" + "," * 1_000_000,), (" " * 1_000_000 + "b" + " " * 1_000_000,)], "line string")
    sizes = commas.select(F.size(split_tokens("line")), F.length(trim_control("line"))).collect()
    assert (sizes[0][0], sizes[1][1]) == (1_000_001, 1)


def test_clean_log_has_no_problem_rows(spark, tmp_path):
    log = spark.createDataFrame([("1.2.3.4", "2026-03-01 00:00:00", "20260301")], "ip string, requestdate string, dt string")
    log.write.parquet(f"{tmp_path}/ad_log.parquet")
    assert log_stats.raw_log_validate(spark, str(tmp_path)).collect() == []


def test_sketches_count_empty_texts(spark):
    users = spark.createDataFrame([("a", ""), ("b", ""), ("b", "x"), ("c", None)], "k string, v string")
    found = users.groupBy("k").agg(log_stats.approx_distinct("v").alias("n")).collect()
    assert {r.k: r.n for r in found} == {"a": 1, "b": 2, "c": 0}


def test_carriage_returns_stay_in_their_line(spark, tmp_path):
    spark.createDataFrame([("An\rna, 3",), ("Bo, 4",)], "line string").write.parquet(f"{tmp_path}/person_line.parquet")
    spark.createDataFrame([("x\ry,z,z",)], "line string").write.parquet(f"{tmp_path}/word_line.parquet")
    assert {r.value for r in people.person_names_text_export(spark, str(tmp_path)).collect()} == {"An\rna", "Bo"}
    assert {(r.pos, r.line) for r in words.word_count_sorted_export(spark, str(tmp_path)).collect()} == {(1, "(z,2)"), (2, "(x\ry,1)")}


def test_hours_keep_their_label_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00' AS t UNION ALL SELECT TIMESTAMP_NTZ'2026-03-08 03:30:00'")
        assert sorted(r[0] for r in times.select(_hour_of(F.col("t"))).collect()) == [dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_nearly_enough_partitions_are_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 100, 1, max(1, cores - 1))
    assert spread_if_underpartitioned(rows) is rows
