"""The daily batch from text files, and streams that go on where they stopped."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from adlens import cli
from adlens.operators import range_join as ranges
from adlens.plans import daily_batch, people
from adlens.session import scratch_database
from adlens.sources.files import read_table
from adlens.sources.parsers import parse_log_lines
from adlens.streaming import jobs, runner


def test_log_lines_are_typed_and_bad_ones_set_aside(spark):
    # Made-up lines: good, unknown field, wrong type, cut off, no object, blank.
    lines = ['{"ip":"1.2.3.4","adprice":2,"iswin":1}', '{"appid":"a","unknown":[1]}', '{"iswin":"yes"}', '{"ip":"1.2', "17", " ", ""]
    parsed = parse_log_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted((r.ip or "", r.appid or "", r.adprice, r.iswin) for r in parsed.rows.collect()) == [
        ("", "a", None, None), ("1.2.3.4", "", 2.0, 1)]
    assert parsed.rows.count() == 2
    assert parsed.rows.select("iswin").count() == 2
    assert {(r.line, r.reason) for r in parsed.rejects.collect()} == {(x, "bad_json") for x in lines[2:5]}


def test_batch_from_text_equals_batch_from_tables(spark, data_root, tmp_path):
    data_dir, date = f"{data_root}/sf0.001", "20260302"
    log = read_table(spark, data_dir, "ad_log").where(F.col("dt") == date).drop("dt")
    log.write.json(f"{tmp_path}/log")
    (tmp_path / "log" / "more.json").write_text("{broken\n")
    rules = read_table(spark, data_dir, "ip_rule_line")
    rules.write.text(f"{tmp_path}/rules")
    one, two = scratch_database(spark, "from_tables"), scratch_database(spark, "from_text")
    cli.main(["daily-batch", "--data-dir", data_dir, "--database", one, "--date", date])
    cli.main(["daily-batch", "--log", f"{tmp_path}/log", "--rules", f"{tmp_path}/rules", "--database", two, "--date", date])
    for table in daily_batch.BATCH_TABLES:
        assert spark.table(f"{one}.{table}").count() > 0
        assertDataFrameEqual(spark.table(f"{two}.{table}"), spark.table(f"{one}.{table}"))
    rejects = {db: spark.table(f"{db}.rejected_lines").groupBy("source").count().collect() for db in (one, two)}
    assert {r["source"]: r["count"] for r in rejects[two]} == {**{r["source"]: r["count"] for r in rejects[one]}, "log": 1}
    daily_batch.purge_batch(spark, two, date)
    assert spark.table(f"{two}.rejected_lines").count() == 0


@pytest.mark.parametrize("args", [["--log", "x"], [], ["--data-dir", "x", "--log", "x", "--rules", "x"]])
def test_batch_inputs_are_complete_and_clear(args):
    with pytest.raises(SystemExit):
        cli.main(["daily-batch", "--database", "x", "--date", "20260302", *args])


def test_stream_jobs_resume_from_their_state(spark, data_root, tmp_path):
    landing, state = tmp_path / "word_line.parquet", f"{tmp_path}/state"
    landing.mkdir()
    assert jobs.stream_word_count(spark, str(tmp_path), state).collect() == []
    for expected in (1, 2):
        spark.createDataFrame([("tea,milk",)], "line string").write.mode("append").parquet(str(landing))
        counts = {r["word"]: r["count"] for r in jobs.stream_word_count(spark, str(tmp_path), state).collect()}
        assert counts == {"tea": expected, "milk": expected}
    assert {r["word"]: r["count"] for r in jobs.stream_word_count(spark, str(tmp_path), state).collect()} == counts


@pytest.mark.parametrize("wide", [False, True])
def test_shuffled_stream_join_deals_out_a_busy_bin(spark, tmp_path, wide):
    points = spark.range(400).select("id", F.lit(70_000).cast("long").alias("point"))
    points.union(spark.sql("SELECT 400L, CAST(NULL AS LONG)")).write.parquet(f"{tmp_path}/points")
    held = [(69_000, 71_000, "near"), (70_000, 70_000, "exact"), (80_000, 90_000, "none")] + [(0, 9 * 10**18, "all")] * wide
    rules = spark.createDataFrame(held, "start_ip long, end_ip long, name string")
    stream = runner.stream_parquet(spark, f"{tmp_path}/points", points.schema)
    joined = ranges.range_join(stream, rules, "point", max_broadcast_rows=0)
    runner.run_append(joined, f"{tmp_path}/out", f"{tmp_path}/progress")
    found = runner.appended_rows(spark, f"{tmp_path}/out").groupBy("name").agg(F.count_distinct("id"), F.count("*")).collect()
    assert {tuple(r) for r in found} == {("near", 400, 400), ("exact", 400, 400), (None, 1, 1)} | ({("all", 400, 400)} if wide else set())


def test_rejects_go_to_the_named_folder(spark, data_root, tmp_path):
    people.person_line_parse_strict(spark, f"{data_root}/sf0.001", f"{tmp_path}/rejects")
    assert spark.read.parquet(f"{tmp_path}/rejects").where("reason = 'bad_age'").count() > 0
