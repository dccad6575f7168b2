"""Jobs without an exact SQL statement: checked by laws, error bounds and round trips."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel
from adlens.operators.ordering import with_file_position
from adlens.plans import ad_reports, daily_batch, log_stats, postal, words
from adlens.plans.etl import log_etl
from adlens.session import scratch_database, scratch_dir
from adlens.sources.files import read_table
from adlens.streaming import jobs as streaming_jobs
from adlens.streaming.runner import latest_per_key, run_updates, stream_parquet
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    exact = {r["day"]: r["uv"] for r in log_stats.daily_uv(spark, data_dir).collect()}
    approx = {r["day"]: r["uv_est"] for r in log_stats.daily_uv_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, n, approx[day])
    _, rows = duckdb_rows("SELECT appid, count(DISTINCT uuid) FROM ad_log GROUP BY appid", data_dir)
    devices = {r["appid"]: r["devices_est"] for r in log_stats.device_uv_by_app_approx(spark, data_dir).collect()}
    assert devices.keys() == {a for a, _ in rows}
    for app, n in rows:
        assert abs(devices[app] - n) <= 0.05 * n


def test_first_rows_are_real_distinct_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    peek = postal.table_first_rows(spark, data_dir)
    assert peek.count() == 5
    assert peek.select("_id").distinct().count() == 5
    assert peek.exceptAll(read_table(spark, data_dir, "postal_area")).count() == 0


def test_positions_follow_write_order_across_files(spark):
    target = scratch_dir(spark, "ordered_lines")
    spark.range(0, 5000, 1, 7).select(F.format_string("%05d", "id").alias("value")).orderBy("value").write.text(target)
    lines = with_file_position(spark.read.option("maxPartitionBytes", "4096").text(target))
    got = [(r["pos"], r["value"]) for r in lines.orderBy("pos").collect()]
    assert got == [(i + 1, f"{i:05d}") for i in range(5000)]


def test_sorted_export_fails_when_target_exists(spark, data_root):
    target = scratch_dir(spark, "word_counts")
    counts = words.word_count(spark, f"{data_root}/sf0.001")
    words.write_sorted_counts(counts, target)
    with pytest.raises(Exception):
        words.write_sorted_counts(counts, target)


@pytest.mark.parametrize("bad", ["", "2026031", "20260230", "2026-03-01", "abcdefgh", None])
def test_batch_date_is_validated_before_writing(spark, data_root, bad):
    with pytest.raises(ValueError):
        daily_batch.daily_ad_batch(spark, f"{data_root}/sf0.001", bad)


def test_rerun_replaces_only_its_day_and_empty_days_clear(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    database = scratch_database(spark, "rerun_test")
    raw = read_table(spark, data_dir, "ad_log")
    rules = read_table(spark, data_dir, "ip_rule_line")
    first = daily_batch.run_daily_batch(spark, database, raw, rules, "20260301").collect()
    daily_batch.run_daily_batch(spark, database, raw, rules, "20260302")
    again = daily_batch.run_daily_batch(spark, database, raw, rules, "20260301").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    other = daily_batch.row_counts(spark, database, "20260302").collect()
    assert all(r["row_count"] > 0 for r in other)
    # A rerun whose input is empty leaves that day empty and the other day intact.
    empty = daily_batch.run_daily_batch(spark, database, raw.limit(0), rules, "20260301").collect()
    assert all(r["row_count"] == 0 for r in empty)
    assert sorted(map(tuple, daily_batch.row_counts(spark, database, "20260302").collect())) == sorted(map(tuple, other))
    daily_batch.purge_batch(spark, database, "20991231")  # never built: no error


def test_watermarked_hourly_counts_are_closed_windows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = streaming_jobs.stream_hourly_counts_watermarked(spark, data_dir)
    full = {(r["window_start"], r["requestmode"]): r["events"] for r in log_stats.hourly_request_counts(spark, data_dir).collect()}
    got = result.collect()
    assert got, "some windows close within the data"
    for r in got:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 3600
        assert full[(r["window_start"].replace(tzinfo=None), r["requestmode"])] >= r["events"]


def test_stream_restart_counts_each_line_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing = scratch_dir(spark, "landing")
    lines = read_table(spark, data_dir, "word_line")
    lines.write.parquet(f"{landing}/part1")
    output = scratch_dir(spark, "restart_out")
    checkpoint = f"{output}_checkpoint"
    schema = lines.schema
    def run_and_read():
        run_updates(streaming_jobs.word_count_stream(stream_parquet(spark, landing + "/*", schema)), output, checkpoint)
        return {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"]).collect()}

    once = run_and_read()
    # A restart with no new input changes nothing; new input is added once.
    assert run_and_read() == once
    lines.write.parquet(f"{landing}/part2_{uuid.uuid4().hex[:6]}")
    twice = run_and_read()
    assert twice == {w: 2 * c for w, c in once.items()}


def test_streams_over_many_micro_batches_equal_batch_results(spark, data_root):
    data_dir = f"{data_root}/odd"
    log = read_table(spark, data_dir, "ad_log")
    landing = scratch_dir(spark, "landing_log")
    # Four files in no particular day order, one per trigger, so rows of a day arrive late.
    for i, part in enumerate(log.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(f"{landing}/part{i}")
    source = stream_parquet(spark, landing + "/*", log.schema, max_files_per_trigger=1)
    output = scratch_dir(spark, "uv_out")
    run_updates(streaming_jobs.daily_uv_stream(source), output, f"{output}_checkpoint")
    assert spark.read.parquet(output).select("batch_id").distinct().count() > 1
    pairs = spark.read.parquet(output)
    streamed = {r["day"]: r["uv"] for r in streaming_jobs.daily_uv_from_pairs(pairs).collect()}
    assert streamed == {r["day"]: r["uv"] for r in log_stats.daily_uv(spark, data_dir).collect()}

    rules = read_table(spark, data_dir, "ip_rule_line")
    source = stream_parquet(spark, landing + "/*", log.schema, max_files_per_trigger=1)
    output = scratch_dir(spark, "funnel_out")
    run_updates(streaming_jobs.area_funnel_stream(source, rules), output, f"{output}_checkpoint")
    keys = ["dt", "provincename", "cityname"]
    streamed = latest_per_key(spark, output, keys)
    expected = funnel(log_etl(log, rules), keys)
    rounded = [F.round(c, 6).alias(c) if c.startswith("ad_co") else F.col(c) for c in expected.columns]
    assert streamed.select(*rounded).exceptAll(expected.select(*rounded)).count() == 0
    assert expected.select(*rounded).exceptAll(streamed.select(*rounded)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stored_reports_equal_direct_reports(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    database = scratch_database(spark, "reports_test")
    daily_batch.run_daily_batch(
        spark, database, read_table(spark, data_dir, "ad_log"), read_table(spark, data_dir, "ip_rule_line"), "20260301"
    )
    pairs = [
        ("province_city_stat", ad_reports.province_city_counts),
        ("area_stat", ad_reports.area_report),
        ("app_stat", ad_reports.app_report),
    ]
    for table, job in pairs:
        stored = daily_batch.stored_day(spark, database, table, "20260301").drop("batch_date")
        direct = job(spark, data_dir)
        cols = [F.round(c, 6).alias(c) if dict(direct.dtypes)[c] == "double" else F.col(c) for c in direct.columns]
        assert stored.select(*cols).exceptAll(direct.select(*cols)).count() == 0, table
        assert direct.select(*cols).exceptAll(stored.select(*cols)).count() == 0, table


def test_continuous_stream_picks_up_new_files(spark, data_root):
    from adlens.streaming.runner import start_updates

    lines = read_table(spark, f"{data_root}/sf0.001", "word_line")
    landing = scratch_dir(spark, "landing_continuous")
    lines.write.parquet(f"{landing}/part1")
    output = scratch_dir(spark, "continuous_out")
    source = stream_parquet(spark, landing + "/*", lines.schema)
    query = start_updates(streaming_jobs.word_count_stream(source), output, f"{output}_checkpoint",
                          trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        once = {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"]).collect()}
        lines.write.parquet(f"{landing}/part2")
        query.processAllAvailable()
        twice = {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"]).collect()}
    finally:
        query.stop()
    assert twice == {w: 2 * c for w, c in once.items()}


def test_both_stored_formats_load_the_same_rows(spark, data_root):
    from adlens.plans import people

    data_dir = f"{data_root}/odd"
    as_json = people.table_load_by_format(spark, data_dir, "json")
    as_parquet = people.table_load_by_format(spark, data_dir, "parquet")
    original = read_table(spark, data_dir, "person")
    for loaded in (as_json, as_parquet):
        assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_compacted_stream_state_reads_the_same(spark, data_root):
    from adlens.streaming.runner import compact_updates

    lines = read_table(spark, f"{data_root}/sf0.001", "word_line")
    landing = scratch_dir(spark, "landing_compact")
    output = scratch_dir(spark, "compact_out")
    snapshots = scratch_dir(spark, "compact_snapshots")
    checkpoint = f"{output}_checkpoint"

    def run(part):
        lines.write.parquet(f"{landing}/{part}")
        source = stream_parquet(spark, landing + "/*", lines.schema)
        run_updates(streaming_jobs.word_count_stream(source), output, checkpoint)

    run("part1")
    assert compact_updates(spark, output, ["word"], snapshots) == 0
    run("part2")
    with_snapshot = {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"], snapshots).collect()}
    full_log = {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"]).collect()}
    expected = {r["word"]: 2 * r["count"] for r in words.word_count(spark, f"{data_root}/sf0.001").collect()}
    assert with_snapshot == full_log == expected
    assert compact_updates(spark, output, ["word"], snapshots) == 1
    assert compact_updates(spark, output, ["word"], snapshots) == 1  # nothing new: no second snapshot
    again = {r["word"]: r["count"] for r in latest_per_key(spark, output, ["word"], snapshots).collect()}
    assert again == expected


def test_daily_uv_stream_restart_and_new_input(spark, data_root):
    data_dir = f"{data_root}/odd"
    log = read_table(spark, data_dir, "ad_log")
    first, second = log.randomSplit([1.0, 1.0], seed=3)
    landing = scratch_dir(spark, "landing_uv")
    output = scratch_dir(spark, "uv_restart")
    checkpoint = f"{output}_checkpoint"

    def run_and_read():
        source = stream_parquet(spark, landing + "/*", log.schema)
        run_updates(streaming_jobs.daily_uv_stream(source), output, checkpoint)
        return {r["day"]: r["uv"] for r in streaming_jobs.daily_uv_from_pairs(spark.read.parquet(output)).collect()}

    first.write.parquet(f"{landing}/part1")
    once = run_and_read()
    assert run_and_read() == once  # a restart with no new input changes nothing
    second.write.parquet(f"{landing}/part2")
    assert run_and_read() == {r["day"]: r["uv"] for r in log_stats.daily_uv(spark, data_dir).collect()}
