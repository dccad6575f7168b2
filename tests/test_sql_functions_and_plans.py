"""SQL-registered functions, JDBC reads, and properties of the physical plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from adlens.functions import token_count
from adlens.functions.sql_functions import register_item_count
from adlens.operators.lookup import broadcast_if_small, measured_size
from adlens.operators.partitioning import spread_if_underpartitioned
from adlens.plans import ad_reports, daily_batch, org
from adlens.session import scratch_database, scratch_dir
from adlens.sources.files import read_table


def _plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_sql_item_count_matches_column_function(spark):
    name = register_item_count(spark, "item_count_test")
    values = ["a,b,,", ",a,,b", ",,", "", None, "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df.createOrReplaceTempView("item_count_input")
    via_sql = [r[0] for r in spark.sql(f"SELECT {name}(v) FROM item_count_input").collect()]
    via_col = [r[0] for r in df.select(token_count(F.col("v"))).collect()]
    assert via_sql == via_col == [2, 4, 0, 1, None, 1]


def test_flagship_plan_reads_few_columns_and_pushes_the_day(spark, data_root):
    df = ad_reports.area_report(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "EqualTo(dt,20260301)" in plan
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert "storeurl" not in plan and "title" not in plan


def test_broadcast_join_broadcasts_departments(spark, data_root):
    plan = _plan(org.emp_dept_broadcast_join(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan


def test_batch_jobs_run_no_python(spark, data_root):
    for job in (ad_reports.area_report, ad_reports.app_report, ad_reports.unmatched_ip_report):
        plan = _plan(job(spark, f"{data_root}/sf0.01"))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_spreading_only_underpartitioned_batch_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    spread = spread_if_underpartitioned(narrow)
    assert spread.rdd.getNumPartitions() == target
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))
    wide = spark.range(0, 1000, 1, target)
    assert spread_if_underpartitioned(wide) is wide
    stream = spark.readStream.format("rate").load()
    assert spread_if_underpartitioned(stream) is stream


def test_broadcast_size_check_counts_rows_and_text_bytes(spark):
    df = spark.createDataFrame([("ab", 1), ("", 2), (None, 3)], "s string, n long")
    rows, size = measured_size(df)
    assert rows == 3 and size == 3 * 2 * 16 + 2
    assert "BroadcastHashJoin" in _plan(spark.range(5).join(broadcast_if_small(df, 10, 1000), F.col("id") == F.col("n")))
    assert broadcast_if_small(df, 10, 10) is df  # over the byte limit: left to the optimiser
    assert broadcast_if_small(df, 2, 1000) is df  # over the row limit


def test_per_key_work_is_combined_before_the_shuffle(spark):
    from adlens.operators.funnel import funnel
    from adlens.operators.lookup import one_row_per_key

    # A third of the rows share one key.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    for by in (["v"], ["k"]):  # ordering covering the row (max of a struct) or not (max_by)
        picked = _plan(one_row_per_key(rows, ["k"], by, largest=True))
        assert "partial_max" in picked
        assert picked.index("partial_max") > picked.index("Exchange")  # partial step sits below the exchange
    detail = rows.select(
        F.col("k").alias("provincename"), F.lit("c").alias("cityname"),
        *[F.lit(1).cast("long").alias(c) for c in ("requestmode", "processnode", "iseffective", "isbilling",
                                                    "adplatformproviderid", "isbid", "iswin", "adorderid")],
        F.lit(1.0).alias("winprice"), F.lit(1.0).alias("adpayment"),
    )
    assert "partial_count" in _plan(funnel(detail, ["provincename", "cityname"]))
    assert one_row_per_key(rows, ["k"], ["v"], largest=True).where("k = 7").first()["v"] == 29997


def test_stored_day_reads_prune_to_the_partition(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    database = scratch_database(spark, "prune_test")
    raw, rules = read_table(spark, data_dir, "ad_log"), read_table(spark, data_dir, "ip_rule_line")
    daily_batch.run_daily_batch(spark, database, raw, rules, "20260301")
    daily_batch.run_daily_batch(spark, database, raw, rules, "20260302")
    plan = _plan(daily_batch.stored_day(spark, database, "ods", "20260302").groupBy("provincename").count())
    assert "PartitionFilters: [isnotnull(batch_date" in plan and "(batch_date" in plan and "= 20260302)" in plan
