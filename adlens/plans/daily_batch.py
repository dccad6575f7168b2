"""The daily batch: detail table and three reports, stored per batch date.

Four catalog tables, each partitioned by ``batch_date``, hold the outputs:
``ods`` (the geolocated detail rows), ``province_city_stat``, ``area_stat``
and ``app_stat``.  A run for date D overwrites exactly the D partition of
each table (a static partition overwrite, so an empty result also clears
stale rows) and leaves other dates untouched.  The reports are computed
from the stored detail rows, read back with partition pruning, so the raw
log is scanned and geolocated once per day.  A fifth table, ``rejected_lines``,
keeps the input lines of the date that could not be used, with their reasons.
A sixth, ``batch_runs``, gets a date's row counts when all its outputs are stored.

The tables lie in folders of their own names below the database's location.  A
session whose catalog doesn't know them makes them available again from these
folders (``restore_batches``), so each scheduled run may be a process of its own.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.operators.partitioning import bytes_by_value, deal_by_value
from adlens.operators.funnel import funnel_measures, funnel_report, rollup_funnel
from adlens.plans.ad_reports import (
    APP_KEYS,
    APP_REPORT_ALL_DAYS_SQL,
    APP_REPORT_SQL,
    AREA_KEYS,
    AREA_REPORT_ALL_DAYS_SQL,
    AREA_REPORT_SQL,
    PROVINCE_CITY_COUNTS_ALL_DAYS_SQL,
    PROVINCE_CITY_COUNTS_SQL,
)
from adlens.plans.etl import DEFAULT_BATCH_DATE, ODS_SQL_CTE, log_etl
from adlens.session import checkpoint_root, scratch_database, scratch_dir
from adlens.sources.files import read_table
from adlens.sources.parsers import parse_ip_rules

BATCH_TABLES = ("ods", "province_city_stat", "area_stat", "app_stat")
REJECTED_LINES = "rejected_lines"
RUNS = "batch_runs"


def validate_batch_date(batch_date: str) -> str:
    """Return the date if it is a real calendar date written ``yyyyMMdd``; raise otherwise."""
    if not isinstance(batch_date, str) or not re.fullmatch(r"[0-9]{8}", batch_date):
        raise ValueError(f"batch date must be yyyyMMdd, got {batch_date!r}")
    try:
        _dt.datetime.strptime(batch_date, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"batch date is not a calendar date: {batch_date!r}") from exc
    return batch_date


def _reports(detail: DataFrame, by_day: bool) -> dict[str, DataFrame]:
    """The three reports, rolled up from one aggregation of the detail rows.

    The detail rows are scanned and shuffled once, at the (province, city,
    app) grain; that aggregate is checkpointed, and each report is a small
    roll-up of it.
    """
    day = ["batch_date"] if by_day else []
    fine = (
        detail.groupBy(*day, *AREA_KEYS, *APP_KEYS)
        .agg(F.count(F.lit(1)).alias("cnt"), *funnel_measures())
        .checkpoint(eager=True)
    )
    return {
        "province_city_stat": fine.groupBy(*day, *AREA_KEYS).agg(F.sum("cnt").alias("cnt")),
        "area_stat": funnel_report(rollup_funnel(fine, [*day, *AREA_KEYS]), [*day, *AREA_KEYS]),
        "app_stat": funnel_report(rollup_funnel(fine, [*day, *APP_KEYS]), [*day, *APP_KEYS]),
    }


def _folder(spark: SparkSession, database: str, table: str) -> str:
    """Where an output's files lie: below the location of the database."""
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE {database}").collect()}
    return f"{described['Location'].rstrip('/')}/{table}"


def _ensure_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Name a Parquet table partitioned by ``batch_date`` in the catalog, with the dates that its folder holds."""
    if spark.catalog.tableExists(name):
        return
    database, table = name.rsplit(".", 1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "batch_date")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch_date STRING) USING parquet"
        f" OPTIONS (partitionOverwriteMode = 'dynamic') PARTITIONED BY (batch_date) LOCATION '{_folder(spark, database, table)}'"
    )


def restore_batches(spark: SparkSession, database: str) -> None:
    """Make the outputs stored at the database's location available as its tables.

    For a session that knows only where they are stored; neither the log nor the rules are read.
    Dates that were purged, or whose run never ended, are left out.  Tables that the catalog
    has already take up the dates that other sessions stored.
    """
    known = [t for t in (*BATCH_TABLES, REJECTED_LINES, RUNS) if _is_stored(spark, database, t)]
    for table in known:
        spark.sql(f"ALTER TABLE {database}.{table} RECOVER PARTITIONS")
    if RUNS not in known:
        return
    finished = {r[0] for r in spark.table(f"{database}.{RUNS}").select("batch_date").distinct().collect()}  # one for each day
    for table, day in stored_batches(spark, database, known).collect():
        if day not in finished:
            spark.sql(f"ALTER TABLE {database}.{table} DROP IF EXISTS PARTITION (batch_date = '{day}')")


def _is_stored(spark: SparkSession, database: str, table: str) -> bool:
    """Whether an output has files; if so, the catalog gets to know its table."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        return True
    try:
        schema = spark.read.parquet(_folder(spark, database, table)).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    _ensure_table(spark, f"{database}.{table}", schema)
    return True


def _overwrite_day(spark: SparkSession, name: str, rows: DataFrame, batch_date: str) -> None:
    _ensure_table(spark, name, rows.schema)
    view = f"batch_rows_{uuid.uuid4().hex[:10]}"
    rows.createOrReplaceTempView(view)
    columns = ", ".join(f"`{c}`" for c in spark.table(name).columns if c != "batch_date")
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (batch_date = '{batch_date}') SELECT {columns} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def _overwrite_days(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Overwrite every ``batch_date`` present in ``rows`` in one write (dynamic partitions)."""
    _ensure_table(spark, name, rows.schema)
    ordered = rows.select(*spark.table(name).columns)
    ordered.write.insertInto(name, overwrite=True)


def stored_day(spark: SparkSession, database: str, table: str, batch_date: str) -> DataFrame:
    return spark.table(f"{database}.{table}").where(F.col("batch_date") == batch_date)


def row_counts(spark: SparkSession, database: str, batch_date: str, tables=BATCH_TABLES) -> DataFrame:
    """Rows each output holds for ``batch_date``: (table, batch_date, row_count)."""
    parts = [
        stored_day(spark, database, t, batch_date)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table"), F.lit(batch_date).alias("batch_date"), "row_count")
        for t in tables
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def store_detail_day(
    spark: SparkSession, database: str, raw_log: DataFrame, rule_lines: DataFrame, batch_date: str
) -> None:
    """Geolocate one day of the raw log and overwrite that day of ``ods``."""
    day = raw_log.where(F.col("dt") == batch_date)
    _overwrite_day(spark, f"{database}.ods", log_etl(day, rule_lines), batch_date)


def store_rejected_lines(
    spark: SparkSession, database: str, rule_lines: DataFrame, log_rejects: DataFrame | None, batch_date: str
) -> None:
    """Overwrite the date's unusable rule and log lines: (source, line, reason)."""
    rejects = parse_ip_rules(rule_lines).rejects.select(F.lit("rules").alias("source"), "line", "reason")
    if log_rejects is not None:
        rejects = rejects.unionByName(log_rejects.select(F.lit("log").alias("source"), "line", "reason"))
    _overwrite_day(spark, f"{database}.{REJECTED_LINES}", rejects, batch_date)


def run_daily_batch(
    spark: SparkSession,
    database: str,
    raw_log: DataFrame,
    rule_lines: DataFrame,
    batch_date: str,
    log_rejects: DataFrame | None = None,
) -> DataFrame:
    """Run one day's batch into ``database`` and return the row count of each output for that day.

    The date is validated before anything is written.  ``log_rejects`` are
    log lines (``line``, ``reason``) that a parser set aside; they are stored
    with the unusable rule lines.
    """
    validate_batch_date(batch_date)
    checkpoint_root(spark)
    store_rejected_lines(spark, database, rule_lines, log_rejects, batch_date)
    store_detail_day(spark, database, raw_log, rule_lines, batch_date)
    detail = stored_day(spark, database, "ods", batch_date).drop("batch_date")
    for table, rows in _reports(detail, by_day=False).items():
        _overwrite_day(spark, f"{database}.{table}", rows, batch_date)
    _overwrite_day(spark, f"{database}.{RUNS}", row_counts(spark, database, batch_date), batch_date)
    return stored_day(spark, database, RUNS, batch_date).select("table", "batch_date", "row_count")


def load_all_days(
    spark: SparkSession,
    database: str,
    raw_log: DataFrame,
    rule_lines: DataFrame,
    with_reports: bool = True,
) -> list[str]:
    """Build the outputs of every landing day in the log with one write per table; returns these days in order.

    Every built date is registered in each table, even when a report has no
    rows for it, so listings show exactly the dates that were run.
    """
    # The log is dealt by day before the rules are looked up where it lies, so a day gets a few files of full size.
    sizes = bytes_by_value(raw_log, "dt")
    days = sorted(day for day in sizes if day is not None)
    detail = log_etl(deal_by_value(raw_log, "dt", sizes=sizes), rule_lines, spread=False).withColumn("batch_date", F.col("dt"))
    _overwrite_days(spark, f"{database}.ods", detail)
    if not with_reports:
        return days
    checkpoint_root(spark)
    stored = spark.table(f"{database}.ods")
    built = {r["batch_date"] for r in stored_batches(spark, database, ["ods"]).collect()}
    for table, rows in _reports(stored, by_day=True).items():
        _overwrite_days(spark, f"{database}.{table}", rows.hint("rebalance", "batch_date"))
        present = {r["batch_date"] for r in stored_batches(spark, database, [table]).collect()}
        for day in sorted(built - present):
            spark.sql(f"ALTER TABLE {database}.{table} ADD IF NOT EXISTS PARTITION (batch_date = '{day}')")
    _overwrite_days(spark, f"{database}.{RUNS}", _row_counts_by_day(spark, database))
    return days


def _row_counts_by_day(spark: SparkSession, database: str) -> DataFrame:
    """Rows each output holds for every date that it lists."""
    counts = None
    for table in BATCH_TABLES:
        own = spark.table(f"{database}.{table}").groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"))
        listed = stored_batches(spark, database, [table]).join(F.broadcast(own), "batch_date", "left")  # a row for each day
        listed = listed.select("table", "batch_date", F.coalesce("row_count", F.lit(0)).alias("row_count"))
        counts = listed if counts is None else counts.unionByName(listed)
    return counts.coalesce(1)


def purge_batch(spark: SparkSession, database: str, batch_date: str) -> None:
    """Remove one batch date from every output and from the rejected lines; a date never built is not an error.

    The date leaves ``batch_runs`` first, so a purge that breaks off leaves no half of it behind in a restore.
    """
    validate_batch_date(batch_date)
    stored = [t for t in (RUNS, *BATCH_TABLES, REJECTED_LINES) if spark.catalog.tableExists(f"{database}.{t}")]
    for table, _ in stored_batches(spark, database, stored).where(F.col("batch_date") == batch_date).collect():
        name = f"{database}.{table}"
        _overwrite_day(spark, name, spark.createDataFrame([], spark.table(name).schema), batch_date)  # this deletes the files
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (batch_date = '{batch_date}')")


def stored_batches(spark: SparkSession, database: str, tables=BATCH_TABLES) -> DataFrame:
    """(table, batch_date) for every date each output still holds, from the catalog's partition list."""
    parts = [
        spark.sql(f"SHOW PARTITIONS {database}.{table}").select(
            F.lit(table).alias("table"),
            F.regexp_extract("partition", r"batch_date=(.*)", 1).alias("batch_date"),
        )
        for table in tables
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Jobs over the stored input tables.

def daily_ad_batch(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Run the daily batch for one date into a fresh store and report each output's rows."""
    validate_batch_date(batch_date)
    database = scratch_database(spark, "daily_batch")
    raw = read_table(spark, data_dir, "ad_log")
    rules = read_table(spark, data_dir, "ip_rule_line")
    return run_daily_batch(spark, database, raw, rules, batch_date)


def batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing day into the detail table, rerun the earliest, and count rows per day."""
    database = scratch_database(spark, "batch_rerun")
    raw = read_table(spark, data_dir, "ad_log")
    rules = read_table(spark, data_dir, "ip_rule_line")
    days = load_all_days(spark, database, raw, rules, with_reports=False)
    if days:
        store_detail_day(spark, database, raw, rules, days[0])
    return (
        spark.table(f"{database}.ods")
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def batch_purge(spark: SparkSession, data_dir: str, batch_date: str | None = None) -> DataFrame:
    """Build all days' outputs, purge one date (default the earliest) and list what remains."""
    database = scratch_database(spark, "batch_purge")
    raw = read_table(spark, data_dir, "ad_log")
    rules = read_table(spark, data_dir, "ip_rule_line")
    days = load_all_days(spark, database, raw, rules)
    target = batch_date or next(iter(days), None)
    if target is not None:
        purge_batch(spark, database, target)
    return stored_batches(spark, database)



def batch_catalog_restore(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store every day's outputs at a lasting ``location``, then list them from a database that knows only that place.

    By default the location is new.  Dates of the log that are no real ``yyyyMMdd`` dates aren't built.
    """
    location = location or scratch_dir(spark, "stored_batches")
    builder, reader = (f"batches_{uuid.uuid4().hex[:10]}" for _ in range(2))
    for database in (builder, reader):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    raw = read_table(spark, data_dir, "ad_log")
    dated = raw.where(F.col("dt").rlike(r"\A[0-9]{8}\z") & F.try_to_date("dt", "yyyyMMdd").isNotNull())
    load_all_days(spark, builder, dated, read_table(spark, data_dir, "ip_rule_line"))
    restore_batches(spark, reader)
    return _row_counts_by_day(spark, reader)



BATCH_RERUN_SQL = f"""WITH {ODS_SQL_CTE}
SELECT dt AS batch_date, count(*) AS row_count FROM ods GROUP BY dt"""

DAILY_AD_BATCH_SQL = f"""WITH {ODS_SQL_CTE}
SELECT 'ods' AS "table", '{DEFAULT_BATCH_DATE}' AS batch_date, count(*) AS row_count
FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}'
UNION ALL SELECT 'province_city_stat', '{DEFAULT_BATCH_DATE}', count(*) FROM ({PROVINCE_CITY_COUNTS_SQL})
UNION ALL SELECT 'area_stat', '{DEFAULT_BATCH_DATE}', count(*) FROM ({AREA_REPORT_SQL})
UNION ALL SELECT 'app_stat', '{DEFAULT_BATCH_DATE}', count(*) FROM ({APP_REPORT_SQL})"""

BATCH_PURGE_SQL = """
SELECT t."table", d.dt AS batch_date
FROM (VALUES ('ods'), ('province_city_stat'), ('area_stat'), ('app_stat')) t("table")
CROSS JOIN (SELECT DISTINCT dt FROM ad_log WHERE dt <> (SELECT min(dt) FROM ad_log)) d"""

BATCH_CATALOG_RESTORE_SQL = f"""WITH {ODS_SQL_CTE},
held AS (
  SELECT 'ods' AS "table", dt FROM ods
  UNION ALL SELECT 'province_city_stat', dt FROM ({PROVINCE_CITY_COUNTS_ALL_DAYS_SQL})
  UNION ALL SELECT 'area_stat', dt FROM ({AREA_REPORT_ALL_DAYS_SQL})
  UNION ALL SELECT 'app_stat', dt FROM ({APP_REPORT_ALL_DAYS_SQL}))
SELECT t."table", d.dt AS batch_date, count(held.dt) AS row_count
FROM (VALUES ('ods'), ('province_city_stat'), ('area_stat'), ('app_stat')) t("table")
CROSS JOIN (SELECT DISTINCT dt FROM ad_log WHERE regexp_full_match(dt, '[0-9]{{8}}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL) d
LEFT JOIN held ON held."table" = t."table" AND held.dt = d.dt
GROUP BY ALL"""
