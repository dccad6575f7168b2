"""Keyed word-count table jobs: create, insert, update, upsert, rename and report replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import keyed, keyed_parts
from adlens.plans.ad_reports import APP_REPORT_SQL, AREA_REPORT_SQL, app_report, area_report
from adlens.plans.etl import ADDRESS_SURVIVOR_ORDER, DEFAULT_BATCH_DATE, ODS_SQL_CTE, log_etl
from adlens.plans.log_stats import EVENT_TIME_SQL, event_time
from adlens.session import scratch_database, scratch_dir
from adlens.sources.files import read_table
from adlens.schemas import REPORT_MEASURES

WORD_KEY = ["word"]
AREA_KEY = ["provincename", "cityname"]
APP_KEY = ["appid", "appname"]


def build_word_table(spark: SparkSession, data_dir: str, purpose: str, quarantine: str | None = None) -> str:
    """Create the keyed word-count table from ``word_cnt`` in a fresh database; returns its name.

    Rejected rows go to ``quarantine``.
    """
    database = scratch_database(spark, purpose)
    name = f"{database}.word_cnt"
    quarantine = quarantine or scratch_dir(spark, f"{purpose}_rejects")
    keyed.create_keyed_table(name, read_table(spark, data_dir, "word_cnt"), WORD_KEY, quarantine)
    return name


def keyed_table_create(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The keyed word-count table (key ``word``, three hash buckets) as loaded; rejects go to ``quarantine``."""
    return spark.table(build_word_table(spark, data_dir, "keyed_create", quarantine))


def _word_table_by_parts(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """The same words in a keyed table whose changes touch only the partitions concerned; returns its name."""
    name = f"{scratch_database(spark, purpose)}.word_cnt"
    words = read_table(spark, data_dir, "word_cnt")
    keyed_parts.replace_contents(spark, name, words, WORD_KEY, quarantine=scratch_dir(spark, f"{purpose}_rejects"))
    return name


def keyed_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after inserting the batch's new words (first arrival wins)."""
    name = _word_table_by_parts(spark, data_dir, "keyed_insert")
    keyed_parts.insert_new(spark, name, read_table(spark, data_dir, "word_cnt_batch"), "batch_seq")
    return spark.table(name)


def keyed_update_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after applying the batch's latest counts to words it already has."""
    name = _word_table_by_parts(spark, data_dir, "keyed_update")
    keyed_parts.update_existing(spark, name, read_table(spark, data_dir, "word_cnt_batch"), "batch_seq")
    return spark.table(name)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after merging the batch: latest count per word, new words inserted."""
    name = _word_table_by_parts(spark, data_dir, "keyed_upsert")
    keyed_parts.upsert(spark, name, read_table(spark, data_dir, "word_cnt_batch"), "batch_seq")
    return spark.table(name)


def keyed_table_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table read under its new name after a rename."""
    old = build_word_table(spark, data_dir, "keyed_rename")
    new = f"{old}_published"
    keyed.rename_table(spark, old, new)
    if spark.catalog.tableExists(old):
        raise RuntimeError(f"{old} still resolves after the rename")
    return spark.table(new)


def keyed_table_replace(
    spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE, quarantine: str | None = None
) -> DataFrame:
    """The keyed area report table after replacing it with one day's report.

    Rows with any NULL column (such as the unmatched-address group) are
    written to ``quarantine``; readers see the old contents until the new rows
    are checked and stored.
    """
    database = scratch_database(spark, "keyed_replace")
    name = f"{database}.area_stat"
    report = area_report(spark, data_dir, batch_date)
    quarantine = quarantine or scratch_dir(spark, "area_stat_rejects")
    keyed_parts.replace_contents(spark, name, report, AREA_KEY, required=REPORT_MEASURES, quarantine=quarantine)
    return spark.table(name)


def app_report_keyed_replace(
    spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE, name: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The keyed app report table after replacing it with one day's report.

    Rows with any NULL column, such as an app without a name, are written to ``quarantine``.
    By default both the table and the quarantine are new.
    """
    name = name or f"{scratch_database(spark, 'app_replace')}.app_stat"
    quarantine = quarantine or scratch_dir(spark, "app_stat_rejects")
    report = app_report(spark, data_dir, batch_date)
    keyed_parts.replace_contents(spark, name, report, APP_KEY, required=report.columns, quarantine=quarantine)
    return spark.table(name)


def ods_upsert_by_ip(
    spark: SparkSession, data_dir: str, name: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The detail table keyed on the address after upserting one landing day after another.

    A later event replaces an earlier one of the same address.  The table keeps all detail columns;
    rows without an address are written to a folder per day below ``quarantine``.  By default both
    the table and the quarantine are new.
    """
    name = name or f"{scratch_database(spark, 'ods_by_ip')}.ods"
    quarantine = quarantine or scratch_dir(spark, "ods_by_ip_rejects")
    log = read_table(spark, data_dir, "ad_log")
    rules = read_table(spark, data_dir, "ip_rule_line")
    order = {"time": event_time(F.col("requestdate")), **{c: F.col(c) for c in ["dt", *ADDRESS_SURVIVOR_ORDER]}}
    with keyed_parts.staged(spark, name, log.where("ip IS NULL")) as without_address:
        for (day,) in log.select("dt").distinct().orderBy("dt").collect():  # one row per landing day
            of_day = F.col("dt").eqNullSafe(day)
            without_address.where(of_day).write.mode("errorifexists").parquet(f"{quarantine}/{day}")
            keyed_parts.upsert_later(spark, name, log_etl(log.where(of_day & F.col("ip").isNotNull()), rules), ["ip"], order)
    return spark.table(name).select("ip", "dt", "requestdate", "sessionid", "provincename", "cityname", "isp")


KEYED_TABLE_CREATE_SQL = "SELECT word, cnt FROM word_cnt"
KEYED_TABLE_RENAME_SQL = KEYED_TABLE_CREATE_SQL

# The batch row of each word with the smallest (first) or largest (latest) batch_seq,
# NULL counts included.
_FIRST_SQL = """SELECT word, cnt FROM (
  SELECT word, cnt, row_number() OVER (PARTITION BY word ORDER BY batch_seq) AS rn
  FROM word_cnt_batch WHERE word IS NOT NULL) WHERE rn = 1"""

_LATEST_SQL = """SELECT word, cnt FROM (
  SELECT word, cnt, row_number() OVER (PARTITION BY word ORDER BY batch_seq DESC) AS rn
  FROM word_cnt_batch WHERE word IS NOT NULL) WHERE rn = 1"""

KEYED_INSERT_NEW_SQL = f"""
SELECT word, cnt FROM word_cnt
UNION ALL
SELECT word, cnt FROM ({_FIRST_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM word_cnt w WHERE w.word = b.word)"""

KEYED_UPDATE_EXISTING_SQL = f"""
SELECT w.word, CASE WHEN l.word IS NOT NULL THEN l.cnt ELSE w.cnt END AS cnt
FROM word_cnt w LEFT JOIN ({_LATEST_SQL}) l ON w.word = l.word"""

KEYED_UPSERT_SQL = f"""
SELECT word, cnt FROM word_cnt w WHERE NOT EXISTS (SELECT 1 FROM word_cnt_batch b WHERE b.word = w.word)
UNION ALL {_LATEST_SQL}"""

KEYED_TABLE_REPLACE_SQL = f"""
SELECT * FROM ({AREA_REPORT_SQL}) r
WHERE provincename IS NOT NULL AND cityname IS NOT NULL AND ad_consumption IS NOT NULL AND ad_cost IS NOT NULL
  AND bid_success_rate IS NOT NULL AND ad_click_rate IS NOT NULL"""

APP_REPORT_KEYED_REPLACE_SQL = f"""
SELECT * FROM ({APP_REPORT_SQL}) r
WHERE appid IS NOT NULL AND appname IS NOT NULL AND ad_consumption IS NOT NULL AND ad_cost IS NOT NULL
  AND bid_success_rate IS NOT NULL AND ad_click_rate IS NOT NULL"""


ODS_UPSERT_BY_IP_SQL = f"""WITH {ODS_SQL_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY {EVENT_TIME_SQL} DESC NULLS LAST, {", ".join(
      f"{c} DESC NULLS LAST" for c in ["dt", *ADDRESS_SURVIVOR_ORDER])}) AS rn
  FROM ods WHERE ip IS NOT NULL)
SELECT ip, dt, requestdate, sessionid, provincename, cityname, isp FROM ranked WHERE rn = 1"""
