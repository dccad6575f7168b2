"""Daily ad reports built on the detail rows: counts, funnels, rankings and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.intervals import resolve_overlaps
from adlens.functions.ip import ipv4_to_long
from adlens.operators.funnel import funnel, funnel_report, spend_measures
from adlens.operators.partitioning import spread_if_underpartitioned
from adlens.operators.range_join import range_join
from adlens.operators.ranking import top_k, top_n_per_group
from adlens.plans.etl import DEFAULT_BATCH_DATE, IP_LONG_SQL_EXPR, IP_RULES_SQL, ODS_SQL_CTE, detail_rows
from adlens.session import scratch_dir
from adlens.sources.files import read_table
from adlens.sources.parsers import parse_ip_rules

AREA_KEYS = ["provincename", "cityname"]
APP_KEYS = ["appid", "appname"]


def province_city_counts(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Detail rows of one day per (province, city); unmatched events form the NULL pair."""
    return detail_rows(spark, data_dir, batch_date).groupBy(*AREA_KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def province_city_counts_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows per landing day, province and city over the whole log, in one pass."""
    return detail_rows(spark, data_dir, None).groupBy("dt", *AREA_KEYS).agg(F.count(F.lit(1)).alias("cnt"))


def area_funnel(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """All eleven funnel measures per (province, city) for one day, no group filtered."""
    return funnel(detail_rows(spark, data_dir, batch_date), AREA_KEYS)


def app_funnel(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """All eleven funnel measures per (appid, appname) as logged, for one day."""
    return funnel(detail_rows(spark, data_dir, batch_date), APP_KEYS)


def area_report(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The daily area report: funnel per (province, city) with rates, bid-less or display-less groups dropped."""
    return funnel_report(area_funnel(spark, data_dir, batch_date), AREA_KEYS)


def app_report(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The daily app report: as the area report, grouped by (appid, appname) exactly as logged."""
    return funnel_report(app_funnel(spark, data_dir, batch_date), APP_KEYS)


def area_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area report of every landing day, computed in one aggregation keyed by day."""
    keys = ["dt", *AREA_KEYS]
    return funnel_report(funnel(detail_rows(spark, data_dir, None), keys), keys)


def app_report_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app report of every landing day in one aggregation keyed by day."""
    keys = ["dt", *APP_KEYS]
    return funnel_report(funnel(detail_rows(spark, data_dir, None), keys), keys)


def top_cities_per_province(
    spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE, n: int = 3
) -> DataFrame:
    """The ``n`` busiest cities of each province for one day (ties: smaller city name, NULL last)."""
    counts = province_city_counts(spark, data_dir, batch_date)
    ranked = top_n_per_group(
        counts, ["provincename"], [F.col("cnt").desc(), F.col("cityname").asc_nulls_last()], n
    )
    return ranked.select("provincename", "rank", "cityname", "cnt")


def isp_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows per landing day and network operator (NULL for unmatched events)."""
    return detail_rows(spark, data_dir, None).groupBy("dt", "isp").agg(F.count(F.lit(1)).alias("events"))


def app_spend_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (appid, appname) groups with the largest ad spend over all days.

    Geography plays no part, so the raw log is aggregated directly.
    """
    per_app = read_table(spark, data_dir, "ad_log").groupBy("appid", "appname").agg(*spend_measures())
    order = [
        F.col("ad_consumption").desc(),
        F.col("appid").asc_nulls_last(),
        F.col("appname").asc_nulls_last(),
    ]
    ranked = top_k(per_app.where(F.col("ad_consumption").isNotNull()), order, k)
    return ranked.select("rank", "appid", "appname", "ad_consumption", "ad_cost")


def hot_ip_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with the most events (ties: smaller address text)."""
    counts = (
        read_table(spark, data_dir, "ad_log")
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    ranked = top_k(counts, [F.col("events").desc(), F.col("ip").asc()], k)
    return ranked.select("rank", "ip", "events")


def ip_rules_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Usable IP rules as typed ranges; unusable lines go to ``quarantine`` with their reason."""
    parsed = parse_ip_rules(read_table(spark, data_dir, "ip_rule_line"))
    parsed.rejects.write.mode("errorifexists").parquet(quarantine or scratch_dir(spark, "ip_rule_rejects"))
    return parsed.rows


def ip_rules_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP rules without overlaps: every address number has the geography of the narrowest rule that holds it."""
    rules = parse_ip_rules(read_table(spark, data_dir, "ip_rule_line")).rows
    return resolve_overlaps(rules.select("start_ip", "end_ip", "province", "city", "isp"), "start_ip", "end_ip")


def ip_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged address with its number (NULL where the text does not parse)."""
    return read_table(spark, data_dir, "ad_log").select("ip", ipv4_to_long(F.col("ip")).alias("ip_long"))


def _geo_lookup(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    events = spread_if_underpartitioned(read_table(spark, data_dir, "ad_log")).select(
        "sessionid", "dt", "ip", ipv4_to_long(F.col("ip")).alias("ip_long")
    )
    rules = parse_ip_rules(read_table(spark, data_dir, "ip_rule_line")).rows
    return range_join(events, rules, "ip_long", how=how).select(
        "sessionid", "dt", "ip", "ip_long", "start_ip", "end_ip", "province", "city", "isp"
    )


def geo_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with every rule holding its address; unmatched events kept once with NULLs."""
    return _geo_lookup(spark, data_dir, "left")


def geo_lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with every rule holding its address; unmatched events dropped."""
    return _geo_lookup(spark, data_dir, "inner")


def unmatched_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that get no geography, with their event counts.

    Events are first reduced to one row per distinct address text, so the
    range join sees distinct addresses only and a hot address is one row.
    """
    per_ip = (
        read_table(spark, data_dir, "ad_log")
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("ip_long", ipv4_to_long(F.col("ip")))
    )
    rules = parse_ip_rules(read_table(spark, data_dir, "ip_rule_line")).rows.select("start_ip", "end_ip")
    matched = range_join(per_ip, rules, "ip_long", how="left")
    return matched.where(F.col("start_ip").isNull()).select(
        "ip",
        F.when(F.col("ip_long").isNull(), "unparsable").otherwise("no_rule").alias("reason"),
        "events",
    )


# ---------------------------------------------------------------------------
# DuckDB statements computing the same results, used as cross-checks.

# The eleven funnel measures over the columns of a detail row.
FUNNEL_MEASURES_SQL = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS origin_request,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_request,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_request,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND isbid = 1 AND adorderid <> 0) AS bid_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND iswin = 1) AS bid_success_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS ad_display_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND processnode = 1) AS ad_click_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS medium_display_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS medium_click_cnt,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1
           AND adorderid > 20000 THEN winprice / 1000 ELSE 0 END) AS ad_consumption,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1
           AND adorderid > 20000 THEN adpayment / 1000 ELSE 0 END) AS ad_cost"""

# Report columns after the keys, read from a raw funnel ``f``.
REPORT_SELECT_SQL = """origin_request, valid_request, ad_request, bid_cnt, bid_success_cnt,
  bid_success_cnt / bid_cnt AS bid_success_rate, ad_display_cnt, ad_click_cnt,
  ad_click_cnt / ad_display_cnt AS ad_click_rate, ad_consumption, ad_cost"""

PROVINCE_CITY_COUNTS_SQL = f"""WITH {ODS_SQL_CTE}
SELECT provincename, cityname, count(*) AS cnt FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY ALL"""

PROVINCE_CITY_COUNTS_ALL_DAYS_SQL = f"""WITH {ODS_SQL_CTE}
SELECT dt, provincename, cityname, count(*) AS cnt FROM ods GROUP BY ALL"""

AREA_FUNNEL_SQL = f"""WITH {ODS_SQL_CTE}
SELECT provincename, cityname, {FUNNEL_MEASURES_SQL}
FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY provincename, cityname"""

APP_FUNNEL_SQL = f"""WITH {ODS_SQL_CTE}
SELECT appid, appname, {FUNNEL_MEASURES_SQL}
FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY appid, appname"""

AREA_REPORT_SQL = f"""WITH {ODS_SQL_CTE},
f AS (SELECT provincename, cityname, {FUNNEL_MEASURES_SQL}
      FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY provincename, cityname)
SELECT provincename, cityname, {REPORT_SELECT_SQL}
FROM f WHERE bid_cnt <> 0 AND ad_display_cnt <> 0"""

APP_REPORT_SQL = f"""WITH {ODS_SQL_CTE},
f AS (SELECT appid, appname, {FUNNEL_MEASURES_SQL}
      FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY appid, appname)
SELECT appid, appname, {REPORT_SELECT_SQL}
FROM f WHERE bid_cnt <> 0 AND ad_display_cnt <> 0"""

AREA_REPORT_ALL_DAYS_SQL = f"""WITH {ODS_SQL_CTE},
f AS (SELECT dt, provincename, cityname, {FUNNEL_MEASURES_SQL}
      FROM ods GROUP BY dt, provincename, cityname)
SELECT dt, provincename, cityname, {REPORT_SELECT_SQL}
FROM f WHERE bid_cnt <> 0 AND ad_display_cnt <> 0"""

APP_REPORT_ALL_DAYS_SQL = f"""WITH {ODS_SQL_CTE},
f AS (SELECT dt, appid, appname, {FUNNEL_MEASURES_SQL}
      FROM ods GROUP BY dt, appid, appname)
SELECT dt, appid, appname, {REPORT_SELECT_SQL}
FROM f WHERE bid_cnt <> 0 AND ad_display_cnt <> 0"""

TOP_CITIES_PER_PROVINCE_SQL = f"""WITH {ODS_SQL_CTE},
c AS (SELECT provincename, cityname, count(*) AS cnt FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY provincename
                     ORDER BY cnt DESC, cityname ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT provincename, rank, cityname, cnt FROM r WHERE rank <= 3"""

ISP_EVENT_COUNTS_SQL = f"""WITH {ODS_SQL_CTE}
SELECT dt, isp, count(*) AS events FROM ods GROUP BY ALL"""

APP_SPEND_TOP_K_SQL = """WITH s AS (
  SELECT appid, appname,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1
             AND adorderid > 20000 THEN winprice / 1000 ELSE 0 END) AS ad_consumption,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1
             AND adorderid > 20000 THEN adpayment / 1000 ELSE 0 END) AS ad_cost
  FROM ad_log GROUP BY appid, appname)
SELECT CAST(row_number() OVER (ORDER BY ad_consumption DESC, appid ASC NULLS LAST,
                                appname ASC NULLS LAST) AS INTEGER) AS rank,
       appid, appname, ad_consumption, ad_cost
FROM s WHERE ad_consumption IS NOT NULL
ORDER BY rank LIMIT 10"""

HOT_IP_TOP_K_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank,
       ip, count(*) AS events
FROM ad_log WHERE ip IS NOT NULL GROUP BY ip ORDER BY rank LIMIT 10"""

IP_RULES_PARSE_SQL = IP_RULES_SQL

IP_TO_LONG_SQL = f"SELECT ip, {IP_LONG_SQL_EXPR} AS ip_long FROM ad_log"

GEO_LOOKUP_LEFT_SQL = f"""WITH rules AS ({IP_RULES_SQL}),
ev AS (SELECT sessionid, dt, ip, {IP_LONG_SQL_EXPR} AS ip_long FROM ad_log)
SELECT ev.sessionid, ev.dt, ev.ip, ev.ip_long, r.start_ip, r.end_ip, r.province, r.city, r.isp
FROM ev LEFT JOIN rules r ON ev.ip_long BETWEEN r.start_ip AND r.end_ip"""

GEO_LOOKUP_INNER_SQL = f"""WITH rules AS ({IP_RULES_SQL}),
ev AS (SELECT sessionid, dt, ip, {IP_LONG_SQL_EXPR} AS ip_long FROM ad_log)
SELECT ev.sessionid, ev.dt, ev.ip, ev.ip_long, r.start_ip, r.end_ip, r.province, r.city, r.isp
FROM ev JOIN rules r ON ev.ip_long BETWEEN r.start_ip AND r.end_ip"""

UNMATCHED_IP_REPORT_SQL = f"""WITH rules AS ({IP_RULES_SQL}),
p AS (SELECT ip, count(*) AS events, {IP_LONG_SQL_EXPR} AS ip_long FROM ad_log GROUP BY ip)
SELECT ip, CASE WHEN ip_long IS NULL THEN 'unparsable' ELSE 'no_rule' END AS reason, events
FROM p WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE p.ip_long BETWEEN r.start_ip AND r.end_ip)"""
