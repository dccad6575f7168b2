"""Traffic statistics and data-quality checks over the raw ad log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ip import is_dotted_quad
from adlens.plans.etl import IP_RULES_SQL
from adlens.operators.overlap import overlapping_pairs
from adlens.operators.visitors import active_users, daily_summaries
from adlens.session import scratch_dir
from adlens.sources.files import read_table
from adlens.sources.parsers import parse_ip_rules

# Size of the HyperLogLog sketches behind the approximate distinct counts:
# 2^14 buckets, a relative standard error near 0.8%, so a 5% error bound is
# about six standard errors away.
HLL_LG_K = 14

_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

INPUT_TABLES = [
    "ad_log", "ip_rule_line", "word_line", "hobby_line", "person", "person_line",
    "postal_area", "word_cnt", "word_cnt_batch", "emp", "dept",
]


def event_day(requestdate: Column) -> Column:
    """The first ten characters of the event time, as text (NULL stays NULL)."""
    return F.substring(requestdate, 1, 10)


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def event_date(requestdate: Column) -> Column:
    """The event day as a DATE when it reads ``yyyy-MM-dd`` as a real date, else NULL."""
    text = event_day(requestdate)
    day = F.try_make_timestamp_ntz(_field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2),
                                   F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_DATE_TEXT), day.cast("date"))


def event_time(requestdate: Column) -> Column:
    """The event time, without time zone, when it is a real ``yyyy-MM-dd HH:mm:ss`` date-time, else NULL.

    Built from its fields, so no session time zone (or its daylight-saving
    gaps) takes part; a second of 60 is not a real time.
    """
    text = requestdate
    second = _field(text, 18, 2)
    stamp = F.try_make_timestamp_ntz(
        _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2), _field(text, 12, 2), _field(text, 15, 2), second
    )
    return F.when(text.rlike(_DATETIME_TEXT) & (second <= 59), stamp)


# The same event time as a DuckDB expression.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN TRY_CAST(requestdate AS TIMESTAMP) END"""


def daily_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per event day: events with a user id (an empty id counts)."""
    log = read_table(spark, data_dir, "ad_log")
    return log.groupBy(event_day(F.col("requestdate")).alias("day")).agg(F.count("userid").alias("pv"))


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique visitors per event day.

    Spark plans the distinct count as a grouping on (day, user) with
    map-side combining, then a count per day, so neither a busy day nor a
    busy user lands whole on one task.
    """
    log = read_table(spark, data_dir, "ad_log")
    return log.groupBy(event_day(F.col("requestdate")).alias("day")).agg(
        F.count_distinct("userid").alias("uv")
    )


def approx_distinct(column: str) -> Column:
    """Estimated number of distinct non-NULL texts, from a mergeable HyperLogLog sketch.

    Sketches pass over empty texts, so every text gets a character in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), HLL_LG_K)).cast("long")


def daily_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique visitors per day from HyperLogLog sketches (about 0.8% relative error).

    Sketches merge, so each task sends one small sketch per day instead of
    its distinct users.
    """
    log = read_table(spark, data_dir, "ad_log")
    return log.groupBy(event_day(F.col("requestdate")).alias("day")).agg(approx_distinct("userid").alias("uv_est"))


def rolling_uv_approx(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Users of each day, and of the 7 and 30 days that end with it, estimated from one stored summary per day.

    The summaries go to ``folder``, by default a new one; the log isn't read again for longer periods.
    """
    folder = folder or scratch_dir(spark, "daily_users")
    log = read_table(spark, data_dir, "ad_log")
    daily_summaries(log, event_date(F.col("requestdate")), "userid").write.mode("errorifexists").parquet(folder)
    return active_users(spark.read.parquet(folder), spans=(1, 7, 30))


def device_uv_by_app_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices (``uuid``) per app from HyperLogLog sketches."""
    log = read_table(spark, data_dir, "ad_log")
    return log.groupBy("appid").agg(approx_distinct("uuid").alias("devices_est"))


def late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: all rows, late rows, rows with unusable times and the largest lag in days."""
    log = read_table(spark, data_dir, "ad_log")
    day = event_date(F.col("requestdate"))
    landing = F.to_date(F.col("dt"), "yyyyMMdd")
    late = day < landing
    return log.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(day.isNull()).alias("bad_time_rows"),
        F.max(F.when(late, F.datediff(landing, day))).cast("int").alias("max_lag_days"),
    )


def validate_raw_log(log: DataFrame) -> DataFrame:
    """The log with a ``problems`` array: ``ip_null``, ``ip_invalid``, ``time_invalid``."""
    ip = F.col("ip")
    ip_problem = F.when(ip.isNull(), "ip_null").when(~is_dotted_quad(ip), "ip_invalid")
    time_problem = F.when(event_time(F.col("requestdate")).isNull(), "time_invalid")
    return log.withColumn("problems", F.filter(F.array(ip_problem, time_problem), lambda p: p.isNotNull()))


def raw_log_validate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Problem counts per landing day and reason.

    The checked log is written once to ``target``, split into ``clean`` and ``quarantine``
    folders by a partition column, so one pass over the raw rows sets the bad
    rows aside (with all their fields) and keeps the clean ones.  The counts
    then read only the quarantine.
    """
    checked = validate_raw_log(read_table(spark, data_dir, "ad_log")).withColumn(
        "status", F.when(F.size("problems") > 0, "quarantine").otherwise("clean")
    )
    target = target or scratch_dir(spark, "raw_log_checked")
    checked.write.partitionBy("status").parquet(target)
    # The schema is given, as a log without bad rows leaves no quarantine folder.
    quarantine = spark.read.schema(checked.schema).parquet(target).where("status = 'quarantine'")
    return (
        quarantine.select("dt", F.explode("problems").alias("reason"))
        .groupBy("dt", "reason")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )


def app_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps logged under two or more distinct names, with all names and their event count.

    Rows are first reduced to (app, name) counts, so the per-app step sees a
    handful of names per app, not its events.
    """
    log = read_table(spark, data_dir, "ad_log").where(F.col("appid").isNotNull())
    per_name = log.groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("events"))
    per_app = per_name.groupBy("appid").agg(
        F.sort_array(F.collect_list("appname")).alias("names"),
        F.sum("events").alias("events"),
    )
    return per_app.where(F.size("names") >= 2).select("appid", "names", F.col("events").cast("long"))


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-hour tumbling window of event time and request mode."""
    log = read_table(spark, data_dir, "ad_log")
    timed = log.select(event_time(F.col("requestdate")).alias("ts"), "requestmode")
    return (
        timed.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour").start.alias("window_start"), "requestmode")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, one row per table."""
    counts = [
        read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in INPUT_TABLES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def rule_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of usable IP rules whose ranges share addresses, with the shared span."""
    rules = parse_ip_rules(read_table(spark, data_dir, "ip_rule_line")).rows
    pairs = overlapping_pairs(rules, "start_ip", "end_ip", ["province", "city", "isp"])
    return pairs.select(
        "start_ip_a", "end_ip_a", "city_a", "start_ip_b", "end_ip_b", "city_b", "overlap_from", "overlap_to"
    )


_DAY_SQL = "substr(requestdate, 1, 10)"

DAILY_PV_SQL = f"SELECT {_DAY_SQL} AS day, count(userid) AS pv FROM ad_log GROUP BY 1"
DAILY_UV_SQL = f"SELECT {_DAY_SQL} AS day, count(DISTINCT userid) AS uv FROM ad_log GROUP BY 1"

LATE_ARRIVAL_COUNTS_SQL = r"""
WITH e AS (
  SELECT dt, strptime(dt, '%Y%m%d')::DATE AS landing,
         CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(requestdate, 1, 10), '%Y-%m-%d')::DATE END AS day
  FROM ad_log)
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE day < landing) AS late_rows,
       count(*) FILTER (WHERE day IS NULL) AS bad_time_rows,
       CAST(max(CASE WHEN day < landing THEN date_diff('day', day, landing) END) AS INTEGER) AS max_lag_days
FROM e GROUP BY dt"""

RAW_LOG_VALIDATE_SQL = r"""
WITH c AS (
  SELECT dt,
    CASE WHEN ip IS NULL THEN 'ip_null'
         WHEN NOT regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              OR list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) > 255
         THEN 'ip_invalid' END AS ip_problem,
    CASE WHEN requestdate IS NULL
              OR NOT regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NULL
         THEN 'time_invalid' END AS time_problem
  FROM ad_log)
SELECT dt, reason, count(*) AS bad_rows FROM (
  SELECT dt, ip_problem AS reason FROM c WHERE ip_problem IS NOT NULL
  UNION ALL SELECT dt, time_problem FROM c WHERE time_problem IS NOT NULL)
GROUP BY dt, reason"""

APP_NAME_CONFLICTS_SQL = """
SELECT appid, list_sort(list_distinct(list(appname))) AS names, count(*) AS events
FROM ad_log WHERE appid IS NOT NULL GROUP BY appid
HAVING count(DISTINCT appname) >= 2"""

HOURLY_REQUEST_COUNTS_SQL = r"""
SELECT date_trunc('hour', t) AS window_start, requestmode, count(*) AS events
FROM (SELECT requestmode,
        CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS t FROM ad_log)
WHERE t IS NOT NULL GROUP BY ALL"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows FROM {name}" for name in INPUT_TABLES
)

RULE_OVERLAP_CHECK_SQL = f"""
WITH r AS ({IP_RULES_SQL})
SELECT a.start_ip AS start_ip_a, a.end_ip AS end_ip_a, a.city AS city_a,
       b.start_ip AS start_ip_b, b.end_ip AS end_ip_b, b.city AS city_b,
       greatest(a.start_ip, b.start_ip) AS overlap_from, least(a.end_ip, b.end_ip) AS overlap_to
FROM r a JOIN r b ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
 AND row(a.start_ip, a.end_ip, a.province, a.city, a.isp) < row(b.start_ip, b.end_ip, b.province, b.city, b.isp)"""
