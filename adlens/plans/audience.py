"""Who the logged users and devices are and how they behave: visits, return, reach and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.asof import latest_before
from adlens.operators.components import connected
from adlens.operators.sessions import sessions
from adlens.plans.log_stats import EVENT_TIME_SQL, event_time
from adlens.sources.files import read_table


def _timed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id and event time of every event that has both."""
    log = read_table(spark, data_dir, "ad_log")
    return log.select("userid", event_time(F.col("requestdate")).alias("time")).dropna()


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: events with no silence longer than the gap between them."""
    visits = sessions(_timed_users(spark, data_dir), "userid", "time", gap_minutes)
    return visits.select("userid", "session_start", "session_end", "events")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each day, how many are active again each number of days later.

    A user is reduced to the set of days with activity, which is combined per task before the shuffle.
    """
    days = _timed_users(spark, data_dir).groupBy("userid").agg(F.collect_set(F.to_date("time")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    users = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is active on day 0, so the largest count of a cohort is its size.
    size = F.max("users").over(Window.partitionBy("cohort_day"))
    return users.withColumn("retention", F.col("users") / size)


def click_display_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad click with the latest display before it on the same device and app, if there was one."""
    log = read_table(spark, data_dir, "ad_log").withColumn("click_time", event_time(F.col("requestdate")))
    clicks = log.where("requestmode = 3 AND processnode = 1").select("sessionid", "uuid", "appid", "click_time")
    displays = log.where("requestmode = 2 AND iseffective = 1")
    matched = latest_before(clicks, displays, ["uuid", "appid"], "click_time", "display_time")
    wait = (F.col("click_time") - F.col("display_time")).cast("interval second").cast("long")
    return matched.withColumn("wait_seconds", wait)


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that two apps share, and their part of the devices of either app.

    Devices with the same set of apps are counted together before pairs are formed, so the work grows
    with the different sets, not with the devices.
    """
    log = read_table(spark, data_dir, "ad_log").select("uuid", "appid").dropna()
    devices = log.groupBy("uuid").agg(F.array_sort(F.collect_set("appid")).alias("apps"))
    sets = devices.groupBy("apps").agg(F.count(F.lit(1)).alias("devices"))
    first = sets.select("devices", "apps", F.posexplode("apps").alias("at", "app_a"))
    later = F.slice("apps", F.col("at") + 2, F.size("apps"))
    pairs = first.select("app_a", F.explode(later).alias("app_b"), "devices")
    shared = pairs.groupBy("app_a", "app_b").agg(F.sum("devices").alias("shared_devices"))
    reach = first.groupBy("app_a").agg(F.sum("devices").alias("reach_a"))
    both = shared.join(reach, "app_a").join(reach.toDF("app_b", "reach_b"), "app_b")
    either = F.col("reach_a") + F.col("reach_b") - F.col("shared_devices")
    return both.select("app_a", "app_b", "shared_devices", (F.col("shared_devices") / either).alias("overlap"))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and devices that shared events connect, directly or through others.

    A letter before each id tells devices (d) from users (u) and sorts devices first, so the smallest
    member of a group is its smallest device if it has one.
    """
    log = read_table(spark, data_dir, "ad_log")
    ids = log.select(
        F.when(F.col("uuid") != "", F.concat(F.lit("d"), "uuid")).alias("device"),
        F.when(F.col("userid") != "", F.concat(F.lit("u"), "userid")).alias("user"),
    ).distinct()
    members = ids.select(F.explode(F.array("device", "user")).alias("node")).dropna().distinct()
    rooted = members.join(connected(ids.dropna(), "device", "user"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    sizes = rooted.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    kind = F.when(F.col("node").startswith("d"), "device").otherwise("user")
    return rooted.join(sizes, "root").select(
        kind.alias("kind"), F.expr("substring(node, 2)").alias("id"), F.expr("substring(root, 2)").alias("group_id"), "group_size"
    )


# DuckDB statements used to cross-check the jobs.
_TIMED_USERS_SQL = f"SELECT userid, t FROM (SELECT userid, {EVENT_TIME_SQL} AS t FROM ad_log) WHERE userid IS NOT NULL AND t IS NOT NULL"

USER_SESSIONS_SQL = f"""WITH e AS ({_TIMED_USERS_SQL}),
o AS (SELECT *, CASE WHEN t > lag(t) OVER (PARTITION BY userid ORDER BY t) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM e),
n AS (SELECT *, sum(opens) OVER (PARTITION BY userid ORDER BY t) AS s FROM o)
SELECT userid, min(t) AS session_start, max(t) AS session_end, count(*) AS events FROM n GROUP BY userid, s"""

USER_RETENTION_SQL = f"""WITH e AS (SELECT DISTINCT userid, CAST(t AS DATE) AS d FROM ({_TIMED_USERS_SQL})),
c AS (SELECT userid, min(d) AS cohort_day FROM e GROUP BY userid),
s AS (SELECT cohort_day, count(*) AS n FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(d - cohort_day AS INTEGER) AS day_number, count(*) AS users, count(*) / any_value(n) AS retention
FROM e JOIN c USING (userid) JOIN s USING (cohort_day) GROUP BY 1, 2"""

CLICK_DISPLAY_MATCH_SQL = f"""WITH l AS (SELECT *, {EVENT_TIME_SQL} AS t FROM ad_log),
d AS (SELECT DISTINCT uuid, appid, t FROM l WHERE requestmode = 2 AND iseffective = 1 AND t IS NOT NULL),
c AS (SELECT sessionid, uuid, appid, t FROM l WHERE requestmode = 3 AND processnode = 1)
SELECT c.sessionid, c.uuid, c.appid, c.t AS click_time, d.t AS display_time, date_diff('second', d.t, c.t) AS wait_seconds
FROM c ASOF LEFT JOIN d ON c.uuid = d.uuid AND c.appid = d.appid AND c.t >= d.t"""

APP_AUDIENCE_OVERLAP_SQL = """WITH a AS (SELECT DISTINCT appid, uuid FROM ad_log WHERE appid IS NOT NULL AND uuid IS NOT NULL),
n AS (SELECT appid, count(*) AS reach FROM a GROUP BY appid),
p AS (SELECT x.appid AS app_a, y.appid AS app_b, count(*) AS shared_devices
      FROM a x JOIN a y ON x.uuid = y.uuid AND x.appid < y.appid GROUP BY 1, 2)
SELECT app_a, app_b, shared_devices, shared_devices / (m.reach + n.reach - shared_devices) AS overlap
FROM p JOIN n ON n.appid = app_a JOIN n m ON m.appid = app_b"""
