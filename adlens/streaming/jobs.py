"""Streaming jobs over the ad log and the word lines.

Each ``*_stream`` function builds the streaming aggregate from a stream
DataFrame; the job functions run it over a stored table until everything
available is processed and return the final result.  Each takes a
``state_dir`` for its progress and output: calling it again with the same one
reads only the input that arrived since.  Without one, a run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.funnel import funnel_measures
from adlens.operators.words import word_count
from adlens.plans.etl import ODS_SQL_CTE, log_etl
from adlens.plans.ad_reports import FUNNEL_MEASURES_SQL
from adlens.plans.words import WORD_COUNT_SQL
from adlens.plans.log_stats import event_day, event_time
from adlens.schemas import RAW_LOG_SCHEMA
from adlens.session import scratch_dir
from adlens.sources.files import read_table, table_path
from adlens.streaming.runner import appended_rows, latest_per_key, run_append, run_updates, stream_parquet


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running token counts of a stream of comma-separated lines."""
    return word_count(lines)


def daily_uv_stream(log: DataFrame) -> DataFrame:
    """Running (day, user) pairs of the log, with their event counts.

    A streaming aggregation: each micro-batch is combined per task before
    the shuffle into the state store, so a user with a third of the rows
    sends one partial row per task.  Update mode emits the pairs a batch
    touched; a late row still lands on its own day.
    """
    day = event_day(F.col("requestdate")).alias("day")
    return log.groupBy(day, "userid").agg(F.count(F.lit(1)).alias("events"))


def daily_uv_from_pairs(pairs: DataFrame) -> DataFrame:
    """Exact unique visitors per day from emitted (day, user) pairs (repeats across batches allowed).

    A day seen only without user ids shows 0.
    """
    return pairs.groupBy("day").agg(F.count_distinct("userid").alias("uv"))


def area_funnel_stream(log: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Running area funnel per landing day, province and city.

    Each streamed row is geolocated against the static rule table (a
    stream-static join that broadcasts the binned rules).
    """
    detail = log_etl(log, rule_lines)
    return detail.groupBy("dt", "provincename", "cityname").agg(*funnel_measures())


def _wall_clock_as_utc(ts: Column) -> Column:
    """A TIMESTAMP instant for a zone-less time, reading its wall clock as UTC.

    Watermarks need an instant; reading the wall clock in a fixed zone keeps
    every hour exactly one hour long whatever the session time zone.
    """
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )


def _hour_of(ts: Column) -> Column:
    """The full hour of a zone-less time, itself without a zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_counts_watermarked_stream(log: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Events per closed one-hour window and request mode.

    A window is emitted once the watermark (latest event time seen minus
    ``lateness``) passes its end; rows older than the watermark are dropped.
    Window bounds are reported as zone-less times, like the event times.
    """
    timed = (
        log.select(event_time(F.col("requestdate")).alias("local_ts"), "requestmode")
        .where(F.col("local_ts").isNotNull())
        .withColumn("ts", _wall_clock_as_utc(F.col("local_ts")))
    )
    counts = (
        timed.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 hour"), "requestmode")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(_hour_of(F.col("local_ts"))).alias("window_start"),
        )
    )
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "requestmode",
        "events",
    )


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = T.StructType([*RAW_LOG_SCHEMA, T.StructField("dt", T.StringType())])
    return stream_parquet(spark, table_path(data_dir, "ad_log"), schema)


def _folders(spark: SparkSession, purpose: str, state_dir: str | None) -> tuple[str, str]:
    """Where a job keeps its output and its progress."""
    state = (state_dir or scratch_dir(spark, purpose)).rstrip("/")
    return f"{state}/output", f"{state}/progress"


def stream_word_count(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Token counts after streaming all word lines."""
    output, progress = _folders(spark, "stream_word_count", state_dir)
    lines = stream_parquet(spark, table_path(data_dir, "word_line"), T.StructType([T.StructField("line", T.StringType())]))
    run_updates(word_count_stream(lines), output, progress)
    return latest_per_key(spark, output, ["word"])


def stream_daily_uv(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Unique visitors per day after streaming the whole log."""
    output, progress = _folders(spark, "stream_daily_uv", state_dir)
    run_updates(daily_uv_stream(_log_stream(spark, data_dir)), output, progress)
    return daily_uv_from_pairs(appended_rows(spark, output))


def stream_area_funnel(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Area funnel per day after streaming the whole log."""
    output, progress = _folders(spark, "stream_area_funnel", state_dir)
    stream = area_funnel_stream(_log_stream(spark, data_dir), read_table(spark, data_dir, "ip_rule_line"))
    run_updates(stream, output, progress)
    return latest_per_key(spark, output, ["dt", "provincename", "cityname"])


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Closed hourly windows emitted while streaming the whole log."""
    output, progress = _folders(spark, "stream_hourly_counts", state_dir)
    run_append(hourly_counts_watermarked_stream(_log_stream(spark, data_dir)), output, progress)
    return appended_rows(spark, output)


STREAM_DAILY_UV_SQL = "SELECT substr(requestdate, 1, 10) AS day, count(DISTINCT userid) AS uv FROM ad_log GROUP BY 1"

STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAM_AREA_FUNNEL_SQL = f"""WITH {ODS_SQL_CTE}
SELECT dt, provincename, cityname, {FUNNEL_MEASURES_SQL}
FROM ods GROUP BY dt, provincename, cityname"""
