"""Log ETL: geolocate raw ad-serving events into detail (ODS) rows.

Each raw event gets the province, city and ISP of every IP rule whose
inclusive range holds its address number.  Events that match no rule, or
whose address does not parse, are kept with NULL geography; an event inside
two overlapping ranges yields two detail rows.  Nothing is filtered and the
address number itself is not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ip import ipv4_to_long
from adlens.operators.lookup import one_row_per_key
from adlens.operators.partitioning import spread_if_underpartitioned
from adlens.operators.range_join import range_join
from adlens.schemas import ODS_COLUMNS
from adlens.sources.files import read_table
from adlens.sources.parsers import parse_ip_rules

DEFAULT_BATCH_DATE = "20260301"


def geo_rules(rule_lines: DataFrame) -> DataFrame:
    """Usable IP rules with the detail table's geography column names."""
    rules = parse_ip_rules(rule_lines).rows
    return rules.select(
        "start_ip",
        "end_ip",
        F.col("province").alias("provincename"),
        F.col("city").alias("cityname"),
        "isp",
    )


def log_etl(raw_log: DataFrame, rule_lines: DataFrame, how: str = "left", spread: bool = True) -> DataFrame:
    """Detail rows in table column order, followed by ``dt`` when the log carries it.

    ``how`` decides what happens to events that match no rule: ``'left'``
    keeps them with NULL geography, ``'inner'`` drops them, and ``'strict'``
    fails the job on the first one, for tables that require geography.
    ``spread=False`` keeps the partitions of a log that was already dealt out.
    """
    if how not in ("left", "inner", "strict"):
        raise ValueError(f"how must be 'left', 'inner' or 'strict', not {how!r}")
    events = (spread_if_underpartitioned(raw_log) if spread else raw_log).withColumn("__ip_long", ipv4_to_long(F.col("ip")))
    joined = range_join(events, geo_rules(rule_lines), "__ip_long", how="inner" if how == "inner" else "left")
    if how == "strict":
        unmatched = F.raise_error(F.concat(F.lit("no IP rule holds address: "), F.coalesce(F.col("ip"), F.lit("NULL"))))
        joined = joined.withColumn(
            "provincename", F.when(F.col("start_ip").isNull(), unmatched.cast("string")).otherwise(F.col("provincename"))
        )
    extra = ["dt"] if "dt" in raw_log.columns else []
    return joined.select(*ODS_COLUMNS, *extra)


def read_day(spark: SparkSession, data_dir: str, batch_date: str | None) -> DataFrame:
    """The raw log, restricted to one landing day when ``batch_date`` is given.

    The day filter is pushed into the Parquet scan.
    """
    raw = read_table(spark, data_dir, "ad_log")
    if batch_date is not None:
        raw = raw.where(F.col("dt") == batch_date)
    return raw


def detail_rows(spark: SparkSession, data_dir: str, batch_date: str | None = DEFAULT_BATCH_DATE) -> DataFrame:
    """Detail rows for one landing day (or every day when ``batch_date`` is None)."""
    return log_etl(read_day(spark, data_dir, batch_date), read_table(spark, data_dir, "ip_rule_line"))


# DuckDB statements used to cross-check the jobs.  Usable rules from the rule lines.
IP_RULES_SQL = r"""
SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
       f[7] AS province, f[8] AS city, f[10] AS isp
FROM (SELECT string_split(line, '|') AS f FROM ip_rule_line)
WHERE len(f) >= 10
  AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT)
"""

# Address number of the ``ip`` column.
IP_LONG_SQL_EXPR = r"""CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*')
  THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)),
                   lambda a, b: (a * 256) | b) END"""

# Every detail row of every day, as the CTE ``ods``.
ODS_SQL_CTE = f"""
rules AS ({IP_RULES_SQL}),
ev AS (SELECT *, {IP_LONG_SQL_EXPR} AS ip_long FROM ad_log),
ods AS (
  SELECT ev.*, r.province AS provincename, r.city AS cityname, r.isp AS isp
  FROM ev LEFT JOIN rules r ON ev.ip_long BETWEEN r.start_ip AND r.end_ip
)"""


# Leading columns of the ordering that picks the surviving event of an
# address: the latest event time, then session id and geography.
ADDRESS_SURVIVOR_ORDER = ["requestdate", "sessionid", "provincename", "cityname", "isp"]


def one_event_per_address(detail: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Detail rows reduced to one per address, the largest by ``order`` surviving.

    This is the detail table keyed on ``ip`` alone; rows without an address
    cannot be keyed and are dropped.  The remaining columns extend ``order``,
    so the survivor never depends on the order rows arrive in.  The reduction
    is a ``max_by`` aggregation, so an address carrying a tenth of all events
    is combined per partition before the shuffle.
    """
    lead = list(order or ADDRESS_SURVIVOR_ORDER)
    by = lead + [c for c in detail.columns if c not in lead and c != "ip"]
    keyed = detail.where(F.col("ip").isNotNull())
    return one_row_per_key(keyed, ["ip"], by, largest=True)


def ods_one_per_address(spark: SparkSession, data_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """One day's detail rows keyed on the address: the latest event of each address."""
    return one_event_per_address(detail_rows(spark, data_dir, batch_date))


ODS_ONE_PER_ADDRESS_SQL = f"""WITH {ODS_SQL_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY {", ".join(
      f"{c} DESC NULLS LAST" for c in ADDRESS_SURVIVOR_ORDER
      + [c for c in ODS_COLUMNS + ["dt"] if c not in ADDRESS_SURVIVOR_ORDER and c != "ip"])}) AS rn
  FROM ods WHERE dt = '{DEFAULT_BATCH_DATE}' AND ip IS NOT NULL)
SELECT {", ".join(ODS_COLUMNS)}, dt FROM ranked WHERE rn = 1"""
