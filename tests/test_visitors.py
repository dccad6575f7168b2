"""Visitors of longer periods from daily summaries, against exact counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from adlens.operators.visitors import active_users, daily_summaries, merge_summaries
from adlens.plans.log_stats import event_date, rolling_uv_approx


def exact(rows, spans=(1, 7, 30)):
    days = {d for d, _ in rows}
    return {d: [len({u for e, u in rows if u is not None and 0 <= (d - e).days < n}) for n in spans] for d in days}


def assert_close(found, expected):
    assert {r.day for r in found} == set(expected)
    for row in found:
        for estimate, true in zip(row[1:], expected[row.day], strict=True):
            assert abs(estimate - true) <= 0.05 * true, (row, expected[row.day])


def test_periods_of_the_stored_log(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/ad_log.parquet")
    rows = log.select(event_date(F.col("requestdate")), "userid").where(F.col("requestdate").isNotNull()).distinct().collect()
    assert_close(rolling_uv_approx(spark, f"{data_root}/sf0.01").collect(), exact({tuple(r) for r in rows if r[0]}))


def test_gaps_returning_users_and_later_summaries(spark):
    first = date(2026, 2, 20)
    rows = [(first + timedelta(days=d), f"u{(d * 37 + i) % 500}") for d in (0, 1, 6, 7, 29, 30, 90) for i in range(200)]
    rows += [(first + timedelta(days=45), None), (first, ""), (first + timedelta(days=1), "")]
    log = spark.createDataFrame(rows, "day date, who string")
    summaries = lambda part: daily_summaries(part, F.col("day"), "who")
    early, late = (summaries(log.where(c)) for c in ("day <= '2026-02-26'", "day >= '2026-02-26'"))
    stored = merge_summaries(merge_summaries(early, late), late)  # one day, and one batch, come twice
    assert stored.count() == len({d for d, _ in rows})
    assert_close(active_users(stored, (1, 7, 30)).collect(), exact(set(rows)))
