"""Funnel measures and the report's group filter on hand-built detail rows."""

from __future__ import annotations

from adlens.operators.funnel import funnel, funnel_report

COLS = ("g string, requestmode long, processnode long, iseffective long, isbilling long, isbid long, "
        "iswin long, adplatformproviderid long, adorderid long, winprice double, adpayment double")


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_paid_spend_thresholds(spark):
    rows = [
        # provider 99999 is not paid; 100000 is
        ("a", 2, 1, 1, 1, 1, 1, 99999, 30000, 5000.0, 6000.0),
        ("a", 2, 1, 1, 1, 1, 1, 100000, 30000, 5000.0, 6000.0),
        # order 0 is no bid; order 20000 adds no spend; 20001 does
        ("a", 1, 3, 1, 1, 1, 1, 100000, 0, 1000.0, 1000.0),
        ("a", 1, 3, 1, 1, 1, 1, 100000, 20000, 1000.0, 1000.0),
        ("a", 1, 3, 1, 1, 1, 1, 100000, 20001, 2000.0, 3000.0),
        # NULL flag adds nothing
        ("a", 3, 1, None, 1, 1, 1, 100000, 20001, 9000.0, 9000.0),
    ]
    r = funnel(_rows(spark, rows), ["g"]).collect()[0].asDict()
    assert (r["origin_request"], r["valid_request"], r["ad_request"]) == (3, 3, 3)
    assert r["bid_cnt"] == 3  # paid rows with a non-zero order
    assert r["bid_success_cnt"] == 4
    assert r["ad_display_cnt"] == 2 and r["ad_click_cnt"] == 1
    assert r["medium_display_cnt"] == 2 and r["medium_click_cnt"] == 0
    assert r["ad_consumption"] == 5.0 + 2.0
    assert r["ad_cost"] == 6.0 + 3.0


def test_null_prices_and_report_filter(spark):
    rows = [
        # group n: every row qualifies for spend with NULL prices -> NULL sum
        ("n", 2, 1, 1, 1, 1, 1, 100000, 30000, None, None),
        # group z: no displays -> dropped from the report
        ("z", 1, 1, 1, 1, 1, 1, 100000, 30000, 1.0, 1.0),
        # group w: two wins, one bid, one display -> bid_success_rate 2.0
        ("w", 2, 1, 1, 1, 1, 1, 100000, 30000, 1.0, 1.0),
        ("w", 1, 1, 1, 1, 0, 1, 100000, 30000, 1.0, 1.0),
    ]
    raw = funnel(_rows(spark, rows), ["g"])
    by_group = {r["g"]: r for r in raw.collect()}
    assert by_group["n"]["ad_consumption"] is None and by_group["n"]["ad_cost"] is None
    report = {r["g"]: r for r in funnel_report(raw, ["g"]).collect()}
    assert set(report) == {"n", "w"}
    assert report["w"]["bid_success_rate"] == 2.0
    assert report["w"]["ad_click_rate"] == 0.0
    assert "medium_display_cnt" not in funnel_report(raw, ["g"]).columns
