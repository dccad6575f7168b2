"""Ad funnel measures: requests, bids, wins, displays, clicks and spend per group.

All eleven measures come from one ``groupBy().agg()`` pass, so the partial
aggregation runs before the shuffle and each group's rows are reduced on the
map side; a hot group costs no more than a cold one.  A condition that is
false or NULL adds nothing.

*billable* is ``iseffective = 1 and isbilling = 1``; *paid* is billable with
``adplatformproviderid >= 100000``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schemas import FUNNEL_MEASURES, REPORT_MEASURES


def _c(name: str) -> Column:
    return F.col(name)


def _billable() -> Column:
    return (_c("iseffective") == 1) & (_c("isbilling") == 1)


def _paid() -> Column:
    return _billable() & (_c("adplatformproviderid") >= 100000)


def spend_measures() -> list[Column]:
    """``ad_consumption`` and ``ad_cost``: winning paid spend on orders above 20000, in currency units.

    Rows outside the condition add 0 and NULL prices are skipped, so a sum is
    NULL only when every row qualifies with a NULL price.
    """
    spend = _paid() & (_c("iswin") == 1) & (_c("adorderid") > 20000)
    return [
        F.sum(F.when(spend, _c("winprice") / 1000).otherwise(F.lit(0.0))).alias("ad_consumption"),
        F.sum(F.when(spend, _c("adpayment") / 1000).otherwise(F.lit(0.0))).alias("ad_cost"),
    ]


def funnel_measures() -> list[Column]:
    """The eleven aggregate columns of the raw funnel, in output order."""
    rm, pn = _c("requestmode"), _c("processnode")
    billable, paid = _billable(), _paid()
    return [
        F.count_if((rm == 1) & (pn >= 1)).alias("origin_request"),
        F.count_if((rm == 1) & (pn >= 2)).alias("valid_request"),
        F.count_if((rm == 1) & (pn == 3)).alias("ad_request"),
        F.count_if(paid & (_c("isbid") == 1) & (_c("adorderid") != 0)).alias("bid_cnt"),
        F.count_if(paid & (_c("iswin") == 1)).alias("bid_success_cnt"),
        F.count_if((rm == 2) & (_c("iseffective") == 1)).alias("ad_display_cnt"),
        F.count_if((rm == 3) & (pn == 1)).alias("ad_click_cnt"),
        F.count_if((rm == 2) & billable).alias("medium_display_cnt"),
        F.count_if((rm == 3) & billable).alias("medium_click_cnt"),
        *spend_measures(),
    ]


def funnel(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raw funnel: one row per key group (NULL keys form groups), every group kept."""
    return detail.groupBy(*keys).agg(*funnel_measures())


def funnel_report(raw_funnel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report view of a raw funnel.

    Groups without bids or without displays are dropped, the two rates are
    added as unrounded fractions (they can exceed 1), and the medium counts
    are left out.
    """
    kept = raw_funnel.where((_c("bid_cnt") != 0) & (_c("ad_display_cnt") != 0))
    rates = {
        "bid_success_rate": F.try_divide(_c("bid_success_cnt").cast("double"), _c("bid_cnt")),
        "ad_click_rate": F.try_divide(_c("ad_click_cnt").cast("double"), _c("ad_display_cnt")),
    }
    return kept.select(*keys, *[rates[m].alias(m) if m in rates else _c(m) for m in REPORT_MEASURES])


def rollup_funnel(fine: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raw funnel at coarser ``keys`` from a raw funnel computed at a finer grain.

    Counts add up exactly.  A spend sum is NULL only when all its finer sums
    are NULL, which is when every qualifying row had a NULL price, so the
    result equals ``funnel`` over the original rows.
    """
    return fine.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in FUNNEL_MEASURES])
