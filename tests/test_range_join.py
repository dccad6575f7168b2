"""The binned range join against a brute-force comparison of every point with every range."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.range_join import expand_to_bins, range_join


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _brute(points, ranges, how):
    out = []
    for pid, p in points:
        hits = [r for r in ranges if p is not None and r[1] is not None and r[2] is not None
                and r[1] <= r[2] and r[1] <= p <= r[2]]
        out += [(pid, p, *r) for r in hits]
        if how == "left" and not hits:
            out.append((pid, p, None, None, None))
    return Counter(out)


def _run(spark, points, ranges, how, **kw):
    pdf = spark.createDataFrame(points, "pid long, p long")
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    joined = range_join(pdf, rdf, "p", start="lo", end="hi", how=how, **kw)
    return joined, Counter(tuple(r) for r in joined.select("pid", "p", "rid", "lo", "hi").collect())


def test_edges_overlaps_and_misses(spark):
    ranges = [(1, 0, 65535), (2, 65536, 65536), (3, 100, 70000), (4, 10, 5), (5, None, 9), (6, 200000, 300000)]
    points = [(1, 0), (2, 65535), (3, 65536), (4, 150), (5, 7), (6, None), (7, 100000), (8, 300000), (9, 300001)]
    for how in ("left", "inner"):
        _, got = _run(spark, points, ranges, how)
        assert got == _brute(points, ranges, how)


def test_plan_has_no_nested_loop(spark):
    joined, _ = _run(spark, [(1, 5)], [(1, 0, 10)], "left")
    plan = _plan(joined)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_shuffle_fallback_gives_same_rows(spark):
    ranges = [(1, 0, 200000), (2, 150000, 150010), (3, 9, 9)]
    points = [(1, 9), (2, 150005), (3, 199999), (4, 500000)]
    joined, got = _run(spark, points, ranges, "left", max_broadcast_rows=0)
    assert got == _brute(points, ranges, "left")
    plan = _plan(joined)
    assert "BroadcastHashJoin" not in plan


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 400000), st.integers(0, 150000)), min_size=1, max_size=12),
    st.lists(st.one_of(st.none(), st.integers(0, 600000)), min_size=1, max_size=15),
)
def test_matches_brute_force(spark, spans, values):
    ranges = [(i, lo, lo + width) for i, (lo, width) in enumerate(spans)]
    points = list(enumerate(values))
    _, got = _run(spark, points, ranges, "left", bin_bits=12)
    assert got == _brute(points, ranges, "left")


def test_hot_point_with_shuffled_fallback(spark):
    # A third of the points share one address; the rule side is forced onto the shuffle path.
    hot = 3_000_000
    points = [(i, hot if i % 3 == 0 else (i * 7919) % 5_000_000) for i in range(3000)]
    ranges = [(1, 2_900_000, 3_100_000), (2, 3_000_000, 3_000_000), (3, 0, 1_000_000), (4, 4_000_000, 4_500_000)]
    _, got = _run(spark, points, ranges, "left", max_broadcast_rows=0)
    assert got == _brute(points, ranges, "left")


def test_very_wide_ranges_beside_narrow_ones(spark):
    ranges = [(1, 0, 9 * 10**18), (2, 0, 2**32 - 1), (3, 256, 511), (4, 2**40, 2**40 + 5), (5, 10**18, 2 * 10**18)]
    points = [(1, 300), (2, 2**32), (3, 2**40 + 5), (4, 9 * 10**18 + 1), (5, None), (6, 15 * 10**17), (7, -1), (8, 300)]
    for how in ("left", "inner"):
        for limit in (0, 1_000_000):
            joined, got = _run(spark, points, ranges, how, max_broadcast_rows=limit)
            assert got == _brute(points, ranges, how)
            assert "NestedLoop" not in _plan(joined)
    assert expand_to_bins(spark.createDataFrame(ranges, "rid long, lo long, hi long"), "lo", "hi").count() < 5 * 1100


def test_no_ranges(spark):
    for how in ("left", "inner"):
        _, got = _run(spark, [(1, 5), (2, None)], [], how)
        assert got == _brute([(1, 5), (2, None)], [], how)
