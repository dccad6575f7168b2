"""Ranges interval by interval, against a brute-force version that looks at every value."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.operators.intervals import interval_of, match_values, resolve_overlaps
from adlens.plans.ad_reports import ip_rules_resolve

RANGES = "lo long, hi long, city string, isp string"


def make_ranges(seed: int, count: int = 60, reach: int = 900) -> list[tuple]:
    """Made-up ranges: nested, touching, equal, inverted and without a bound."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        lo = rng.randrange(reach)
        rows.append((lo, lo + rng.choice([0, 3, 3, 20, 300]), rng.choice(["a", "B", "é", "", None]), rng.choice(["x", "y"])))
    return [*rows, *rows[:5], (50, 40, "a", "x"), (None, 9, "a", "x"), (9, None, "a", "x"), (0, 2000, "wide", "x")]


@pytest.mark.parametrize("per_interval", [10, 1_000_000])
def test_resolved_ranges_equal_brute_force(spark, per_interval):
    rows = make_ranges(4)
    owner = {}
    for value in range(2300):
        holding = [r for r in rows if None not in r[:2] and r[0] <= value <= r[1]]
        if holding:
            owner[value] = min(holding, key=lambda r: (r[1] - r[0], r[0], r[2] is None, (r[2] or "").encode(), r[3]))[2:]
    expected = []
    for value, names in owner.items():
        if expected and expected[-1][1] == value - 1 and expected[-1][2:] == names:
            expected[-1] = (expected[-1][0], value, *names)
        else:
            expected.append((value, value, *names))
    found = resolve_overlaps(spark.createDataFrame(rows, RANGES), "lo", "hi", per_interval)
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("per_interval", [25, 1_000_000])
def test_matches_equal_brute_force(spark, per_interval):
    rows = make_ranges(5)
    values = [*range(0, 2200, 7), None]
    found = match_values(spark.createDataFrame([(v,) for v in values], "v long"), spark.createDataFrame(rows, RANGES), "lo", "hi", per_interval)
    expected = Counter((v, *r) for v in values[:-1] for r in rows if None not in r[:2] and r[0] <= v <= r[1])
    assert Counter(map(tuple, found.collect())) == expected


def test_intervals_by_halving(spark):
    cuts = [-5, 0, 3, 10, 11]
    values = spark.range(-10, 20)
    assert all(r.i == sum(c <= r.id for c in cuts) for r in values.select("id", interval_of(F.col("id"), cuts).alias("i")).collect())


def test_rules_without_overlaps_cover_the_same_numbers(spark, data_root):
    found = sorted(map(tuple, ip_rules_resolve(spark, f"{data_root}/sf0.01").collect()))
    assert all(a[1] < b[0] and (a[1] + 1 < b[0] or a[2:] != b[2:]) for a, b in zip(found, found[1:], strict=False))
    rules = spark.read.parquet(f"{data_root}/sf0.01/ip_rule_line.parquet")
    assert 0.5 * rules.count() < len(found) < 1.1 * rules.count()
