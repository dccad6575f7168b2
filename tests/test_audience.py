"""Identity groups against a plain union-find, and small cases of visits and as-of lookups."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adlens.operators.asof import latest_before
from adlens.operators.keyed_parts import upsert_later
from adlens.operators.sessions import sessions
from adlens.plans.audience import identity_groups
from adlens.session import scratch_database
from pyspark.sql import functions as F
from tests.oracle import duckdb_rows


def _groups(pairs):
    parent = {}

    def find(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for device, user in pairs:
        found = [find((kind, text)) for kind, text in (("device", device), ("user", user)) if text]
        if len(found) == 2:
            parent[max(found)] = min(found)
    roots = {node: find(node) for node in parent}
    sizes = Counter(roots.values())
    return {node: (root[1], sizes[root]) for node, root in roots.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_identity_groups_of_stored_logs(spark, data_root, dataset):
    _, pairs = duckdb_rows("SELECT DISTINCT uuid, userid FROM ad_log", f"{data_root}/{dataset}")
    got = {(r.kind, r.id): (r.group_id, r.group_size) for r in identity_groups(spark, f"{data_root}/{dataset}").collect()}
    assert got == _groups(pairs)


def test_identity_groups_of_chains_and_loners(spark, tmp_path):
    # made-up ids for the test
    chain = [(f"dev{i // 2:03d}", f"user{(i + 1) // 2:03d}") for i in range(80)]
    pairs = [*chain, ("same", "same"), ("", "alone"), ("lonely", None), (None, None), ("", ""), ("same", "same")]
    spark.createDataFrame(pairs, "uuid string, userid string").write.parquet(f"{tmp_path}/ad_log.parquet")
    rows = identity_groups(spark, str(tmp_path)).collect()
    assert len(rows) == len({(r.kind, r.id) for r in rows})
    assert {(r.kind, r.id): (r.group_id, r.group_size) for r in rows} == _groups(pairs)


def test_visits_cross_midnight_and_keep_the_exact_gap(spark):
    start = dt.datetime(2026, 3, 1, 23, 20)
    minutes = [0, 30, 60, 60, 91, 2000]
    events = spark.createDataFrame([("a", start + dt.timedelta(minutes=m)) for m in minutes], "who string, at timestamp_ntz")
    found = sessions(events, "who", "at").orderBy("session_start").collect()
    assert [((r.session_start - start).seconds // 60, r.events) for r in found][:2] == [(0, 4), (91, 1)]
    assert [r.events for r in found] == [4, 1, 1]


def test_latest_mark_is_carried_over_days(spark):
    day = dt.datetime(2026, 3, 1, 12)
    events = [("a", day), ("a", day + dt.timedelta(days=5)), ("a", day - dt.timedelta(days=1)), ("b", day), (None, day), ("a", None)]
    marks = [("a", day), ("a", day), ("a", day + dt.timedelta(seconds=1)), (None, day), ("b", None)]
    schema = "k string, t timestamp_ntz"
    found = latest_before(spark.createDataFrame(events, schema), spark.createDataFrame(marks, schema), ["k"], "t", "m").collect()
    want = {("a", day): day, ("a", day + dt.timedelta(days=5)): day + dt.timedelta(seconds=1)}
    assert Counter(map(tuple, found)) == Counter((*event, want.get(event)) for event in events)


def test_only_later_rows_replace_stored_ones(spark):
    days = [[("a", 2, "x"), ("b", 1, "x"), (None, 9, "x")], [("a", 1, "y"), ("b", 3, "y"), ("c", None, "y")], [("a", 2, "z")]]
    tables = []
    for order in (days, days[::-1], [*days, days[0]]):
        name = f"{scratch_database(spark, 'later')}.t"
        for day in order:
            upsert_later(spark, name, spark.createDataFrame(day, "k string, at int, v string"), ["k"], {"at": F.col("at")})
        tables.append(sorted(map(tuple, spark.table(name).collect())))
    assert tables == [[("a", 2, "z"), ("b", 3, "y"), ("c", None, "y")]] * 3
