"""Bucketed keyed tables: creation with rejects, layout and renaming."""

from __future__ import annotations

import uuid

import pytest

from adlens.operators import keyed
from adlens.session import scratch_dir


@pytest.fixture()
def table(spark):
    db = f"keyed_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    name = f"{db}.t"
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), (None, 5), ("d", 7), ("d", 8)], "word string, cnt int")
    quarantine = scratch_dir(spark, "keyed_rejects")
    keyed.create_keyed_table(name, rows, ["word"], quarantine)
    got = sorted(((r["word"] or ""), r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert got == [("", "null_key"), ("d", "duplicate_key"), ("d", "duplicate_key")]
    return name


def _content(spark, name):
    return dict((r["word"], r["cnt"]) for r in spark.table(name).collect())


def test_create_is_bucketed(spark, table):
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert detail.get("Num Buckets") == "3"
    assert _content(spark, table) == {"a": 1, "b": 2, "c": None}


def test_rename(spark, table):
    keyed.rename_table(spark, table, table + "_new")
    assert not spark.catalog.tableExists(table)
    assert _content(spark, table + "_new") == {"a": 1, "b": 2, "c": None}
