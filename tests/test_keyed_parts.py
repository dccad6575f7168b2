"""Keyed tables by partitions: results equal a dictionary's, and only what a change concerns is read or written."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import keyed_parts as keyed
from adlens.session import scratch_database, scratch_dir

BATCH = "seq long, word string, cnt int"


@pytest.fixture()
def name(spark):
    name = f"{scratch_database(spark, 'keyed_parts')}.counts"
    keyed.publish(spark, name, spark.createDataFrame([(f"w{i}", i) for i in range(300)] + [("none", None)], "word string, cnt int"), ["word"], parts=16)
    return name


def content(spark, name) -> dict:
    rows = spark.table(name).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: r.cnt for r in rows}


def files(spark, name) -> dict[int, set[str]]:
    """Data files of each partition."""
    found = spark.table(keyed.stored(spark, name).rows).select(keyed.PART, F.input_file_name().alias("file")).distinct()
    parts: dict[int, set[str]] = {}
    for part, file in found.collect():
        parts.setdefault(part, set()).add(file)
    return parts


def _checkpoints(spark) -> str:
    """The folder of this session's checkpoints."""
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def tables_beside(spark, name) -> list[str]:
    """Tables and views of the keyed table's database; the listing also has the session's temporary views, which lie in none."""
    return [t.name for t in spark.catalog.listTables(name.split(".")[0]) if not t.isTemporary]


def part_of(spark, name, word) -> int:
    return spark.table(keyed.stored(spark, name).rows).where(F.col("word") == word).first()[keyed.PART]


def test_random_changes_equal_a_dictionary(spark, name):
    rng, expected, seq = random.Random(2), content(spark, name), 0
    for step in ("update", "insert", "upsert", "update", "compact", "update", "upsert", "insert"):
        rows = []
        for _ in range(30):
            seq += 1
            rows.append((seq, rng.choice([None, "none", *(f"w{rng.randrange(330)}" for _ in range(9))]), rng.choice([None, rng.randrange(99)])))
        batch = spark.createDataFrame(rows, BATCH)
        for _ in range(2):  # applying the same batch again changes nothing
            if step == "compact":
                keyed.compact(spark, name)
            else:
                {"update": keyed.update_existing, "insert": keyed.insert_new, "upsert": keyed.upsert}[step](spark, name, batch, "seq")
        before = set(expected)
        for _, word, cnt in rows:
            if word and step != "compact" and (step == "upsert" or (word in before) == (step == "update")):
                if step == "insert":
                    expected.setdefault(word, cnt)
                else:
                    expected[word] = cnt
        assert content(spark, name) == expected, step


def test_upsert_rewrites_only_the_partitions_it_touches(spark, name):
    before, part = files(spark, name), part_of(spark, name, "w7")
    keyed.upsert(spark, name, spark.createDataFrame([(1, "w7", -7)], BATCH), "seq")
    after = files(spark, name)
    assert {p for p in before if before[p] != after[p]} == {part}
    assert content(spark, name)["w7"] == -7


def test_later_rows_are_appended_without_rewriting_stored_ones(spark, name):
    before, held = files(spark, name), content(spark, name)
    kept = {f.name for f in os.scandir(_checkpoints(spark))}
    batch = spark.createDataFrame([("w7", 999), ("w8", 1), ("none", 0), ("new", None), ("new", 5), (None, 1)], "word string, cnt int")
    for added in (3, 0):  # applying the same batch again changes nothing
        changes = spark.table(keyed.stored(spark, name).changes).count()
        stored_rows = spark.table(keyed.stored(spark, name).rows).count()
        keyed.upsert_later(spark, name, batch, ["word"], {"cnt": F.col("cnt")})
        assert content(spark, name) == held | {"w7": 999, "none": 0, "new": 5}
        table = keyed.stored(spark, name)
        assert spark.table(table.changes).count() + spark.table(table.rows).count() == changes + stored_rows + added
    assert all(before[part] <= now for part, now in files(spark, name).items() if part in before)
    assert {f.name for f in os.scandir(_checkpoints(spark))} == kept and len(tables_beside(spark, name)) == 4


def test_only_rows_of_known_keys_are_merged_with_their_changes(spark, name):
    keyed.upsert_later(spark, name, spark.createDataFrame([("w7", 999), ("w8", 998)], "word string, cnt int"), ["word"], {"cnt": F.col("cnt")})
    table = keyed.stored(spark, name)
    known = spark.createDataFrame([(w, part_of(spark, name, w)) for w in ("w7", "w9")], f"word string, {keyed.PART} int")
    current = keyed._current_rows(spark, table, F.broadcast(known))
    assert {r.word: r.cnt for r in current.collect()} == {w: content(spark, name)[w] for w in ("w7", "w9")}
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftOuter") < plan.index("LeftSemi") and plan.count("LeftSemi") == 2


def test_update_writes_no_unchanged_row(spark, name):
    before = files(spark, name)
    keyed.update_existing(spark, name, spark.createDataFrame([(1, "w7", -7), (2, "new", 1)], BATCH), "seq")
    changes = spark.table(keyed.stored(spark, name).changes)
    assert files(spark, name) == before and [(r.word, r.cnt) for r in changes.collect()] == [("w7", -7)]
    current = content(spark, name)
    keyed.compact(spark, name)
    assert content(spark, name) == current and current["w7"] == -7 and spark.table(keyed.stored(spark, name).changes).count() == 0


def test_insert_reads_no_partition_that_cannot_hold_its_keys(spark, name):
    table = keyed.stored(spark, name)
    placed = lambda words: keyed._placed(spark.createDataFrame([(w,) for w in words], "word string"), ["word"], table.parts, 1)
    assert keyed.candidate_parts(spark, table, placed(f"new{i}" for i in range(40))) == []
    words = [f"w{i}" for i in range(300)]
    assert set(keyed.candidate_parts(spark, table, placed(words))) == set(files(spark, name))
    assert keyed.candidate_parts(spark, table, placed(["new1", "w7"])) == [part_of(spark, name, "w7")]


@pytest.mark.parametrize("broken", ["saveAsTable", "sql"])
def test_a_failed_replacement_leaves_the_old_contents(spark, name, monkeypatch, broken):
    before = content(spark, name)
    new = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "word string, cnt int")
    owner = type(new.write) if broken == "saveAsTable" else type(spark)
    true = getattr(owner, broken)

    def fail(self, text, *args, **more):
        if text.endswith("_keys") or text.startswith("CREATE OR REPLACE VIEW"):
            raise OSError("made up for the test")
        return true(self, text, *args, **more)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made up"):
        patched.setattr(owner, broken, fail)
        keyed.replace_contents(spark, name, new, ["word"])
    assert content(spark, name) == before
    quarantine = scratch_dir(spark, "rejects")
    keyed.replace_contents(spark, name, new, ["word"], quarantine=quarantine)
    assert content(spark, name) == {"a": 1} and spark.read.parquet(quarantine).count() == 3
    keyed.drop_former_versions(spark, name)
    assert content(spark, name) == {"a": 1}
    assert len(tables_beside(spark, name)) == 4  # the view and its three tables


def test_small_cases(spark):
    """NULL values win when they are the latest, the first of repeated new keys is inserted, and keys keep their case."""
    rows = [(1, "b", 20), (2, "x", 100), (3, "x", 101), (4, "b", None), (5, None, 9), (6, "B", 3)]
    expected = {
        keyed.insert_new: {"a": 1, "b": 2, "c": None, "x": 100, "B": 3},
        keyed.update_existing: {"a": 1, "b": None, "c": None},
        keyed.upsert: {"a": 1, "b": None, "c": None, "x": 101, "B": 3},
    }
    for change, after in expected.items():
        name = f"{scratch_database(spark, 'small')}.t"
        keyed.replace_contents(spark, name, spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "word string, cnt int"), ["word"])
        change(spark, name, spark.createDataFrame(rows, BATCH), "seq")
        assert content(spark, name) == after
        # New contents may be derived from the table itself.
        keyed.replace_contents(spark, name, spark.table(name), ["word"], required=["cnt"])
        assert content(spark, name) == {k: v for k, v in after.items() if v is not None}
