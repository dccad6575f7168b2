"""Large keyed tables: a change reads and writes only what it concerns.

Plain Parquet tables accept neither ``UPDATE`` nor ``MERGE``.  Here a keyed
table is a catalog view over three tables that Spark writes with ordinary
inserts:

- ``rows``, partitioned by a hash of the key.  An upsert rewrites only the
  partitions that hold one of its keys; ``upsert_later``, meant for large
  batches whose keys lie in all partitions, only appends.
- ``changes``, to which an update appends the new values of existing keys.
  The view applies the latest change of each key; ``compact`` later merges
  them into the partitions concerned.
- ``keys``, bitmaps of key hashes for each partition.  A partition whose
  bitmap lacks all incoming keys can't hold them and isn't read.

Every row and change carries the number of the write it comes from, and a
change applies only to an older row.  So a compaction or upsert that breaks
off halfway can simply be repeated: a change left behind does no harm.

Replacing the contents builds three new tables and then points the view at
them, in one catalog operation; until then, readers have the old contents.
A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.keyed import check_keys
from adlens.operators.lookup import broadcast_if_small, measured_size, one_row_per_key
from adlens.session import checkpoint_root, shuffles_removed_at_once

#: Uncompressed bytes that a partition is laid out for.
PART_BYTES = 512 * 1024 * 1024

#: Hash values that the bitmaps of a partition distinguish: one megabyte when all are in use.
HASHES = 1 << 23

PART, CHANGE = "key_part", "change_no"


class Stored(NamedTuple):
    """The tables behind a keyed table, its key, other columns and number of partitions."""

    rows: str
    changes: str
    keys: str
    key: list[str]
    values: list[str]
    parts: int


def _names(columns: Sequence[str], side: str = "") -> str:
    return ", ".join(f"{side}`{c}`" for c in columns)


def stored(spark: SparkSession, name: str) -> Stored:
    """What lies behind the keyed table ``name``."""
    held = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    version, key = held["keyed.version"], held["keyed.key"].split("\n")
    values = [c for c in spark.table(name).columns if c not in key]
    return Stored(f"{version}_rows", f"{version}_changes", f"{version}_keys", key, values, int(held["keyed.parts"]))


def _merged(table: Stored) -> str:
    """SQL for the current rows with their partition and number, the latest newer change of each key applied."""
    if not table.values:
        return f"SELECT {PART}, {CHANGE}, {_names(table.key)} FROM {table.rows}"
    values = ", ".join(f"CASE WHEN c.{CHANGE} IS NULL THEN r.`{v}` ELSE c.latest.`{v}` END AS `{v}`" for v in table.values)
    same = " AND ".join(f"r.`{k}` = c.`{k}`" for k in [PART, *table.key])
    return f"""SELECT r.{PART}, coalesce(c.{CHANGE}, r.{CHANGE}) AS {CHANGE}, {_names(table.key, "r.")}, {values}
        FROM {table.rows} r LEFT JOIN (
          SELECT {PART}, {_names(table.key)}, max({CHANGE}) AS {CHANGE}, max_by(struct({_names(table.values)}), {CHANGE}) AS latest
          FROM {table.changes} GROUP BY {PART}, {_names(table.key)}) c
        ON {same} AND c.{CHANGE} > r.{CHANGE}"""


def _placed(rows: DataFrame, key: Sequence[str], parts: int, change: int) -> DataFrame:
    """Rows with the partition of their key and the number of the write."""
    return rows.withColumns({PART: F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"), CHANGE: F.lit(change).cast("long")})


def _key_hash(key: Sequence[str]) -> Column:
    return F.pmod(F.hash(*key), F.lit(HASHES)).cast("long")


def _bitmaps(placed: DataFrame, key: Sequence[str]) -> DataFrame:
    value = _key_hash(key)
    grouped = placed.groupBy(F.bitmap_bucket_number(value).alias("bucket"), PART)
    return grouped.agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")).select("bucket", "bits", PART)


def publish(spark: SparkSession, name: str, rows: DataFrame, key: Sequence[str], parts: int | None = None) -> None:
    """Store rows, whose keys must be unique and not NULL, as the new contents of ``name``.

    The new contents are complete before readers see any of them.  The number of partitions follows the
    measured size unless it is given.  The former contents stay stored for queries that still read
    them, until ``drop_former_versions``.
    """
    key = list(key)
    if clash := {PART, CHANGE} & set(rows.columns):
        raise ValueError(f"column names that keyed tables use themselves: {sorted(clash)}")
    parts = parts or 1 + measured_size(rows)[1] // PART_BYTES
    version = f"{name}__{uuid.uuid4().hex[:10]}"
    table = Stored(f"{version}_rows", f"{version}_changes", f"{version}_keys", key, [c for c in rows.columns if c not in key], parts)
    placed = _placed(rows, key, parts, 0).select(*rows.columns, CHANGE, PART)
    placed.repartitionById(parts, F.col(PART)).write.options(partitionOverwriteMode="dynamic").partitionBy(PART).saveAsTable(table.rows)
    spark.table(table.rows).limit(0).write.saveAsTable(table.changes)
    _bitmaps(spark.table(table.rows), key).write.partitionBy(PART).saveAsTable(table.keys)
    described = ", ".join(f"'keyed.{k}' = '{v}'" for k, v in {"version": version, "key": "\\n".join(key), "parts": parts}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({described}) AS SELECT {_names(rows.columns)} FROM ({_merged(table)})")


def replace_contents(
    spark: SparkSession, name: str, rows: DataFrame, key: Sequence[str], required: Sequence[str] = (), quarantine: str | None = None
) -> None:
    """Replace the contents of ``name``, or create it, with the rows that have a unique key and all required columns.

    Other rows go to the ``quarantine`` folder, when one is given, before anything is replaced.
    """
    checkpoint_root(spark)
    checked = check_keys(rows.checkpoint(), key, required)  # the rows are computed once, then split
    if quarantine is not None:
        checked.rejects.write.mode("errorifexists").parquet(quarantine)
    publish(spark, name, checked.rows, key)


def drop_former_versions(spark: SparkSession, name: str) -> None:
    """Drop the tables of contents that were replaced, when no query reads them any more."""
    database, short = name.rsplit(".", 1)
    current = stored(spark, name)
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{short}__*'").collect():
        if f"{database}.{row['tableName']}" not in current:
            spark.sql(f"DROP TABLE {database}.{row['tableName']}")


def _next_change(spark: SparkSession, table: Stored) -> int:
    last = spark.table(table.rows).select(CHANGE).unionByName(spark.table(table.changes).select(CHANGE))
    return 1 + (last.agg(F.max(CHANGE)).first()[0] or 0)


def _one_per_key(batch: DataFrame, table: Stored, order: str, largest: bool) -> DataFrame:
    return one_row_per_key(batch.dropna(subset=table.key), table.key, [order], largest=largest).select(*table.key, *table.values)


def _parts_of(placed: DataFrame) -> list[int]:
    """Partitions in use; at most as many as the table has."""
    return [r[0] for r in placed.select(PART).distinct().collect()]


def candidate_parts(spark: SparkSession, table: Stored, incoming: DataFrame) -> list[int]:
    """The partitions that may hold a key of ``incoming`` (with its partition), by their bitmaps."""
    value = _key_hash(table.key)
    bit = incoming.select(PART, F.bitmap_bucket_number(value).alias("bucket"), F.bitmap_bit_position(value).alias("bit"))
    byte = "CAST(conv(hex(substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS BIGINT)"
    maps = spark.table(table.keys).where(F.col(PART).isin(_parts_of(incoming)))
    return _parts_of(maps.join(broadcast_if_small(bit), [PART, "bucket"]).where(f"getbit({byte}, CAST(bit % 8 AS INT)) = 1"))


def _held_keys(spark: SparkSession, table: Stored, incoming: DataFrame) -> DataFrame:
    """Keys of ``incoming`` that the table has; of the rows, only the key columns of candidate partitions are read."""
    rows = spark.table(table.rows).where(F.col(PART).isin(candidate_parts(spark, table, incoming)))
    on = [PART, *table.key]
    return rows.select(*on).join(broadcast_if_small(incoming.select(*on)), on, "left_semi")


def insert_new(spark: SparkSession, name: str, batch: DataFrame, order: str) -> None:
    """Add batch rows whose key the table lacks, the one with the smallest ``order`` for a repeated key.

    Existing keys keep their row, so a second application changes nothing.
    """
    table = stored(spark, name)
    checkpoint_root(spark)
    first = _placed(_one_per_key(batch, table, order, largest=False), table.key, table.parts, _next_change(spark, table)).checkpoint()
    fresh = first.join(_held_keys(spark, table, first), [PART, *table.key], "left_anti").checkpoint()
    _append_rows(spark, table, fresh)


def _append_rows(spark: SparkSession, table: Stored, fresh: DataFrame) -> None:
    """Add rows with new keys; their bitmaps come first, so they never lack a stored key."""
    _bitmaps(fresh, table.key).write.insertInto(table.keys)
    fresh.select(*spark.table(table.rows).columns).hint("rebalance", PART).write.insertInto(table.rows)


def update_existing(spark: SparkSession, name: str, batch: DataFrame, order: str) -> None:
    """Give existing keys the values of their batch row with the largest ``order``, NULL included; other keys are ignored.

    Only the changes are written.
    """
    table = stored(spark, name)
    checkpoint_root(spark)
    latest = _placed(_one_per_key(batch, table, order, largest=True), table.key, table.parts, _next_change(spark, table)).checkpoint()
    known = latest.join(broadcast_if_small(_held_keys(spark, table, latest)), [PART, *table.key], "left_semi")
    known.select(*spark.table(table.changes).columns).write.insertInto(table.changes)


def _rewrite(spark: SparkSession, table: Stored, parts: list[int], change: Callable[[DataFrame], DataFrame]) -> None:
    """Overwrite some partitions with what ``change`` makes of their current rows, once that is stored."""
    current = spark.sql(_merged(table)).where(F.col(PART).isin(parts))
    rows = change(current).select(*spark.table(table.rows).columns)
    rows.repartitionById(table.parts, F.col(PART)).checkpoint().write.insertInto(table.rows, overwrite=True)


def upsert(spark: SparkSession, name: str, batch: DataFrame, order: str) -> None:
    """Add new keys and replace existing ones by the batch row with the largest ``order``; only their partitions are rewritten."""
    table = stored(spark, name)
    checkpoint_root(spark)
    new = _placed(_one_per_key(batch, table, order, largest=True), table.key, table.parts, _next_change(spark, table)).checkpoint()
    on = [PART, *table.key]
    keys = broadcast_if_small(new.select(*on))
    _bitmaps(new, table.key).write.insertInto(table.keys)
    _rewrite(spark, table, _parts_of(new), lambda current: current.join(keys, on, "left_anti").unionByName(new))


@contextmanager
def staged(spark: SparkSession, name: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Rows for the keyed table ``name``, computed once and held as compressed files until the block ends."""
    own = f"{name}__{uuid.uuid4().hex[:10]}_incoming"
    rows.write.saveAsTable(own)
    try:
        yield spark.table(own)
    finally:
        spark.sql(f"DROP TABLE {own}")


def upsert_later(spark: SparkSession, name: str, batch: DataFrame, key: Sequence[str], order: dict[str, Column]) -> None:
    """Add new keys, and replace an existing row only by one that sorts after it.

    ``order`` names the expressions that rows are compared by, first to last, NULL smallest; remaining
    columns break ties, so neither repeating nor reordering batches changes the table.  The
    table is created from the first batch.  Later ones are appended: new keys to the rows, later rows of
    existing keys to the changes.  So a batch costs as much disk as its own rows, however large the table is.
    """
    key = list(key)
    rest = [c for c in batch.columns if c not in key]
    by = [f"__{c}" for c in order]

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumns(dict(zip(by, order.values(), strict=True)))

    incoming = one_row_per_key(ranked(batch.dropna(subset=key)), key, [*by, *rest], largest=True).select(*batch.columns)
    with shuffles_removed_at_once(spark):
        if not spark.catalog.tableExists(name):
            with staged(spark, name, incoming) as first:
                publish(spark, name, first, key)
            return
        table = stored(spark, name)
        with staged(spark, name, _placed(incoming, key, table.parts, _next_change(spark, table))) as new:
            on = [PART, *key]
            with staged(spark, name, _held_keys(spark, table, new)) as keys:
                held = broadcast_if_small(keys)
                rank = F.struct(*by, *rest)
                former = ranked(_current_rows(spark, table, held)).select(*on, rank.alias("__former"))
                later = ranked(new.join(held, on, "left_semi")).join(former, on).where(rank > F.col("__former"))
                later.select(*spark.table(table.changes).columns).write.insertInto(table.changes)
                _append_rows(spark, table, new.join(held, on, "left_anti"))


def _current_rows(spark: SparkSession, table: Stored, keys: DataFrame) -> DataFrame:
    """The current rows of some keys; other rows and changes are left out before the two are merged, so they aren't shuffled."""
    views = {side: f"known_{side}_{uuid.uuid4().hex[:10]}" for side in ("rows", "changes")}
    for side, view in views.items():
        spark.table(getattr(table, side)).join(keys, [PART, *table.key], "left_semi").createOrReplaceTempView(view)
    current = spark.sql(_merged(table._replace(**views)))
    for view in views.values():
        spark.catalog.dropTempView(view)
    return current


def compact(spark: SparkSession, name: str) -> None:
    """Merge the stored changes into the partitions that they concern; readers see the same rows before and after."""
    table = stored(spark, name)
    _rewrite(spark, table, _parts_of(spark.table(table.changes)), lambda current: current)
    spark.createDataFrame([], spark.table(table.changes).schema).write.insertInto(table.changes, overwrite=True)
