"""The command line runs a date, lists it, purges it, and refuses a bad date before starting."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from adlens import cli
from adlens.plans import daily_batch
from adlens.session import scratch_database, scratch_dir


def test_cli_runs_lists_and_purges(spark, data_root, capsys):
    database = scratch_database(spark, "cli_test")
    assert cli.main(["daily-batch", "--data-dir", f"{data_root}/sf0.001", "--database", database,
                     "--date", "20260302"]) == 0
    partitions = [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {database}.ods").collect()]
    assert partitions == ["batch_date=20260302"]
    assert cli.main(["list", "--database", database]) == 0
    assert "20260302" in capsys.readouterr().out
    assert cli.main(["purge", "--database", database, "--date", "20260302"]) == 0
    assert spark.sql(f"SHOW PARTITIONS {database}.area_stat").count() == 0


def test_cli_rejects_a_bad_date(data_root):
    with pytest.raises(ValueError):
        cli.main(["daily-batch", "--data-dir", f"{data_root}/sf0.001", "--database", "x", "--date", "2026-03-02"])


def _run(folder, *args):
    """One command in a process of its own, with default settings, started in ``folder``."""
    root = Path(cli.__file__).parents[1]
    done = subprocess.run(
        [sys.executable, str(root / "adlens/cli.py"), *args], cwd=folder, env={**os.environ, "PYTHONPATH": str(root)},
        capture_output=True, text=True, timeout=600, check=False,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def test_each_command_finds_what_earlier_processes_stored(tmp_path, data_root):
    for date in ("20260301", "20260302"):
        _run(tmp_path, "daily-batch", "--data-dir", f"{data_root}/sf0.001", "--database", "ads", "--date", date)
    _run(tmp_path, "purge", "--database", "ads", "--date", "20260301")
    listed = {tuple(line.split("\t")) for line in _run(tmp_path, "list", "--database", "ads").splitlines()}
    assert listed == {(t, "20260302") for t in daily_batch.BATCH_TABLES}


def test_restore_into_an_empty_catalog(spark, data_root):
    location, data = scratch_dir(spark, "restore"), f"{data_root}/sf0.001"
    counts = {tuple(r) for r in daily_batch.batch_catalog_restore(spark, data, location).collect()}
    raw, rules = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("ad_log", "ip_rule_line"))
    database = f"restored_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    for _ in range(2):  # restoring twice changes nothing
        daily_batch.restore_batches(spark, database)
        assert {tuple(r) for r in spark.table(f"{database}.batch_runs").select("table", "batch_date", "row_count").collect()} == counts
    # A further day joins the same tables and leaves the others as they were.
    again = {tuple(r) for r in daily_batch.run_daily_batch(spark, database, raw, rules, "20260301").collect()}
    assert again == {r for r in counts if r[1] == "20260301"}
    daily_batch.run_daily_batch(spark, database, raw, rules, "20270101")
    assert spark.table(f"{database}.ods").where("batch_date != '20270101'").count() == sum(r[2] for r in counts if r[0] == "ods")
    assert daily_batch.stored_batches(spark, database).count() == len(counts) + 4
    # Loading some days leaves all others in place.
    daily_batch.load_all_days(spark, database, raw.where("dt = '20260302'"), rules)
    assert daily_batch.stored_batches(spark, database).count() == len(counts) + 4
    assert spark.table(f"{database}.ods").count() == sum(r[2] for r in counts if r[0] == "ods")
