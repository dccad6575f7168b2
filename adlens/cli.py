"""Command line for the scheduled daily batch.

    spark-submit adlens/cli.py daily-batch --data-dir /data/tables --database ads --date 20260301
    spark-submit adlens/cli.py daily-batch --log /landing/20260301 --rules /data/ip_rules.txt --database ads --date 20260301
    spark-submit adlens/cli.py purge --database ads --date 20260301
    spark-submit adlens/cli.py list --database ads

``daily-batch`` reads the stored tables ``ad_log`` and ``ip_rule_line`` under
``--data-dir``, or the day's raw log as JSON lines from ``--log`` and the IP
rules as text lines from ``--rules``.  It creates the database if needed,
(re)builds the four outputs of the date and stores the lines it could not use;
``purge`` drops a date from them; ``list`` prints the stored dates.  The
session takes its settings from ``spark-submit``.

The outputs lie at ``--location``, by default the database's folder in the SQL
warehouse.  Each command finds there what earlier ones stored, so it needs no
catalog that outlives the session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adlens.plans import daily_batch
from adlens.sources.files import read_lines, read_table
from adlens.sources.parsers import parse_log_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adlens", description="Daily ad-log batch.")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("daily-batch", help="build the detail table and reports of one date")
    run.add_argument("--data-dir", help="folder holding the tables ad_log and ip_rule_line")
    run.add_argument("--log", help="the day's raw log, a file or folder of JSON lines")
    run.add_argument("--rules", help="IP rules, a file or folder of text lines")
    run.add_argument("--date", required=True, help="batch date, yyyyMMdd")
    purge = commands.add_parser("purge", help="drop one date from the four outputs")
    purge.add_argument("--date", required=True)
    listing = commands.add_parser("list", help="show the stored dates of each output")
    for command in (run, purge, listing):
        command.add_argument("--database", required=True)
        command.add_argument("--location", help="folder that keeps the outputs; the same for every command")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "daily-batch" and (bool(args.log) != bool(args.rules) or bool(args.log) == bool(args.data_dir)):
        parser.error("daily-batch takes either --data-dir, or --log and --rules")
    if args.command in ("daily-batch", "purge"):
        daily_batch.validate_batch_date(args.date)
    spark = SparkSession.builder.appName(f"adlens-{args.command}").getOrCreate()
    place = f" LOCATION '{args.location}'" if args.location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}{place}")
    daily_batch.restore_batches(spark, args.database)
    if args.command == "daily-batch":
        if args.log:
            parsed = parse_log_lines(read_lines(spark, args.log), "value")
            raw, log_rejects = parsed.rows.withColumn("dt", F.lit(args.date)), parsed.rejects
            rules = read_lines(spark, args.rules).withColumnRenamed("value", "line")
        else:
            raw, log_rejects = read_table(spark, args.data_dir, "ad_log"), None
            rules = read_table(spark, args.data_dir, "ip_rule_line")
        daily_batch.run_daily_batch(spark, args.database, raw, rules, args.date, log_rejects).show(truncate=False)
    elif args.command == "purge":
        daily_batch.purge_batch(spark, args.database, args.date)
    elif spark.catalog.tableExists(f"{args.database}.{daily_batch.RUNS}"):
        for stored in daily_batch.stored_batches(spark, args.database).orderBy("table", "batch_date").toLocalIterator():
            print(*stored, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
