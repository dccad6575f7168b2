"""Catalog appends by name and by position, literal inserts, and format conversion."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.schemas import PERSON_SCHEMA
from adlens.session import scratch_database, scratch_dir
from adlens.sources.files import convert_format, read_table, write_json


def test_convert_json_to_parquet_with_filter(spark, data_root):
    people = read_table(spark, f"{data_root}/odd", "person")
    source = scratch_dir(spark, "convert_src")
    write_json(people, source)
    target = scratch_dir(spark, "convert_dst")
    out = convert_format(spark, "json", source, "parquet", target, F.col("age") > 20, PERSON_SCHEMA)
    expected = people.where(F.col("age") > 20)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
