"""File sources and sinks: text, JSON lines and Parquet, chosen by name or by call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    """Location of a stored input table ``name`` (one Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored input table by name; Parquet carries its own schema."""
    return spark.read.parquet(table_path(base, name))


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line, in a single ``value`` column.

    Lines end at any usual line break, or only at ``line_sep``; pass ``"\\n"`` to read back
    lines that this library wrote, which may hold carriage returns.
    """
    return spark.read.text(path, lineSep=line_sep)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines.  Pass a schema to skip the inference pass over the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_by_format(
    spark: SparkSession,
    fmt: str,
    path: str,
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Load any registered format by name, with an optional declared schema."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as a text folder."""
    df.write.mode(mode).text(path, lineSep="\n")


def pair_lines(key: str, count: str) -> Column:
    """``(key,count)`` text for a key and a count column, as tuple printers show pairs."""
    return F.format_string("(%s,%d)", F.col(key), F.col(count))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; NULL fields are left out of each object."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite") -> None:
    """Parquet with a chosen codec (``none`` writes uncompressed pages)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def convert_format(
    spark: SparkSession,
    source_format: str,
    source_path: str,
    target_format: str,
    target_path: str,
    condition: Column | str | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read one format, optionally filter, write another format and return the written data."""
    df = load_by_format(spark, source_format, source_path, schema)
    if condition is not None:
        df = df.where(condition)
    df.write.mode("overwrite").format(target_format).save(target_path)
    return spark.read.format(target_format).load(target_path)
