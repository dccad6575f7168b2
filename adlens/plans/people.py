"""People records and ``name, age`` lines: filters, projections, grouping and file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schemas import PERSON_SCHEMA
from adlens.functions.sql_functions import register_item_count
from adlens.session import scratch_database, scratch_dir
from adlens.sources.catalog import save_as_table
from adlens.sources.files import load_by_format, read_json, read_lines, read_table, write_json, write_lines, write_parquet
from adlens.sources.parsers import (
    parse_hobby_lines,
    parse_person_lines,
    parse_person_lines_strict,
    person_names,
)

# Record shape people are conformed to: columns bind by name, age is read as text.
PERSON_RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("person_id", T.LongType()),
])


def people_age_filter(spark: SparkSession, data_dir: str, min_age: int = 21) -> DataFrame:
    """People strictly older than ``min_age``; the filter is pushed into the scan."""
    return read_table(spark, data_dir, "person").where(F.col("age") > min_age).select("person_id", "name", "age")


def people_age_plus(spark: SparkSession, data_dir: str, shift: int = 10) -> DataFrame:
    """Every person with ``age + shift`` (NULL stays NULL)."""
    return read_table(spark, data_dir, "person").select(
        "person_id", "name", (F.col("age") + F.lit(shift)).cast("long").alias(f"age_plus_{shift}")
    )


def people_group_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count per age value; NULL age is a group."""
    return read_table(spark, data_dir, "person").groupBy("age").count()


def people_flatten_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested ``info.work`` and ``info.home`` lifted to top-level columns."""
    return read_table(spark, data_dir, "person").select(
        "person_id", "name", "age", F.col("info.work").alias("work"), F.col("info.home").alias("home")
    )


def people_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """People conformed to the declared record shape, by column name, with age as text."""
    return read_table(spark, data_dir, "person").to(PERSON_RECORD)


def city_group_having(
    spark: SparkSession, data_dir: str, min_age: int = 18, min_people: int = 2
) -> DataFrame:
    """Adults per city, keeping cities with at least ``min_people`` adults (NULL city is a group)."""
    adults = read_table(spark, data_dir, "person").where(F.col("age") >= min_age)
    return adults.groupBy("city").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= min_people)


def people_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people as JSON lines (NULL fields omitted) and read them back with the person schema."""
    target = scratch_dir(spark, "people_json")
    write_json(read_table(spark, data_dir, "person"), target)
    return read_json(spark, target, PERSON_SCHEMA)


def people_json_to_parquet(spark: SparkSession, data_dir: str, min_age: int = 20) -> DataFrame:
    """People from JSON lines, older than ``min_age``, converted to Parquet and read back."""
    source = scratch_dir(spark, "people_json")
    write_json(read_table(spark, data_dir, "person"), source)
    target = scratch_dir(spark, "people_parquet")
    write_parquet(read_json(spark, source, PERSON_SCHEMA).where(F.col("age") > min_age), target)
    return spark.read.parquet(target)


def table_load_by_format(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Store people as JSON lines and as Parquet, then load the one named by ``fmt`` with the person schema."""
    people = read_table(spark, data_dir, "person")
    paths = {"json": scratch_dir(spark, "people_json"), "parquet": scratch_dir(spark, "people_parquet")}
    write_json(people, paths["json"])
    write_parquet(people, paths["parquet"])
    return load_by_format(spark, fmt, paths[fmt], PERSON_SCHEMA)


def person_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, age`` lines parsed leniently: a bad or missing age becomes NULL."""
    return parse_person_lines(read_table(spark, data_dir, "person_line"))


def person_line_parse_strict(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """``name, age`` lines against a required-age schema; invalid lines go to ``quarantine`` with a reason."""
    parsed = parse_person_lines_strict(read_table(spark, data_dir, "person_line"))
    parsed.rejects.write.mode("errorifexists").parquet(quarantine or scratch_dir(spark, "person_line_rejects"))
    return parsed.rows


def people_age_between(spark: SparkSession, data_dir: str, low: int = 19, high: int = 29) -> DataFrame:
    """Parsed people aged ``low`` to ``high`` inclusive, with a ``Name:`` label."""
    people = parse_person_lines(read_table(spark, data_dir, "person_line"))
    return people.where(F.col("age").between(low, high)).select(
        "name", "age", F.concat(F.lit("Name:"), F.col("name")).alias("label")
    )


def person_names_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trimmed name of every line as a text folder, replacing it, and read the lines back."""
    target = scratch_dir(spark, "person_names")
    write_lines(person_names(read_table(spark, data_dir, "person_line")), target)
    return read_lines(spark, target, line_sep="\n")


def hobby_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, hobby list and number of hobbies from ``name###h1,h2`` lines."""
    return parse_hobby_lines(read_table(spark, data_dir, "hobby_line"))


def hobbies_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and hobbies per name, from an SQL statement that calls the registered hobby counter."""
    counter = register_item_count(spark)
    lists = parse_hobby_lines(read_table(spark, data_dir, "hobby_line"))
    return spark.sql(f"SELECT name, count(*) AS lines, sum({counter}(hobbies)) AS hobby_total FROM {{lists}} GROUP BY name", lists=lists)


def catalog_insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog table of person ids and names after an SQL insert of one literal row."""
    name = f"{scratch_database(spark, 'insert_values')}.person_name"
    save_as_table(read_table(spark, data_dir, "person").select(F.col("person_id").alias("id"), "name"), name)
    spark.sql(f"INSERT INTO {name} VALUES (1, 'John')")
    return spark.table(name)


PEOPLE_AGE_FILTER_SQL = "SELECT person_id, name, age FROM person WHERE age > 21"
PEOPLE_AGE_PLUS_SQL = "SELECT person_id, name, age + 10 AS age_plus_10 FROM person"
PEOPLE_GROUP_BY_AGE_SQL = 'SELECT age, count(*) AS "count" FROM person GROUP BY age'
PEOPLE_FLATTEN_INFO_SQL = "SELECT person_id, name, age, info.work AS work, info.home AS home FROM person"
PEOPLE_CONFORM_SQL = "SELECT name, CAST(age AS VARCHAR) AS age, person_id FROM person"
CITY_GROUP_HAVING_SQL = "SELECT city, count(*) AS people FROM person WHERE age >= 18 GROUP BY city HAVING count(*) >= 2"
PEOPLE_JSON_EXPORT_SQL = "SELECT person_id, name, age, city, info FROM person"
PEOPLE_JSON_TO_PARQUET_SQL = "SELECT person_id, name, age, city, info FROM person WHERE age > 20"
TABLE_LOAD_BY_FORMAT_SQL = PEOPLE_JSON_EXPORT_SQL

# Lenient parse of ``name, age`` lines.
PERSON_LINE_PARSE_SQL = r"""
SELECT string_split(line, ',')[1] AS name,
       CASE WHEN regexp_full_match(regexp_replace(string_split(line, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(string_split(line, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS age
FROM person_line"""

PERSON_LINE_PARSE_STRICT_SQL = f"""
SELECT name, age FROM ({PERSON_LINE_PARSE_SQL.replace('FROM person_line', ", len(string_split(line, ',')) AS n FROM person_line")})
WHERE n = 2 AND age IS NOT NULL"""

PEOPLE_AGE_BETWEEN_SQL = f"""
SELECT name, age, 'Name:' || name AS label FROM ({PERSON_LINE_PARSE_SQL}) WHERE age BETWEEN 19 AND 29"""

PERSON_NAMES_TEXT_EXPORT_SQL = r"""
SELECT regexp_replace(string_split(line, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value FROM person_line"""

HOBBY_COUNT_SQL = """
SELECT string_split(line, '###')[1] AS name,
       CASE WHEN contains(line, '###') THEN string_split(line, '###')[2] END AS hobbies,
       CAST(CASE WHEN NOT contains(line, '###') THEN NULL
                 WHEN string_split(line, '###')[2] = '' THEN 1
                 WHEN rtrim(string_split(line, '###')[2], ',') = '' THEN 0
                 ELSE len(string_split(rtrim(string_split(line, '###')[2], ','), ',')) END AS INTEGER) AS hobby_num
FROM hobby_line"""

HOBBIES_PER_PERSON_SQL = f"""
SELECT name, count(*) AS lines, CAST(sum(hobby_num) AS BIGINT) AS hobby_total FROM ({HOBBY_COUNT_SQL}) GROUP BY name"""

CATALOG_INSERT_VALUES_SQL = "SELECT person_id AS id, name FROM person UNION ALL SELECT 1, 'John'"
