"""SQL functions registered in the session, callable from ``spark.sql`` text.

They are SQL-bodied functions, so Catalyst inlines them into the plan like
any built-in expression: no Python runs when a query calls them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_item_count(spark: SparkSession, name: str = "hobby_num") -> str:
    """Register ``name(text)``: the number of comma-separated items, trailing empty items dropped.

    ``'a,b,,'`` gives 2, ``',,'`` 0, ``''`` 1 and NULL gives NULL, matching
    ``adlens.functions.token_count``.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS INT
        RETURN CASE
            WHEN text IS NULL THEN NULL
            WHEN text = '' THEN 1
            WHEN trim(TRAILING ',' FROM text) = '' THEN 0
            ELSE size(split(trim(TRAILING ',' FROM text), ',', -1))
        END
        """
    )
    return name
