"""Employee and department jobs: equi-joins, a checked broadcast join, a self-join and head counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.lookup import broadcast_lookup, one_row_per_key
from adlens.sources.files import read_table


def emp_dept_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department name; every matching department row gives a row.

    The strategy is left to the optimiser (broadcast when the department side
    is small by its statistics, otherwise a shuffle join).
    """
    emp = read_table(spark, data_dir, "emp")
    dept = read_table(spark, data_dir, "dept")
    return emp.join(dept, "deptno").select("empno", "ename", "deptno", "dname")


def emp_dept_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with department names, the department table shipped to every employee partition.

    Departments are first reduced to one row per number (the smallest name),
    as a map-side lookup holds one value per key; the broadcast happens only
    after the reduced side is measured within the limits (rows and bytes).
    """
    emp = read_table(spark, data_dir, "emp")
    dept = one_row_per_key(read_table(spark, data_dir, "dept"), ["deptno"], ["dname"])
    return broadcast_lookup(emp, dept, ["deptno"]).select("empno", "ename", "deptno", "dname")


def emp_count_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department, departments without employees included with 0.

    Employees are counted per department number before the join, so a large
    department is a single row by then.
    """
    counts = read_table(spark, data_dir, "emp").groupBy("deptno").agg(F.count(F.lit(1)).alias("employees"))
    dept = read_table(spark, data_dir, "dept")
    return dept.join(counts, "deptno", "left").select(
        "deptno", "dname", F.coalesce(F.col("employees"), F.lit(0)).cast("long").alias("employees")
    )


def self_join_filtered(spark: SparkSession, data_dir: str, min_deptno: int = 3, factor: int = 8) -> DataFrame:
    """Department table joined to itself on its key, filtered on one side, with a computed key.

    The filter on side ``a`` is inferred for side ``b`` too and pushed into
    both scans.
    """
    dept = read_table(spark, data_dir, "dept")
    a, b = dept.alias("a"), dept.alias("b")
    joined = a.join(b, (F.col("a.deptno") == F.col("b.deptno")) & (F.col("a.deptno") > min_deptno))
    return joined.select((F.col("a.deptno") * factor).cast("long").alias(f"key{factor}"), F.col("b.dname"))


EMP_DEPT_JOIN_SQL = "SELECT empno, ename, emp.deptno, dname FROM emp JOIN dept ON emp.deptno = dept.deptno"
EMP_DEPT_BROADCAST_JOIN_SQL = """
SELECT empno, ename, emp.deptno, d.dname FROM emp
JOIN (SELECT deptno, min(dname) AS dname FROM dept GROUP BY deptno) d ON emp.deptno = d.deptno"""
EMP_COUNT_BY_DEPT_SQL = """
SELECT d.deptno, d.dname, count(e.empno) AS employees
FROM dept d LEFT JOIN emp e ON e.deptno = d.deptno GROUP BY d.deptno, d.dname"""
SELF_JOIN_FILTERED_SQL = """
SELECT a.deptno * 8 AS key8, b.dname FROM dept a JOIN dept b ON a.deptno = b.deptno AND a.deptno > 3"""
