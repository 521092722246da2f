"""Staff, department and grading reports.

Department and subject texts are compared exactly, so ``' IT'`` and ``'IT'``
are different groups, and a NULL department is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.labels import grade, salary_level
from shopfloor.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, inner_join

# Department lookup rows given literally, as in a hand-made reference table.
LITERAL_DEPARTMENTS = [(101, "IT"), (102, "HR"), (103, "Finance")]
LITERAL_DEPARTMENTS_SCHEMA = T.StructType(
    [T.StructField("dept_id", T.LongType(), True), T.StructField("dept_name", T.StringType(), True)]
)


def salary_above(employees: DataFrame, threshold: int = 60000) -> DataFrame:
    """Rows with salary strictly above ``threshold``; NULL salaries drop."""
    return employees.where(F.col("salary") > F.lit(threshold))


def department_salary_above(
    employees: DataFrame, threshold: int = 60000, department: str = "IT"
) -> DataFrame:
    """Rows of one exact department with salary strictly above ``threshold``."""
    return employees.where((F.col("salary") > F.lit(threshold)) & (F.col("department") == F.lit(department)))


def in_departments(employees: DataFrame, departments: Sequence[str] = ("IT", "Finance")) -> DataFrame:
    """Rows whose department text equals one of ``departments`` exactly."""
    cond = None
    for d in departments:
        c = F.col("department") == F.lit(d)
        cond = c if cond is None else (cond | c)
    return employees.where(cond if cond is not None else F.lit(False))


def salary_bonus(employees: DataFrame, rate: float = 0.10) -> DataFrame:
    """A bonus column and a total that builds on it."""
    return employees.withColumn("bonus", F.col("salary") * F.lit(rate)).withColumn(
        "total_sal", F.col("salary") + F.col("bonus")
    )


def salary_bands(employees: DataFrame) -> DataFrame:
    """Every row with its ``salary_level``."""
    return employees.withColumn("salary_level", salary_level("salary"))


def total_salary(employees: DataFrame) -> DataFrame:
    """One row: the sum of all non-NULL salaries, NULL when there are none."""
    return employees.agg(F.sum("salary").alias("total_sal"))


def department_salary_totals(employees: DataFrame) -> DataFrame:
    """Sum of salaries per exact department text, largest first, NULL last."""
    return (
        employees.groupBy("department")
        .agg(F.sum("salary").alias("dept_sal"))
        .orderBy(F.col("dept_sal").desc_nulls_last(), F.col("department").asc_nulls_first())
    )


def department_avg_salary(employees: DataFrame) -> DataFrame:
    """Mean of non-NULL salaries per exact department text."""
    return employees.groupBy("department").agg(F.avg("salary").alias("avg_sal"))


def departments_avg_above(employees: DataFrame, threshold: float = 60000) -> DataFrame:
    """Departments whose mean salary is strictly above ``threshold``."""
    return department_avg_salary(employees).where(F.col("avg_sal") > F.lit(threshold))


def salary_band_counts(employees: DataFrame) -> DataFrame:
    """Rows per (department, salary level)."""
    return (
        salary_bands(employees)
        .groupBy("department", "salary_level")
        .agg(F.count(F.lit(1)).alias("emp_count"))
    )


def department_salary_ranking(employees: DataFrame) -> DataFrame:
    """Headcount, payroll, mean and top salary per department, largest payroll first."""
    return (
        employees.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("emp_count"),
            F.sum("salary").alias("total_sal"),
            F.avg("salary").alias("avg_sal"),
            F.max("salary").alias("max_sal"),
        )
        .orderBy(F.col("total_sal").desc_nulls_last(), F.col("department").asc_nulls_first())
    )


def department_join(accounts: DataFrame, departments: DataFrame) -> DataFrame:
    """Accounts with their department names; the engine picks the strategy."""
    return inner_join(accounts, departments, "dept_id").select(
        "dept_id", "customer_id", "customer_name", "dept_name"
    )


def department_broadcast_join(
    accounts: DataFrame, departments: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """The department join with the lookup shipped to every task once its size is proven."""
    lookup = broadcast_if_small(departments, max_bytes)
    return accounts.join(lookup, "dept_id", "inner").select(
        "dept_id", "customer_id", "customer_name", "dept_name"
    )


def literal_lookup(spark: SparkSession, rows=None, schema: T.StructType | None = None) -> DataFrame:
    """Literal rows as a small table."""
    return spark.createDataFrame(rows or LITERAL_DEPARTMENTS, schema or LITERAL_DEPARTMENTS_SCHEMA)


def literal_lookup_join(spark: SparkSession, accounts: DataFrame, rows=None) -> DataFrame:
    """Join a literal lookup to a larger table; the literal side is broadcast."""
    lookup = F.broadcast(literal_lookup(spark, rows))
    return accounts.join(lookup, "dept_id", "inner").select(
        "dept_id", "customer_id", "customer_name", "dept_name"
    )


def grade_report(marks: DataFrame) -> DataFrame:
    """Mean mark per student and its grade; a mean of exactly 60 gets none."""
    return (
        marks.groupBy("student")
        .agg(F.avg("marks").alias("avg_marks"))
        .withColumn("Result", grade("avg_marks"))
    )


def grade_distribution(marks: DataFrame) -> DataFrame:
    """Students per grade; the report has one row per student, so rows count students."""
    return (
        grade_report(marks)
        .groupBy("Result")
        .agg(F.count("student").alias("student_count"))
    )


def subject_averages(marks: DataFrame) -> DataFrame:
    """Mean of non-NULL marks, marks counted and distinct students per subject."""
    return marks.groupBy("subject").agg(
        F.avg("marks").alias("avg_marks"),
        F.count("marks").alias("mark_count"),
        F.count_distinct("student").alias("student_count"),
    )
