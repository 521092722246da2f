"""Staff and grading reports on small invented tables."""

from __future__ import annotations

import pytest

from shopfloor.plans import staff


@pytest.fixture
def employees(spark):
    # Invented people whose pay lies on and beside the thresholds.
    rows = [(11, "Zuri", "IT", 54999), (12, "Odo", "IT", 70000), (13, "Pell", "Legal", 69999),
            (14, "Quin", "Finance", 55000), (15, "Rafe", "Finance", None), (16, "Sun", "Legal", 60000)]
    return spark.createDataFrame(rows, "employee_id long, name string, department string, salary long")


def _ids(df):
    return sorted(r.employee_id for r in df.collect())


def test_filters(employees):
    assert _ids(staff.salary_above(employees)) == [12, 13]
    assert _ids(staff.department_salary_above(employees)) == [12]
    assert _ids(staff.department_salary_above(employees, 54000)) == [11, 12]
    assert _ids(staff.in_departments(employees)) == [11, 12, 14, 15]


def test_derived_columns_and_bands(employees):
    bonus = staff.salary_bonus(employees.where("salary IS NOT NULL")).orderBy("employee_id").collect()
    assert [r.total_sal for r in bonus] == pytest.approx([60498.9, 77000, 76998.9, 60500, 66000])
    bands = staff.salary_bands(employees).orderBy("employee_id").collect()
    assert [r.salary_level for r in bands] == ["Low", "High", "Medium", "Medium", "NA", "Medium"]


def test_aggregates(employees):
    assert staff.total_salary(employees).first().total_sal == 309998
    ranking = [tuple(r) for r in staff.department_salary_ranking(employees).collect()]
    assert ranking == [("Legal", 2, 129999, 64999.5, 69999), ("IT", 2, 124999, 62499.5, 70000), ("Finance", 2, 55000, 55000.0, 55000)]
    assert sorted(r.department for r in staff.departments_avg_above(employees).collect()) == ["IT", "Legal"]


def test_total_salary_of_nothing_is_null(spark, employees):
    assert staff.total_salary(employees.where("salary IS NULL")).first().total_sal is None


def test_grades(spark):
    means = {"P": (71, 71), "Q": (60, 60), "R": (61, 60), "S": (59, 60), "T": (70, 70), "U": (None, None)}
    rows = [(student, subject, mark) for student, pair in means.items() for subject, mark in zip(("SQL", "Cloud"), pair, strict=True)]
    marks = spark.createDataFrame(rows, "student string, subject string, marks long")
    got = {r.student: (r.avg_marks, r.Result) for r in staff.grade_report(marks).collect()}
    assert got == {"P": (71.0, "Distn"), "Q": (60.0, None), "R": (60.5, "pass"), "S": (59.5, "Fail"), "T": (70.0, "pass"), "U": (None, None)}
    dist = {r.Result: r.student_count for r in staff.grade_distribution(marks).collect()}
    assert dist == {"Distn": 1, "Fail": 1, None: 2, "pass": 2}


def test_department_joins_agree(spark):
    accounts = spark.createDataFrame(
        [(31, "Account 31", 103), (32, "Account 32", 103), (33, None, 101), (34, "Account 34", 102),
         (35, "No department", None), (36, "Unknown department", 199)],
        "customer_id long, customer_name string, dept_id long",
    )
    depts = spark.createDataFrame([(101, "IT"), (102, "HR"), (103, "Finance")], "dept_id long, dept_name string")
    plain = staff.department_join(accounts, depts)
    assert plain.columns == ["dept_id", "customer_id", "customer_name", "dept_name"]
    rows = sorted(tuple(r) for r in plain.collect())
    assert len(rows) == 4
    assert sorted(tuple(r) for r in staff.department_broadcast_join(accounts, depts).collect()) == rows
    assert sorted(tuple(r) for r in staff.literal_lookup_join(spark, accounts).collect()) == rows
