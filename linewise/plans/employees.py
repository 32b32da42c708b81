"""Employees and departments: the three joins and their reports.

The department lookup is small and fixed, but employee dept_no is skewed (one
department holds about a third of the lines). Joins therefore go through
:func:`lookup_join`, which broadcasts a lookup after a bounded size check and
otherwise shuffles with hot departments split across tasks; ordered reports
split hot departments across tasks instead of running one task per
department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import DATE_PATTERN, first_field, render_pair
from linewise.operators.aggregates import file_order
from linewise.operators.joins import lookup_join
from linewise.operators.sets import union_tagged
from linewise.operators.windows import (first_in_group, previous_in_group,
                                        sequence_within_groups)
from linewise.sources import records as rec

NOT_FOUND = "Not Found"
EMPLOYEE_ORDER = ("emp_no", "file_name", "byte_offset")


def parse_employee_lines(employee_lines: DataFrame) -> DataFrame:
    """Employee lines by position into seven text columns, with their position."""
    return rec.employee_records(employee_lines).drop("line")


def parse_department_lines(department_lines: DataFrame) -> DataFrame:
    """One current name per department number."""
    return rec.current_departments(department_lines)


def latest_employee_record(employee_lines: DataFrame) -> DataFrame:
    """Each emp_no's fields from its last line, with the number of its lines."""
    return rec.current_employees(employee_lines, count_alias="versions")


def duplicate_employee_numbers(employee_lines: DataFrame) -> DataFrame:
    """Employee numbers on two or more lines: line, variant and department counts.

    Identical lines are collapsed first, so the distinct counts run over one
    row per distinct line text.
    """
    variants = (rec.employee_records(employee_lines).groupBy("emp_no", "line")
                .agg(F.count(F.lit(1)).alias("n"), F.first("dept_no").alias("dept_no")))
    return (variants.groupBy("emp_no")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("variants"),
                 F.count_distinct("dept_no").alias("departments"))
            .where(F.col("lines") >= 2))


def employees_without_department(employee_lines: DataFrame,
                                 department_lines: DataFrame) -> DataFrame:
    """Employee lines whose dept_no equals no department number exactly."""
    known = (department_lines.select(first_field(F.col("line")).alias("dept_no"))
             .distinct())
    return (lookup_join(rec.employee_records(employee_lines), known, "dept_no",
                        how="left_anti")
            .select("file_name", "byte_offset", "emp_no", "dept_no"))


def departments_without_employees(employee_lines: DataFrame,
                                  department_lines: DataFrame) -> DataFrame:
    """Departments that no employee line names."""
    used = rec.employee_records(employee_lines).select("dept_no").distinct()
    return rec.current_departments(department_lines).join(used, "dept_no", "left_anti")


def departments_with_employees(employee_lines: DataFrame,
                               department_lines: DataFrame) -> DataFrame:
    """Departments that some employee line names."""
    used = rec.employee_records(employee_lines).select("dept_no").distinct()
    return rec.current_departments(department_lines).join(used, "dept_no", "left_semi")


def department_headcount(employee_lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Current employees per department name; unknown departments as Not Found.

    Employees are counted per dept_no first, so the join sees one row per
    department on each side.
    """
    per_dept = (rec.current_employees(employee_lines).groupBy("dept_no")
                .agg(F.count(F.lit(1)).alias("employees"),
                     F.count_if(F.col("gender") == "F").alias("women"),
                     F.count_if(F.col("gender") == "M").alias("men")))
    named = per_dept.join(rec.current_departments(department_lines), "dept_no", "left")
    return (named.groupBy(F.coalesce("dept_name", F.lit(NOT_FOUND)).alias("dept_name"))
            .agg(F.sum("employees").alias("employees"), F.sum("women").alias("women"),
                 F.sum("men").alias("men")))


def _with_hire_date(employee_lines: DataFrame) -> DataFrame:
    """Current employees whose hire date is an existing date written YYYY-MM-DD."""
    return rec.current_employees(employee_lines).where(
        F.col("hire_date").rlike(DATE_PATTERN)
        & F.col("hire_date").try_cast("date").isNotNull())


def hires_per_year_by_department(employee_lines: DataFrame) -> DataFrame:
    """Current employees per (dept_no, hire year); bad hire dates left out."""
    return (_with_hire_date(employee_lines)
            .groupBy("dept_no", F.substring("hire_date", 1, 4).cast("int").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("hires")))


def hiring_report(employee_lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Hires of the current employees by department, year and gender, with all subtotals.

    A NULL dept_no, hire_year or gender means all together; an empty field is ''. The
    employees are counted once per combination, and the eight kinds of totals are sums
    over those counts.
    """
    hires = (_with_hire_date(employee_lines)
             .groupBy("dept_no", F.substring("hire_date", 1, 4).cast("int").alias("hire_year"), "gender")
             .agg(F.count(F.lit(1)).alias("n")))
    totals = hires.cube("dept_no", "hire_year", "gender").agg(F.sum("n").alias("hires"))
    name = F.when(F.col("dept_no").isNotNull(), F.coalesce("dept_name", F.lit(NOT_FOUND)))
    return (lookup_join(totals, rec.current_departments(department_lines), "dept_no")
            .select("dept_no", name.alias("dept_name"), "hire_year", "gender", "hires"))


def employee_tenure_by_department(employee_lines: DataFrame, department_lines: DataFrame,
                                  as_of: str = "2025-01-01") -> DataFrame:
    """Completed years since hire of the current employees, per dept_no.

    A year is completed on its anniversary (1 March for those hired on 29
    February, in years without that day). Employees without a valid hire date, or
    hired after ``as_of``, are left out.
    """
    hired, day = F.col("hire_date").try_cast("date"), F.lit(as_of).cast("date")
    not_yet = F.date_format(day, "MMdd") < F.date_format(hired, "MMdd")
    years = F.year(day) - F.year(hired) - not_yet.cast("int")
    per_dept = (_with_hire_date(employee_lines).where(hired <= day).groupBy("dept_no")
                .agg(F.count(F.lit(1)).alias("employees"), F.avg(years).alias("avg_years"),
                     F.min(years).alias("min_years"), F.max(years).alias("max_years")))
    return (per_dept.join(rec.current_departments(department_lines), "dept_no", "left")
            .select("dept_no", F.coalesce("dept_name", F.lit(NOT_FOUND)).alias("dept_name"),
                    "employees", "avg_years", "min_years", "max_years"))


def employee_sequence_by_department(employee_lines: DataFrame) -> DataFrame:
    """Number employee lines within each department in emp_no byte order."""
    emp = rec.employee_records(employee_lines).select(
        "dept_no", "emp_no", "first_name", "file_name", "byte_offset")
    return (sequence_within_groups(emp, ["dept_no"], list(EMPLOYEE_ORDER))
            .select("dept_no", "seq", "emp_no", "first_name", "file_name", "byte_offset"))


def first_in_department_carried(employee_lines: DataFrame) -> DataFrame:
    """Every employee line but the first of its department, with the first's
    emp_no and first_name attached."""
    emp = rec.employee_records(employee_lines).select(
        "file_name", "byte_offset", "dept_no", "emp_no", "first_name")
    carried = first_in_group(emp, "dept_no", list(EMPLOYEE_ORDER),
                             ["emp_no", "first_name"], prefix="first_")
    return (carried.where(~F.col("_is_first"))
            .select("file_name", "byte_offset", "dept_no", "emp_no", "first_emp_no",
                    "first_first_name"))


def employees_by_department_order(employee_lines: DataFrame) -> DataFrame:
    """Employee lines sorted by dept_no then emp_no (byte order), then file order."""
    emp = rec.employee_records(employee_lines)
    return (emp.select("dept_no", "emp_no",
                       render_pair(F.col("dept_no"), F.col("emp_no")).alias("pair_key"),
                       "file_name", "byte_offset")
            .orderBy("dept_no", "emp_no", "file_name", "byte_offset"))


def tagged_employee_department_union(employee_lines: DataFrame,
                                     department_lines: DataFrame) -> DataFrame:
    """Employee and department records stacked with a source tag."""
    emp = rec.employee_records(employee_lines).select(
        "file_name", "byte_offset", "dept_no", "emp_no", "first_name", "gender")
    dept = rec.department_records(department_lines)
    return (union_tagged({"employee": emp, "department": dept})
            .select("source", "file_name", "byte_offset", "dept_no", "emp_no",
                    "first_name", "gender", "dept_name"))


def employee_department_history(employee_lines: DataFrame) -> DataFrame:
    """Per emp_no, the departments its lines name in file order, repeats collapsed.

    Each line is joined to the previous line of the same employee (by
    sequence number, so one employee with very many lines is still spread
    over tasks); only lines where the department changes are collected.
    """
    emp = rec.employee_records(employee_lines).select(
        "emp_no", "dept_no", "file_name", "byte_offset")
    with_prev = previous_in_group(emp, ["emp_no"], ["file_name", "byte_offset"], ["dept_no"])
    changes = with_prev.where(F.col("prev_dept_no").isNull()
                              | (F.col("prev_dept_no") != F.col("dept_no")))
    hist = changes.groupBy("emp_no").agg(
        F.array_sort(F.collect_list(F.struct("file_name", "byte_offset", "dept_no")))
        .alias("_h"))
    departments = F.transform("_h", lambda x: x["dept_no"])
    return hist.select("emp_no", departments.alias("departments"),
                       (F.size("_h") - 1).alias("moves"),
                       F.element_at(departments, -1).alias("current_dept_no"))


# ------------------------------------------------------------------- joins

def map_side_join(employee_lines: DataFrame, department_lines: DataFrame,
                  strategy: str = "broadcast") -> DataFrame:
    """Each accepted employee line with its department name, or Not Found.

    One row per employee line, repeated lines included; the last department
    line wins for a repeated dept_no.
    """
    emp = rec.employee_records(employee_lines)
    joined = lookup_join(emp, rec.current_departments(department_lines), "dept_no",
                         how="left", strategy=strategy)
    return joined.select("emp_no", "first_name", "gender",
                         F.coalesce("dept_name", F.lit(NOT_FOUND)).alias("dept_name"))


def reduce_side_join(employee_lines: DataFrame, department_lines: DataFrame,
                     strategy: str = "shuffle") -> DataFrame:
    """One row per (dept_no, emp_no) with the last line's name and gender, and
    the department name or '' when unknown."""
    pairs = (rec.employee_records(employee_lines).groupBy("dept_no", "emp_no")
             .agg(F.max_by(F.struct("first_name", "gender"), file_order()).alias("_l"))
             .select("dept_no", "emp_no", "_l.first_name", "_l.gender"))
    joined = lookup_join(pairs, rec.current_departments(department_lines), "dept_no",
                         how="left", strategy=strategy)
    return joined.select("emp_no", "first_name", "gender",
                         F.coalesce("dept_name", F.lit("")).alias("dept_name"), "dept_no")


def secondary_sort_join(employee_lines: DataFrame, department_lines: DataFrame,
                        strategy: str = "auto") -> DataFrame:
    """Accepted employee lines whose dept_no matches a department, with its name.

    Repeated employee lines give repeated rows; unmatched lines give none.
    """
    emp = rec.employee_records(employee_lines)
    joined = lookup_join(emp, rec.current_departments(department_lines), "dept_no",
                         how="inner", strategy=strategy)
    return joined.select("emp_no", "first_name", "gender", "dept_name", "dept_no",
                         "file_name", "byte_offset")


def join_comparison(employee_lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Output rows that the three joins do not give equally often.

    One row per distinct ``emp_no``, ``first_name``, ``gender`` and ``dept_name``, with
    how often each join gives it. Unknown departments, repeated employee numbers and
    conflicting records are what the joins treat differently, so a result without rows
    means that any of them will do for these tables.
    """
    joins = {"map_side": map_side_join, "reduce_side": reduce_side_join,
             "secondary_sort": secondary_sort_join}
    columns = ["emp_no", "first_name", "gender", "dept_name"]
    rows = union_tagged({name: join(employee_lines, department_lines).select(*columns)
                         for name, join in joins.items()}, tag="join")
    counts = rows.groupBy(*columns).agg(*[F.count_if(F.col("join") == name).alias(name)
                                          for name in joins])
    return counts.where((F.col("map_side") != F.col("reduce_side"))
                        | (F.col("map_side") != F.col("secondary_sort")))
