"""Employee and department joins on invented dirty keys."""

from __future__ import annotations

from collections import Counter

from linewise.plans import employees
from lines import line_table

# Invented records: a repeated employee line, an unknown department, a
# department named twice (the later line wins) and one with no employees.
EMPLOYEES = [
    "1,1990-01-01,Ann,Lee,F,2015-01-01,d1",
    "2,1991-01-01,Bob,Kim,M,2016-01-01,d2",
    "2,1991-01-01,Bob,Kim,M,2016-01-01,d2",
    "3,1992-01-01,Cy,Park,M,2017-01-01,d9",
]
DEPARTMENTS = ["d1,Sales", "d2,Old", "d2,Research", "d3,Legal"]


def _tables(spark, extra_emp=()):
    emp = line_table(spark, {"employees/e.csv": EMPLOYEES + list(extra_emp)})
    dept = line_table(spark, {"departments/d.csv": DEPARTMENTS})
    return emp, dept


def _rows(df):
    return Counter((r.emp_no, r.dept_name) for r in df.collect())


def test_map_side_join(spark):
    emp, dept = _tables(spark)
    got = _rows(employees.map_side_join(emp, dept))
    assert got == Counter({("1", "Sales"): 1, ("2", "Research"): 2, ("3", "Not Found"): 1})


def test_reduce_side_join(spark):
    emp, dept = _tables(spark)
    got = _rows(employees.reduce_side_join(emp, dept))
    assert got == Counter({("1", "Sales"): 1, ("2", "Research"): 1, ("3", ""): 1})


def test_secondary_sort_join(spark):
    emp, dept = _tables(spark)
    got = _rows(employees.secondary_sort_join(emp, dept))
    assert got == Counter({("1", "Sales"): 1, ("2", "Research"): 2})


def test_joins_agree_when_keys_are_clean(spark):
    emp = line_table(spark, {"e.csv": EMPLOYEES[:2]})
    dept = line_table(spark, {"d.csv": ["d1,Sales", "d2,Research"]})
    j1 = _rows(employees.map_side_join(emp, dept))
    assert j1 == _rows(employees.reduce_side_join(emp, dept))
    assert j1 == _rows(employees.secondary_sort_join(emp, dept))


def test_shuffle_strategy_gives_the_broadcast_result(spark):
    emp, dept = _tables(spark)
    assert (_rows(employees.map_side_join(emp, dept, strategy="shuffle"))
            == _rows(employees.map_side_join(emp, dept, strategy="broadcast")))


def test_short_lines_and_headers(spark):
    emp, dept = _tables(spark, ["4,1990-01-01,Ann", "emp_no,birth_date,first_name,last_name,"
                                "gender,hire_date,dept_no", "5,1990-01-01,Eve,Ng,F,2020-01-01,d1,"])
    parsed = employees.parse_employee_lines(emp).collect()
    assert {r.emp_no for r in parsed} == {"1", "2", "3", "emp_no", "5"}
    assert [r.dept_no for r in parsed if r.emp_no == "5"] == ["d1"]


def test_unknown_and_unused_departments(spark):
    emp, dept = _tables(spark, ["6,1990-01-01,Al,Bo,M,2020-01-01,D1",
                                "7,1990-01-01,Al,Bo,M,2020-01-01, d1",
                                "8,1990-01-01,Al,Bo,M,2020-01-01,"])
    unmatched = {r.emp_no: r.dept_no
                 for r in employees.employees_without_department(emp, dept).collect()}
    assert unmatched == {"3": "d9", "6": "D1", "7": " d1", "8": ""}
    unused = [(r.dept_no, r.dept_name)
              for r in employees.departments_without_employees(emp, dept).collect()]
    assert unused == [("d3", "Legal")]


def test_latest_record_and_history(spark):
    emp = line_table(spark, {"e1.csv": ["9,1990-01-01,Ann,Lee,F,2015-01-01,d1",
                                        "9,1990-01-01,Ann,Lee,F,2015-01-01,d1"],
                             "e2.csv": ["9,1990-01-01,Ann,Lee,F,2015-01-01,d2",
                                        "9,1990-01-01,Ann,Lee,F,2015-01-01,d1"]})
    latest = employees.latest_employee_record(emp).first()
    assert (latest.dept_no, latest.versions) == ("d1", 4)
    hist = employees.employee_department_history(emp).first()
    assert (list(hist.departments), hist.moves, hist.current_dept_no) == (["d1", "d2", "d1"], 2, "d1")
    dup = employees.duplicate_employee_numbers(emp).first()
    assert (dup.lines, dup.variants, dup.departments) == (4, 2, 2)


def test_headcount_and_hires(spark):
    emp, dept = _tables(spark, ["10,1990-01-01,Zo,Ko,F,2019-13-40,d1", "11,x,Yu,Ha,,bad,d1"])
    heads = {r.dept_name: (r.employees, r.women, r.men)
             for r in employees.department_headcount(emp, dept).collect()}
    assert heads == {"Sales": (3, 2, 0), "Research": (1, 0, 1), "Not Found": (1, 0, 1)}
    hires = {(r.dept_no, r.hire_year): r.hires
             for r in employees.hires_per_year_by_department(emp).collect()}
    assert hires == {("d1", 2015): 1, ("d2", 2016): 1, ("d9", 2017): 1}


def test_sequence_orders_ids_as_text(spark):
    emp = line_table(spark, {"e.csv": ["9999,a,N1,b,M,c,d5", "10010,a,N2,b,M,c,d5",
                                       "10010,a,N3,b,M,c,d5", "1,a,N4,b,M,c,d4"]})
    rows = employees.employee_sequence_by_department(emp).collect()
    got = sorted((r.dept_no, r.seq, r.emp_no, r.first_name) for r in rows)
    assert got == [("d4", 1, "1", "N4"), ("d5", 1, "10010", "N2"), ("d5", 2, "10010", "N3"),
                   ("d5", 3, "9999", "N1")]
    carried = sorted((r.emp_no, r.first_emp_no, r.first_first_name)
                     for r in employees.first_in_department_carried(emp).collect())
    assert carried == [("10010", "10010", "N2"), ("9999", "10010", "N2")]
    ordered = [r.pair_key for r in employees.employees_by_department_order(emp).collect()]
    assert ordered == ["d4, 1", "d5, 10010", "d5, 10010", "d5, 9999"]


def test_tagged_union_keeps_duplicates(spark):
    emp, dept = _tables(spark)
    got = Counter(r.source for r in employees.tagged_employee_department_union(emp, dept).collect())
    assert got == Counter({"employee": 4, "department": 4})


def test_rows_that_the_joins_give_differently(spark):
    def compared(lines):
        tables = (line_table(spark, {"f.csv": rows}) for rows in (lines, ["d1,Sales"]))
        return sorted(map(tuple, employees.join_comparison(*tables).collect()))

    # Invented records.
    clean = ["1,x,Ann,y,F,z,d1", "2,x,Bob,y,M,z,d1"]
    assert compared(clean) == []
    odd = [*clean, "3,x,Cid,y,M,z,d9", "2,x,Bob,y,M,z,d1", "1,x,Anna,y,F,z,d1"]
    assert compared(odd) == [
        ("1", "Ann", "F", "Sales", 1, 0, 1), ("2", "Bob", "M", "Sales", 2, 1, 2),
        ("3", "Cid", "M", "", 0, 1, 0), ("3", "Cid", "M", "Not Found", 1, 0, 0)]
