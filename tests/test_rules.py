"""Hand-computed cases on small made-up rows, and laws between the datasets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytide import Payroll
from paytide.functions.calendar import greedy_week_starts, thursdays_in_month
from paytide.functions.skew import busy_keys, split_join
from paytide.functions.text import search_mode
from paytide.functions.timecalc import hour_limit, micro_hours, minute_diff, split_micro_hours
from paytide.operators.employees import hire_admission_frame
from paytide.session import READ_CONF, Materializer
from paytide.sources.tables import SCHEMAS, read_tables
from tests.conftest import data_dir


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_minute_rule_and_truncated_hours(spark):
    rows = [(ts("2024-01-05 08:00:59"), ts("2024-01-05 08:01:00")),   # one boundary
            (ts("2024-01-05 22:00:00"), ts("2024-01-06 06:00:00")),   # overnight 8 h
            (ts("2024-01-05 08:00:00"), ts("2024-01-05 08:40:30")),   # 40 min
            (ts("2024-01-05 09:00:00"), ts("2024-01-05 08:59:00")),   # exit before entry
            (ts("2024-01-05 09:00:00"), None)]                        # open span
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    out = df.select(minute_diff(F.col("a"), F.col("b")).alias("m")).select("m", micro_hours(F.col("m")).alias("uh"))
    assert [tuple(r) for r in out.collect()] == [(1, 16666), (480, 8_000_000), (40, 666_666), (-1, -16666),
                                                  (None, None)]


def test_split_under_shift_limits(spark):
    # 9.5 h on each shift: ordinary 8 / 7 / 6, overtime 1.5 / 2.5 / 3.5; unknown shift uses 8
    df = spark.createDataFrame([(n, 9_500_000, False) for n in ("Diurno", "Vespertino", "Nocturno", "Mixto")] +
                               [("Diurno", 9_500_000, True), ("Diurno", None, False)],
                               "s string, uh bigint, hol boolean")
    parts = split_micro_hours(F.col("uh"), hour_limit(F.col("s")), F.col("hol"))
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("ordinary_uh", "overtime_uh", "holiday_uh")]).collect()]
    assert got == [(8_000_000, 1_500_000, 0), (7_000_000, 2_500_000, 0), (6_000_000, 3_500_000, 0),
                   (8_000_000, 1_500_000, 0), (0, 0, 9_500_000), (0, 0, 0)]


def test_greedy_weeks_with_gap(spark):
    d = dt.date
    dates = [d(2024, 1, 1), d(2024, 1, 3), d(2024, 1, 7), d(2024, 1, 8), d(2024, 1, 20), d(2024, 1, 26),
             d(2024, 1, 27)]
    df = spark.createDataFrame([(dates,)], "ds array<date>")
    got = df.select(greedy_week_starts(F.col("ds")).alias("w")).first()["w"]
    assert got == [d(2024, 1, 1), d(2024, 1, 8), d(2024, 1, 20), d(2024, 1, 27)]


def test_thursdays_in_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2025, 7, 1),), (dt.date(2024, 1, 31),)], "d date")
    assert [r[0] for r in df.select(thursdays_in_month(F.col("d"))).collect()] == [5, 5, 4]


def test_search_dispatch():
    assert search_mode("  ") == ("all", None)
    assert search_mode(None) == ("all", None)
    assert search_mode(" 123 ") == ("doc", "123")
    assert search_mode("a_c") == ("name", "a_c")
    assert search_mode("a\\b") == ("name", "a\\b")


def test_hire_admission_first_come(spark, tmp_path):
    # made-up hires: A(doc1,user1), B(doc1,user2), C(doc2,user2) -> A and C admitted;
    # D repeats A's address (a second delivery), E takes an administrative username
    base = data_dir("sf0.001")
    t = read_tables(spark, base)
    hires = spark.createDataFrame([
        ("f", dt.date(2024, 1, 5), 0, "doc1", "A", "Conserje", "user1", "x", 1, dt.date(2024, 1, 1)),
        ("f", dt.date(2024, 1, 5), 1, "doc1", "B", "Conserje", "user2", "x", 2, dt.date(2024, 1, 1)),
        ("f", dt.date(2024, 1, 6), 0, "doc2", "C", "Conserje", "user2", "x", 7, dt.date(2024, 1, 1)),
        ("f", dt.date(2024, 1, 5), 0, "doc1", "A", "Conserje", "user1", "x", 1, dt.date(2024, 1, 1)),
        ("f", dt.date(2024, 1, 7), 0, "doc3", "E", "Conserje", "auditoria", "x", 1, dt.date(2024, 1, 1)),
        ("f", dt.date(2024, 1, 7), 1, "doc4", "F", "conserje", "user4", "x", 1, dt.date(2024, 1, 1)),
    ], SCHEMAS["hire_ops"])
    t2 = t.__class__(**{**{n: t.get(n) for n in SCHEMAS}, "hire_ops": hires})
    got = sorted((r["doc"], r["username"], r["admitted"], r["reason"], r["effective_user_type"])
                 for r in hire_admission_frame(t2, Materializer(spark)).collect())
    assert got == sorted([("doc1", "user1", True, None, 1), ("doc1", "user2", False, "duplicate_doc", None),
                          ("doc2", "user2", True, None, 2), ("doc1", "user1", False, "duplicate_doc", None),
                          ("doc3", "auditoria", False, "duplicate_username", None),
                          ("doc4", "user4", False, "unknown_position", None)])


@pytest.fixture(scope="module")
def small(spark):
    return Payroll.from_path(spark, data_dir("sf0.001"))


def test_admitted_plus_quarantined_is_input(small):
    m = small.operation_metrics().agg(F.sum("rows"), F.sum("admitted"), F.sum("rejected")).first()
    assert m[0] == m[1] + m[2]
    t = small.t
    total = sum(t.get(n).count() for n in ("hire_ops", "removal_ops", "deduction_ops", "shift_ops", "clock_marks"))
    assert m[0] == total
    assert small.quarantine().count() == m[2]


def test_payroll_laws(small):
    r = small.payroll_reconciliation()
    assert r.where(F.col("weekly_gap") != 0).count() == 0
    lines = small.weekly_deduction_lines().groupBy("doc", "week_start").agg(F.count("*").alias("n"),
                                                                            F.sum("amount").alias("s"))
    j = small.weekly_payroll().join(lines, ["doc", "week_start"])
    assert j.where(F.abs(F.col("s") - F.col("total_deductions")) > F.col("n") * Decimal("0.01")).count() == 0
    complete = small.monthly_payroll_complete()
    m = small.monthly_payroll().join(complete.withColumnRenamed("net", "cnet").withColumnRenamed("weeks", "cw"),
                                     ["doc", "month_start"])
    assert m.where((F.col("weeks") == F.col("cw")) & (F.col("net") != F.col("cnet"))).count() == 0


def test_hours_split_law(small):
    h = small.hours_split()
    assert h.count() == small.weekly_gross().count()
    diff = F.abs(F.col("ordinary_hours") + F.col("overtime_hours") + F.col("holiday_hours") - F.col("total_hours"))
    assert h.where(diff > Decimal("0.02")).count() == 0


def test_login_audit_never_outputs_tokens(small):
    out = small.login_audit()
    assert "password_token" not in out.columns
    codes = {r[0] for r in out.select("result_code").distinct().collect()}
    assert codes <= {None, 0, 50001, 50002}


def test_busy_keys_are_split_without_loss(spark):
    marks = spark.range(1000).select(F.when(F.col("id") < 700, 1).when(F.col("id") < 990, F.col("id")).alias("doc"), (F.col("id") % 3).alias("week"), "id")
    weeks = spark.range(985).select(F.col("id").alias("doc"), F.explode(F.array(F.lit(0), F.lit(1))).alias("week"), F.lit("x").alias("shift"))
    busy = busy_keys(marks, "doc")
    assert [tuple(r) for r in busy.collect()] == [(1, 6)]  # 700 of 1000 rows, 125 of them in an even partition of eight
    for how in ("inner", "left"):
        got = split_join(marks, weeks, ["doc", "week"], busy, F.hash("id"), how)
        assert sorted(got.select("id", "shift").collect()) == sorted(marks.join(weeks, ["doc", "week"], how).select("id", "shift").collect())
    assert split_join(marks.limit(0), weeks, ["doc", "week"], busy_keys(marks.limit(0), "doc"), F.hash("id")).count() == 0


def test_marks_are_read_in_small_pieces_unless_the_session_says_otherwise(spark):
    spark.conf.unset(READ_CONF)
    Payroll.from_path(spark, data_dir("sf0.001"))
    assert spark.conf.get(READ_CONF) == "16m"
    spark.conf.set(READ_CONF, "8m")
    Payroll.from_path(spark, data_dir("sf0.001"))
    assert spark.conf.get(READ_CONF) == "8m"
    spark.conf.unset(READ_CONF)
