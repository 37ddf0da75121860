"""The set-based Spark jobs equal a sequential row-by-row replay of the rules."""

import os
from decimal import Decimal

import pytest

from paytide import Payroll
from tests.brute import Replay
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=[p for p in os.environ.get("REPLAY_SETS", "sf0.001,odd").split(",")])
def case(request, spark):
    folder = data_dir(request.param) if request.param != "odd" else \
        data_dir("sf0.001").replace("sf0.001", "odd")
    return Payroll.from_path(spark, folder), Replay(folder)


def test_hire_admission(case):
    p, b = case
    got = sorted(tuple(r) for r in p.hire_admission().select(
        "source_file", "op_date", "seq", "doc", "username", "admitted", "reason").collect())
    assert got == sorted(b.hires, key=lambda x: tuple("" if v is None else str(v) for v in x)) or \
        sorted(got, key=str) == sorted(b.hires, key=str)


def test_employees(case):
    p, b = case
    got = {r["doc"]: (r["hired_on"], r["removed_on"], r["hourly_wage"]) for r in p.employee_state().collect()}
    assert got == {d: (e["hired_on"], e["removed_on"], e["wage"]) for d, e in b.emps.items()}


def test_deduction_validity(case):
    p, b = case
    got = {(r["doc"], r["deduction_type_id"]): (r["assoc_date"], r["dissoc_date"], r["value"], r["is_mandatory"])
           for r in p.deduction_validity().collect()}
    want = {k: (a, d, Decimal(v).quantize(Decimal("0.01")), m) for k, (a, d, v, m) in b.assoc.items()}
    assert got == want


def test_calendar_and_admission(case):
    p, b = case
    failed = {(r["source_file"], r["op_date"]) for r in p.committed_days().where("not committed").collect()}
    assert failed == b.failed
    assert [r["week_start"] for r in p.payroll_weeks().orderBy("week_start").collect()] == b.weeks
    assert p.attendance_admission().where("admitted").count() == len(b.admitted)
    assert [r["close_date"] for r in p.close_schedule().orderBy("close_date").collect()] == b.closes


def test_shift_calendar(case):
    p, b = case
    got = {(r["doc"], r["week_start"]): r["shift_name"] for r in p.shift_calendar().collect()}
    assert got == b.final_shift


def test_weekly_payroll(case):
    p, b = case
    got = {(r["doc"], r["week_start"]): r for r in p.weekly_payroll().collect()}
    assert set(got) == set(b.weekly)
    for k, w in b.weekly.items():
        r = got[k]
        assert (r["close_date"], r["shift_name"]) == (w["close_date"], w["shift_name"]), k
        assert (r["ordinary_hours"], r["overtime_hours"], r["holiday_hours"]) == w["hours"], k
        assert (r["gross"], r["ccss"], r["total_deductions"], r["net"]) == (w["gross"], w["ccss"], w["total"],
                                                                            w["net"]), k


def test_deduction_lines(case):
    p, b = case
    got = sorted((r["doc"], r["week_start"], r["line_kind"], r["deduction_type_id"], r["amount"])
                 for r in p.weekly_deduction_lines().collect())
    want = sorted((doc, W, kind, ty, amt) for (doc, W), w in b.weekly.items() for kind, ty, amt in w["lines"])
    assert got == want


def test_monthly_payroll_and_vacation(case):
    p, b = case
    got = {(r["doc"], r["month_start"]): (r["rolled_on"], r["gross"], r["total_deductions"], r["net"], r["weeks"])
           for r in p.monthly_payroll().collect()}
    want = {k: (v["rolled_on"], v["gross"], v["total"], v["net"], v["weeks"]) for k, v in b.monthly.items()}
    assert got == want
    vac = {r["doc"]: r["closes"] for r in p.vacation_accrual().collect()}
    assert vac == {d: b.credits.get(d, 0) for d in b.emps}


def test_pay_lost_with_rejected_days(case):
    """Against a replay in which no day is rejected."""
    p, b = case
    other, zero = Replay(b.folder, all_days=True), dict(gross=0, total=0, net=0)
    want = {}
    for key in {*b.weekly, *other.weekly}:
        paid, right = b.weekly.get(key, zero), other.weekly.get(key, zero)
        if any(paid[c] != right[c] for c in zero):
            want[key] = (paid["gross"], right["gross"], paid["net"], right["net"], right["net"] - paid["net"])
    assert want and {(r.doc, r.week_start): tuple(r)[2:] for r in p.rejected_day_pay().collect()} == want
