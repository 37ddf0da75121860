"""Management reports and statements equal SQL over the stored payroll tables, which other tests check row by row."""

import datetime as dt
import random

import duckdb
import pytest

from paytide import Payroll
from paytide.operators import report_sql
from paytide.operators.analytics import attendance_anomalies
from tests.conftest import data_dir

REPORTS = [n.removesuffix("_SQL").lower() for n in vars(report_sql) if n.endswith("_SQL")]


@pytest.fixture(scope="module")
def payroll(spark):
    return Payroll.from_path(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def stored(payroll, tmp_path_factory):
    """A DuckDB connection to the tables; the reports are built from the same ones."""
    p, folder = payroll, tmp_path_factory.mktemp("marts")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def store(name, df):
        df.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
        return p.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    for attribute, name in {"closes": "closes", "shifts": "shift_calendar", "admitted": "attendance", "hours_rows": "hour_rows",
                            "employees_full": "employees", "validity": "validity", "weekly": "weekly_payroll",
                            "lines": "weekly_deduction_lines", "monthly": "monthly_payroll", "vacation_credits": "vacation_credits",
                            "attendance_status": "mark_status", "unpaid": "unpaid_attendance"}.items():
        setattr(p, attribute, store(name, getattr(p, attribute)))
    for name, df in {"payroll_months": p.payroll_months(), "monthly_deductions": p.monthly_deductions(), "logins": p.login_audit(),
                     "holidays": p.t.holidays, "deduction_types": p.t.deduction_types, "app_users": p.t.app_users, "removal_ops": p.t.removal_ops,
                     "payroll_weeks": p.payroll_weeks(), "hires": p.hire_decisions, "shift_rows": p.shift_decisions.where("reason is null")}.items():
        store(name, df)
    return con


@pytest.mark.parametrize("name", REPORTS)
def test_report(payroll, stored, name):
    report = getattr(payroll, name)().drop("description")  # JSON for readers, in no fixed form
    got = report.collect()
    want = stored.execute(getattr(report_sql, f"{name.upper()}_SQL"))
    assert [c[0] for c in want.description] == report.columns
    exact = lambda rows: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)
    assert got and exact(got) == exact(want.fetchall())


def test_quantiles_are_near_their_rank(payroll, stored):
    for r in payroll.net_pay_quantiles().collect():
        net = [v for v, in stored.execute("SELECT net FROM weekly_payroll WHERE date_trunc('month', week_start) = ? ORDER BY net", [r.month_start]).fetchall()]
        assert r.rows == len(net)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(net, 1) if v == value]
            assert min(abs(i - -(-q * len(net) // 1)) for i in ranks) <= max(1, 0.01 * len(net))


def test_distinct_workers_are_near_the_count(payroll, stored):
    exact = {d: (n, m) for d, n, m in stored.execute("SELECT entry_date, count(DISTINCT doc), count(*) FROM attendance GROUP BY 1").fetchall()}
    got = {r.work_date: (r.workers, r.marks) for r in payroll.distinct_workers_daily().collect()}
    assert set(got) == set(exact)
    assert all(m == exact[d][1] and abs(n - exact[d][0]) <= max(1, 0.05 * exact[d][0]) for d, (n, m) in got.items())


@pytest.mark.parametrize("docs, days, longest", [(8, 3, 5), (60, 20, 200), (60, 20, 60000000)])
def test_overlaps_of_odd_spans(spark, docs, days, longest):
    """Made-up marks of hours, days and centuries, many of them touching, empty or reversed, against every pair."""
    draw = random.Random(5)
    at = lambda h: dt.datetime(2024, 1, 5) + dt.timedelta(hours=h)
    marks = [("f", dt.date(2024, 1, 5), i, f"d{draw.randrange(docs)}", at(h := draw.randrange(24 * days)),
              draw.choice([None, at(h + draw.randrange(-3, 5)), at(h + draw.randrange(-min(longest, 90) // 2, longest))])) for i in range(20 * docs if docs < 9 else 4 * docs)]
    rows = spark.createDataFrame(marks + marks[:20], "source_file string, op_date date, seq int, doc string, entry_time timestamp, exit_time timestamp")
    got = {r.seq for r in attendance_anomalies(rows).where("overlapping").collect()}
    assert got == {i for _, _, i, doc, a, b in marks for _, _, j, other, c, d in marks if i != j and doc == other and b and d and c < b and d > a}
