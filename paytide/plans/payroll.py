"""The Payroll facade: every payroll dataset as a lazily built DataFrame.

Stages are built once per instance and shared by the datasets that need
them. Only the iterative stages (hire admission rounds and the day
commitment fixed point) materialize intermediate tables, under the
session's checkpoint folder; everything else stays one lazy plan that
Catalyst optimizes end to end.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.operators import analytics as an
from paytide.operators import arrears as arr
from paytide.operators import attendance as att
from paytide.operators import audit as au
from paytide.operators import days as dy
from paytide.operators import deductions as ded
from paytide.operators import employees as emp
from paytide.operators import history as hist
from paytide.operators import monthly as mon
from paytide.operators import oplog
from paytide.operators import quality as qa
from paytide.operators import reports as rp
from paytide.operators import shifts as sh
from paytide.operators import weekly as wk
from paytide.operators.search import search_results
from paytide.session import Materializer, bound_tasks, use_utc
from paytide.sources.tables import Tables, read_tables


class Payroll:
    """All payroll datasets derived from one set of input tables."""

    def __init__(self, spark: SparkSession, tables: Tables, settled: DataFrame | None = None, first: dt.date | None = None):
        """A payroll that goes on from stored results gets the `settled` operation days before its `first` day."""
        use_utc(spark)
        # split the busiest badge in joins even where the next aggregate then needs a shuffle of its own
        spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # a join whose smaller side fits in memory task by task needs no sort of the larger one
        spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        bound_tasks(spark)
        self.spark = spark
        self.t, self.settled, self.first = tables, settled, first
        self.materialize = Materializer(spark)

    @classmethod
    def from_path(cls, spark: SparkSession, base: str) -> "Payroll":
        return cls(spark, read_tables(spark, base))

    # ---- operation log -------------------------------------------------
    def operation_log(self) -> DataFrame:
        return oplog.operation_log(self.t)

    # ---- employees -------------------------------------------------------
    @cached_property
    def hire_decisions(self) -> DataFrame:
        return emp.hire_admission_frame(self.t, self.materialize)

    def hire_admission(self) -> DataFrame:
        return emp.hire_admission(self.hire_decisions)

    @cached_property
    def employees_full(self) -> DataFrame:
        return self.materialize(emp.employee_state(self.hire_decisions, self.t), "employees")

    def employee_state(self) -> DataFrame:
        return self.employees_full.select(*emp.EMPLOYEE_COLUMNS)

    def user_directory(self) -> DataFrame:
        return emp.user_directory(self.hire_decisions, self.t)

    @cached_property
    def removal_decisions(self) -> DataFrame:
        return emp.removal_decisions(self.t, self.employees_full)

    # ---- deductions ------------------------------------------------------
    def mandatory_deductions(self) -> DataFrame:
        return ded.mandatory_deductions(self.employees_full, self.t)

    @cached_property
    def attach_decisions(self) -> DataFrame:
        return ded.attach_decisions(self.t, self.employees_full)

    @cached_property
    def validity(self) -> DataFrame:
        return ded.deduction_validity(self.mandatory_deductions(), self.attach_decisions, self.t,
                                      self.employees_full)

    def deduction_validity(self) -> DataFrame:
        return self.validity

    @cached_property
    def detach_decisions(self) -> DataFrame:
        return ded.detach_decisions(self.t, self.employees_full, self.validity)

    # ---- calendar and admission -----------------------------------------
    @cached_property
    def calendar(self) -> dy.Calendar:
        return dy.resolve_calendar(self.t, self.employees_full, self.materialize, self.settled, self.first)

    @cached_property
    def attendance(self) -> DataFrame:
        return dy.attendance_rows(self.calendar)

    @cached_property
    def admitted(self) -> DataFrame:
        return dy.admitted_rows(self.calendar)

    def attendance_admission(self) -> DataFrame:
        return self.attendance.select("source_file", "op_date", "seq", "doc", "entry_time", "exit_time",
                                      "admitted", "reason", "week_start")

    def admitted_attendance(self) -> DataFrame:
        """The admitted rows of `attendance_admission`, found without judging every mark by its employee."""
        return self.admitted.select("source_file", "op_date", "seq", "doc", "entry_time", "exit_time", "admitted",
                                    F.lit(None).cast("string").alias("reason"), "week_start")

    def committed_days(self) -> DataFrame:
        return dy.committed_days(self.calendar, self.attendance)

    def payroll_weeks(self) -> DataFrame:
        return dy.payroll_weeks(self.calendar)

    def payroll_months(self) -> DataFrame:
        return dy.payroll_months(self.calendar)

    @cached_property
    def closes(self) -> DataFrame:
        return self.materialize(wk.close_schedule(self.calendar), "closes")

    def close_schedule(self) -> DataFrame:
        return self.closes

    # ---- shifts ------------------------------------------------------------
    @cached_property
    def shift_decisions(self) -> DataFrame:
        return sh.shift_decisions(self.t, self.employees_full, self.calendar)

    @cached_property
    def shifts(self) -> DataFrame:
        return sh.shift_calendar(self.shift_decisions)

    def shift_calendar(self) -> DataFrame:
        return self.shifts

    # ---- hours ---------------------------------------------------------------
    @cached_property
    def hours_rows(self) -> DataFrame:
        """Every admitted mark with a shift; the shift's row brings the wage along, so marks are joined once."""
        wages = self.employees_full.select("doc", "hourly_wage")
        shifts = self.shifts.select("doc", "week_start", "shift_name", "hour_limit").join(wages, "doc")
        return att.attendance_hours_rows(self.admitted, shifts, self.t)

    def attendance_hours(self) -> DataFrame:
        return att.attendance_hours(self.hours_rows)

    @cached_property
    def week_sums(self) -> DataFrame:
        return att.week_hours(self.admitted, self.shifts, self.t)

    def hours_split(self) -> DataFrame:
        s = self.week_sums
        total = F.col("ordinary_uh") + F.col("overtime_uh") + F.col("holiday_uh")
        return s.select("doc", "week_start", "shift_name",
                        att.rounded_hours("ordinary_uh").alias("ordinary_hours"),
                        att.rounded_hours("overtime_uh").alias("overtime_hours"),
                        att.rounded_hours("holiday_uh").alias("holiday_hours"),
                        att.round_money(att.hours_from_micro(total), "decimal(12,2)").alias("total_hours"),
                        "marks", "open_marks")

    def weekly_gross(self) -> DataFrame:
        return wk.weekly_gross(self.week_sums, self.employees_full)

    # ---- weekly closes ---------------------------------------------------------
    @cached_property
    def shifts_at_close(self) -> DataFrame:
        return sh.shift_as_of_close(self.shift_decisions, self.closes)

    @cached_property
    def paid_weeks(self) -> DataFrame:
        return wk.weekly_calc(self.admitted, self.closes, self.shifts_at_close, self.employees_full, self.validity, self.t)

    @cached_property
    def weekly_calc(self) -> DataFrame:
        # one row per paid employee-week, read by the payroll, the voluntary
        # deductions and the lines: written once instead of recomputed by each
        return self.materialize(self.paid_weeks, "weekly-calc")

    @cached_property
    def weekly(self) -> DataFrame:
        return wk.weekly_payroll(self.weekly_calc)

    def weekly_payroll(self) -> DataFrame:
        return self.weekly

    def weekly_voluntary(self) -> DataFrame:
        return wk.weekly_voluntary(self.weekly_calc)

    @cached_property
    def lines(self) -> DataFrame:
        return wk.weekly_deduction_lines(self.weekly_calc)

    def weekly_deduction_lines(self) -> DataFrame:
        return self.lines.drop("close_date")

    # ---- monthly closes ----------------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return mon.monthly_payroll(self.weekly, self.closes)

    def monthly_payroll(self) -> DataFrame:
        return self.monthly

    def monthly_deductions(self) -> DataFrame:
        return mon.monthly_deductions(self.lines, self.closes)

    def monthly_payroll_complete(self) -> DataFrame:
        return mon.monthly_payroll_complete(self.weekly)

    @cached_property
    def vacation_credits(self) -> DataFrame:
        return mon.vacation_credits(self.employees_full, self.monthly, self.closes)

    def vacation_accrual(self) -> DataFrame:
        return mon.vacation_accrual(self.employees_full, self.vacation_credits)

    def period_status(self) -> DataFrame:
        return mon.period_status(self.calendar.weeks, self.payroll_months(), self.closes, self.monthly)

    # ---- quarantine, metrics, unpaid ---------------------------------------------
    @cached_property
    def quarantined(self) -> DataFrame:
        return qa.quarantine(self.hire_decisions, self.removal_decisions, self.attach_decisions,
                             self.detach_decisions, self.shift_decisions, dy.rejected_rows(self.calendar), self.t)

    def quarantine(self) -> DataFrame:
        return self.quarantined

    def operation_metrics(self) -> DataFrame:
        return qa.operation_metrics(self.t, self.quarantined)

    @cached_property
    def attendance_status(self) -> DataFrame:
        """All clock rows; admitted ones carry the reason they are never paid."""
        status = qa.paid_status(self.admitted, self.closes, self.shifts_at_close, self.t)
        keep = ["source_file", "op_date", "seq", "doc", "entry_time", "exit_time", "admitted"]
        rejected = self.attendance.where(~F.col("admitted")).select(
            *keep, F.lit(None).cast("string").alias("unpaid_reason"))
        return status.select(*keep, "unpaid_reason").unionByName(rejected)

    @cached_property
    def unpaid(self) -> DataFrame:
        return qa.unpaid_attendance(qa.paid_status(self.admitted, self.closes, self.shifts_at_close, self.t))

    def unpaid_attendance(self) -> DataFrame:
        return self.unpaid

    # ---- data quality ---------------------------------------------------------------
    def dq_unique(self) -> DataFrame:
        return qa.dq_unique(self.t, self.hire_decisions.where("admitted"))

    def dq_orphans(self) -> DataFrame:
        return qa.dq_orphans(self.t)

    def dq_domain(self) -> DataFrame:
        return qa.dq_domain(self.t)

    def dq_nulls(self) -> DataFrame:
        return qa.dq_nulls(self.t)

    # ---- audit ------------------------------------------------------------------------
    def login_audit(self) -> DataFrame:
        return au.classify_logins(self.t.login_attempts, self.user_directory(), self.t.error_codes)

    def audit_log(self) -> DataFrame:
        return au.audit_log(self.hire_decisions, self.removal_decisions, self.shift_decisions, self.admitted)

    def audit_trail(self, searches: DataFrame, event_types: DataFrame) -> DataFrame:
        return au.audit_trail(self.login_audit(), searches, self.audit_log(), event_types)

    # ---- changes and ledger --------------------------------------------------------
    def deduction_changes_by_close(self) -> DataFrame:
        return hist.deduction_changes_by_close(self.validity, self.t.deduction_types, self.closes)

    def employee_history(self) -> DataFrame:
        return hist.employee_history(self.hire_decisions, self.mandatory_deductions(), self.attach_decisions, self.detach_decisions,
                                     self.removal_decisions, self.shift_decisions, self.validity, self.t.deduction_types)

    def back_pay(self) -> DataFrame:
        return arr.back_pay(self.weekly_gross(), self.weekly)

    def absent_weeks(self) -> DataFrame:
        return arr.absent_weeks(self.shifts, self.admitted, self.attendance, self.calendar.days, self.employees_full)

    def deduction_refunds(self) -> DataFrame:
        return arr.deduction_refunds(self.lines, self.weekly, self.validity, self.t.deduction_types)

    def with_all_days(self) -> "Payroll":
        """The same payroll if every day node committed and only unusable marks were rejected, each by itself."""
        other = Payroll(self.spark, self.t)
        other.employees_full, other.validity = self.employees_full, self.validity
        other.calendar = dy.calendar_of_all_days(self.t, self.employees_full, self.materialize)
        other.admitted = other.attendance.where("admitted")
        return other

    def rejected_day_pay(self) -> DataFrame:
        return arr.rejected_day_pay(self.weekly, self.with_all_days().weekly)

    def search_results(self, requests: DataFrame) -> DataFrame:
        return search_results(requests, self.employees_full, self.materialize)

    def shift_punctuality(self) -> DataFrame:
        return arr.shift_punctuality(self.hours_rows, self.t.shift_types)

    def movement_ledger(self, movement_types: DataFrame) -> DataFrame:
        return hist.movement_ledger(self.paid_weeks, self.t.deduction_types, movement_types)

    # ---- statements and screens ------------------------------------------------------
    def weekly_report(self) -> DataFrame:
        return rp.weekly_report(self.weekly)

    def weekly_deduction_report(self) -> DataFrame:
        return rp.weekly_deduction_report(self.lines, self.validity, self.t.deduction_types)

    def attendance_detail(self) -> DataFrame:
        return rp.attendance_detail(self.hours_rows)

    def monthly_report(self) -> DataFrame:
        return rp.monthly_report(self.monthly)

    def monthly_deduction_report(self) -> DataFrame:
        return rp.monthly_deduction_report(self.monthly_deductions(), self.validity, self.t.deduction_types)

    def employee_list(self) -> DataFrame:
        return rp.employee_list(self.employees_full)

    def employee_search(self, filter_text: str | None = "") -> DataFrame:
        return rp.employee_search(self.employees_full, filter_text)

    # ---- management reports ------------------------------------------------------------
    def payroll_cost_by_position(self) -> DataFrame:
        return an.payroll_cost_by_position(self.weekly, self.employees_full)

    def hours_by_shift(self) -> DataFrame:
        return an.hours_by_shift(self.week_sums)

    def holiday_premium(self) -> DataFrame:
        return an.holiday_premium(att.with_minutes(self.admitted, self.t), self.shifts, self.employees_full, self.t.holidays)

    def headcount_by_month(self) -> DataFrame:
        return an.headcount_by_month(self.payroll_months(), self.employees_full, self.admitted)

    def deduction_totals_by_type(self) -> DataFrame:
        return an.deduction_totals_by_type(self.lines)

    def top_overtime_employees(self) -> DataFrame:
        return an.top_overtime_employees(self.week_sums)

    def year_to_date_pay(self) -> DataFrame:
        return an.year_to_date_pay(self.weekly)

    def attendance_anomalies(self) -> DataFrame:
        return an.attendance_anomalies(self.admitted)

    def repeated_marks(self) -> DataFrame:
        return an.repeated_marks(self.admitted, self.shifts)

    def late_marks(self) -> DataFrame:
        return an.late_marks(self.attendance_status)

    def payroll_reconciliation(self) -> DataFrame:
        return an.payroll_reconciliation(self.weekly, self.lines, self.monthly)

    def login_outcomes_daily(self) -> DataFrame:
        return an.login_outcomes_daily(self.login_audit())

    def weekly_close_summary(self) -> DataFrame:
        return an.weekly_close_summary(self.closes, self.weekly, self.unpaid)

    def month_close_summary(self) -> DataFrame:
        self.monthly = self.materialize(self.monthly, "monthly")  # read by the sums and by the vacation credits
        return an.month_close_summary(self.closes, self.monthly, self.monthly_deductions(), self.vacation_credits)

    def shift_mix_by_week(self) -> DataFrame:
        return an.shift_mix_by_week(self.shifts, self.admitted)

    def deduction_enrollment(self) -> DataFrame:
        return an.deduction_enrollment(self.payroll_months(), self.t.deduction_types, self.validity)

    def net_pay_quantiles(self) -> DataFrame:
        return an.net_pay_quantiles(self.weekly)

    def distinct_workers_daily(self) -> DataFrame:
        return an.distinct_workers_daily(self.admitted)
