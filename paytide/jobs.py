"""Job entry points: each function takes a session and a data folder and returns a DataFrame.

The folder holds the input tables as `<name>.parquet`. Every function builds
a fresh `Payroll` over the whole tables and returns one lazy result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.operators.audit import append_events, named, search_events
from paytide.operators.oplog import union_operations, write_operation_log
from paytide.plans import catalog, export, replay
from paytide.plans.payroll import Payroll
from paytide.session import new_folder, use_utc
from paytide.sources import received, xml
from paytide.sources.stored import read_stored
from paytide.sources.tables import INTAKE_SCHEMAS, read_table
from paytide.streaming import live, operations


def _p(spark: SparkSession, base: str) -> Payroll:
    return Payroll.from_path(spark, base)


def dataset(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that returns one dataset of `Payroll`."""
    def job(spark: SparkSession, base: str) -> DataFrame:
        return getattr(_p(spark, base), name)()

    job.__name__ = name
    return job




def operation_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the log to `out` by operation date (a new folder when not given) and return it."""
    log, out = _p(spark, base).operation_log(), out or new_folder(spark, "log")
    write_operation_log(log, out)
    return read_stored(spark, out, log.schema).select(*log.columns)


hire_admission = dataset("hire_admission")
employee_state = dataset("employee_state")
user_directory = dataset("user_directory")
mandatory_deductions = dataset("mandatory_deductions")
deduction_validity = dataset("deduction_validity")
committed_days = dataset("committed_days")
payroll_weeks = dataset("payroll_weeks")
payroll_months = dataset("payroll_months")
attendance_admission = dataset("attendance_admission")
quarantine = dataset("quarantine")
close_schedule = dataset("close_schedule")
attendance_hours = dataset("attendance_hours")
hours_split = dataset("hours_split")
weekly_gross = dataset("weekly_gross")
weekly_payroll = dataset("weekly_payroll")
weekly_deduction_lines = dataset("weekly_deduction_lines")
weekly_voluntary = dataset("weekly_voluntary")
shift_calendar = dataset("shift_calendar")
monthly_payroll = dataset("monthly_payroll")
monthly_deductions = dataset("monthly_deductions")
monthly_payroll_complete = dataset("monthly_payroll_complete")
vacation_accrual = dataset("vacation_accrual")
period_status = dataset("period_status")
weekly_report = dataset("weekly_report")
weekly_deduction_report = dataset("weekly_deduction_report")
attendance_detail = dataset("attendance_detail")
monthly_report = dataset("monthly_report")
monthly_deduction_report = dataset("monthly_deduction_report")
employee_list = dataset("employee_list")
login_audit = dataset("login_audit")
audit_log = dataset("audit_log")
operation_metrics = dataset("operation_metrics")
unpaid_attendance = dataset("unpaid_attendance")
dq_unique = dataset("dq_unique")
dq_orphans = dataset("dq_orphans")
dq_domain = dataset("dq_domain")
dq_nulls = dataset("dq_nulls")
payroll_cost_by_position = dataset("payroll_cost_by_position")
hours_by_shift = dataset("hours_by_shift")
holiday_premium = dataset("holiday_premium")
headcount_by_month = dataset("headcount_by_month")
deduction_totals_by_type = dataset("deduction_totals_by_type")
top_overtime_employees = dataset("top_overtime_employees")
year_to_date_pay = dataset("year_to_date_pay")
attendance_anomalies = dataset("attendance_anomalies")
repeated_marks = dataset("repeated_marks")
late_marks = dataset("late_marks")
payroll_reconciliation = dataset("payroll_reconciliation")
login_outcomes_daily = dataset("login_outcomes_daily")
weekly_close_summary = dataset("weekly_close_summary")
month_close_summary = dataset("month_close_summary")
shift_mix_by_week = dataset("shift_mix_by_week")
deduction_enrollment = dataset("deduction_enrollment")
net_pay_quantiles = dataset("net_pay_quantiles")
distinct_workers_daily = dataset("distinct_workers_daily")


absent_weeks = dataset("absent_weeks")
deduction_refunds = dataset("deduction_refunds")
rejected_day_pay = dataset("rejected_day_pay")


def employee_search(spark: SparkSession, base: str, filter_text: str | None = "", store: str | None = None,
                    username: str | None = None, client_ip: str | None = None) -> DataFrame:
    """Active employees matching `filter_text` (empty: all); a search with a filter is added to the audit log at `store`, if given."""
    p = _p(spark, base)
    if store:
        search = spark.createDataFrame([(None, dt.datetime.now(dt.UTC), username, filter_text, client_ip)], INTAKE_SCHEMAS["search_requests"])
        append_events(named(search_events(search), read_table(spark, base, "event_types")), store)
    return p.employee_search(filter_text)


def search_results(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The answers to all searches received; those with a filter are added once to the audit log at `store` (a new one when not given)."""
    p, requests = _p(spark, base), read_table(spark, base, "search_requests")
    append_events(named(search_events(requests), read_table(spark, base, "event_types")), store or new_folder(spark, "audit"))
    return p.search_results(requests)


def operations_replay(spark: SparkSession, base: str) -> DataFrame:
    """Whole batch job writing every payroll table; returns the stored weekly payroll."""
    return replay.operations_replay(spark, base)


def operations_stream(spark: SparkSession, base: str) -> DataFrame:
    """Incremental job over the operation tables read as streams."""
    return operations.operations_stream(spark, base)


def running_week_hours_stream(spark: SparkSession, base: str) -> DataFrame:
    return live.running_week_hours_stream(spark, base)


def login_audit_stream(spark: SparkSession, base: str) -> DataFrame:
    return live.login_audit_stream(spark, base)


def failed_logins_hourly_stream(spark: SparkSession, base: str) -> DataFrame:
    return live.failed_logins_hourly_stream(spark, base)


def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_load(spark, base)


def employee_statement_export(spark: SparkSession, base: str) -> DataFrame:
    return export.employee_statement_export(spark, base)


deduction_changes_by_close = dataset("deduction_changes_by_close")
employee_history = dataset("employee_history")


def audit_trail(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append all audit events to the log at `store` (a new one when not given) and return it."""
    events = _p(spark, base).audit_trail(read_table(spark, base, "search_requests"), read_table(spark, base, "event_types"))
    return append_events(events, store or new_folder(spark, "audit"))


def movement_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the ledger to `out` (a new folder when not given) and return it."""
    ledger, out = _p(spark, base).movement_ledger(read_table(spark, base, "movement_types")), out or new_folder(spark, "ledger")
    ledger.write.mode("overwrite").parquet(out)
    return spark.read.schema(ledger.schema).parquet(out)


back_pay = dataset("back_pay")
shift_punctuality = dataset("shift_punctuality")


def document_receipts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Receipts of the operation documents received; what was read goes to `out` (a new folder when not given)."""
    use_utc(spark)
    return received.document_receipts(read_table(spark, base, "received_documents"), out or new_folder(spark, "received"))


def type_catalog_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load the types in the catalogue documents received into `store` (a new folder when not given)."""
    use_utc(spark)
    return received.type_catalog_load(read_table(spark, base, "received_documents"), store or new_folder(spark, "types"))


def xml_intake(spark: SparkSession, base: str) -> DataFrame:
    """The rows of all operation documents received, by document, as an operation log without order numbers."""
    use_utc(spark)
    documents = read_table(spark, base, "received_documents").where("kind = 'operations'")
    parsed = xml.parse_documents(documents.select(F.col("document_id").cast("string").alias("source_file"), "content"))
    return union_operations(SimpleNamespace(**xml.shred_operations(parsed))).drop("kind_rank")
