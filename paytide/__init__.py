"""paytide: payroll and attendance analytics on Spark.

Reads catalogues and daily operation rows (hires, removals, deduction
attach/detach, shift assignments, clock marks, sign-in attempts), admits or
quarantines every row with set-based rules, builds the greedy payroll
calendar, and computes exact-decimal weekly and monthly payroll, deduction
lines, vacation balances, audit events, data-quality reports and
per-employee statements as lazy Spark DataFrames.
"""

from paytide.plans.payroll import Payroll
from paytide.sources.tables import read_tables

__all__ = ["Payroll", "read_tables"]
