"""Weekly closes: schedule, payroll per close, voluntary deductions and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.constants import CCSS_TYPE_ID, THURSDAY
from paytide.functions.timecalc import (MONEY_T, deduction_amount, hours_from_micro, pay_amounts,
                                        round_money)
from paytide.operators.attendance import week_hours
from paytide.operators.days import Calendar
from paytide.operators.deductions import active_at


def close_schedule(cal: Calendar) -> DataFrame:
    """Committed Thursday op dates on or after the first admitted clock row's op date.

    Each closes the payroll week containing it; a Thursday that is the last
    day of its month also runs the month close. A committed node holds only
    valid clock rows, so the first admitted op date is that of the first
    committed node having clock rows.
    """
    first = cal.dates.where("has_clock").select(F.min("op_date")).scalar()
    closes = (cal.dates
              .where((F.dayofweek("op_date") == THURSDAY) & (F.col("op_date") >= first))
              .select(F.col("op_date").alias("close_date")))
    return (closes.join(cal.days, closes.close_date == cal.days.day)
            .select("close_date", "week_start",
                    (F.col("close_date") == F.last_day("close_date")).alias("is_month_close")))


def weekly_calc(admitted: DataFrame, closes: DataFrame, shifts_at_close: DataFrame,
                employees: DataFrame, validity: DataFrame, t) -> DataFrame:
    """Per (doc, closed week): hour sums, amounts and voluntary deductions as of the close.

    Counts admitted rows of the week loaded on or before the close, under the
    shift in force at the close; then joins the wage after aggregating, so
    the join to the employee dimension happens on one row per employee-week.
    An employee has one deduction of each type at most, so all of them come along
    as one array, and `items` holds those active at the close with their unrounded
    amounts. Payroll and deduction lines need no further join.
    """
    c = F.broadcast(closes.select("week_start", "close_date"))
    in_time = admitted.join(c, "week_start").where(F.col("op_date") <= F.col("close_date")).drop("close_date")
    sums = week_hours(in_time, shifts_at_close, t).join(c, "week_start")
    own = validity.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("deduction_type_id", "assoc_date", "dissoc_date", "value"))).alias("deductions"))
    sums = sums.join(employees.select("doc", "hourly_wage").join(own, "doc", "left"), "doc")
    amt = pay_amounts(F.col("ordinary_uh"), F.col("overtime_uh"), F.col("holiday_uh"), F.col("hourly_wage"))
    active = F.filter("deductions", lambda d: active_at(d["assoc_date"], d["dissoc_date"], F.col("close_date")))
    items = F.transform(active, lambda d: F.struct(d["deduction_type_id"].alias("deduction_type_id"),
                                                   deduction_amount(d["value"], F.col("gross")).alias("amount_exact")))
    return sums.select(
        "doc", "week_start", "close_date", "shift_name", "hourly_wage",
        "ordinary_uh", "overtime_uh", "holiday_uh", "deductions",
        round_money(amt["gross"]).alias("gross"), round_money(amt["ccss"]).alias("ccss")).withColumn("items", items).drop("deductions")


def voluntary_total() -> F.Column:
    """Sum of the unrounded voluntary deductions of a `weekly_calc` row."""
    zero = F.lit(0).cast("decimal(38,4)")
    return F.coalesce(F.aggregate("items", zero, lambda total, i: (total + F.coalesce(i["amount_exact"], zero)).cast("decimal(38,4)")), zero)


def weekly_voluntary(calc: DataFrame) -> DataFrame:
    return calc.where(F.size("items") > 0).select("doc", "week_start", round_money(voluntary_total()).alias("voluntary"),
                                                  F.size("items").cast("bigint").alias("associations"))


def weekly_payroll(calc: DataFrame) -> DataFrame:
    vol_c = voluntary_total()

    def int_hours(c):
        return round_money(hours_from_micro(F.col(c)), "decimal(18,2)").cast("int")

    return calc.select(
        "doc", "week_start", "close_date", "shift_name",
        int_hours("ordinary_uh").alias("ordinary_hours"), int_hours("overtime_uh").alias("overtime_hours"),
        int_hours("holiday_uh").alias("holiday_hours"),
        F.col("gross").cast(MONEY_T).alias("gross"), F.col("ccss").cast(MONEY_T).alias("ccss"),
        round_money(F.col("ccss") + vol_c).alias("total_deductions"),
        round_money(F.col("gross") - F.col("ccss") - vol_c).alias("net"))


def deduction_lines() -> F.Column:
    """The deduction lines of a `weekly_calc` row: social security first, then the voluntary ones by type."""
    def line(kind: str, type_id: F.Column, amount: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("line_kind"), type_id.alias("deduction_type_id"), amount.alias("amount"))

    voluntary = F.transform("items", lambda i: line("voluntary", i["deduction_type_id"], round_money(i["amount_exact"])))
    ccss = F.array(line("ccss", F.lit(CCSS_TYPE_ID), F.col("ccss").cast(MONEY_T)))
    return F.when(F.col("items").isNull(), ccss).otherwise(F.concat(ccss, voluntary))


def weekly_deduction_lines(calc: DataFrame) -> DataFrame:
    return calc.select("doc", "week_start", "close_date", F.inline(deduction_lines()))


def weekly_gross(sums: DataFrame, employees: DataFrame) -> DataFrame:
    """Gross and CCSS per (doc, week) over all admitted attendance (closed or not)."""
    s = sums.join(employees.select("doc", "hourly_wage"), "doc")
    amt = pay_amounts(F.col("ordinary_uh"), F.col("overtime_uh"), F.col("holiday_uh"), F.col("hourly_wage"))
    return s.select("doc", "week_start", "shift_name", "hourly_wage",
                    round_money(amt["ordinary"]).alias("ordinary_amount"),
                    round_money(amt["overtime"]).alias("overtime_amount"),
                    round_money(amt["holiday"]).alias("holiday_amount"),
                    round_money(amt["gross"]).alias("gross"), round_money(amt["ccss"]).alias("ccss"))
