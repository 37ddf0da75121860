"""Per-employee statements and the administrator's employee screens.

Statements are built for all employees at once (one job, not one query per
employee); a screen for one employee is a filter on `doc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.constants import CCSS_PERCENT_SHOWN, CCSS_TYPE_ID, FIXED_AMOUNT_THRESHOLD
from paytide.functions.calendar import dmy, month_label
from paytide.functions.text import contains_literal, search_mode
from paytide.functions.timecalc import MONEY_T, dec, hours_from_micro, pay_amounts, round_money


def weekly_report(weekly: DataFrame) -> DataFrame:
    w = Window.partitionBy("doc").orderBy("week_start")
    week_end = F.date_add("week_start", 6)
    return weekly.select(
        "doc", "week_start", week_end.alias("week_end"),
        F.concat(dmy(F.col("week_start")), F.lit(" - "), dmy(week_end)).alias("week_label"),
        "gross", "total_deductions", "net", "ordinary_hours", "overtime_hours", "holiday_hours",
        F.row_number().over(w).cast("int").alias("ordinal"),
        F.count("*").over(Window.partitionBy("doc")).cast("int").alias("weeks_shown"))


def weekly_deduction_report(lines: DataFrame, validity: DataFrame, types: DataFrame) -> DataFrame:
    names = F.broadcast(types.select("deduction_type_id", "deduction_name"))
    cur = validity.select("doc", "deduction_type_id", F.col("value").alias("_value"))
    j = lines.join(names, "deduction_type_id", "left").join(cur, ["doc", "deduction_type_id"], "left")
    pct = (F.when(F.col("deduction_type_id") == CCSS_TYPE_ID, dec(CCSS_PERCENT_SHOWN))
           .when(F.col("_value") <= dec(FIXED_AMOUNT_THRESHOLD), F.col("_value") * F.lit(100))
           .otherwise(dec("0")))
    return j.select("doc", "week_start", "line_kind", "deduction_type_id", "deduction_name", "amount",
                    pct.cast("decimal(10,2)").alias("percentage"), (F.col("amount") == 0).alias("hidden"))


def attendance_detail(r: DataFrame) -> DataFrame:
    """Every mark with a shift, its split hours and their amounts at the employee's `hourly_wage`."""
    amt = pay_amounts(F.col("ordinary_uh"), F.col("overtime_uh"), F.col("holiday_uh"), F.col("hourly_wage"))

    def hrs(c):
        return round_money(hours_from_micro(F.col(c)), "decimal(12,2)")

    return r.select(
        "doc", "source_file", "op_date", "seq", "week_start", F.col("entry_date").alias("work_date"),
        F.date_format("entry_time", "HH:mm").alias("entry_hhmm"),
        F.date_format("exit_time", "HH:mm").alias("exit_hhmm"), "shift_name",
        hrs("ordinary_uh").alias("ordinary_hours"), hrs("overtime_uh").alias("overtime_hours"),
        hrs("holiday_uh").alias("holiday_hours"),
        round_money(amt["ordinary"]).alias("ordinary_amount"),
        round_money(amt["overtime"]).alias("overtime_amount"),
        round_money(amt["holiday"]).alias("holiday_amount"))


def monthly_report(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "doc", "month_start", month_label(F.col("month_start")).alias("month_label"),
        "gross", "total_deductions", "net",
        F.row_number().over(Window.partitionBy("doc").orderBy("month_start")).cast("int").alias("ordinal"),
        F.count("*").over(Window.partitionBy("doc")).cast("int").alias("months_shown"))


def monthly_deduction_report(mded: DataFrame, validity: DataFrame, types: DataFrame) -> DataFrame:
    names = F.broadcast(types.select("deduction_type_id", "deduction_name"))
    cur = validity.select("doc", "deduction_type_id", F.col("value").alias("_value"))
    j = mded.join(names, "deduction_type_id", "left").join(cur, ["doc", "deduction_type_id"], "left")
    return j.select("doc", "month_start", month_label(F.col("month_start")).alias("month_label"),
                    "deduction_type_id", "deduction_name", "amount",
                    F.coalesce(F.col("_value") * F.lit(100), dec("0")).cast(MONEY_T).alias("percentage"))


def employee_list(employees: DataFrame) -> DataFrame:
    return employees.where("is_active").select("doc", "full_name", "position_name", "hourly_wage")


def employee_search(employees: DataFrame, filter_text: str | None) -> DataFrame:
    """Active employees matching a filter: empty lists all, digits search doc, else the name."""
    mode, text = search_mode(filter_text)
    e = employees.where("is_active")
    if mode == "doc":
        e = e.where(contains_literal(F.col("doc"), text))
    elif mode == "name":
        e = e.where(contains_literal(F.col("full_name"), text))
    return e.select("doc", "full_name", "position_name", F.lit(mode).alias("matched_on"))
