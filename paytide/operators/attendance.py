"""Worked hours of admitted attendance, split under the week's shift limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.constants import DEFAULT_HOUR_LIMIT, SHIFT_HOUR_LIMITS
from paytide.functions.skew import busy_keys, split_join
from paytide.functions.timecalc import (hours_from_micro, micro_hours, minute_diff, round_money,
                                        split_micro_hours)
from paytide.sources.tables import Tables


#: Every ordinary-hour limit a shift can have.
HOUR_LIMITS = sorted({*SHIFT_HOUR_LIMITS.values(), DEFAULT_HOUR_LIMIT})


def with_minutes(rows: DataFrame, t: Tables) -> DataFrame:
    """Add the holiday flag, minutes and micro-hours of each mark."""
    hol = F.broadcast(t.holidays.select(F.col("holiday_date").alias("entry_date"),
                                        F.lit(True).alias("is_holiday")).distinct())
    return (rows.join(hol, "entry_date", "left")
            .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False)))
            .withColumn("minutes", minute_diff(F.col("entry_time"), F.col("exit_time")))
            .withColumn("uh", micro_hours(F.col("minutes"))))


def with_hours(rows: DataFrame, t: Tables) -> DataFrame:
    """Add minutes, micro-hours, holiday flag and the ordinary/overtime/holiday split at `hour_limit`."""
    return with_minutes(rows, t).withColumns(split_micro_hours(F.col("uh"), F.col("hour_limit"), F.col("is_holiday")))


def with_shift(marks: DataFrame, shifts: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    """Each mark with the columns of its week's shift; the marks of busy badges are split over several tasks."""
    return split_join(marks, shifts, ["doc", "week_start"], busy_keys(t.clock_marks, "doc"), F.hash("source_file", "op_date", "seq"), how)


def attendance_hours_rows(admitted: DataFrame, shifts: DataFrame, t: Tables) -> DataFrame:
    """Admitted clock rows having a shift for their week in `shifts`, with its columns and the split hours."""
    return with_hours(with_shift(admitted, shifts, t), t)


def attendance_hours(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_file", "op_date", "seq", "doc", "week_start", "shift_name", "minutes",
        hours_from_micro(F.col("uh"), "decimal(12,6)").alias("hours"), "is_holiday",
        hours_from_micro(F.col("ordinary_uh"), "decimal(12,6)").alias("ordinary_hours"),
        hours_from_micro(F.col("overtime_uh"), "decimal(12,6)").alias("overtime_hours"),
        hours_from_micro(F.col("holiday_uh"), "decimal(12,6)").alias("holiday_hours"))


def week_hours(admitted: DataFrame, shifts: DataFrame, t: Tables) -> DataFrame:
    """Exact micro-hours, marks and open marks per (doc, week) having a shift in `shifts`.

    The marks are summed under every hour limit before the shift picks one. So
    they are combined before the only shuffle, and the join meets one row per
    employee and week, however many marks one badge has. Hours that are not
    ordinary under a limit are overtime, so overtime needs no sums of its own.
    """
    split = {n: split_micro_hours(F.col("uh"), F.lit(n), F.col("is_holiday")) for n in HOUR_LIMITS}
    sums = (with_minutes(admitted, t).groupBy("doc", "week_start")
            .agg(*[F.sum(split[n]["ordinary_uh"]).alias(f"ordinary_uh_{n}") for n in HOUR_LIMITS],
                 F.sum(F.when(F.col("is_holiday"), 0).otherwise(F.coalesce("uh", F.lit(0)))).alias("worked_uh"),
                 F.sum(split[DEFAULT_HOUR_LIMIT]["holiday_uh"]).alias("holiday_uh"), F.count("*").alias("marks"),
                 F.count(F.when(F.col("exit_time").isNull(), 1)).alias("open_marks")))

    ordinary = F.coalesce(*[F.when(F.col("hour_limit") == n, F.col(f"ordinary_uh_{n}")) for n in HOUR_LIMITS])
    return (sums.join(shifts.select("doc", "week_start", "shift_name", "hour_limit"), ["doc", "week_start"])
            .select("doc", "week_start", "shift_name", ordinary.alias("ordinary_uh"), (F.col("worked_uh") - ordinary).alias("overtime_uh"), "holiday_uh",
                    "marks", "open_marks"))


def rounded_hours(uh_col: str, type_: str = "decimal(12,2)") -> F.Column:
    return round_money(hours_from_micro(F.col(uh_col)), type_)
