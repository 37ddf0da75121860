"""Shift calendar: the shift of each employee for each payroll week (upsert, last wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.functions.skew import salted_join
from paytide.functions.timecalc import hour_limit
from paytide.operators.days import NODE, Calendar
from paytide.sources.tables import Tables


def shift_decisions(t: Tables, employees: DataFrame, cal: Calendar) -> DataFrame:
    """Every shift row with the week it assigns and its reason when it does not count.

    Reasons, first failing: 'day_rejected' (node did not commit),
    'unknown_employee' (not hired by op_date, or already removed),
    'unknown_shift' (name not exactly in the catalogue), 'week_not_open'
    (week_start lies in no payroll week opened on or before op_date).
    """
    types = F.broadcast(t.shift_types.select("shift_name", F.lit(True).alias("_known")))
    days = cal.days.withColumnRenamed("week_start", "_wk")
    s = t.shift_ops
    s = salted_join(s, employees.select("doc", "hired_on", "removed_on"), "doc", "left",
                    spread=F.hash("source_file", "op_date", "seq"))
    s = (s.join(cal.nodes, NODE, "left")
         .join(types, "shift_name", "left")
         .join(days, s.week_start == days.day, "left").drop("day"))
    emp_ok = (F.col("hired_on").isNotNull() & (F.col("hired_on") <= F.col("op_date")) &
              (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("op_date"))))
    reason = (F.when(~F.coalesce(F.col("committed"), F.lit(True)), "day_rejected")
              .when(~emp_ok, "unknown_employee")
              .when(F.col("_known").isNull(), "unknown_shift")
              .when(F.col("_wk").isNull() | (F.col("_wk") > F.col("op_date")), "week_not_open"))
    return (s.withColumn("reason", reason)
            .withColumn("assigned_week", F.when(F.col("reason").isNull(), F.col("_wk")))
            .drop("_known", "_wk", "hired_on", "removed_on", "committed"))


def _last_shift(counting: DataFrame) -> DataFrame:
    # identical deliveries of one address tie, and carry the same values
    ord_ = F.struct("op_date", "source_file", "seq")
    return (counting.groupBy("doc", F.col("assigned_week").alias("week_start"))
            .agg(F.max_by(F.struct("shift_name", F.col("op_date").alias("assigned_on")), ord_).alias("_last"),
                 F.count("*").alias("rows"))
            .select("doc", "week_start", "_last.shift_name", "_last.assigned_on", "rows"))


def shift_calendar(decisions: DataFrame) -> DataFrame:
    """Final shift per (doc, week): the last counting row in processing order."""
    last = _last_shift(decisions.where(F.col("reason").isNull()))
    return last.select("doc", "week_start", "shift_name", hour_limit(F.col("shift_name")).alias("hour_limit"),
                       "assigned_on", "rows")


def shift_as_of_close(decisions: DataFrame, closes: DataFrame) -> DataFrame:
    """Shift per (doc, closed week) from counting rows loaded on or before the week's close."""
    c = closes.select(F.col("week_start").alias("assigned_week"), "close_date")
    rows = (decisions.where(F.col("reason").isNull()).join(F.broadcast(c), "assigned_week")
            .where(F.col("op_date") <= F.col("close_date")))
    return _last_shift(rows).withColumn("hour_limit", hour_limit(F.col("shift_name")))
