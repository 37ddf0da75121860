"""Day commitment, the greedy payroll calendar and attendance admission.

A day node (source_file, op_date) commits when all its clock rows are valid.
Validity of a row depends on the payroll weeks, and the weeks are built only
from dates having a committed node, so the two are resolved by a fixed point:
fail nodes on employee grounds, build weeks from the remaining dates, fail
nodes with an entry date outside the weeks opened by their op date, rebuild
the weeks, and repeat. Failed nodes never return. Weeks depend only on which
dates still have a node, so the rounds end as soon as no date was lost.

The fixed point iterates on small tables only: the distinct
(node, entry date) pairs of the clock rows and the calendar of weeks. The
calendar has one row per day at most and is the only thing the driver sees.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.functions.calendar import (greedy_week_starts, month_label, thursday_in_week,
                                        thursdays_in_month)
from paytide.functions.skew import salted_join
from paytide.sources.tables import OPERATIONS, Tables

NODE = ["source_file", "op_date"]
# Day nodes, one per site and operation day, are broadcast up to this number and joined by shuffle beyond.
BROADCAST_NODES = 200_000
OPERATION_DAYS = "op_date date, has_clock boolean"


def employee_reason() -> F.Column:
    """Reason a clock row is invalid on employee or null grounds (null if valid), given the columns of `absent_badges`."""
    return (F.when(F.col("doc").isNull() | F.col("entry_time").isNull(), "missing_doc")
            .when(F.col("_absent") & (F.col("hired_on").isNull() | (F.col("hired_on") > F.col("op_date"))), "unknown_employee")
            .when(F.col("removed_on").isNotNull() & (F.col("removed_on") <= F.col("op_date")),
                  "inactive_employee"))


def with_entry_date(marks: DataFrame) -> DataFrame:
    return marks.withColumn("entry_date", F.to_date("entry_time"))


def with_employee_reason(marks: DataFrame, absent: DataFrame) -> DataFrame:
    """Clock rows with the reason `emp_reason` why they are invalid on employee grounds, given the `absent_badges`.

    Joined with a salted join: one badge may carry a large share of all rows.
    """
    c = salted_join(marks, absent, "doc", "left",
                    spread=F.hash("source_file", "op_date", "seq"))
    return c.withColumn("emp_reason", employee_reason()).drop("hired_on", "removed_on", "_absent")


def day_bit(day: F.Column) -> F.Column:
    """The bit of a date in the number that stands for the days of its month."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def absent_days(marks: DataFrame, employees: DataFrame) -> DataFrame:
    """(doc, hired_on, removed_on, source_file, op_date) of clock rows from days when their badge belonged to no employee.

    The days of a badge in one file and month travel as the bits of one number, so
    the rows are combined before the shuffle, however many there are.
    """
    groups = (marks.where("doc is not null").groupBy("doc", "source_file", F.trunc("op_date", "MM").alias("month"))
              .agg(F.bit_or(day_bit(F.col("op_date"))).alias("days"))
              .join(employees.select("doc", "hired_on", "removed_on"), "doc", "left")
              .where(F.col("hired_on").isNull() | (F.col("hired_on") > F.col("month")) | (F.col("removed_on") <= F.last_day("month"))))
    days = F.filter(F.sequence("month", F.last_day("month")), lambda d: F.col("days").bitwiseAND(day_bit(d)) != 0)
    return (groups.select("doc", "hired_on", "removed_on", "source_file", F.explode(days).alias("op_date"))
            .where(F.col("hired_on").isNull() | (F.col("hired_on") > F.col("op_date")) | (F.col("removed_on") <= F.col("op_date"))))


def absent_badges(absent: DataFrame) -> DataFrame:
    """The badges of `absent_days` with their employee's dates; the clock rows of all others are valid on employee grounds."""
    return absent.select("doc", "hired_on", "removed_on", F.lit(True).alias("_absent")).distinct()


def all_nodes(t: Tables) -> DataFrame:
    out = None
    for name in OPERATIONS:
        n = t.get(name).select(*NODE).distinct()
        out = n if out is None else out.unionByName(n)
    return out.distinct()


def week_table(spark: SparkSession, weeks: list[dt.date]) -> DataFrame:
    """(week_start), held in the plan itself."""
    return spark.createDataFrame(pa.table({"week_start": pa.array(weeks, pa.date32())}))


def week_days(spark: SparkSession, weeks: list[dt.date]) -> DataFrame:
    """Date dimension: the seven days of each payroll week -> week_start."""
    return week_table(spark, weeks).select(F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("day"), "week_start")


@dataclass
class Calendar:
    """Result of the commitment fixed point."""

    nodes: DataFrame          # (source_file, op_date, committed)
    weeks: DataFrame          # (week_start)
    days: DataFrame           # (day, week_start), broadcast
    dates: DataFrame          # (op_date, has_clock) of every date with a committed node, settled ones included
    marks: DataFrame          # clock rows with entry_date
    absent: DataFrame         # badges with clock rows from days when they belonged to no employee
    iterations: int


def resolve_calendar(t: Tables, employees: DataFrame, materialize, settled: DataFrame | None = None,
                     first: dt.date | None = None) -> Calendar:
    """Run the commitment fixed point; each round materializes only the nodes still alive.

    With `settled` (op_date, has_clock), the committed dates before the day
    `first`, the calendar goes on from these, and clock rows are those since then.
    That day must begin a payroll week or lie behind all of them.
    """
    spark, marks = employees.sparkSession, with_entry_date(t.clock_marks)
    settled = spark.range(0).select(F.lit(None).cast("date").alias("op_date"), F.lit(True).alias("has_clock")) if settled is None else settled
    # per (node, entry date), whether any row lacks its document or entry; then the nodes invalid on employee grounds
    pairs = materialize(
        marks.groupBy(*NODE, "entry_date").agg(F.max(F.col("doc").isNull() | F.col("entry_time").isNull()).alias("_bad")), "pairs")
    absent = materialize(absent_days(marks, employees), "absent-days")
    judged = pairs.select(*NODE, "_bad").unionByName(absent.select(*NODE, F.lit(True).alias("_bad"))).groupBy(*NODE).agg(F.max("_bad").alias("_bad"), F.lit(True).alias("has_clock"))
    nodes, n_nodes = materialize.counted(
        all_nodes(t).where(F.lit(True) if first is None else F.col("op_date") >= F.lit(first)).join(judged, NODE, "left").select(*NODE, F.coalesce("_bad", F.lit(False)).alias("_bad"),
                                                       F.coalesce("has_clock", F.lit(False)).alias("has_clock")), "nodes")
    alive, known, iterations = nodes.where(~F.col("_bad")), None, 0
    while True:
        folded = settled.select("op_date").unionByName(alive.select("op_date")).agg(F.sort_array(F.collect_set("op_date")).alias("dates"))
        dates, weeks = folded.select("dates", greedy_week_starts(F.col("dates"))).first()
        if dates == known:
            break
        known, iterations = dates, iterations + 1
        days = F.broadcast(week_days(spark, weeks))
        live = pairs.join(alive.select(*NODE), NODE)
        bad = (live.join(days, live.entry_date == days.day, "left")
               .where(F.col("week_start").isNull() | (F.col("week_start") > F.col("op_date")))
               .select(*NODE).distinct())
        alive = materialize(alive.join(bad, NODE, "left_anti"), f"alive-{iterations}")
    status = materialize(nodes.join(alive.select(*NODE, F.lit(True).alias("_alive")), NODE, "left")
                         .select(*NODE, F.col("_alive").isNotNull().alias("committed")), "node-status")
    badges = materialize(absent_badges(absent), "absent-badges")
    committed = alive.groupBy("op_date").agg(F.max("has_clock").alias("has_clock"))
    return Calendar(F.broadcast(status) if n_nodes <= BROADCAST_NODES else status,
                    week_table(spark, weeks),
                    F.broadcast(week_days(spark, weeks)), settled.unionByName(committed), marks, badges, iterations)


def calendar_of_all_days(t: Tables, employees: DataFrame, materialize) -> Calendar:
    """The calendar if every day node committed, whatever marks it holds."""
    spark, marks = employees.sparkSession, with_entry_date(t.clock_marks)
    nodes = materialize(all_nodes(t).withColumn("committed", F.lit(True)), "all-nodes")
    weeks = nodes.agg(F.sort_array(F.collect_set("op_date")).alias("dates")).select(greedy_week_starts(F.col("dates"))).first()[0]
    days = F.broadcast(week_days(spark, weeks))
    badges = materialize(absent_badges(absent_days(marks, employees)), "absent-badges")
    usable = with_employee_reason(marks, badges).where("emp_reason is null").join(days, F.col("entry_date") == days.day).where("week_start <= op_date")
    dates = (nodes.select("op_date", F.lit(False).alias("has_clock")).unionByName(usable.select("op_date", F.lit(True).alias("has_clock")))
             .groupBy("op_date").agg(F.max("has_clock").alias("has_clock")))
    return Calendar(nodes, week_table(spark, weeks), days, materialize(dates, "all-dates"), marks, badges, 0)


def attendance_rows(cal: Calendar) -> DataFrame:
    """Every clock row with admitted flag, reason and payroll week (attendance admission)."""
    c = cal.marks.join(cal.nodes, NODE, "left")
    days = cal.days.withColumnRenamed("week_start", "_wk")
    c = c.join(days, c.entry_date == days.day, "left").drop("day")
    c = with_employee_reason(c, cal.absent)
    in_open_week = F.col("_wk").isNotNull() & (F.col("_wk") <= F.col("op_date"))
    reason = (F.when(F.col("emp_reason").isNotNull(), F.col("emp_reason"))
              .when(~in_open_week, "no_week")
              .when(~F.col("committed"), "day_rejected"))
    c = c.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())
    return c.withColumn("week_start", F.when(F.col("admitted"), F.col("_wk"))).drop("_wk")


def admitted_rows(cal: Calendar) -> DataFrame:
    """The admitted clock rows with their payroll week: those of committed nodes, which hold valid rows only."""
    c = cal.marks.join(cal.nodes.where("committed").select(*NODE), NODE)
    return c.join(cal.days.withColumnRenamed("day", "entry_date"), "entry_date").withColumn("admitted", F.lit(True))


def rejected_rows(cal: Calendar) -> DataFrame:
    """The rejected clock rows with their reason. Committed nodes hold none, so only the others are judged."""
    others = cal.marks.join(cal.nodes.where("committed").select(*NODE), NODE, "left_anti")
    return attendance_rows(replace(cal, marks=others)).where("reason is not null")


def committed_days(cal: Calendar, attendance: DataFrame) -> DataFrame:
    bad = (attendance.where(F.col("reason").isNotNull() & (F.col("reason") != "day_rejected"))
           .groupBy(*NODE).agg(F.count("*").alias("bad_rows")))
    return (cal.nodes.join(bad, NODE, "left")
            .select(*NODE, "committed", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")))


def payroll_weeks(cal: Calendar) -> DataFrame:
    ws = F.col("week_start")
    return cal.weeks.select(
        ws, F.date_add(ws, 6).alias("week_end"), F.trunc(ws, "MM").alias("month_start"),
        thursday_in_week(ws).alias("thursday_date"), ws.alias("opened_on"),
        thursdays_in_month(ws).alias("thursdays_in_month"))


def payroll_months(cal: Calendar) -> DataFrame:
    months = (cal.dates.groupBy(F.trunc("op_date", "MM").alias("month_start"))
              .agg(F.min("op_date").alias("opened_on")))
    weeks = cal.weeks.groupBy(F.trunc("week_start", "MM").alias("month_start")).agg(F.count("*").alias("weeks"))
    return (months.join(weeks, "month_start", "left")
            .select("month_start", F.last_day("month_start").alias("month_end"), "opened_on",
                    month_label(F.col("month_start")).alias("month_label"),
                    F.coalesce("weeks", F.lit(0)).cast("int").alias("weeks")))
