"""Management reports over the payroll marts (all set-based aggregations)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.functions.timecalc import MONEY_T, dec, hours_from_micro, micro_hours, minute_diff, round_money

ADDRESS = ["source_file", "op_date", "seq"]


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), dec("0")).cast(MONEY_T).alias(c)


def payroll_cost_by_position(weekly: DataFrame, employees: DataFrame) -> DataFrame:
    w = weekly.join(employees.select("doc", "position_name"), "doc")
    return (w.groupBy("position_name", F.trunc("week_start", "MM").alias("month_start"))
            .agg(F.countDistinct("doc").alias("employees"), _money_sum("gross"), _money_sum("ccss"),
                 _money_sum("total_deductions"), _money_sum("net")))


def hours_by_shift(week_sums: DataFrame) -> DataFrame:
    g = (week_sums.groupBy("shift_name", F.trunc("week_start", "MM").alias("month_start"))
         .agg(F.sum("marks").alias("marks"), F.countDistinct("doc").alias("employees"),
              F.sum("ordinary_uh").alias("o"), F.sum("overtime_uh").alias("x"), F.sum("holiday_uh").alias("h")))
    total = F.col("o") + F.col("x") + F.col("h")
    return g.select(
        "shift_name", "month_start", "marks", "employees",
        round_money(hours_from_micro(F.col("o")), MONEY_T).alias("ordinary_hours"),
        round_money(hours_from_micro(F.col("x")), MONEY_T).alias("overtime_hours"),
        round_money(hours_from_micro(F.col("h")), MONEY_T).alias("holiday_hours"),
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("x").cast("double") / total.cast("double")).alias("overtime_share"))


def holiday_premium(marks: DataFrame, shifts: DataFrame, employees: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per holiday: employees, holiday hours and the double-pay amount, from marks with their micro-hours.

    Hours are summed per (holiday, employee) first, so the joins to the shift
    and to the wage happen on one row per employee and holiday.
    """
    per_emp = (marks.where("is_holiday").groupBy("entry_date", "week_start", "doc")
               .agg(F.coalesce(F.sum("uh"), F.lit(0)).alias("uh"))
               .join(shifts.select("doc", "week_start"), ["doc", "week_start"], "left_semi")
               .join(employees.select("doc", "hourly_wage"), "doc")
               .withColumn("amt", hours_from_micro(F.col("uh")) * F.col("hourly_wage") * dec("2")))
    g = per_emp.groupBy(F.col("entry_date").alias("holiday_date")).agg(
        F.countDistinct("doc").alias("employees"), F.sum("uh").alias("uh"), F.sum("amt").alias("amt"))
    return (holidays.join(g, "holiday_date", "left")
            .select("holiday_id", "holiday_name", "holiday_date",
                    F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
                    F.coalesce(round_money(hours_from_micro(F.col("uh")), MONEY_T), dec("0").cast(MONEY_T))
                    .alias("holiday_hours"),
                    F.coalesce(round_money(F.col("amt")), dec("0").cast(MONEY_T)).alias("holiday_amount")))


def headcount_by_month(months: DataFrame, employees: DataFrame, admitted: DataFrame) -> DataFrame:
    """Hires, removals, active at month end and employees with attendance, per payroll month.

    Each employee contributes to the months of its hire, removal and active
    span, produced by exploding its month range (bounded by the calendar),
    instead of comparing every employee with every month.
    """
    m = months.select("month_start", "month_end")
    hires = employees.groupBy(F.trunc("hired_on", "MM").alias("month_start")).agg(F.count("*").alias("hires"))
    rem = (employees.where(F.col("removed_on").isNotNull())
           .groupBy(F.trunc("removed_on", "MM").alias("month_start")).agg(F.count("*").alias("removals")))
    # active at the end of month M: hired_on <= end(M) and (removed_on null or removed_on > end(M));
    # i.e. months from month(hired_on) up to the month before month(removed_on) when removed before its end
    lo, hi = months.select(F.min("month_start")).scalar(), months.select(F.max("month_start")).scalar()
    last_active = F.when(F.col("removed_on").isNull(), hi).when(
        F.col("removed_on") > F.last_day("removed_on"), F.trunc("removed_on", "MM")) \
        .otherwise(F.add_months(F.trunc("removed_on", "MM"), -1))
    span = employees.select(F.greatest(F.trunc("hired_on", "MM"), lo).alias("a"),
                            F.least(last_active, hi).alias("b"))
    active = (span.where(F.col("a") <= F.col("b"))
              .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month_start"))
              .groupBy("month_start").agg(F.count("*").alias("active_at_end")))
    att = (admitted.select(F.trunc("entry_date", "MM").alias("month_start"), "doc").distinct()
           .groupBy("month_start").agg(F.count("*").alias("with_attendance")))
    out = m
    for part in (hires, rem, active, att):
        out = out.join(part, "month_start", "left")
    return out.select("month_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("hires", "removals", "active_at_end", "with_attendance")])


def deduction_totals_by_type(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("deduction_type_id", "line_kind", F.trunc("week_start", "MM").alias("month_start"))
            .agg(_money_sum("amount"), F.countDistinct("doc").alias("employees"), F.count("*").alias("lines")))


def top_overtime_employees(week_sums: DataFrame, k: int = 10) -> DataFrame:
    """Top-k employees by exact overtime per month (ranks 1..k, ties by doc)."""
    s = (week_sums.groupBy(F.trunc("week_start", "MM").alias("month_start"), "doc")
         .agg(F.sum("overtime_uh").alias("x")).where(F.col("x") > 0))
    w = Window.partitionBy("month_start").orderBy(F.col("x").desc(), F.col("doc"))
    return (s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month_start", F.col("rank").cast("int"), "doc",
                    round_money(hours_from_micro(F.col("x")), MONEY_T).alias("overtime_hours")))


def year_to_date_pay(weekly: DataFrame) -> DataFrame:
    w = (Window.partitionBy("doc", F.year("week_start")).orderBy("week_start")
         .rangeBetween(Window.unboundedPreceding, 0))
    return weekly.select("doc", "week_start", "gross", "net",
                         F.sum("gross").over(w).cast(MONEY_T).alias("ytd_gross"),
                         F.sum("net").over(w).cast(MONEY_T).alias("ytd_net"))


def long_spans_around(spans: DataFrame) -> DataFrame:
    """How far spans of several days reach over the others of one doc: (doc, day, reach, next).

    `reach` is the last day of the longest span begun before `day`, and `next` the first
    end of another after `day`, which for a span of negative length is its later day.
    """
    long = spans.where("forward and last > first + 1")
    spans = spans.join(long.select("doc").distinct(), "doc", "left_semi")
    ends = F.expr("""if(forward, array(named_struct('day', first, 'end', first), named_struct('day', last, 'end', last)),
                        array(named_struct('day', first, 'end', last)))""")
    days = (spans.select("doc", F.inline(ends), F.lit(None).cast("int").alias("reach"))
            .unionByName(long.select("doc", F.col("first").alias("day"), F.lit(None).cast("int").alias("end"), F.col("last").alias("reach")))
            .groupBy("doc", "day").agg(F.min("end").alias("end"), F.max("reach").alias("reach")))
    by_day = Window.partitionBy("doc").orderBy("day")
    return days.select("doc", "day", F.max("reach").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("reach"),
                       F.min("end").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next"))


def attendance_anomalies(admitted: DataFrame) -> DataFrame:
    """Flag admitted marks with a negative span, a span over 24 h, or an overlap.

    Two marks of one doc overlap when each starts before the other ends. Each
    mark is placed in its first and last day, which is the only time that all
    marks are shuffled, and sorted there by its earlier end; copies of one address
    count once. A mark then overlaps an earlier one that ends after its entry, or a
    later one that starts before its exit. Marks of no or negative length only overlap
    marks of positive length around them. What happens on the days between is
    told by `long_spans_around`.
    """
    a, b = F.col("entry_time"), F.col("exit_time")
    marks = (admitted.where(a.isNotNull() & b.isNotNull())
             .select(*ADDRESS, "doc", F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), (a < b).alias("forward"))
             .withColumns({"first": F.unix_date(F.to_date("low")), "last": F.unix_date(F.to_date("high"))}))
    placed = marks.select(*ADDRESS, "doc", "low", "high", "forward", F.explode(F.array_distinct(F.array("first", "last"))).alias("day"))

    # with the address, marks of equal times have the same order in both directions
    order, address, group = ["low", "forward", "high", *ADDRESS], F.struct(*ADDRESS), Window.partitionBy("doc", "day")
    placed = placed.withColumn("_copy", F.lag(address).over(group.orderBy(*order)).eqNullSafe(address)).where("not _copy").drop("_copy")
    up, down = (group.orderBy(*o).rowsBetween(Window.unboundedPreceding, -1) for o in (order, [F.desc(c) for c in order]))
    forward, entry = F.col("forward"), F.expr("if(forward, low, high)")
    same_day = (F.coalesce(F.max(F.when(forward, F.col("high"))).over(up) > entry, F.lit(False))
                | forward & F.coalesce(F.min(entry).over(down) < F.col("high"), F.lit(False)))

    days = {"first": F.unix_date(F.to_date("low")), "last": F.unix_date(F.to_date("high"))}
    between = F.expr("""day = first and (reach > if(forward, first, last) or forward and next < last)
                        or day = last and forward and reach > last""")
    found = (placed.withColumn("overlapping", same_day).join(long_spans_around(marks), ["doc", "day"], "left").withColumns(days)
             .select(*ADDRESS, "doc", (~forward & (F.col("low") < F.col("high"))).alias("negative_span"),
                     (forward & (F.unix_micros("high") - F.unix_micros("low") > 86_400_000_000)).alias("over_24h"),
                     (F.col("overlapping") | F.coalesce(between, F.lit(False))).alias("overlapping"))
             .where("negative_span or over_24h or overlapping"))
    # a mark is found on one or both of its days
    return found.groupBy(*ADDRESS).agg(F.min("doc").alias("doc"), *[F.bool_or(c).alias(c) for c in ("negative_span", "over_24h", "overlapping")])


def repeated_marks(admitted: DataFrame, shifts: DataFrame) -> DataFrame:
    # most marks come once and are left out before addresses are counted
    copies = F.count("*").over(Window.partitionBy("doc", "entry_time", "exit_time"))
    g = (admitted.select(*ADDRESS, "doc", "entry_time", "exit_time", "week_start").withColumn("_copies", copies).where("_copies > 1")
         .groupBy("doc", "entry_time", "exit_time", "week_start")  # the entry decides the week
         .agg(F.count("*").alias("copies"), F.countDistinct(*ADDRESS).alias("addresses"))
         .join(shifts.select("doc", "week_start", F.lit(True).alias("_shift")), ["doc", "week_start"], "left")
         .withColumn("uh", F.when(F.col("_shift"), micro_hours(minute_diff(F.col("entry_time"), F.col("exit_time"))))))
    extra = hours_from_micro(F.coalesce("uh", F.lit(0).cast("bigint"))) * (F.col("copies") - 1)
    return g.select("doc", "entry_time", "exit_time", "copies", "addresses",
                    round_money(extra, "decimal(12,2)").alias("extra_hours"))


def late_marks(attendance_status: DataFrame) -> DataFrame:
    r = attendance_status.where(F.col("entry_time").isNotNull())
    return (r.groupBy(F.datediff("op_date", F.to_date("entry_time")).alias("days_late"))
            .agg(F.count("*").alias("rows"), F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
                 F.count(F.when(F.col("unpaid_reason").isNotNull(), 1)).alias("unpaid")))


def payroll_reconciliation(weekly: DataFrame, lines: DataFrame, monthly: DataFrame) -> DataFrame:
    wk = weekly.withColumn("month_start", F.trunc("week_start", "MM"))
    per = wk.groupBy("doc", "month_start").agg(
        F.sum(F.col("net") - (F.col("gross") - F.col("total_deductions"))).alias("weekly_gap"),
        F.sum("total_deductions").alias("_td"), F.sum("net").alias("_net"))
    ln = (lines.groupBy("doc", F.trunc("week_start", "MM").alias("month_start"))
          .agg(F.sum("amount").alias("_lines")))
    m = monthly.select("doc", "month_start", F.col("net").alias("_mnet"))
    j = per.join(ln, ["doc", "month_start"], "left").join(m, ["doc", "month_start"], "left")
    return j.select("doc", "month_start", F.col("weekly_gap").cast(MONEY_T).alias("weekly_gap"),
                    (F.coalesce("_lines", dec("0")) - F.col("_td")).cast(MONEY_T).alias("lines_gap"),
                    (F.col("_mnet") - F.col("_net")).cast(MONEY_T).alias("month_gap"))


def login_outcomes_daily(logins: DataFrame) -> DataFrame:
    return (logins.groupBy(F.to_date("attempted_at").alias("day"), "event_type_id", "result_code")
            .agg(F.count("*").alias("attempts"), F.countDistinct("username").alias("users"),
                 F.countDistinct("client_ip").alias("addresses")))


def weekly_close_summary(closes: DataFrame, weekly: DataFrame, unpaid: DataFrame) -> DataFrame:
    w = weekly.groupBy("week_start", "close_date").agg(
        F.count("*").alias("employees"), _money_sum("gross"), _money_sum("ccss"), _money_sum("total_deductions"),
        _money_sum("net"))
    u = unpaid.groupBy("week_start").agg(F.count("*").alias("unpaid_marks"))
    j = closes.join(w, ["week_start", "close_date"], "left").join(u, "week_start", "left")
    zero = dec("0").cast(MONEY_T)
    return j.select("close_date", "week_start", F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
                    *[F.coalesce(c, zero).alias(c) for c in ("gross", "ccss", "total_deductions", "net")],
                    F.coalesce("unpaid_marks", F.lit(0)).cast("bigint").alias("unpaid_marks"))


def month_close_summary(closes: DataFrame, monthly: DataFrame, mded: DataFrame, credits: DataFrame) -> DataFrame:
    mc = closes.where("is_month_close").select("close_date")
    m = monthly.groupBy(F.col("rolled_on").alias("close_date")).agg(
        F.count("*").alias("pairs"), F.countDistinct("month_start").alias("months"), _money_sum("gross"),
        _money_sum("net"))
    d = mded.groupBy(F.col("rolled_on").alias("close_date")).agg(F.count("*").alias("deduction_rows"))
    v = credits.groupBy("close_date").agg(F.count("*").alias("vacation_credited"))
    j = mc.join(m, "close_date", "left").join(d, "close_date", "left").join(v, "close_date", "left")
    zero = dec("0").cast(MONEY_T)
    return j.select("close_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "months")],
                    F.coalesce("gross", zero).alias("gross"), F.coalesce("net", zero).alias("net"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("deduction_rows", "vacation_credited")])


def shift_mix_by_week(shifts: DataFrame, admitted: DataFrame) -> DataFrame:
    assigned = shifts.groupBy("week_start", "shift_name").agg(F.count("*").alias("employees"))
    worked = admitted.select("doc", "week_start").distinct()
    without = (worked.join(shifts.select("doc", "week_start"), ["doc", "week_start"], "left_anti")
               .groupBy("week_start").agg(F.count("*").alias("employees"))
               .select("week_start", F.lit(None).cast("string").alias("shift_name"), "employees"))
    return assigned.unionByName(without.where(F.col("employees") > 0))


def deduction_enrollment(months: DataFrame, types: DataFrame, validity: DataFrame) -> DataFrame:
    """Per payroll month and deduction type: active at month end, attached and detached.

    An association is active at the end of every month from the month of its
    assoc_date up to the month before its dissoc_date's month (or that month
    itself when the detach falls after the month end, which cannot happen), so
    it is exploded over its month range instead of compared with all months.
    """
    m = months.select("month_start", "month_end")
    lo, hi = months.select(F.min("month_start")).scalar(), months.select(F.max("month_start")).scalar()
    # active on month_end(M): assoc_date <= month_end and (dissoc null or dissoc > month_end)
    first = F.trunc("assoc_date", "MM")
    last = F.when(F.col("dissoc_date").isNull(), hi).otherwise(
        F.when(F.col("dissoc_date") > F.last_day("dissoc_date"), F.trunc("dissoc_date", "MM"))
        .otherwise(F.add_months(F.trunc("dissoc_date", "MM"), -1)))
    span = validity.select("deduction_type_id", F.greatest(first, lo).alias("a"), F.least(last, hi).alias("b"))
    active = (span.where(F.col("a") <= F.col("b"))
              .select("deduction_type_id", F.explode(F.sequence("a", "b", F.expr("interval 1 month")))
                      .alias("month_start"))
              .groupBy("month_start", "deduction_type_id").agg(F.count("*").alias("active_at_end")))
    att = (validity.groupBy(F.trunc("assoc_date", "MM").alias("month_start"), "deduction_type_id")
           .agg(F.count("*").alias("attached")))
    det = (validity.where(F.col("dissoc_date").isNotNull())
           .groupBy(F.trunc("dissoc_date", "MM").alias("month_start"), "deduction_type_id")
           .agg(F.count("*").alias("detached")))
    # every (month, type) pair: each month row carries the catalogue's type ids
    # (a scalar subquery over the fixed-size catalogue) and explodes them
    type_ids = types.select(F.sort_array(F.collect_list("deduction_type_id"))).scalar()
    out = m.select("month_start", F.explode(type_ids).alias("deduction_type_id"))
    for part in (active, att, det):
        out = out.join(part, ["month_start", "deduction_type_id"], "left")
    return out.select("month_start", "deduction_type_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("active_at_end", "attached",
                                                                                  "detached")])


def net_pay_quantiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of weekly net per month (rank error <= n/accuracy)."""
    g = weekly.groupBy(F.trunc("week_start", "MM").alias("month_start")).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("net", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("month_start", "rows", *[F.col("_q")[i].cast(MONEY_T).alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_workers_daily(admitted: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (admitted.groupBy(F.col("entry_date").alias("work_date"))
            .agg(F.approx_count_distinct("doc", rsd).alias("workers"), F.count("*").alias("marks")))
