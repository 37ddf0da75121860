"""Month closes: roll-ups that never extend a pair, deductions, vacation, period status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.constants import VACATION_DAYS_PER_CLOSE
from paytide.functions.timecalc import MONEY_T, dec


def month_close_index(closes: DataFrame) -> DataFrame:
    """For every weekly close date: the first month close on or after it.

    The close schedule has one row per closed week, so this window runs over
    a calendar-sized table.
    """
    w = Window.orderBy(F.col("close_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return closes.select(
        "close_date",
        F.min(F.when(F.col("is_month_close"), F.col("close_date"))).over(w).alias("next_month_close"))


def _roll(lines: DataFrame, keys: list[str], closes: DataFrame, sums: list[str]) -> DataFrame:
    """Roll up `lines` (with close_date) per key at the first month close reaching the key.

    A key is rolled up at the first month close on or after its earliest
    weekly close; its rows closed later are left out. So each row counts for
    its next month close, and of a key's sums the earliest stays.
    """
    idx = F.broadcast(month_close_index(closes).where("next_month_close is not null"))
    per_close = (lines.join(idx, "close_date").groupBy(*keys, F.col("next_month_close").alias("rolled_on"))
                 .agg(*[F.sum(c).cast(MONEY_T).alias(c) for c in sums], F.count("*").alias("_rows")))
    kept = F.struct("rolled_on", *sums, "_rows")
    return per_close.groupBy(*keys).agg(F.min_by(kept, "rolled_on").alias("_kept")).select(*keys, "_kept.*")


def monthly_payroll(weekly: DataFrame, closes: DataFrame) -> DataFrame:
    w = weekly.withColumn("month_start", F.trunc("week_start", "MM"))
    out = _roll(w, ["doc", "month_start"], closes, ["gross", "total_deductions", "net"])
    return out.select("doc", "month_start", "rolled_on", "gross", "total_deductions", "net",
                      F.col("_rows").alias("weeks"))


def monthly_deductions(lines: DataFrame, closes: DataFrame) -> DataFrame:
    l = lines.withColumn("month_start", F.trunc("week_start", "MM"))
    out = _roll(l, ["doc", "month_start", "deduction_type_id"], closes, ["amount"])
    return out.select("doc", "month_start", "deduction_type_id", "rolled_on", "amount")


def monthly_payroll_complete(weekly: DataFrame) -> DataFrame:
    return (weekly.groupBy("doc", F.trunc("week_start", "MM").alias("month_start"))
            .agg(F.sum("gross").cast(MONEY_T).alias("gross"),
                 F.sum("total_deductions").cast(MONEY_T).alias("total_deductions"),
                 F.sum("net").cast(MONEY_T).alias("net"), F.count("*").alias("weeks")))


def month_closes(closes: DataFrame) -> DataFrame:
    """Month-close dates with their ordinal k = 1..K (calendar-sized)."""
    m = closes.where("is_month_close").select("close_date")
    return m.select("close_date", F.row_number().over(Window.orderBy("close_date")).alias("k"))


def vacation_credits(employees: DataFrame, monthly: DataFrame, closes: DataFrame) -> DataFrame:
    """(doc, close_date) for every month close at which the employee earns vacation.

    An employee earns at month close m when not removed on or before m and
    having a monthly payroll row rolled on or before m. Those closes form a
    contiguous run of the month-close sequence, from the first roll-up up to
    the last close before removal, so they are produced by exploding an
    ordinal range; every join is an equi-join against calendar-sized tables.
    """
    mc = month_closes(closes)
    k_total = mc.select(F.max("k")).scalar()
    # day -> number of month closes strictly before it, for days after the
    # first month close up to the last one (earlier days: 0, later days: K)
    nxt = mc.withColumn("_next", F.lead("close_date").over(Window.orderBy("close_date")))
    before_day = F.broadcast(nxt.where(F.col("_next").isNotNull()).select(
        F.explode(F.sequence(F.date_add("close_date", 1), "_next")).alias("removed_on"),
        F.col("k").alias("_k_day")))
    first_close = mc.select(F.min("close_date")).scalar()
    last_close = mc.select(F.max("close_date")).scalar()
    first = (monthly.groupBy("doc").agg(F.min("rolled_on").alias("close_date"))
             .join(F.broadcast(mc), "close_date").select("doc", F.col("k").alias("k_first")))
    emp = employees.select("doc", "removed_on").join(first, "doc").join(before_day, "removed_on", "left")
    k_last = (F.when(F.col("removed_on").isNull() | (F.col("removed_on") > last_close), k_total)
              .when(F.col("removed_on") <= first_close, F.lit(0))
              .otherwise(F.col("_k_day")))
    credits = (emp.withColumn("k_last", k_last).where(F.col("k_last") >= F.col("k_first"))
               .select("doc", F.explode(F.sequence("k_first", "k_last")).alias("k")))
    return credits.join(F.broadcast(mc), "k").select("doc", "close_date")


def vacation_accrual(employees: DataFrame, credits: DataFrame) -> DataFrame:
    n = credits.groupBy("doc").agg(F.count("*").alias("closes"))
    return (employees.select("doc").join(n, "doc", "left")
            .select("doc", F.coalesce("closes", F.lit(0)).cast("int").alias("closes"))
            .withColumn("balance", (F.col("closes").cast("decimal(10,0)") * dec(VACATION_DAYS_PER_CLOSE))
                        .cast("decimal(10,2)")))


def period_status(weeks: DataFrame, months: DataFrame, closes: DataFrame, monthly: DataFrame) -> DataFrame:
    last_week = weeks.select(F.max("week_start")).scalar()
    last_month = months.select(F.max("month_start")).scalar()
    paid_weeks = closes.select("week_start", F.lit(True).alias("_paid")).distinct()
    rolled = monthly.select("month_start", F.lit(True).alias("_rolled")).distinct()
    w = (weeks.join(paid_weeks, "week_start", "left")
         .select(F.lit("week").alias("period_kind"), F.col("week_start").alias("period_start"),
                 (F.col("week_start") < last_week).alias("is_closed"),
                 F.coalesce("_paid", F.lit(False)).alias("paid")))
    m = (months.join(rolled, "month_start", "left")
         .select(F.lit("month").alias("period_kind"), F.col("month_start").alias("period_start"),
                 ((F.col("month_start") < last_month) | F.col("_rolled").isNotNull()).alias("is_closed"),
                 F.coalesce("_rolled", F.lit(False)).alias("paid")))
    return w.unionByName(m)
