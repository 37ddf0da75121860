"""Pay still owed, deductions to correct, and how punctual and present employees are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.timecalc import MONEY_T, round_money
from paytide.operators.deductions import active_at
from paytide.operators.quality import TIME_FORMAT

DAY = 24 * 60


def back_pay(gross: DataFrame, weekly: DataFrame) -> DataFrame:
    """Weeks whose pay under all admitted attendance differs from what their close paid."""
    paid = weekly.select("doc", "week_start", "close_date", F.col("gross").alias("_gross"), F.col("ccss").alias("_ccss"))
    zero = F.lit(0).cast(MONEY_T)
    j = (gross.join(paid, ["doc", "week_start"], "left")
         .withColumn("paid_gross", F.coalesce("_gross", zero))
         .withColumn("due_gross", (F.col("gross") - F.col("paid_gross")).cast(MONEY_T))
         .withColumn("due_ccss", (F.col("ccss") - F.coalesce("_ccss", zero)).cast(MONEY_T)))
    return j.where("due_gross != 0 or due_ccss != 0").select(
        "doc", "week_start", "close_date", "paid_gross", "due_gross", "due_ccss", (F.col("due_gross") - F.col("due_ccss")).cast(MONEY_T).alias("due_net"))


def _minute_of_day(text: Column) -> Column:
    return F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int")


def shift_punctuality(rows: DataFrame, shift_types: DataFrame) -> DataFrame:
    """Late arrivals and early departures per employee and week, in whole minutes.

    The planned start is the shift's start nearest to the entry (the earlier one
    of two), the planned end the first end of the shift after it.
    """
    times = (shift_types.groupBy("shift_name").agg(F.min_by(F.struct("start_time", "end_time"), "shift_id").alias("t"))
             .where(F.col("t.start_time").rlike(TIME_FORMAT) & F.col("t.end_time").rlike(TIME_FORMAT))
             .select("shift_name", _minute_of_day(F.col("t.start_time")).alias("_start"), _minute_of_day(F.col("t.end_time")).alias("_end")))
    after = F.pmod(F.hour("entry_time") * 60 + F.minute("entry_time") - F.col("_start"), F.lit(DAY))
    length = F.pmod(F.col("_end") - F.col("_start") - 1, F.lit(DAY)) + 1
    r = (rows.where("minutes is null or minutes >= 0").join(F.broadcast(times), "shift_name")
         .withColumn("_after", F.when(after <= DAY // 2, after).otherwise(after - DAY))
         .withColumn("_late", F.greatest("_after", F.lit(0)))
         .withColumn("_early", F.greatest(F.coalesce(length - F.col("_after") - F.col("minutes"), F.lit(0)), F.lit(0))))
    return r.groupBy("doc", "week_start", "shift_name").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(F.col("_late") > 0).alias("late_marks"), F.sum("_late").cast("bigint").alias("late_minutes"),
        F.count_if(F.col("_early") > 0).alias("early_exits"), F.sum("_early").cast("bigint").alias("early_minutes"))


def absent_weeks(shifts: DataFrame, admitted: DataFrame, attendance: DataFrame, days: DataFrame, employees: DataFrame) -> DataFrame:
    """Weeks with a shift but no admitted mark, and how many marks sent for them were lost.

    A lost mark is also found under a document written with spaces or dashes.
    """
    def plain(doc: str) -> Column:
        return F.translate(doc, " -", "").alias("plain")

    lost = (attendance.where("not admitted").join(days.select(F.col("day").alias("entry_date"), F.col("week_start").alias("week")), "entry_date")
            .groupBy(plain("doc"), F.col("week").alias("week_start")).agg(F.count(F.lit(1)).alias("lost_marks")))
    left = F.when(F.col("removed_on") <= F.date_add("week_start", 6), F.col("removed_on"))
    return (shifts.join(admitted.groupBy("doc", "week_start").agg(F.lit(1).alias("_n")), ["doc", "week_start"], "left_anti")
            .join(employees.select("doc", plain("doc"), "removed_on"), "doc").join(lost, ["plain", "week_start"], "left")
            .select("doc", "week_start", "shift_name", F.coalesce("lost_marks", F.lit(0)).alias("lost_marks"), left.alias("removed_on")))


def deduction_refunds(lines: DataFrame, weekly: DataFrame, validity: DataFrame, types: DataFrame) -> DataFrame:
    """Weekly deductions that differ from what the catalogue declares, with the amount to refund (negative: to collect)."""
    key = ["doc", "week_start", "deduction_type_id"]
    charged = lines.groupBy(*key, "close_date").agg(F.sum("amount").cast(MONEY_T).alias("charged"))
    declared = F.broadcast(types.select("deduction_type_id", "deduction_name", "is_mandatory", "is_percentage", "rate"))
    j = charged.join(weekly.select("doc", "week_start", "gross"), ["doc", "week_start"]).join(declared, "deduction_type_id", "left")
    chosen = validity.select("doc", "deduction_type_id", "assoc_date", "dissoc_date", F.col("value").alias("chosen"))
    j = j.join(chosen, ["doc", "deduction_type_id"], "left")
    value = F.when(F.col("is_mandatory"), F.col("rate").cast("decimal(12,4)")).when(active_at(F.col("assoc_date"), F.col("dissoc_date"), F.col("close_date")), F.col("chosen").cast("decimal(12,4)"))
    due = F.when(F.col("is_percentage"), F.col("gross").cast("decimal(20,2)") * value).otherwise(value)
    return (j.withColumn("due", round_money(F.coalesce(due, F.lit(0))))
            .select(*key, "deduction_name", "charged", "due", (F.col("charged") - F.col("due")).cast(MONEY_T).alias("refund")).where("refund != 0"))


def rejected_day_pay(paid: DataFrame, corrected: DataFrame) -> DataFrame:
    """Weeks whose pay differs between the payroll as paid and one that rejects unusable marks only."""
    key, amounts = ["doc", "week_start"], ["gross", "total_deductions", "net"]
    sides = [df.select(*key, *[F.col(c).alias(f"{side}_{c}") for c in amounts]) for df, side in ((paid, "paid"), (corrected, "corrected"))]
    zero = F.lit(0).cast(MONEY_T)
    j = sides[0].join(sides[1], key, "full").withColumns({f"{side}_{c}": F.coalesce(f"{side}_{c}", zero) for side in ("paid", "corrected") for c in amounts})
    return j.where(" or ".join(f"paid_{c} != corrected_{c}" for c in amounts)).select(
        *key, "paid_gross", "corrected_gross", "paid_net", "corrected_net", (F.col("corrected_net") - F.col("paid_net")).cast(MONEY_T).alias("due_net"))
