"""What changed for each employee, and the ledger of their pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.constants import KIND_RANK
from paytide.functions.timecalc import MONEY_T, pay_amounts, round_money
from paytide.operators.weekly import deduction_lines

RESULT_NO_FUNDS = 50011
ORDER = ["op_date", "_rank", "source_file", "seq", "_within"]


def deduction_changes_by_close(validity: DataFrame, types: DataFrame, closes: DataFrame) -> DataFrame:
    """Starts and ends of deductions under the first weekly close on or after them.

    The closes are bounded by the calendar and reach each row as one array.
    """
    before = F.lag("close_date").over(Window.orderBy("close_date"))
    calendar = (closes.select("close_date", before.alias("previous_close"))
                .select(F.array_sort(F.collect_list(F.struct("close_date", "previous_close")))).scalar())
    changes = F.array(F.struct(F.lit("started").alias("change"), F.col("assoc_date").alias("changed_on")),
                      F.struct(F.lit("ended").alias("change"), F.col("dissoc_date").alias("changed_on")))
    rows = (validity.where("dissoc_date is null or dissoc_date != assoc_date")
            .select("doc", "deduction_type_id", "value", F.inline(changes)).where("changed_on is not null")
            .withColumn("_closes", calendar)
            .withColumn("_c", F.expr("get(filter(_closes, c -> c.close_date >= changed_on), 0)")).where("_c is not null"))
    return (rows.join(F.broadcast(types.select("deduction_type_id", "deduction_name")), "deduction_type_id", "left")
            .select("_c.close_date", "doc", "deduction_type_id", "change", "_c.previous_close", "changed_on", "deduction_name",
                    F.col("value").cast("decimal(10,2)").alias("value")))


def employee_history(hires: DataFrame, mandatory: DataFrame, attaches: DataFrame, detaches: DataFrame, removals: DataFrame,
                     shift_decisions: DataFrame, validity: DataFrame, types: DataFrame) -> DataFrame:
    """Hire, deduction, shift and removal events of each employee, numbered in processing order."""
    def events(rows: DataFrame, event: str, rank: str, detail: str | None = None, value: str | None = None,
               week: str | None = None, within: str | None = None) -> DataFrame:
        pick = lambda name, kind: (F.col(name) if name else F.lit(None)).cast(kind)
        return rows.select("doc", "op_date", F.lit(KIND_RANK[rank]).alias("_rank"), "source_file", "seq",
                           F.coalesce(pick(within, "int"), F.lit(-1)).alias("_within"), F.lit(event).alias("event"),
                           pick(detail, "string").alias("detail"), pick(value, "decimal(10,2)").alias("value"),
                           pick(week, "date").alias("week_start"))

    hired = hires.where("admitted").select("doc", "op_date", "source_file", "seq", "position_name")
    names = F.broadcast(types.select("deduction_type_id", F.col("deduction_name").alias("type_name")))
    ended = (detaches.where("reason is null").select("doc", "deduction_type_id", "op_date", "source_file", "seq")
             .join(validity.select("doc", "deduction_type_id", "value"), ["doc", "deduction_type_id"]).join(names, "deduction_type_id"))
    last = F.max_by(F.struct("op_date", "source_file", "seq", "shift_name"), F.struct("op_date", "source_file", "seq"))
    weeks = (shift_decisions.where("reason is null").groupBy("doc", F.col("assigned_week").alias("week"))
             .agg(last.alias("_last")).select("doc", "week", "_last.*"))
    previous = F.lag("shift_name").over(Window.partitionBy("doc").orderBy("week"))  # one row for each payroll week
    shifts = weeks.withColumn("_previous", previous).where("_previous is null or _previous != shift_name")
    found = [
        events(hired, "hire", "hire", "position_name"),
        events(mandatory.join(hired.drop("position_name"), "doc"), "attach", "hire", "deduction_name", "value", within="deduction_type_id"),
        events(attaches.where("reason is null"), "attach", "attach", "deduction_name", "fixed_amount", within="deduction_type_id"),
        events(ended, "detach", "detach", "type_name", "value", within="deduction_type_id"),
        events(removals.where("reason is null"), "removal", "removal"),
        events(shifts, "shift", "shift", "shift_name", week="week")]
    rows = found[0]
    for other in found[1:]:
        rows = rows.unionByName(other)
    number = F.row_number().over(Window.partitionBy("doc").orderBy(*ORDER, "week_start"))
    return rows.select("doc", number.alias("event_no"), F.col("op_date").alias("event_date"), "event", "detail", "value", "week_start")


def movement_ledger(paid_weeks: DataFrame, deduction_types: DataFrame, movement_types: DataFrame) -> DataFrame:
    """Credits and debits of every paid week with the employee's running balance.

    A debit beyond the balance is rejected and changes nothing, so an employee's
    movements are folded in order: first over the weeks, for the balance that each
    begins with, then within each week. Neither array outgrows the calendar.
    """
    pay = pay_amounts(F.col("ordinary_uh"), F.col("overtime_uh"), F.col("holiday_uh"), F.col("hourly_wage"))
    linked = (deduction_types.join(movement_types, deduction_types["movement_type"] == movement_types["movement_name"], "left")
              .groupBy("deduction_type_id").agg(F.min("movement_type_id").alias("movement_type_id"))
              .select(F.map_from_entries(F.collect_list(F.struct("deduction_type_id", "movement_type_id")))).scalar())

    def move(movement_type_id: F.Column, action: str, amount: F.Column) -> F.Column:
        return F.struct(movement_type_id.cast("bigint").alias("movement_type_id"), F.lit(action).alias("action"), amount.cast(MONEY_T).alias("amount"))

    def after(balance: F.Column, m: F.Column) -> F.Column:
        credited = F.when(m["action"] == "C", balance + m["amount"])
        return credited.when(m["amount"] > balance, balance).otherwise(balance - m["amount"]).cast(MONEY_T)

    credits = F.array(*[move(F.lit(i), "C", round_money(pay[kind])) for i, kind in enumerate(("ordinary", "overtime", "holiday"), 1)])
    debits = F.transform("lines", lambda l: move(F.element_at("links", l["deduction_type_id"]), "D", l["amount"]))
    weeks = (paid_weeks.withColumns({"lines": deduction_lines(), "links": linked})
             .select("doc", "week_start", F.filter(F.concat(credits, debits), lambda m: m["amount"] != 0).alias("moves")))
    none = F.array(F.lit(0).cast(MONEY_T))
    opening = F.aggregate("weeks", none, lambda held, w: F.array_append(held, F.aggregate(w["moves"], F.element_at(held, -1), after)))
    folded = (weeks.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("week_start", "moves"))).alias("weeks"))
              .withColumn("opening", opening).select("doc", "opening", F.posexplode("weeks").alias("week_no", "w"))
              .select("doc", "w.week_start", "w.moves", F.expr("array(opening[week_no])").alias("held")))
    balances = F.aggregate("moves", F.col("held"), lambda held, m: F.array_append(held, after(F.element_at(held, -1), m)))
    rows = (folded.withColumn("balances", balances).select("doc", "week_start", "balances", F.posexplode("moves").alias("at", "m")))
    rejected = (F.col("m.action") == "D") & (F.col("m.amount") > F.expr("balances[at]"))
    return rows.select("doc", "week_start", (F.col("at") + 1).alias("line_no"), "m.movement_type_id", "m.action", "m.amount",
                       F.when(rejected, RESULT_NO_FUNDS).otherwise(0).alias("result_code"), F.expr("balances[at + 1]").alias("balance"))
