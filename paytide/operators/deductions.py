"""Employee deductions: mandatory rows at hire, attach/detach intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.operators.employees import apart
from paytide.sources.tables import Tables


def mandatory_deductions(employees: DataFrame, t: Tables) -> DataFrame:
    """Every mandatory type attached to each employee on the hire day, value = rate * 100.

    The mandatory types come from the fixed-size catalogue as one array (a
    scalar subquery), which each employee row explodes.
    """
    mand = t.deduction_types.where("is_mandatory").select(
        F.collect_list(F.struct("deduction_type_id", "deduction_name", "rate"))).scalar()
    return (employees.select("doc", "hired_on", F.explode(mand).alias("_t"))
            .select("doc", "_t.deduction_type_id", "_t.deduction_name", F.col("hired_on").alias("assoc_date"),
                    (F.col("_t.rate") * F.lit(100)).cast("decimal(10,2)").alias("value")))


def _typed_ops(t: Tables, employees: DataFrame) -> DataFrame:
    types = F.broadcast(t.deduction_types.select("deduction_name", "deduction_type_id", "is_mandatory"))
    return (t.deduction_ops
            .join(employees.select("doc", "hired_on"), "doc", "left")
            .join(types, "deduction_name", "left"))


def attach_decisions(t: Tables, employees: DataFrame) -> DataFrame:
    """Classify attach rows; the first valid one per (doc, optional type) creates the association."""
    a = _typed_ops(t, employees).where(F.col("action") == "attach")
    emp_ok = F.col("hired_on").isNotNull() & (F.col("hired_on") <= F.col("op_date"))
    pre = (F.when(~emp_ok, "unknown_employee")
           .when(F.col("deduction_type_id").isNull(), "unknown_type")
           .when(F.col("fixed_amount").isNull(), "missing_amount")
           .when(F.col("is_mandatory"), "already_attached"))
    a = a.withColumn("_pre", pre)
    w = Window.partitionBy("doc", "deduction_type_id", apart(F.col("_pre").isNull())).orderBy("op_date", "source_file", "seq")
    a = a.withColumn("_n", F.row_number().over(w))
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(F.col("_n") > 1, "already_attached")
    return a.withColumn("reason", reason).drop("_pre", "_n")


def deduction_validity(mandatory: DataFrame, attaches: DataFrame, t: Tables,
                       employees: DataFrame) -> DataFrame:
    """Association intervals [assoc_date, dissoc_date) with their value.

    dissoc_date is the earliest detach op_date on or after assoc_date (a
    same-day detach counts, since detaches follow attaches within a day).
    """
    mand = mandatory.select("doc", "deduction_type_id", "assoc_date", "value", F.lit(True).alias("is_mandatory"))
    opt = (attaches.where(F.col("reason").isNull())
           .select("doc", "deduction_type_id", F.col("op_date").alias("assoc_date"),
                   F.col("fixed_amount").cast("decimal(10,2)").alias("value"), F.lit(False).alias("is_mandatory")))
    assoc = mand.unionByName(opt)
    det = detach_rows(t, employees)
    first_detach = (det.join(assoc.select("doc", "deduction_type_id", "assoc_date"), ["doc", "deduction_type_id"])
                    .where(F.col("op_date") >= F.col("assoc_date"))
                    .groupBy("doc", "deduction_type_id").agg(F.min("op_date").alias("dissoc_date")))
    return (assoc.join(first_detach, ["doc", "deduction_type_id"], "left")
            .select("doc", "deduction_type_id", "assoc_date", "dissoc_date", "value", "is_mandatory"))


def detach_rows(t: Tables, employees: DataFrame) -> DataFrame:
    return _typed_ops(t, employees).where(F.col("action") == "detach")


def detach_decisions(t: Tables, employees: DataFrame, validity: DataFrame) -> DataFrame:
    """Detach rows: the first one on or after the association date sets dissoc_date; others 'not_attached'."""
    d = detach_rows(t, employees).join(
        validity.select("doc", "deduction_type_id", "assoc_date"), ["doc", "deduction_type_id"], "left")
    eligible = F.col("assoc_date").isNotNull() & (F.col("op_date") >= F.col("assoc_date"))
    w = Window.partitionBy("doc", "deduction_type_id", apart(F.col("_ok"))).orderBy("op_date", "source_file", "seq")
    d = d.withColumn("_ok", eligible).withColumn("_n", F.row_number().over(w))
    return d.withColumn("reason", F.when(F.col("_ok") & (F.col("_n") == 1), F.lit(None).cast("string"))
                        .otherwise("not_attached")).drop("_ok", "_n")


def active_at(assoc_date: F.Column, dissoc_date: F.Column, day: F.Column) -> F.Column:
    """Whether an association with these dates is active on `day`."""
    return (assoc_date <= day) & (dissoc_date.isNull() | (dissoc_date > day))
