"""Hire admission, the employee dimension, removals and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.sources.tables import Tables


def with_copy_no(df: DataFrame) -> DataFrame:
    """Number identical deliveries of one address (source_file, op_date, seq) 1, 2, ...

    Rows with the same address are copies of one element, so the order among
    them is immaterial; the window is partitioned by address (tiny groups).
    """
    w = Window.partitionBy("source_file", "op_date", "seq").orderBy(*[c for c in df.columns])
    return df.withColumn("copy_no", F.row_number().over(w))


def processing_order(*extra: str):
    """Struct that sorts rows of one kind in processing order."""
    return F.struct("op_date", "source_file", "seq", *extra)


def apart(counts: F.Column) -> F.Column:
    """A window key that leaves rows which count together and parts the others, so that those without a document share no group."""
    return F.when(~counts, F.hash("source_file", "op_date", "seq"))


def hire_admission_frame(t: Tables, materialize) -> DataFrame:
    """Decide every hire row, reproducing the sequential first-come rule set-based.

    A hire is admitted when its position is known, user_type and both keys are
    present, and neither its doc nor its username was claimed by an earlier
    admitted row (app_users usernames are claimed from the start). Rejected
    rows claim nothing. The sequential rule is evaluated in rounds: a row that
    is first (in processing order) among the undecided rows of both its doc
    and its username is admitted; undecided rows sharing a key with it are
    rejected; repeat. Each round admits at least the earliest undecided row,
    and in practice nearly all rows are decided in the first round.
    """
    pos = F.broadcast(t.positions.select("position_name", F.lit(True).alias("_pos_ok")))
    users = F.broadcast(t.app_users.select("username", F.lit(True).alias("_reserved")).distinct())
    h = (with_copy_no(t.hire_ops)
         .withColumn("ord", processing_order("copy_no"))
         .join(pos, "position_name", "left")
         .join(users, "username", "left"))
    pre = (F.when(F.col("_pos_ok").isNull(), "unknown_position")
           .when(F.col("user_type").isNull(), "missing_user_type")
           .when(F.col("doc").isNull() | F.col("username").isNull(), "missing_key"))
    # not materialized: identical deliveries may swap copy numbers between
    # evaluations, which changes nothing since they are equal rows
    h = h.withColumn("pre_reason", pre)

    remaining = h.where(F.col("pre_reason").isNull() & F.col("_reserved").isNull()).select("doc", "username", "ord")
    accepted: DataFrame | None = None
    n_left = 1
    while n_left:
        by_doc = remaining.groupBy("doc").agg(F.min("ord").alias("_md"))
        by_user = remaining.groupBy("username").agg(F.min("ord").alias("_mu"))
        acc = (remaining.join(by_doc, "doc").join(by_user, "username")
               .where((F.col("ord") == F.col("_md")) & (F.col("ord") == F.col("_mu")))
               .select("doc", "username", "ord"))
        left = (remaining.join(acc.select("doc"), "doc", "left_anti")
                .join(acc.select("username"), "username", "left_anti"))
        decided, n_left = materialize.counted(
            acc.withColumn("_won", F.lit(True)).unionByName(left.withColumn("_won", F.lit(False))), "hire-round", ~F.col("_won"))
        won = decided.where("_won").drop("_won")
        accepted = won if accepted is None else accepted.unionByName(won)
        remaining = decided.where("not _won").drop("_won")

    won = accepted.select("ord", F.lit(True).alias("admitted"))
    doc_claim = accepted.select("doc", F.col("ord").alias("_claim_ord"))
    out = h.join(won, "ord", "left").join(doc_claim, "doc", "left")
    reason = (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
              .when(F.col("admitted"), F.lit(None).cast("string"))
              .when(F.col("_claim_ord") < F.col("ord"), "duplicate_doc")
              .otherwise("duplicate_username"))
    out = (out.withColumn("admitted", F.coalesce(F.col("admitted"), F.lit(False)))
           .withColumn("reason", reason)
           .withColumn("effective_user_type",
                       F.when(~F.col("admitted"), F.lit(None).cast("int"))
                       .when(F.col("user_type").isin(1, 2), F.col("user_type"))
                       .otherwise(F.lit(2))))
    return materialize(out.drop("_pos_ok", "_reserved", "_claim_ord", "pre_reason"), "hire-decisions")


def hire_admission(decisions: DataFrame) -> DataFrame:
    return decisions.select("source_file", "op_date", "seq", "doc", "username", "admitted", "reason",
                            "effective_user_type")


def removal_decisions(t: Tables, hired: DataFrame) -> DataFrame:
    """Classify removal rows: the first valid one per employee takes effect.

    Valid = the doc is an employee hired on or before the row's op_date.
    Later valid rows are 'already_removed'; invalid rows 'unknown_employee'.
    """
    r = t.removal_ops.join(hired.select("doc", "hired_on"), "doc", "left")
    valid = F.col("hired_on").isNotNull() & (F.col("hired_on") <= F.col("op_date"))
    # identical deliveries tie in this order; either may be the effective one
    w = Window.partitionBy("doc", "_valid", apart(F.col("_valid"))).orderBy("op_date", "source_file", "seq")
    r = r.withColumn("_valid", valid).withColumn("_n", F.row_number().over(w))
    reason = (F.when(~F.col("_valid"), "unknown_employee")
              .when(F.col("_n") > 1, "already_removed"))
    return r.withColumn("reason", reason).withColumn("valid_employee", F.col("_valid")).drop("_valid", "_n")


def employee_state(decisions: DataFrame, t: Tables) -> DataFrame:
    """One row per admitted employee with wage, hire and removal dates."""
    hired = (decisions.where("admitted")
             .join(F.broadcast(t.positions), "position_name")
             .select("doc", "full_name", "position_name", "hourly_wage", "username",
                     "hire_date", F.col("op_date").alias("hired_on"), "password_token",
                     "effective_user_type"))
    removed = (t.removal_ops.join(hired.select("doc", "hired_on"), "doc")
               .where(F.col("op_date") >= F.col("hired_on"))
               .groupBy("doc").agg(F.min("op_date").alias("removed_on")))
    return (hired.join(removed, "doc", "left")
            .withColumn("is_active", F.col("removed_on").isNull()))


EMPLOYEE_COLUMNS = ["doc", "full_name", "position_name", "hourly_wage", "username", "hire_date",
                    "hired_on", "removed_on", "is_active"]


def user_directory(decisions: DataFrame, t: Tables) -> DataFrame:
    """Catalogue accounts plus one account per admitted hire."""
    cat = t.app_users.select("username", "password_token", "user_type", F.lit("catalogue").alias("source"),
                             F.lit(None).cast("string").alias("doc"),
                             F.lit(None).cast("date").alias("created_on"))
    hires = decisions.where("admitted").select(
        "username", "password_token", F.col("effective_user_type").alias("user_type"),
        F.lit("hire").alias("source"), "doc", F.col("op_date").alias("created_on"))
    return cat.unionByName(hires)
