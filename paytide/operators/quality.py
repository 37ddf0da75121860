"""Quarantine, per-node metrics, unpaid attendance and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.operators.attendance import with_shift
from paytide.operators.oplog import deduction_kind, union_operations
from paytide.sources.tables import SCHEMAS, Tables

Q_COLUMNS = ["op_kind", "source_file", "op_date", "seq", "doc", "reason"]


def _q(df: DataFrame, kind: Column | str) -> DataFrame:
    k = F.lit(kind) if isinstance(kind, str) else kind
    return df.where(F.col("reason").isNotNull()).select(k.alias("op_kind"), "source_file", "op_date", "seq",
                                                        "doc", "reason")


def quarantine(hires: DataFrame, removals: DataFrame, attaches: DataFrame, detaches: DataFrame,
               shifts: DataFrame, attendance: DataFrame, t: Tables) -> DataFrame:
    """Every operation row that has no effect, with the reason (copies once per delivery)."""
    other = (t.deduction_ops.where(deduction_kind(F.col("action")).isNull())
             .withColumn("reason", F.lit("unknown_action")))
    parts = [_q(hires, "hire"), _q(removals, "removal"), _q(attaches, "attach"), _q(detaches, "detach"),
             _q(other, F.lit(None).cast("string")), _q(shifts, "shift"), _q(attendance, "clock")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def operation_metrics(t: Tables, quarantined: DataFrame) -> DataFrame:
    keys = ["source_file", "op_date", "op_kind"]
    rows = union_operations(t).groupBy(*keys).agg(F.count("*").alias("rows"))
    rej = quarantined.groupBy(*keys).agg(F.count("*").alias("rejected"))
    j = rows.join(rej, [rows[k].eqNullSafe(rej[k]) for k in keys], "left") \
        .select(*[rows[k] for k in keys], "rows", F.coalesce("rejected", F.lit(0)).alias("rejected"))
    return j.select(*keys, "rows", (F.col("rows") - F.col("rejected")).alias("admitted"), "rejected")


def paid_status(admitted: DataFrame, closes: DataFrame, shifts_at_close: DataFrame, t: Tables) -> DataFrame:
    """Admitted clock rows with the reason they are never paid (null when paid)."""
    c = F.broadcast(closes.select("week_start", "close_date"))
    s = shifts_at_close.select("doc", "week_start", F.lit(True).alias("_has_shift"))
    j = with_shift(admitted.join(c, "week_start", "left"), s, t, "left")
    reason = (F.when(F.col("close_date").isNull(), "week_never_closed")
              .when(F.col("op_date") > F.col("close_date"), "loaded_after_close")
              .when(F.col("_has_shift").isNull(), "no_shift"))
    return j.withColumn("unpaid_reason", reason).drop("_has_shift")


def unpaid_attendance(status: DataFrame) -> DataFrame:
    return status.where(F.col("unpaid_reason").isNotNull()).select(
        "source_file", "op_date", "seq", "doc", "week_start", F.col("unpaid_reason").alias("reason"))


# ---- data quality ---------------------------------------------------------------

def _key_text(cols: list[str], df: DataFrame) -> Column:
    parts = []
    for c in cols:
        dt = df.schema[c].dataType.simpleString()
        parts.append(F.date_format(F.col(c), "yyyy-MM-dd") if dt == "date" else F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def _repeats(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    whole = F.struct(*[F.col(c) for c in df.columns])
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    g = df.where(present)
    g = g.groupBy(*cols).agg(F.count("*").alias("occurrences"), F.min(whole).alias("_lo"),
                             F.max(whole).alias("_hi")).where(F.col("occurrences") > 1)
    return g.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                    _key_text(cols, df).alias("key_value"), "occurrences",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


UNIQUE_KEYS = [
    ("positions", ["position_name"]), ("shift_types", ["shift_id"]), ("shift_types", ["shift_name"]),
    ("holidays", ["holiday_id"]), ("holidays", ["holiday_date"]),
    ("deduction_types", ["deduction_type_id"]), ("deduction_types", ["deduction_name"]),
    ("error_codes", ["error_code"]), ("app_users", ["user_id"]), ("app_users", ["username"]),
    ("login_attempts", ["attempt_id"]),
    ("hire_ops", ["source_file", "op_date", "seq"]), ("removal_ops", ["source_file", "op_date", "seq"]),
    ("deduction_ops", ["source_file", "op_date", "seq"]), ("shift_ops", ["source_file", "op_date", "seq"]),
    ("clock_marks", ["source_file", "op_date", "seq"]),
]


def dq_unique(t: Tables, admitted_hires: DataFrame) -> DataFrame:
    parts = [_repeats(t.get(name), name, cols) for name, cols in UNIQUE_KEYS]
    hires = admitted_hires.select(*SCHEMAS["hire_ops"].fieldNames())
    parts += [_repeats(hires, "hire_ops", ["doc"]), _repeats(hires, "hire_ops", ["username"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_nulls(t: Tables) -> DataFrame:
    """Null counts of every column of every input table (one scan per table)."""
    out = None
    for name, schema in SCHEMAS.items():
        df = t.get(name)
        cols = schema.fieldNames()
        agg = df.agg(F.count("*").alias("rows"),
                     *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{i}") for i, c in enumerate(cols)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
                          for i, c in enumerate(cols)])
        part = agg.select(F.lit(name).alias("table_name"), "rows", F.inline(pairs)) \
            .select("table_name", "column_name", "rows", "nulls")
        out = part if out is None else out.unionByName(part)
    return out


def dq_orphans(t: Tables) -> DataFrame:
    hire_docs = t.hire_ops.where(F.col("doc").isNotNull()).select("doc").distinct()
    refs = [
        ("hire_ops", "position_name", t.hire_ops, t.positions.select("position_name")),
        ("deduction_ops", "deduction_name", t.deduction_ops, t.deduction_types.select("deduction_name")),
        ("shift_ops", "shift_name", t.shift_ops, t.shift_types.select("shift_name")),
        ("removal_ops", "doc", t.removal_ops, hire_docs),
        ("deduction_ops", "doc", t.deduction_ops, hire_docs),
        ("shift_ops", "doc", t.shift_ops, hire_docs),
        ("clock_marks", "doc", t.clock_marks, hire_docs),
    ]
    out = None
    for table, col, df, parent in refs:
        per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
        orphans = per_value.join(parent.distinct(), col, "left_anti")
        part = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                           F.count("*").alias("orphan_values")) \
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "orphan_rows",
                    "orphan_values")
        out = part if out is None else out.unionByName(part)
    return out


TIME_FORMAT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def dq_domain(t: Tables) -> DataFrame:
    def count_if(pred: Column) -> Column:
        return F.count(F.when(pred, 1))

    span_us = F.unix_micros("exit_time") - F.unix_micros("entry_time")
    rules = [
        ("hire_user_type", "hire_ops", t.hire_ops, ~F.col("user_type").isin(1, 2)),
        ("app_user_type", "app_users", t.app_users, ~F.col("user_type").isin(1, 2)),
        ("deduction_action", "deduction_ops", t.deduction_ops, ~F.col("action").isin("attach", "detach")),
        ("attach_amount", "deduction_ops", t.deduction_ops,
         (F.col("action") == "attach") & (F.col("fixed_amount") <= 0)),
        ("exit_before_entry", "clock_marks", t.clock_marks, F.col("exit_time") < F.col("entry_time")),
        ("span_over_24h", "clock_marks", t.clock_marks, span_us > F.lit(24 * 3600 * 1_000_000)),
        ("entry_after_op_date", "clock_marks", t.clock_marks, F.to_date("entry_time") > F.col("op_date")),
        ("shift_time_format", "shift_types", t.shift_types,
         ~F.col("start_time").rlike(TIME_FORMAT) | ~F.col("end_time").rlike(TIME_FORMAT)),
        ("rate_range", "deduction_types", t.deduction_types, (F.col("rate") < 0) | (F.col("rate") > 1)),
    ]
    # one aggregation per table, however many rules read it
    by_table: dict[str, list] = {}
    for rule, table, df, pred in rules:
        by_table.setdefault(table, [df, []])[1].append((rule, pred))
    out = None
    for table, (df, items) in by_table.items():
        agg = df.agg(*[count_if(F.coalesce(pred, F.lit(False))).alias(rule) for rule, pred in items])
        arr = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in items])
        part = agg.select(F.inline(arr)).select("rule", F.lit(table).alias("table_name"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


# ---- reference SQL (standard SQL over the input tables registered as views) -------------

DQ_ORPHANS_SQL = """
WITH hire_docs AS (SELECT DISTINCT doc FROM hire_ops WHERE doc IS NOT NULL),
checked(table_name, column_name) AS (VALUES
  ('hire_ops', 'position_name'), ('deduction_ops', 'deduction_name'), ('shift_ops', 'shift_name'),
  ('removal_ops', 'doc'), ('deduction_ops', 'doc'), ('shift_ops', 'doc'), ('clock_marks', 'doc')),
orphans AS (
  SELECT 'hire_ops' AS t, 'position_name' AS c, position_name AS v FROM hire_ops h
   WHERE position_name IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.position_name = h.position_name)
  UNION ALL
  SELECT 'deduction_ops', 'deduction_name', deduction_name FROM deduction_ops d
   WHERE deduction_name IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM deduction_types x WHERE x.deduction_name = d.deduction_name)
  UNION ALL
  SELECT 'shift_ops', 'shift_name', shift_name FROM shift_ops s
   WHERE shift_name IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM shift_types x WHERE x.shift_name = s.shift_name)
  UNION ALL
  SELECT 'removal_ops', 'doc', doc FROM removal_ops r
   WHERE doc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hire_docs h WHERE h.doc = r.doc)
  UNION ALL
  SELECT 'deduction_ops', 'doc', doc FROM deduction_ops r
   WHERE doc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hire_docs h WHERE h.doc = r.doc)
  UNION ALL
  SELECT 'shift_ops', 'doc', doc FROM shift_ops r
   WHERE doc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hire_docs h WHERE h.doc = r.doc)
  UNION ALL
  SELECT 'clock_marks', 'doc', doc FROM clock_marks r
   WHERE doc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hire_docs h WHERE h.doc = r.doc))
SELECT k.table_name, k.column_name, count(o.v) AS orphan_rows, count(DISTINCT o.v) AS orphan_values
FROM checked k LEFT JOIN orphans o ON o.t = k.table_name AND o.c = k.column_name
GROUP BY k.table_name, k.column_name
"""

DQ_DOMAIN_SQL = """
SELECT 'hire_user_type' AS rule, 'hire_ops' AS table_name,
       count(CASE WHEN user_type NOT IN (1, 2) THEN 1 END) AS violations FROM hire_ops
UNION ALL
SELECT 'app_user_type', 'app_users', count(CASE WHEN user_type NOT IN (1, 2) THEN 1 END) FROM app_users
UNION ALL
SELECT 'deduction_action', 'deduction_ops',
       count(CASE WHEN action NOT IN ('attach', 'detach') THEN 1 END) FROM deduction_ops
UNION ALL
SELECT 'attach_amount', 'deduction_ops',
       count(CASE WHEN action = 'attach' AND fixed_amount <= 0 THEN 1 END) FROM deduction_ops
UNION ALL
SELECT 'exit_before_entry', 'clock_marks', count(CASE WHEN exit_time < entry_time THEN 1 END) FROM clock_marks
UNION ALL
SELECT 'span_over_24h', 'clock_marks',
       count(CASE WHEN epoch_us(exit_time) - epoch_us(entry_time) > 86400000000 THEN 1 END) FROM clock_marks
UNION ALL
SELECT 'entry_after_op_date', 'clock_marks',
       count(CASE WHEN CAST(entry_time AS DATE) > op_date THEN 1 END) FROM clock_marks
UNION ALL
SELECT 'shift_time_format', 'shift_types',
       count(CASE WHEN NOT regexp_matches(start_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                    OR NOT regexp_matches(end_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN 1 END)
FROM shift_types
UNION ALL
SELECT 'rate_range', 'deduction_types', count(CASE WHEN rate < 0 OR rate > 1 THEN 1 END) FROM deduction_types
"""

# Null counts: one SELECT per (table, column) of the declared schemas.
DQ_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
    f"count(*) - count({col}) AS nulls FROM {table}"
    for table, schema in SCHEMAS.items() for col in schema.fieldNames())

# Repeated keys: one SELECT per key. Admitted hires have no repeats.
DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_name, concat_ws('|', {', '.join(key)}) AS key_value, "
    f"count(*) AS occurrences, count(DISTINCT {table}) = 1 AS identical FROM {table} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in key)} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for table, key in UNIQUE_KEYS)
