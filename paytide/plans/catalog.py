"""All-or-nothing, idempotent load of the six catalogues into stored tables.

Every catalogue is validated first (keys present and unique, shift times
HH:mm:ss, user types 1 or 2, movement types non-empty). If any is invalid,
nothing is written and the load is logged as rejected with the offending
catalogues. Otherwise each catalogue appends only its rows whose key is not
stored yet, so a second run writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.operators.quality import TIME_FORMAT
from paytide.session import ensure_checkpoint_dir
from paytide.sources.stored import read_stored
from paytide.sources.tables import CATALOGUES, SCHEMAS, read_table

# unique columns per catalogue (the key is the first column)
UNIQUE = {
    "positions": ["position_name"],
    "shift_types": ["shift_id"],
    "holidays": ["holiday_id", "holiday_date"],
    "deduction_types": ["deduction_type_id"],
    "error_codes": ["error_code"],
    "app_users": ["user_id", "username"],
}


def _domain_errors(name: str, df: DataFrame) -> F.Column | None:
    if name == "shift_types":
        return ~F.coalesce(F.col("start_time").rlike(TIME_FORMAT) & F.col("end_time").rlike(TIME_FORMAT),
                           F.lit(False))
    if name == "app_users":
        return ~F.coalesce(F.col("user_type").isin(1, 2), F.lit(False))
    if name == "deduction_types":
        return F.coalesce(F.length("movement_type") == 0, F.lit(True))
    return None


def validation_errors(name: str, df: DataFrame) -> DataFrame:
    """One row per broken rule of a catalogue: (table_name, problem, rows)."""
    checks = []
    for col in UNIQUE[name]:
        checks.append((f"null {col}", F.count(F.when(F.col(col).isNull(), 1))))
        checks.append((f"repeated {col}", F.count(F.col(col)) - F.count_distinct(F.col(col))))
    dom = _domain_errors(name, df)
    if dom is not None:
        checks.append(("domain", F.count(F.when(dom, 1))))
    agg = df.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(checks)])
    arr = F.array(*[F.struct(F.lit(p).alias("problem"), F.col(f"c{i}").cast("bigint").alias("rows"))
                    for i, (p, _) in enumerate(checks)])
    return agg.select(F.inline(arr)).where(F.col("rows") > 0).select(F.lit(name).alias("table_name"), "*")


def catalog_load_to(spark: SparkSession, inputs: dict[str, DataFrame], store: str) -> DataFrame:
    store = store.rstrip("/")
    errors = None
    for name in CATALOGUES:
        e = validation_errors(name, inputs[name])
        errors = e if errors is None else errors.unionByName(e)
    bad = errors.collect()  # at most a few rows per catalogue
    report = []
    if bad:
        log = spark.createDataFrame([(r["table_name"], r["problem"], r["rows"]) for r in bad],
                                    "table_name string, problem string, rows bigint")
        log.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/_rejected_loads")
        for name in CATALOGUES:
            report.append((name, inputs[name].count(), 0, "rejected"))
    else:
        for name in CATALOGUES:
            df = inputs[name]
            key = SCHEMAS[name].fieldNames()[0]
            path = f"{store}/{name}"
            new = df.join(read_stored(spark, path, SCHEMAS[name]).select(key), key, "left_anti").cache()
            n_new = new.count()
            if n_new:
                new.write.mode("append").parquet(path)
            new.unpersist()
            report.append((name, df.count(), n_new, "loaded"))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, status string")


def catalog_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load the catalogues of a data folder into `store` (a new folder when not given)."""
    store = store or f"{ensure_checkpoint_dir(spark).rstrip('/')}/paytide-catalogues-{uuid.uuid4().hex}"
    return catalog_load_to(spark, {n: read_table(spark, base, n) for n in CATALOGUES}, store)
