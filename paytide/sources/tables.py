"""Explicit schemas of the catalogue and operation tables, and their reader.

Every table is read with a declared schema (no inference), so a malformed
file fails loudly instead of silently changing types, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DateType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = (("source_file", S), ("op_date", D), ("seq", I))

SCHEMAS: dict[str, T.StructType] = {
    "positions": _schema(("position_name", S), ("hourly_wage", T.DecimalType(10, 2))),
    "shift_types": _schema(("shift_id", I), ("shift_name", S), ("start_time", S), ("end_time", S)),
    "holidays": _schema(("holiday_id", I), ("holiday_name", S), ("holiday_date", D)),
    "deduction_types": _schema(
        ("deduction_type_id", I), ("deduction_name", S), ("is_mandatory", B),
        ("is_percentage", B), ("rate", T.DecimalType(5, 4)), ("movement_type", S)),
    "error_codes": _schema(("error_code", I), ("description", S)),
    "app_users": _schema(("user_id", I), ("username", S), ("password_token", S), ("user_type", I)),
    "hire_ops": _schema(
        *ADDRESS, ("doc", S), ("full_name", S), ("position_name", S), ("username", S),
        ("password_token", S), ("user_type", I), ("hire_date", D)),
    "removal_ops": _schema(*ADDRESS, ("doc", S)),
    "deduction_ops": _schema(
        *ADDRESS, ("action", S), ("doc", S), ("deduction_name", S),
        ("fixed_amount", T.DecimalType(10, 2))),
    "shift_ops": _schema(*ADDRESS, ("doc", S), ("shift_name", S), ("week_start", D)),
    "clock_marks": _schema(*ADDRESS, ("doc", S), ("entry_time", TS), ("exit_time", TS)),
    "login_attempts": _schema(
        ("attempt_id", L), ("attempted_at", TS), ("received_at", TS), ("action", S),
        ("username", S), ("password_token", S), ("client_ip", S)),
}

#: Tables beside the payroll's own: web searches, names of events and movements, and documents before any shredding.
INTAKE_SCHEMAS: dict[str, T.StructType] = {
    "search_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("username", S), ("filter_text", S), ("client_ip", S)),
    "event_types": _schema(("event_type_id", L), ("event_name", S)),
    "movement_types": _schema(("movement_type_id", L), ("movement_name", S), ("action", S)),
    "received_documents": _schema(("document_id", L), ("received_at", TS), ("kind", S), ("content", S)),
}

CATALOGUES = ("positions", "shift_types", "holidays", "deduction_types", "error_codes", "app_users")
OPERATIONS = ("hire_ops", "removal_ops", "deduction_ops", "shift_ops", "clock_marks")
ALL_TABLES = CATALOGUES + OPERATIONS + ("login_attempts",)


@dataclass(frozen=True)
class Tables:
    """Lazily read input tables; attribute names equal the table names."""

    positions: DataFrame
    shift_types: DataFrame
    holidays: DataFrame
    deduction_types: DataFrame
    error_codes: DataFrame
    app_users: DataFrame
    hire_ops: DataFrame
    removal_ops: DataFrame
    deduction_ops: DataFrame
    shift_ops: DataFrame
    clock_marks: DataFrame
    login_attempts: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table `<base>/<name>.parquet` with its declared schema."""
    return spark.read.schema((SCHEMAS | INTAKE_SCHEMAS)[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, base: str) -> Tables:
    """Read all twelve input tables of a data folder (lazy; nothing is scanned yet)."""
    return Tables(**{n: read_table(spark, base, n) for n in ALL_TABLES})


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build `Tables` from already loaded DataFrames (e.g. streamed batches)."""
    return Tables(**{n: frames[n].select(*SCHEMAS[n].fieldNames()) for n in ALL_TABLES})
