"""Audit events: sign-in classification and events of admitted operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from paytide.constants import (CODE_OK, CODE_UNKNOWN_USER, CODE_WRONG_PASSWORD, EVENT_ATTENDANCE,
                               EVENT_FILTER_QUERY, EVENT_HIRE, EVENT_LOGIN_FAILED, EVENT_LOGIN_OK,
                               EVENT_LOGOUT, EVENT_REMOVAL, EVENT_SHIFT, SUCCESS_MESSAGE)
from paytide.functions.timecalc import round_money
from paytide.sources.stored import read_stored

AUDIT_COLUMNS = ["event_type_id", "event_name", "origin_id", "op_date", "source_file", "seq", "subject", "post_ip", "posted_at",
                 "filter_text", "description"]

LOGIN_COLUMNS = ["attempt_id", "attempted_at", "username", "client_ip", "event_type_id", "result_code",
                 "message", "role"]


def classify_logins(attempts: DataFrame, directory: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Classify sign-ins (0 ok, 50001 unknown user, 50002 wrong password) and sign-outs.

    An account is known to an attempt when it exists by the attempt's date
    (catalogue accounts always, hire accounts from their hire day). Works on a
    static or a streaming `attempts` frame: the directory is a static side.
    Password tokens are compared but never written to the output.
    """
    acc = directory.select("username", F.col("password_token").alias("_token"),
                           F.col("user_type").alias("_role"), F.col("created_on").alias("_created"),
                           F.lit(True).alias("_exists"))
    j = attempts.join(acc, "username", "left")
    known = F.col("_exists") & (F.col("_created").isNull() |
                                           (F.col("_created") <= F.to_date("attempted_at")))
    # an account created after the attempt does not exist yet for it
    j = j.withColumn("_known", F.coalesce(known, F.lit(False)))
    is_login = F.col("action") == "login"
    code = (F.when(~is_login, F.lit(None).cast("int"))
            .when(F.col("username").isNull() | ~F.col("_known"), F.lit(CODE_UNKNOWN_USER))
            .when(F.col("password_token").isNull() | ~F.col("password_token").eqNullSafe(F.col("_token")),
                  F.lit(CODE_WRONG_PASSWORD))
            .otherwise(F.lit(CODE_OK)))
    j = j.withColumn("result_code", code)
    msgs = F.broadcast(error_codes.select(F.col("error_code").alias("result_code"),
                                          F.col("description").alias("_msg")))
    j = j.join(msgs, "result_code", "left")
    return j.select(
        "attempt_id", "attempted_at", "username", "client_ip",
        F.when(~is_login, F.lit(EVENT_LOGOUT)).when(F.col("result_code") == CODE_OK, F.lit(EVENT_LOGIN_OK))
        .otherwise(F.lit(EVENT_LOGIN_FAILED)).alias("event_type_id"),
        "result_code",
        F.when(~is_login, F.lit(None).cast("string")).when(F.col("result_code") == CODE_OK, F.lit(SUCCESS_MESSAGE))
        .otherwise(F.col("_msg")).alias("message"),
        F.when(is_login & (F.col("result_code") == CODE_OK), F.col("_role")).alias("role"))


def _event(df: DataFrame, type_id: int, fields: list[str], hours=None) -> DataFrame:
    return df.select(F.lit(type_id).alias("event_type_id"), "op_date", "source_file", "seq", "doc",
                     (hours if hours is not None else F.lit(None)).cast("decimal(12,2)").alias("hours"),
                     F.to_json(F.struct(*[F.col(f) for f in fields])).alias("description"))


def audit_log(hire_decisions: DataFrame, removals: DataFrame, shift_decisions: DataFrame,
              admitted: DataFrame) -> DataFrame:
    """Events of admitted operations with a JSON description of each row."""
    hires = _event(hire_decisions.where("admitted"), EVENT_HIRE,
                   ["doc", "full_name", "position_name", "username", "effective_user_type", "hire_date"])
    rem = _event(removals.where("valid_employee"), EVENT_REMOVAL, ["doc"])
    sh = _event(shift_decisions.where(F.col("reason").isNull()), EVENT_SHIFT,
                ["doc", "shift_name", "week_start", "assigned_week"])
    minutes = F.timestamp_diff("MINUTE", F.date_trunc("minute", "entry_time"), F.date_trunc("minute", "exit_time"))
    att = admitted.withColumn(
        "hours", round_money(minutes.cast("decimal(20,0)") / F.lit(60), "decimal(12,2)"))
    att = _event(att, EVENT_ATTENDANCE, ["doc", "entry_time", "exit_time", "week_start", "hours"], F.col("hours"))
    return hires.unionByName(rem).unionByName(sh).unionByName(att)



def web_event(origin: str, time: str) -> list[Column]:
    """What all events of the web front end have: no operation row, and the time in Central America, six hours behind UTC all year."""
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("op_date", "date"), ("source_file", "string"), ("seq", "int"))]
    return [F.col(origin).alias("origin_id"), *none, F.col("username").alias("subject"), F.col("client_ip").alias("post_ip"),
            (F.col(time) - F.expr("INTERVAL 6 HOURS")).alias("posted_at")]


def search_events(searches: DataFrame) -> DataFrame:
    """One event per search with a filter."""
    text = F.trim("filter_text")
    return searches.where(F.length(text) > 0).select(
        F.lit(EVENT_FILTER_QUERY).alias("event_type_id"), *web_event("request_id", "requested_at"), text.alias("filter_text"), F.to_json(F.struct(text.alias("filter"))).alias("description"))


def named(events: DataFrame, event_types: DataFrame) -> DataFrame:
    names = F.broadcast(event_types.select(F.col("event_type_id").cast("int"), "event_name"))
    return events.join(names, "event_type_id", "left").select(*AUDIT_COLUMNS)


def audit_trail(logins: DataFrame, searches: DataFrame, operations: DataFrame, event_types: DataFrame) -> DataFrame:
    """Sign-ins, sign-outs, searches with a filter and admitted operations as rows of one audit log."""
    def none(kind: str) -> Column:
        return F.lit(None).cast(kind)

    signs = logins.select(
        F.col("event_type_id").cast("int"), *web_event("attempt_id", "attempted_at"), none("string").alias("filter_text"),
        F.when(F.col("event_type_id") == EVENT_LOGOUT, F.lit('{"signed_out":true}'))
        .otherwise(F.to_json(F.struct("result_code", "message"))).alias("description"))
    ops = operations.select(
        F.col("event_type_id").cast("int"), none("bigint").alias("origin_id"), "op_date", "source_file", "seq",
        F.col("doc").alias("subject"), F.lit("127.0.0.1").alias("post_ip"), none("timestamp").alias("posted_at"),
        none("string").alias("filter_text"), "description")
    return named(signs.unionByName(search_events(searches)).unionByName(ops), event_types)


def append_events(events: DataFrame, path: str) -> DataFrame:
    """Add to the log at `path` the events it does not hold yet, and return the log.

    The log is partitioned by day and keeps a key of each event's content. Only events
    of days that it already holds are compared with it, and only the keys of these
    days are read. Events that occur more often than in the log are added as often as
    they are missing.
    """
    spark, keyed = events.sparkSession, StructType([*events.schema.fields, StructField("event_key", StringType()), StructField("day", DateType())])
    stored, rows, key = read_stored(spark, path, keyed), events.withColumn("day", F.coalesce("op_date", F.to_date("posted_at"))), F.md5(F.to_json(F.struct(*events.columns)))
    logged = [r.day for r in stored.select("day").distinct().collect()]
    days = [r.day for r in rows.where(F.col("day").isin(logged)).select("day").distinct().collect()] if logged else []
    if days:
        add_missing(rows.where(F.col("day").isin(days)).withColumn("event_key", key), stored.where(F.col("day").isin(days)), path)
        rows = rows.where(~F.coalesce(F.col("day").isin(days), F.lit(False)))
    # the key is made where the events are written, so that it isn't shuffled
    write_days(rows.hint("rebalance", "day").withColumn("event_key", key), path)
    return read_stored(spark, path, keyed).select(*events.columns)


def add_missing(rows: DataFrame, stored: DataFrame, path: str) -> None:
    held = stored.groupBy("day", "event_key").agg(F.count("*").alias("held"))
    # equal events share a key, so a group holds the repeats of one event
    copy = F.row_number().over(Window.partitionBy("day", "event_key").orderBy("event_type_id"))
    missing = rows.withColumn("copy", copy).join(held, ["day", "event_key"], "left").where(F.col("copy") > F.coalesce("held", F.lit(0)))
    write_days(missing.drop("copy", "held").hint("rebalance", "day"), path)


def write_days(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("day").parquet(path)
