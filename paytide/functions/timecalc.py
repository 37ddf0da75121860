"""Worked-time and money expressions.

Hours are carried as BIGINT micro-hours (``uh``): minutes * 1_000_000 div 60,
which is minutes/60 truncated toward zero to 6 decimals. Sums stay exact in
integers; money is computed in decimals whose precision is pinned by casts
so that every product is exact, and rounded half-up once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytide.constants import (CCSS_RATE, DEFAULT_HOUR_LIMIT, FIXED_AMOUNT_THRESHOLD,
                               HOLIDAY_FACTOR, OVERTIME_FACTOR, SHIFT_HOUR_LIMITS)

MICRO = 1_000_000
HOURS_T = "decimal(18,6)"
MONEY_T = "decimal(18,2)"
EXACT_MONEY_T = "decimal(24,9)"


def dec(value: str | Decimal) -> Column:
    """A decimal literal with exactly the digits written."""
    return F.lit(Decimal(str(value)))


def int_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator.cast("bigint"), F.lit(denominator).cast("bigint"))


def minute_diff(entry: Column, exit_: Column) -> Column:
    """Minutes between entry and exit after truncating both to the minute.

    Counts minute boundaries crossed (08:00:59 -> 08:01:00 is 1); negative when
    exit precedes entry; null when either side is null.
    """
    def minute(time: Column) -> Column:
        return int_div(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(60 * MICRO)), 60 * MICRO)

    return minute(exit_) - minute(entry)


def micro_hours(minutes: Column) -> Column:
    """minutes/60 truncated toward zero to 6 decimals, as BIGINT micro-hours."""
    return int_div(minutes.cast("bigint") * F.lit(MICRO), 60)


def hours_from_micro(uh: Column, type_: str = HOURS_T) -> Column:
    """Exact decimal hours from micro-hours."""
    return (uh.cast("decimal(20,0)") * dec("0.000001")).cast(type_)


def hour_limit(shift_name: Column) -> Column:
    """Ordinary-hour limit of a shift name (the default for any other name)."""
    expr = None
    for name, limit in SHIFT_HOUR_LIMITS.items():
        expr = (F.when(shift_name == name, F.lit(limit)) if expr is None
                else expr.when(shift_name == name, F.lit(limit)))
    return expr.otherwise(F.lit(DEFAULT_HOUR_LIMIT))


def split_micro_hours(uh: Column, limit_hours: Column, is_holiday: Column) -> dict[str, Column]:
    """Per-row ordinary / overtime / holiday micro-hours.

    Holiday rows put all their hours (0 if unknown) into holiday hours. Other
    rows split at the shift limit: ordinary = least(h, limit), overtime =
    greatest(h - limit, 0); both 0 when the hours are unknown (open span).
    """
    lim = limit_hours.cast("bigint") * F.lit(MICRO)
    h = F.coalesce(uh, F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return {
        "ordinary_uh": F.when(is_holiday, zero).otherwise(F.least(h, lim)),
        "overtime_uh": F.when(is_holiday, zero).otherwise(F.greatest(h - lim, zero)),
        "holiday_uh": F.when(is_holiday, h).otherwise(zero),
    }


def round_money(amount: Column, type_: str = MONEY_T) -> Column:
    """Round half-up to cents and pin the type."""
    return F.round(amount, 2).cast(type_)


def pay_amounts(ordinary_uh: Column, overtime_uh: Column, holiday_uh: Column,
                wage: Column) -> dict[str, Column]:
    """Exact (unrounded) amounts from summed micro-hours and the hourly wage.

    ordinary = O*w, overtime = X*w*1.5, holiday = H*w*2, gross = their sum and
    ccss = gross * 0.1067, all decimal(24,9) or finer, so nothing is rounded
    before the single final rounding.
    """
    w = wage.cast("decimal(10,2)")
    o = (hours_from_micro(ordinary_uh) * w).cast(EXACT_MONEY_T)
    x = (hours_from_micro(overtime_uh) * w * dec(OVERTIME_FACTOR)).cast(EXACT_MONEY_T)
    h = (hours_from_micro(holiday_uh) * w * dec(HOLIDAY_FACTOR)).cast(EXACT_MONEY_T)
    gross = (o + x + h).cast(EXACT_MONEY_T)
    ccss = gross * dec(CCSS_RATE)
    return {"ordinary": o, "overtime": x, "holiday": h, "gross": gross, "ccss": ccss}


def deduction_amount(value: Column, rounded_gross: Column) -> Column:
    """One voluntary deduction: a fixed amount above 1.00, else a fraction of gross (unrounded)."""
    v = value.cast("decimal(10,2)")
    return F.when(v > dec(FIXED_AMOUNT_THRESHOLD), v.cast("decimal(29,4)")).otherwise(
        (rounded_gross.cast("decimal(18,2)") * v).cast("decimal(29,4)"))
