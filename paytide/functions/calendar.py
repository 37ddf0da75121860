"""Calendar expressions: greedy payroll weeks, Thursdays, month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_DAYS = 7


def greedy_week_starts(sorted_dates: Column) -> Column:
    """Fold an ascending array of dates into greedy week starts.

    The first date opens [d, d+6]; every later date beyond the end of the last
    opened week opens a new week starting on itself; dates inside an open week
    open nothing. Runs as a higher-order ``aggregate`` on one array of distinct
    calendar dates, whose size is bounded by the calendar, not by the data.
    """
    empty = F.array().cast("array<date>")

    def step(acc: Column, d: Column) -> Column:
        opens = (F.size(acc) == 0) | (d > F.date_add(F.element_at(acc, -1), WEEK_DAYS - 1))
        return F.when(opens, F.concat(acc, F.array(d))).otherwise(acc)

    return F.aggregate(sorted_dates, empty, step)


def thursday_in_week(week_start: Column) -> Column:
    """The single Thursday of the seven days starting at week_start."""
    return F.next_day(F.date_sub(week_start, 1), "TH")


def thursdays_in_month(day: Column) -> Column:
    """Number of Thursdays in the calendar month of `day` (closed form)."""
    first_thu = F.next_day(F.date_sub(F.trunc(day, "MM"), 1), "TH")
    return (F.floor(F.datediff(F.last_day(day), first_thu) / 7) + 1).cast("int")


def month_label(month_start: Column) -> Column:
    """Upper-case English month name, a space and the year: 'MARCH 2025'."""
    return F.concat(F.upper(F.date_format(month_start, "MMMM")), F.lit(" "),
                    F.year(month_start).cast("string"))


def dmy(day: Column) -> Column:
    """Date as dd/MM/yyyy."""
    return F.date_format(day, "dd/MM/yyyy")
