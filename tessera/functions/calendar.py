"""Calendar codes for daily rows.

Seasons are northern-hemisphere meteorological seasons and weekends are
Saturday and Sunday, for every country. A NULL date gives weekend 0 and
season 3, like any date that matches none of the listed cases.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months of each season code: spring 0, summer 1, autumn 2; winter is 3.
SEASON_MONTHS = {0: (3, 4, 5), 1: (6, 7, 8), 2: (9, 10, 11)}
WINTER = 3


def weekday_number(date: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(date)


def weekend_flag(date: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (also for a NULL date)."""
    return F.when(F.weekday(date).isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


def season_code(date: Column) -> Column:
    """0 spring (Mar-May), 1 summer (Jun-Aug), 2 autumn (Sep-Nov), 3 otherwise."""
    month = F.month(date)
    expr = None
    for code, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(WINTER)).cast("int")


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def compact_date(text: str) -> dt.date:
    """The date written as ``yyyyMMdd``, such as '20200122'; other text is a ``ValueError``."""
    if not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"not a date written as yyyyMMdd: {text!r}")
    return dt.datetime.strptime(text, "%Y%m%d").date()
