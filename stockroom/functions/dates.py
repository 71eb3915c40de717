"""Date helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_date(month: str | Column, day: str | Column) -> Column:
    """The date of ``day`` in ``month`` (yyyy-MM text), or NULL when that day does not exist.

    Day 0, 2025-02-30 and 2025-09-31 give NULL; 2024-02-29 is a date.
    """
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    return F.try_to_date(F.concat(m, F.lit("-"), d.cast("string")), "yyyy-M-d")


def period_start(grain: str, day: str | Column) -> Column:
    """First day of the week (Monday), month, quarter or year holding ``day``, as a date."""
    d = F.col(day) if isinstance(day, str) else day
    units = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}
    if grain not in units:
        raise ValueError(f"unknown time grain: {grain}")
    # date_trunc returns a timestamp even for date input; cast back to a date.
    return F.date_trunc(units[grain], d).cast("date")
