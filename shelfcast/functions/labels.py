"""Display labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holiday_label(flag: Column) -> Column:
    """0 -> 'Regular Days', 1 -> 'Holiday Periods', anything else -> null."""
    return F.when(flag == 0, F.lit("Regular Days")).when(flag == 1, F.lit("Holiday Periods"))


def month_name(date: Column) -> Column:
    """English three-letter month name of a date ('Jan' .. 'Dec')."""
    return F.date_format(date, "MMM")
