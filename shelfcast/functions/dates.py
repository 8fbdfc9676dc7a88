"""Date parsing and time-zone independent date arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import DATE_FORMATS, SILVER_DATE_FORMAT



def date_shape(fmt: str) -> str:
    """Regular expression of the texts that a date pattern may parse; the parser
    alone would accept e.g. a five-digit year or a one-digit day for "dd"."""
    def shape(part: re.Match) -> str:
        field, quoted = part[0], part[2]
        if quoted is not None:
            return re.escape(quoted or "'")
        if not field[0].isalpha():
            return re.escape(field)
        if len(field) > 2 and field[0] in "MLE":
            return r"[^0-9]+"
        return "[0-9]{1,2}" if len(field) == 1 else f"[0-9]{{{len(field)}}}"

    return "^" + re.sub(r"([A-Za-z])\1*|'([^']*)'|[^A-Za-z]", shape, fmt) + "$"


def parse_date(text: Column, fmt: str = SILVER_DATE_FORMAT) -> Column:
    """Parse ``text`` strictly with one pattern; anything else, or a day that
    does not exist on the calendar, gives null (never an error)."""
    return F.when(text.rlike(date_shape(fmt)), F.try_to_date(text, fmt))


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def detect_date(text: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Struct (parsed_date, format): the first of ``formats`` that turns the
    trimmed text into a real calendar day, or two nulls."""
    trimmed = strip_blanks(text)
    parsed = [(fmt, parse_date(trimmed, fmt)) for fmt in formats]
    date = F.coalesce(*[p for _, p in parsed])
    fmt_col = F.coalesce(*[F.when(p.isNotNull(), F.lit(f)) for f, p in parsed])
    return F.struct(date.alias("parsed_date"), fmt_col.alias("format"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
