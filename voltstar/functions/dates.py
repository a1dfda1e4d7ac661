"""Calendar attributes and date-text parsing, all as built-in expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltstar.functions.casts import try_cast

# Accepted date text forms, as regular expressions over the whole value.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
ISO_MONTH = r"^\d{4}-\d{2}$"
ISO_DAY_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
US_DAY = r"^\d{2}/\d{2}/\d{4}$"


def month_name(d: Column) -> Column:
    """English month name blank-padded to nine characters ('May      ')."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (2024-12-30 is week 1)."""
    return F.weekofyear(d)


def iso_day_of_week(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return F.weekday(d) + F.lit(1)


def is_weekend(d: Column) -> Column:
    return iso_day_of_week(d).isin(6, 7)


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The derived columns of the date dimension for a date column."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "week": iso_week(d),
        "day_of_week": iso_day_of_week(d),
        "is_weekend": is_weekend(d),
    }


def _iso_text(text: Column, keep_time: bool) -> Column:
    """Rewrite each accepted form to 'YYYY-MM-DD HH:MM:SS'; NULL otherwise."""
    time_part = (F.regexp_replace(F.substring(text, 12, 8), "T", " ")
                 if keep_time else F.lit("00:00:00"))
    return (
        F.when(text.rlike(ISO_DAY), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(ISO_MONTH), F.concat(text, F.lit("-01 00:00:00")))
        .when(text.rlike(ISO_DAY_TIME),
              F.concat(F.substring(text, 1, 10), F.lit(" "), time_part))
        .when(text.rlike(US_DAY),
              F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2),
                       F.lit("-"), F.substring(text, 4, 2), F.lit(" 00:00:00")))
    )


def parse_timestamp(text: Column) -> Column:
    """Read date text as a timestamp without time zone.

    Accepts YYYY-MM-DD, YYYY-MM (first day), YYYY-MM-DD HH:MM:SS,
    YYYY-MM-DDTHH:MM:SS and MM/DD/YYYY. Other text, and impossible dates
    such as 2023-02-30, give NULL.
    """
    return try_cast(_iso_text(text, keep_time=True), "timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Like :func:`parse_timestamp` but returns the date, dropping any time."""
    return F.to_date(try_cast(_iso_text(text, keep_time=False), "timestamp_ntz"))


def month_start(text: Column) -> Column:
    """Read 'YYYY-MM' as the first day of that month; NULL if it does not parse."""
    return F.when(text.rlike(ISO_MONTH),
                  F.to_date(try_cast(F.concat(text, F.lit("-01 00:00:00")), "timestamp_ntz")))


def midnight_day(ts: Column) -> Column:
    """The date of a timestamp that falls exactly on midnight, else NULL."""
    day = F.to_date(ts)
    return F.when(ts == F.to_timestamp_ntz(day), day)


def timestamp_literal(value: datetime) -> Column:
    """``value`` as it reads, whatever time zone machine and session are in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
