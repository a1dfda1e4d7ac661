"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.dates import calendar_attributes

DEFAULT_START = date(2020, 1, 1)
DEFAULT_END = date(2035, 12, 31)


def _as_date(d) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def calendar_rows(start=DEFAULT_START, end=DEFAULT_END) -> int:
    """Number of days from ``start`` to ``end``, both included."""
    return max((_as_date(end) - _as_date(start)).days + 1, 0)


def build_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``date_id`` counts days from 1 at ``start``; the other columns are the
    calendar year, quarter and month, the blank-padded month name, the ISO
    week, the ISO weekday and the weekend flag.
    """
    s = _as_date(start)
    days = spark.range(0, calendar_rows(s, end))
    full_date = F.date_add(F.lit(s), F.col("id").cast("int"))
    dated = days.select((F.col("id") + 1).cast("int").alias("date_id"), full_date.alias("full_date"))
    attrs = calendar_attributes(F.col("full_date"))
    return dated.select("date_id", "full_date", *[v.alias(k) for k, v in attrs.items()])


def calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Earliest day, latest day and number of days of a calendar."""
    return calendar.agg(F.min("full_date").alias("earliest_date"),
                        F.max("full_date").alias("latest_date"),
                        F.count(F.lit(1)).alias("total_days"))
