"""The date dimension: size, attributes of edge days, coverage."""

from __future__ import annotations

import datetime as dt

from voltstar.plans.calendar import build_calendar, calendar_coverage, calendar_rows


def test_default_calendar_has_5844_days(spark):
    cal = build_calendar(spark)
    row = calendar_coverage(cal).first()
    assert (row.earliest_date, row.latest_date, row.total_days) == (dt.date(2020, 1, 1), dt.date(2035, 12, 31), 5844)
    assert calendar_rows() == 5844
    assert cal.where("is_weekend").count() == 1670


def test_edge_days(spark):
    expected = {
        dt.date(2020, 1, 1): (1, 2020, 1, "January  ", 1, 3, False),
        dt.date(2020, 2, 29): (60, 2020, 1, "February ", 9, 6, True),
        dt.date(2021, 1, 3): (369, 2021, 1, "January  ", 53, 7, True),
        dt.date(2024, 9, 1): (1706, 2024, 3, "September", 35, 7, True),
        dt.date(2024, 12, 30): (1826, 2024, 4, "December ", 1, 1, False),
        dt.date(2035, 12, 31): (5844, 2035, 4, "December ", 1, 1, False),
    }
    cal = build_calendar(spark)
    rows = cal.where(cal.full_date.isin(list(expected))).collect()
    got = {r.full_date: (r.date_id, r.year, r.quarter, r.month_name, r.week, r.day_of_week, r.is_weekend) for r in rows}
    assert got == expected


def test_custom_range_keys_start_at_one(spark):
    cal = build_calendar(spark, "2000-01-01", "2000-01-10").orderBy("date_id").collect()
    assert [r.date_id for r in cal] == list(range(1, 11))
    assert cal[0].full_date == dt.date(2000, 1, 1)
