"""Bills, grid shares and reconciled sales on rows made up here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from voltstar.plans.market_reports import bill_trend, grid_share, reconcile_sales

FIGURES = "region string, utility_id string, sector string, month date, price_cents_per_kwh decimal(10,4), sales_mwh decimal(15,2), customers string"


def figure(region, month, cents, mwh, customers="10", sector=" Residential", utility="1"):
    return region, utility, sector, month, cents and Decimal(cents), mwh and Decimal(mwh), customers


def test_larger_utilities_weigh_more_and_gaps_give_no_change(spark):
    rows = [figure("VA", date(2021, 1, 1), 10, 10), figure("VA", date(2021, 1, 1), 20, 90, "90", utility="2"),
            figure("VA", date(2022, 1, 1), 10, 10), figure("VA", date(2022, 2, 1), 10, 10),
            *[figure("VA", date(2022, 1, 1), 50, 50, text) for text in (None, "", "0", "1e3", "-5", "12\n", "1234567890123")],
            figure("VA", date(2022, 1, 1), 50, 50, sector="commercial"), figure("VA", date(2022, 1, 1), None, 50)]
    got = {r.month: r for r in bill_trend(spark.createDataFrame(rows, FIGURES)).collect()}
    assert got[date(2021, 1, 1)].customers == 100 and got[date(2021, 1, 1)].bill_usd == pytest.approx(190)
    assert got[date(2021, 1, 1)].change_usd is None and got[date(2022, 2, 1)].change_usd is None
    assert got[date(2022, 1, 1)].bill_usd == pytest.approx(100) and got[date(2022, 1, 1)].change_usd == pytest.approx(-90)


def test_share_counts_only_months_with_both_figures(spark):
    states = spark.createDataFrame([("VA", "Virginia")], "state string, state_name string")
    sites = spark.createDataFrame([(1, "va "), (2, "Virginia"), (3, "Narnia")], "datacenter_id long, location_state string")
    usage = spark.createDataFrame([(1, date(2021, 1, 5), Decimal(5)), (2, date(2021, 1, 9), Decimal(15)), (3, date(2021, 1, 9), Decimal(99)),
                                   (1, date(2021, 2, 1), Decimal(7)), (1, date(2021, 3, 1), None)],
                                  "datacenter_id long, full_date date, energy_consumed_mwh decimal(15,2)")
    figures = spark.createDataFrame([figure("VIRGINIA", date(2021, 1, 1), 1, 80), figure("VA", date(2021, 1, 1), 1, 20),
                                     figure("VA", date(2021, 1, 1), 1, 900, sector="All Sectors "), figure("VA", date(2021, 3, 1), 1, 20)], FIGURES)
    assert [tuple(r) for r in grid_share(states, sites, usage, figures).collect()] == [
        ("VA", 2021, 1, Decimal(20), Decimal(100), pytest.approx(20))]


def test_the_record_fetched_last_is_reconciled(spark):
    month, early, late = date(2021, 1, 1), datetime(2022, 1, 1), datetime(2022, 2, 1)
    records = spark.createDataFrame(
        [("VA", "residential", month, late, 1, 0, Decimal("0.5")), (" va", "Residential ", month, early, 2, 0, Decimal(9)),
         ("VA", "commercial", month, late, 1, 1, None), ("VA", None, month, late, 1, 2, Decimal(1)),
         ("VA", "residential", date(2019, 12, 1), late, 1, 3, Decimal(1))],
        "stateid string, sector_name string, period_start date, fetched_at timestamp_ntz, payload_id long, record_index int, sales decimal(20,5)")
    figures = spark.createDataFrame([figure("va", month, 1, 400), figure("VA", month, 1, 50), figure("TX", month, 1, 3)], FIGURES)
    got = {(r.state, r.sector): tuple(r)[3:] for r in reconcile_sales(records, figures).collect()}
    assert got == {("VA", "residential"): (Decimal(500), Decimal(450), Decimal(-50)), ("VA", "commercial"): (None, None, None),
                   ("TX", "residential"): (None, Decimal(3), None)}
