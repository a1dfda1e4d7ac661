"""State reports, coverage gaps, region names and alerts on rows made up here."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from voltstar.plans.price_reports import trend_backtest
from voltstar.plans.regions import against_stored, classify_regions, load_grid_regions, new_regions, region_dimension_sync
from voltstar.plans.state_reports import price_impact, state_impact_mart, state_names
from voltstar.sources.tables import read_table
from voltstar.streaming import alerts
from voltstar.streaming.common import run_to_end


@pytest.fixture()
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_name_belongs_to_one_state(spark):
    states = spark.createDataFrame([("VA", "Virginia"), ("WA", "Washington"), ("DC", " WASHINGTON "), ("XX", "va")], "state string, state_name string")
    assert {r.name: r.state for r in state_names(states).collect()} == {
        "va": "VA", "virginia": "VA", "wa": "WA", "washington": "DC", "dc": "DC", "xx": "XX"}


def test_unmatched_state_texts_are_reported(spark, source, tmp_dir):
    mart = state_impact_mart(spark, source, warehouse=tmp_dir)
    assert mart.count() == read_table(spark, source, "subsidy_states").count() * 16
    names = {r.name for r in state_names(read_table(spark, source, "subsidy_states")).collect()}
    for r in spark.read.parquet(f"{tmp_dir}/state_impact_unmatched").collect():
        assert r.rows > 0 and (r.text or "").strip(" ").lower() not in names


def test_impact_compares_with_all_other_regions(spark):
    prices = [(f"2021-{m:02d}-01", region, "Residential", cents) for m in range(1, 13)
              for region, cents in (("va ", 10 if m < 6 else 14), ("TX", 5 if m < 6 else 6), ("OH", 7 if m < 6 else 8))]
    view = spark.createDataFrame([*prices, ("2021-01-01", "VA", "industrial", 99), ("2021-01-01", "VA", "residential", None)],
                                 "day string, region string, sector string, cents int").select(
        F.to_date("day").alias("full_date"), "region", "sector", F.col("cents").cast("decimal(10,4)").alias("price_cents_per_kwh"))
    sites = spark.createDataFrame([(1, "VA", date(2021, 6, 9)), (2, "VA", date(2021, 6, 1)), (3, "VA", None), (4, "VA", date(2030, 1, 1)), (5, "NY", date(2021, 6, 1))],
                                  "datacenter_id long, location_state string, opening_date date")
    got = {r.datacenter_id: tuple(r)[3:] for r in price_impact(sites, view).collect()}
    assert got == {i: (10.0, 14.0, 6.0, 7.0, 3.0) for i in (1, 2)}


def test_backtest_uses_earlier_years_only(spark):
    points = spark.createDataFrame([("VA", None, y, float(c)) for y, c in ((2020, 1), (2021, 2), (2023, 4), (2024, 10), (2025, 0))],
                                   "region string, sector string, year int, y double")
    got = {r.year: (round(r.predicted_cents, 6), r.error_pct and round(r.error_pct, 6), r.points) for r in trend_backtest(points).collect()}
    assert got[2024] == (5.0, -50.0, 3) and got[2025][1:] == (None, 4) and set(got) == {2024, 2025}


def test_regions_are_added_once(spark, source, tmp_dir):
    first = region_dimension_sync(spark, source, warehouse=tmp_dir).collect()
    assert any(r.added for r in first) and len({r.region_id for r in first}) == len({r.region_name for r in first}) == len(first)
    again = region_dimension_sync(spark, source, warehouse=tmp_dir).collect()
    assert not any(r.added for r in again) and sorted(r[:2] for r in again) == sorted(r[:2] for r in first)


def test_stored_ids_are_rejected_like_stored_names(spark, source, tmp_dir):
    stored = load_grid_regions(spark, source, warehouse=tmp_dir)
    renamed = read_table(spark, source, "grid_regions").withColumn("region_name", F.concat(F.lit("New "), "region_name"))
    reasons = {x for r in against_stored(classify_regions(renamed), stored).collect() for x in r.reasons}
    assert "region_id_stored" in reasons and "region_name_stored" not in reasons
    renamed.write.parquet(f"{tmp_dir}/in/grid_regions.parquet")
    both = load_grid_regions(spark, f"{tmp_dir}/in", warehouse=tmp_dir)
    assert both.count() == both.select("region_id").distinct().count()


def test_new_regions_take_the_smallest_spelling(spark):
    prices = spark.createDataFrame([(" va",), ("VA",), ("Va ",), ("tx",), ("  ",), (None,)], "region string")
    stored = spark.createDataFrame([(7, "TX ")], "region_id long, region_name string")
    assert [tuple(r) for r in new_regions(prices, stored).collect()] == [(8, "VA")]


def test_alerts_come_once_after_a_stop_and_for_resent_readings(spark, source, tmp_dir, monkeypatch):
    readings = read_table(spark, source, "energy_readings")
    expected = sorted(map(str, alerts.stream_capacity_alerts(spark, source).collect()))
    assert expected
    for part in range(4):
        day = F.dayofmonth("received_at") % 3
        readings.where(day == part if part < 3 else day == 0).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    write, written = alerts.write_batch, []

    def stopping(*args):
        written.append(args[2])
        if len(written) == 3:
            raise RuntimeError("lost driver")
        write(*args)

    monkeypatch.setattr(alerts, "write_batch", stopping)
    start = lambda: run_to_end(alerts.start_capacity_alerts(spark, f"{tmp_dir}/in", "*.parquet", read_table(spark, source, "datacenter_sites"),
                                                            f"{tmp_dir}/out", max_files=1))
    with pytest.raises(Exception, match="lost driver"):
        start()
    start()
    start()
    assert written[2] == written[3]
    assert sorted(map(str, spark.read.parquet(f"{tmp_dir}/out/capacity_alerts").drop("batch_id").collect())) == expected


def test_alerts_of_a_batch_are_found_by_several_tasks(spark, source):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = alerts.stream_capacity_alerts(spark, source)
    finally:
        spark.conf.set(merging, "true")
    assert len(found.inputFiles()) > 1
