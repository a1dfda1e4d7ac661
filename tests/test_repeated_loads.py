"""Loading twice into one warehouse, strict loads, and tables of several files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from voltstar.functions.dates import timestamp_literal
from voltstar.plans import consumption, facilities, maintenance, price_reports, regions
from voltstar.plans.prices import RejectedRows
from voltstar.sources.storage import path_exists
from voltstar.sources.tables import read_table
from voltstar.streaming.payloads import stream_payload_records
from voltstar.streaming.readings import stream_reading_dedup


@pytest.fixture()
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_consumption_keys_go_on(spark, source, tmp_dir):
    first = consumption.load_consumption(spark, source, warehouse=tmp_dir).count()
    twice = consumption.load_consumption(spark, source, warehouse=tmp_dir)
    assert twice.count() == 2 * first == twice.select("consumption_id").distinct().count()


def test_merging_landings_in_turn_equals_one_merge(spark, source, tmp_dir):
    lines = read_table(spark, source, "price_rows")
    for part, own in (("a", F.col("src_line") % 2 == 0), ("b", F.col("src_line") % 2 == 1)):
        lines.where(own).write.parquet(f"{tmp_dir}/{part}/price_rows.parquet")
    for part in ("a", "b", "a"):
        merged = maintenance.merge_price_revisions(spark, f"{tmp_dir}/{part}", warehouse=f"{tmp_dir}/w")
    assert sorted(map(str, merged.collect())) == sorted(map(str, maintenance.merge_price_revisions(spark, source).collect()))


def test_failed_strict_load_leaves_no_table(spark, source, tmp_dir):
    with pytest.raises(RejectedRows):
        facilities.load_facilities(spark, source, warehouse=tmp_dir, on_violation="fail")
    assert not path_exists(spark, f"{tmp_dir}/dim_datacenters")


def test_time_literals_ignore_the_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(timestamp_literal(datetime(2024, 5, 1, 8, 30))).first()[0] == datetime(2024, 5, 1, 8, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name,job", [("energy_readings", stream_reading_dedup), ("api_payloads", stream_payload_records)])
def test_streams_read_tables_of_several_files(spark, source, tmp_dir, name, job):
    read_table(spark, source, name).repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert sorted(map(str, job(spark, tmp_dir).collect())) == sorted(map(str, job(spark, source).collect()))


def test_stored_region_names_are_rejected(spark, source, tmp_dir):
    first = sorted(map(str, regions.load_grid_regions(spark, source, warehouse=tmp_dir).collect()))
    assert first and sorted(map(str, regions.load_grid_regions(spark, source, warehouse=tmp_dir).collect())) == first


def test_exactly_five_deviations_is_no_outlier(spark):
    prices = spark.createDataFrame([(i, "VA", "RES", p) for i, p in enumerate(["10", "9.9", "10.1", "9.9", "10.1", "10", "10.5", "10.5001"])],
                                   "price_id long, region string, sector string, p string")
    cents = prices.withColumn("price_cents_per_kwh", F.col("p").cast("decimal(10,4)"))
    assert price_reports.outlier_flags(cents.where("price_id < 7")).collect() == []
    assert [r.price_id for r in price_reports.outlier_flags(cents.where("price_id <> 6")).collect()] == [7]
