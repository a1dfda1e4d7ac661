"""Merges into stored tables: any order of batches, repeats and stops."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from voltstar.plans.calendar import build_calendar
from voltstar.plans.consumption import classify_readings
from voltstar.plans.histories import price_value_history, values_as_of
from voltstar.plans.maintenance import REVISION_KEY, REVISION_VALUES, merge_price_revisions
from voltstar.plans.merges import consumption_revision_merge, facility_upsert, merge_reading_versions, upsert_facilities
from voltstar.sources.tables import read_table
from voltstar.sources.versions import PartedTable


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns or df.columns).collect()))


@pytest.fixture()
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_history_does_not_depend_on_the_order_of_landings(spark, source, tmp_dir):
    lines = read_table(spark, source, "price_rows")
    for part in range(3):
        lines.where(F.pmod(F.crc32("src_file"), F.lit(3)) == part).write.parquet(f"{tmp_dir}/{part}/price_rows.parquet")
    for part in (2, 0, 1, 0):
        history = price_value_history(spark, f"{tmp_dir}/{part}", warehouse=f"{tmp_dir}/w")
    assert _rows(history) == _rows(price_value_history(spark, source))
    now = values_as_of(history, F.lit("2100-01-01").cast("timestamp_ntz"))
    assert _rows(now, *REVISION_KEY, *REVISION_VALUES) == _rows(merge_price_revisions(spark, source), *REVISION_KEY, *REVISION_VALUES)


def test_versions_follow_changes_and_returns_of_a_value(spark, tmp_dir):
    def line(day, price, src_line=1):
        return ("f.csv", src_line, datetime(2024, 3, day), "2024-01-01", "VA", "Virginia", "residential", "RES", "7", price, "10", "5", "9")

    names = ["src_file", "src_line", "landed_at", "date", "state", "state_description", "sectorName", "sectorid", "utility_id",
             "price_per_kwh", "price_cents_per_kwh", "sales_mwh", "customers"]
    lines = [line(1, "0.1"), line(2, "0.10"), line(3, "0.2"), line(4, "9", 1), line(4, "0.1", 2), line(5, "NA")]
    spark.createDataFrame(lines, names).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(f"{tmp_dir}/price_rows.parquet")
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.price_per_kwh and float(r.price_per_kwh))
           for r in price_value_history(spark, tmp_dir).orderBy("valid_from").collect()]
    assert got == [(1, 3, 0.1), (3, 4, 0.2), (4, 5, 0.1), (5, None, None)]


def test_only_touched_parts_are_rewritten_and_a_stopped_merge_changes_nothing(spark, tmp_dir):
    table = PartedTable(spark, f"{tmp_dir}/t", F.floor(F.col("id") / 10).cast("int"))
    assert table.read() is None
    add = lambda old, new: new if old is None else old.unionByName(new)
    table.merge(spark.range(30), add)
    table.merge(spark.range(15, 16), add)
    assert os.listdir(f"{tmp_dir}/t/merge=2") and {n for n in os.listdir(f"{tmp_dir}/t/merge=2") if n.startswith("part=")} == {"part=1"}
    os.makedirs(f"{tmp_dir}/t/merge=3/part=0")
    assert sorted(r.id for r in table.read().collect()) == sorted([*range(30), 15])
    table.merge(spark.range(1), add)
    assert table.read().count() == 32


def test_readings_merge_alike_in_any_order(spark, source, tmp_dir):
    expected = consumption_revision_merge(spark, source)
    values = [c for c in expected.columns if c != "consumption_id"]
    versions = read_table(spark, source, "energy_readings").withColumn("revision", F.lit(None).cast("long")).unionByName(
        read_table(spark, source, "reading_revisions"))
    fact, rejected = (PartedTable(spark, f"{tmp_dir}/{n}", F.floor(F.col("reading_id") / 500).cast("int")) for n in ("fact", "rejected"))
    for part in (2, 1, 0, 1):
        batch = versions.where(F.pmod(F.hash("reading_id", "revision"), F.lit(3)) == part)
        before = fact.read()
        before = before and _rows(before)
        merge_reading_versions(fact, rejected, classify_readings(batch, read_table(spark, source, "datacenter_sites"), build_calendar(spark),
                                                                 keep=("revision", "received_at")))
    merged = fact.read()
    assert _rows(merged) == before
    assert _rows(merged, *values) == _rows(expected, *values)
    assert merged.count() == merged.select("consumption_id").distinct().count()
    assert rejected.read().count() == rejected.read().distinct().count() > 0


def test_a_second_upsert_changes_nothing(spark, source, tmp_dir):
    first = _rows(facility_upsert(spark, source, warehouse=tmp_dir))
    assert _rows(facility_upsert(spark, source, warehouse=tmp_dir)) == first
    merges = [(r.change, r.facilities) for r in spark.read.parquet(f"{tmp_dir}/facility_merges").collect()]
    assert ("unchanged", len(first)) in merges and "inserted" in {c for c, _ in merges}


def test_later_lines_replace_the_first_stored_row_of_a_facility(spark):
    # These facilities are made up for the test.
    stored = spark.createDataFrame(
        [(1, "Oak", "Acme", "VA", 5, datetime(2024, 1, 5)), (2, "oak ", "ACME", "VA", 6, datetime(2024, 1, 1)), (3, "Elm", None, "OH", 7, datetime(2024, 1, 1)),
         (4, "Fir", "Acme", "TX", 8, datetime(2024, 3, 1))], "datacenter_id long, name string, company string, location_state string, capacity_mw int, t timestamp")
    lines = spark.createDataFrame(
        [(datetime(2024, 2, 1), "f", 1, " OAK", "acme", "MD", None), (datetime(2024, 2, 1), "f", 0, "Oak", "Acme", "VA", 9), (datetime(2024, 2, 1), "f", 2, "Fir", "Acme", "TX", 1),
         (datetime(2024, 2, 2), "f", 9, "New", "Acme", "OH", 3), (datetime(2024, 2, 1), "f", 9, "Newer", "Acme", "OH", 4)],
        "landed_at timestamp, src_file string, src_line long, name string, company string, location_state string, capacity_mw int")
    rest = {c: F.lit(None).cast("string") for c in ("location_city", "latitude", "longitude", "is_ai_focused", "opening_date", "renewable_energy_pct")}
    got = upsert_facilities(stored.withColumns(rest).withColumn("last_updated", F.col("t").cast("timestamp_ntz")).drop("t"), lines.withColumns(rest)).collect()
    assert {r.datacenter_id: (r.name, r.location_state, r.capacity_mw, r.change) for r in got} == {
        1: (" OAK", "MD", None, "updated"), 2: ("oak ", "VA", 6, "unchanged"), 3: ("Elm", "OH", 7, "unchanged"), 4: ("Fir", "TX", 8, "unchanged"),
        5: ("Newer", "OH", 4, "inserted"), 6: ("New", "OH", 3, "inserted")}
