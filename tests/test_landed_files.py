"""Loads from CSV files, files that filters can skip, and busy facilities."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from voltstar.plans import maintenance
from voltstar.plans.facilities import load_facilities
from voltstar.plans.maintenance import clustered_price_write
from voltstar.plans.prices import load_prices
from voltstar.plans.site_reports import monthly_by_site, of_sites, stored_sites, usage_days
from voltstar.sources.tables import csv_scan, read_table


def _write_csv(df, path):
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_loads_accept_csv(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001")
    for name in ("price_rows", "facility_rows"):
        _write_csv(read_table(spark, source, name), f"{tmp_dir}/{name}.csv")
    read_table(spark, source, "datacenter_sites").write.parquet(f"{tmp_dir}/datacenter_sites.parquet")
    assert _rows(load_prices(spark, tmp_dir)) == _rows(load_prices(spark, source))
    assert _rows(load_facilities(spark, tmp_dir)) == _rows(load_facilities(spark, source))


def test_csv_without_origin_columns(spark, data_root, tmp_dir):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "price_rows")
    _write_csv(lines.drop("src_file", "src_line", "landed_at"), f"{tmp_dir}/price_rows.csv")
    assert load_prices(spark, tmp_dir).count() == load_prices(spark, os.path.join(data_root, "sf0.001")).count()


def test_csv_header_with_dots(spark, tmp_dir):
    with open(f"{tmp_dir}/a.csv", "w") as f:
        f.write('id,price.cents\n1,"7"\n2,N/A\n')
    assert [tuple(r) for r in csv_scan(spark, f"{tmp_dir}/a.csv", {"price.cents": "int"}).collect()] == [("1", 7), ("2", None)]


def test_one_date_or_region_is_in_few_files(spark, data_root, tmp_dir):
    fact = clustered_price_write(spark, os.path.join(data_root, "sf0.01"), f"{tmp_dir}/fact")
    spans = fact.groupBy(F.input_file_name().alias("file")).agg(
        *[f(c).alias(f"{n}_{c}") for c in ("date_id", "region") for n, f in (("low", F.min), ("high", F.max))]).collect()
    assert len(spans) >= 12
    touched = lambda c, v: sum(s[f"low_{c}"] <= v <= s[f"high_{c}"] for s in spans) / len(spans)
    for column in ("date_id", "region"):
        shares = [touched(column, r[0]) for r in fact.select(column).distinct().collect()]
        assert sum(shares) / len(shares) < 0.4 and max(shares) <= 0.6


def test_readings_are_combined_before_they_move(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = of_sites(monthly_by_site(usage_days(spark, source)), stored_sites(spark, source))
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = [line for line in plan.splitlines() if "hashpartitioning(datacenter_id" in line or "partial_sum(" in line]
    below = steps[max(i for i, line in enumerate(steps) if "partial_sum(" in line) + 1:]
    assert all("energy_consumed_mwh" not in line for line in below) and any("partial_sum(" in line for line in steps)


def test_landing_audit_deals_a_file_in_parts(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "LINES_AT_ONCE", 3)
    at = [datetime(2024, 1, day) for day in (1, 2, 3)]
    rows = [("a", 1, at[0]), ("a", 2, at[0]), ("a", 2, at[0]), ("a", 2, at[1]), ("a", None, at[2]), ("a", 9, None), ("b", 5, at[1]), (None, 7, at[2])]
    got = maintenance.landing_audit(spark.createDataFrame(rows, "src_file string, src_line long, landed_at timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 3, 6, 3, 9, 3, at[0], at[2]), ("b", 1, 1, 1, 5, 0, at[1], at[1]), (None, 1, 1, 1, 7, 0, at[2], at[2])}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "Expand" not in plan
