"""CSV deliveries with columns in any order, and loads that stop halfway."""

from __future__ import annotations

import os

import pytest

from voltstar.plans.consumption import load_consumption
from voltstar.plans.deliveries import load_deliveries
from voltstar.plans.facilities import load_facilities
from voltstar.plans.prices import load_prices
from voltstar.sources import publish
from voltstar.sources.storage import path_exists
from voltstar.sources.tables import csv_scan, read_table


def _rows(df):
    return sorted(map(str, df.collect()))


# Field texts made up to be hard to read back.
FIELDS = ["plain", " outer blanks ", "two\nlines", "carriage\r\nreturn", 'say "hi"', "back\\slash", "end\\", "a,b", "Ä € 漢", '"', "'", "#x", "\ttab", "\n"]


@pytest.mark.parametrize("packed", ["", "gzip"])
def test_files_are_read_by_their_own_headers(spark, tmp_dir, packed):
    rows = [(str(i), text, None if i % 3 else "x") for i, text in enumerate(FIELDS)]
    df = spark.createDataFrame(rows, "id string, `the city` string, state string")
    for part, columns in (("a[1]", ["id", "`the city`", "state"]), ("b", ["state", "id", "`the city`"]), ("c", ["`the city`", "id"])):
        df.select(*columns).coalesce(1).write.csv(f"{tmp_dir}/{part}", header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                                  ignoreTrailingWhiteSpace=False, **({"compression": packed} if packed else {}))
    os.makedirs(f"{tmp_dir}/all")
    for part in ("a[1]", "b", "c"):
        for name in os.listdir(f"{tmp_dir}/{part}"):
            if name.startswith("part-"):
                os.link(f"{tmp_dir}/{part}/{name}", f"{tmp_dir}/all/{part} {name}")
    got = csv_scan(spark, f"{tmp_dir}/all").select("id", "the city", "state").collect()
    assert sorted(map(str, got)) == sorted(map(str, [*df.collect(), *df.collect(), *df.selectExpr("id", "`the city`", "null state").collect()]))


def test_delivered_files_load_like_tables(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001")
    for name in ("facility_rows", "price_rows"):
        lines = read_table(spark, source, name)
        for part, columns in enumerate((lines.columns, sorted(lines.columns))):
            lines.where(f"src_line % 2 = {part}").select(*columns).write.mode("append").csv(
                f"{tmp_dir}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    audit = load_deliveries(spark, tmp_dir, read_table(spark, source, "datacenter_sites"), f"{tmp_dir}/w").collect()
    assert all(r.lines == r.loaded + r.unmatched + r.rejected for r in audit)
    assert {r.dataset for r in audit} == {"facility_rows", "price_rows"}
    assert _rows(spark.read.parquet(f"{tmp_dir}/w/fact_electricity_prices")) == _rows(load_prices(spark, source))
    new = spark.read.parquet(f"{tmp_dir}/w/dim_datacenters").join(read_table(spark, source, "datacenter_sites"), "datacenter_id", "left_anti")
    assert _rows(new) == _rows(load_facilities(spark, source))


class Stop(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("job,table,quarantine", [
    (load_prices, "fact_electricity_prices", "price_quarantine"), (load_facilities, "dim_datacenters", "facility_quarantine"),
    (load_consumption, "fact_energy_consumption", "consumption_quarantine")])
def test_a_load_stopped_anywhere_can_be_repeated(spark, data_root, tmp_dir, monkeypatch, job, table, quarantine):
    source = os.path.join(data_root, "sf0.001")
    returned = _rows(job(spark, source, warehouse=f"{tmp_dir}/whole"))
    expected = [_rows(spark.read.parquet(f"{tmp_dir}/whole/{name}")) for name in (table, quarantine)]
    move = publish._move
    for moved in (None, 0, 1):
        left = iter(range(moved or 0))

        def stopping(*args):
            if next(left, None) is None:
                raise Stop
            move(*args)

        warehouse = f"{tmp_dir}/stopped-{moved}"
        with monkeypatch.context() as patched, pytest.raises(Stop):
            if moved is None:
                patched.setattr(publish, "_complete", stopping)
                patched.setattr(type(spark), "createDataFrame", stopping)
            patched.setattr(publish, "_move", stopping)
            job(spark, source, warehouse=warehouse)
        assert moved or not path_exists(spark, f"{warehouse}/{table}")
        assert _rows(job(spark, source, warehouse=warehouse)) == returned
        assert [_rows(spark.read.parquet(f"{warehouse}/{name}")) for name in (table, quarantine)] == expected


def test_two_loads_of_the_same_lines_both_count(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001")
    first = load_prices(spark, source, warehouse=tmp_dir).count()
    assert load_prices(spark, source, warehouse=tmp_dir).count() == 2 * first
