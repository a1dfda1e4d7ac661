"""Table rules on small rows: each rule passes, fails and lets NULL pass."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voltstar.functions.dates import parse_date, parse_timestamp
from voltstar.functions.text import map_boolean, nullify
from voltstar.operators.contracts import Col, Table, conform, repeated_keys
from voltstar.operators.warehouse import DIM_DATACENTERS, FACT_ENERGY_CONSUMPTION
from voltstar.plans.facilities import classify_facility_lines
from voltstar.plans.prices import classify_price_lines
from voltstar.plans.calendar import build_calendar


def test_date_forms(spark):
    df = spark.createDataFrame([("2020-03",), ("2020-03-05",), ("2020-03-05 00:00:01",), ("2020-03-05T10:00:00",),
                                ("03/05/2020",), ("2023-02-30",), ("junk",), (None,)], "t string")
    got = [r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 5), dt.datetime(2020, 3, 5, 0, 0, 1),
                   dt.datetime(2020, 3, 5, 10), dt.datetime(2020, 3, 5), None, None, None]
    days = [r.d for r in df.select(parse_date(F.col("t")).alias("d")).collect()]
    assert days[2] == dt.date(2020, 3, 5) and days[3] == dt.date(2020, 3, 5)


def test_flags_and_missing_tokens(spark):
    df = spark.createDataFrame([("True",), ("false",), ("FALSE",), ("yes",), ("1",), ("",), (None,)], "t string")
    assert [r.b for r in df.select(map_boolean(F.col("t")).alias("b")).collect()] == [True, False, False, None, None, None, None]
    tokens = spark.createDataFrame([("NA",), ("n/a",), ("<NA>",), ("x",), ("na",)], "t string")
    assert [r.v for r in tokens.select(nullify(F.col("t")).alias("v")).collect()] == [None, None, None, "x", "na"]


def _facility(**fields):
    base = {"src_file": "f.csv", "src_line": 2, "landed_at": dt.datetime(2024, 1, 1), "name": "Site",
            "company": "Co", "city": "Town", "state": "VA", "latitude": "38.5", "longitude": "-77.5",
            "capacity_mw": "10", "opening_date": "2020-01-01", "is_ai_focused": "True", "renewable_pct": "50"}
    base.update(fields)
    return base


FACILITY_SCHEMA = ("src_file string, src_line long, landed_at timestamp_ntz, name string, company string, city string, "
                   "state string, latitude string, longitude string, capacity_mw string, opening_date string, "
                   "is_ai_focused string, renewable_pct string")


def _classify(spark, rows):
    cols = [f.split()[0] for f in FACILITY_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], FACILITY_SCHEMA)
    return classify_facility_lines(df).orderBy("src_line").collect()


def test_facility_ranges_and_widths(spark):
    rows = [_facility(src_line=i, **f) for i, f in enumerate([
        {"latitude": "24"}, {"latitude": "71"}, {"latitude": None}, {"latitude": "71.00000001"},
        {"state": "V"}, {"state": "VA  "}, {"state": "VAX"}, {"company": None}, {"company": "NULL"},
        {"capacity_mw": "-1"}, {"capacity_mw": "abc"}, {"opening_date": "planned"}, {"renewable_pct": "100.004"},
        {"renewable_pct": "100.005"}, {"latitude": "123456789"},
    ])]
    got = _classify(spark, rows)
    reasons = [r.reasons for r in got]
    assert reasons[:4] == [[], [], [], ["latitude_out_of_range"]]
    assert [r.location_state for r in got[4:6]] == ["V ", "VA"] and reasons[4:6] == [[], []]
    assert reasons[6] == ["state_too_long"]
    assert reasons[7] == ["company_missing"] and reasons[8] == ["company_missing"]
    assert reasons[9] == ["capacity_negative"] and reasons[10] == ["capacity_invalid"]
    assert reasons[11] == ["opening_date_unparseable"]
    assert reasons[12] == [] and got[12].renewable_energy_pct == Decimal("100.00")
    assert reasons[13] == ["renewable_out_of_range"]
    assert reasons[14] == ["latitude_invalid"]


def test_several_reasons_are_sorted(spark):
    got = _classify(spark, [_facility(name=None, latitude="10", capacity_mw="-5")])
    assert got[0].reasons == ["capacity_negative", "latitude_out_of_range", "name_missing"]


def test_pue_rounding_then_rule(spark):
    df = spark.createDataFrame([(1, 0.995), (2, 0.994), (3, 100.0), (4, float("nan")), (5, None)],
                               "datacenter_id long, pue_ratio double")
    out = conform(df.withColumn("date_id", F.lit(1)), FACT_ENERGY_CONSUMPTION, exclude=("consumption_id",)) \
        .orderBy("datacenter_id").collect()
    assert out[0].pue_ratio == Decimal("1.00") and out[0].reasons == []
    assert out[1].reasons == ["pue_below_one"]
    assert out[2].reasons == ["pue_invalid"]
    assert out[3].pue_ratio is None and out[3].reasons == []
    assert out[4].reasons == []


def test_defaults_fill_only_omitted_columns(spark):
    table = Table("t", (Col("k", "int"), Col("flag", "boolean", default=False)))
    omitted = conform(spark.createDataFrame([(1,)], "k int"), table).first()
    present = conform(spark.createDataFrame([(1, None)], "k int, flag boolean"), table).first()
    assert omitted.flag is False and present.flag is None


def test_enum_is_case_sensitive_and_null_passes(spark):
    table = Table("t", (Col("data_type", "varchar", length=20, allowed=("actual", "projection")),))
    df = spark.createDataFrame([("actual",), (None,), ("Actual",)], "data_type string")
    got = [r.reasons for r in conform(df, table, style="prefix").collect()]
    assert got == [[], [], ["not_allowed:data_type"]]


def test_repeated_keys_flag_every_copy(spark):
    df = spark.createDataFrame([("VA", 1), ("VA", 2), ("TX", 3), (None, 4), (None, 5)], "state string, n int")
    got = {r.n: r.rep for r in repeated_keys(df, ["state"], "rep").collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_price_lookup_needs_midnight_of_a_calendar_day(spark):
    rows = [("a", 1, "2019-12-31"), ("a", 2, "2036-01-01"), ("a", 3, "2020-01-01 00:00:01"), ("a", 4, None),
            ("a", 5, "2020-06-01"), ("a", 6, "TBD")]
    df = spark.createDataFrame([(f, n, dt.datetime(2024, 1, 1), d, "VA", "Virginia", "residential", "RES", "1",
                                 "0.1", "10", "5", "9") for f, n, d in rows],
                               "src_file string, src_line long, landed_at timestamp_ntz, date string, state string, "
                               "state_description string, sectorName string, sectorid string, utility_id string, "
                               "price_per_kwh string, price_cents_per_kwh string, sales_mwh string, customers string")
    got = {r.src_line: (r.status, r.reasons) for r in classify_price_lines(df, build_calendar(spark), 5844).collect()}
    assert got == {1: ("unmatched", []), 2: ("unmatched", []), 3: ("unmatched", []), 4: ("unmatched", []),
                   5: ("loaded", []), 6: ("rejected", ["date_unparseable"])}
