"""Streams resume after a stop without losing or repeating lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import rows_of_spark, same_rows
from voltstar.plans.prices import FACT_COLUMNS, accepted_prices, classify_price_lines
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.streaming.common import read_batches, run_to_end, without_batch
from voltstar.streaming.prices import start_price_stream


def _land(table, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.take(rows), os.path.join(folder, name))


def test_price_stream_resumes_where_it_stopped(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001", "price_rows.parquet")
    table = pq.read_table(source).sort_by([("landed_at", "ascending"), ("src_file", "ascending"),
                                           ("src_line", "ascending")])
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    landing, location = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "stream")
    # First run sees two files, then stops; a third file lands before the second run.
    for i in range(2):
        _land(table, landing, f"part-{i}.parquet", list(range(cuts[i], cuts[i + 1])))
    run_to_end(start_price_stream(spark, landing, "*.parquet", location, max_files=1))
    _land(table, landing, "part-2.parquet", list(range(cuts[2], cuts[3])))
    run_to_end(start_price_stream(spark, landing, "*.parquet", location, max_files=1))

    streamed = without_batch(read_batches(spark, f"{location}/fact_electricity_prices"))
    batch = accepted_prices(classify_price_lines(spark.read.parquet(source), build_calendar(spark), calendar_rows()))
    assert same_rows(rows_of_spark(streamed.select(*[c for c in FACT_COLUMNS if c != "price_id"])),
                     rows_of_spark(batch)) is None
    ids = [r.price_id for r in streamed.select("price_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    audits = read_batches(spark, f"{location}/audit").agg(F.countDistinct("batch_id").alias("b")).first()
    assert audits.b == 3


def test_reading_dedup_drops_copies_resent_after_a_restart(spark, data_root, tmp_dir):
    from voltstar.streaming.readings import start_reading_dedup

    source = os.path.join(data_root, "odd", "energy_readings.parquet")
    table = pq.read_table(source)
    n = table.num_rows
    landing = os.path.join(tmp_dir, "landing")
    sink, checkpoint = os.path.join(tmp_dir, "readings"), os.path.join(tmp_dir, "checkpoint")
    _land(table, landing, "part-0.parquet", list(range(0, n // 2)))
    run_to_end(start_reading_dedup(spark, landing, "*.parquet", sink, checkpoint))
    # After the stop, the whole table lands again: every first-half reading
    # is now a late resent copy and must not load a second time.
    _land(table, landing, "part-1.parquet", list(range(0, n)))
    run_to_end(start_reading_dedup(spark, landing, "*.parquet", sink, checkpoint))

    loaded = spark.read.parquet(sink)
    ids = [r.reading_id for r in loaded.select("reading_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {v for v in table.column("reading_id").to_pylist()}


def test_facility_landings_one_at_a_time_equal_one_load(spark, data_root, tmp_dir):
    from voltstar.sources.tables import read_table
    from voltstar.streaming.facilities import landed_rows, load_landings

    source = os.path.join(data_root, "odd")
    raw = read_table(spark, source, "facility_rows")
    stored = read_table(spark, source, "datacenter_sites")
    stepwise, whole = os.path.join(tmp_dir, "stepwise"), os.path.join(tmp_dir, "whole")
    landings = raw.select("landed_at").distinct().count()
    step = -(-landings // 3)
    done = []
    while True:
        n = load_landings(spark, raw, stored, stepwise, max_landings=step)
        if n == 0:
            break
        done.append(n)
    assert sum(done) == landings and len(done) == 3
    assert load_landings(spark, raw, stored, stepwise) == 0
    load_landings(spark, raw, stored, whole)
    assert same_rows(rows_of_spark(landed_rows(spark, stepwise)), rows_of_spark(landed_rows(spark, whole))) is None
