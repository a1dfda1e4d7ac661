"""Loads: strict mode writes nothing, reloads append with continuing keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voltstar.plans.consumption import consumption_lines, load_readings
from voltstar.plans.prices import RejectedRows, load_price_lines, price_lines
from voltstar.sources.storage import path_exists


def test_strict_price_load_fails_before_writing(spark, data_root, tmp_dir):
    lines = price_lines(spark, os.path.join(data_root, "odd"))
    assert lines.where(F.col("status") == "rejected").count() > 0
    with pytest.raises(RejectedRows):
        load_price_lines(lines, f"{tmp_dir}/fact", f"{tmp_dir}/quarantine", on_violation="fail")
    assert not path_exists(spark, f"{tmp_dir}/fact")
    assert not path_exists(spark, f"{tmp_dir}/quarantine")


def test_strict_load_without_rejections_and_reload_continues_keys(spark, data_root, tmp_dir):
    lines = price_lines(spark, os.path.join(data_root, "sf0.001")).where(F.col("status") != "rejected")
    first = load_price_lines(lines, f"{tmp_dir}/fact", f"{tmp_dir}/quarantine", on_violation="fail")
    n = first.audit["loaded"]
    assert n > 0 and first.audit["rejected"] == 0
    second = load_price_lines(lines, f"{tmp_dir}/fact", f"{tmp_dir}/quarantine", on_violation="fail")
    assert second.audit["loaded"] == n
    ids = sorted(r.price_id for r in spark.read.parquet(f"{tmp_dir}/fact").select("price_id").collect())
    assert ids == list(range(1, 2 * n + 1))


def test_strict_consumption_load_fails_before_writing(spark, data_root, tmp_dir):
    lines = consumption_lines(spark, os.path.join(data_root, "odd"))
    assert lines.where(F.col("status") == "rejected").count() > 0
    with pytest.raises(RejectedRows):
        load_readings(lines, f"{tmp_dir}/fact", f"{tmp_dir}/quarantine", on_violation="fail")
    assert not path_exists(spark, f"{tmp_dir}/fact")


def test_key_log_stale_or_missing_still_continues_after_stored_maximum(spark, data_root, tmp_dir):
    import shutil

    lines = price_lines(spark, os.path.join(data_root, "sf0.001")).where(F.col("status") == "loaded")
    fact, quarantine = f"{tmp_dir}/fact", f"{tmp_dir}/quarantine"
    n = load_price_lines(lines, fact, quarantine).audit["loaded"]
    # A load that stopped after writing rows but before logging its key:
    # its rows are in the fact, the log still shows the earlier value.
    stale = f"{tmp_dir}/stale_log"
    shutil.copytree(f"{fact}_key_log", stale)
    load_price_lines(lines, fact, quarantine)
    shutil.rmtree(f"{fact}_key_log")
    shutil.copytree(stale, f"{fact}_key_log")
    load_price_lines(lines, fact, quarantine)
    shutil.rmtree(f"{fact}_key_log")
    load_price_lines(lines, fact, quarantine)
    ids = sorted(r.price_id for r in spark.read.parquet(fact).select("price_id").collect())
    assert ids == list(range(1, 4 * n + 1))
