"""Dense keys, profiles, summaries and JSON access on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from voltstar.operators.keys import dense_keys
from voltstar.operators.profiling import profile
from voltstar.operators.summaries import disclosed_total, fact_summary, summary_line, group_counts


def test_dense_keys_follow_order_for_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    numbered = dense_keys(df, "k", ["v"], start=101).collect()
    assert sorted(r.k for r in numbered) == list(range(101, 5101))
    assert all(r.k == r.v + 101 for r in numbered)


def test_dense_keys_on_empty_input(spark):
    assert dense_keys(spark.range(0).withColumnRenamed("id", "v"), "k", ["v"]).count() == 0


def test_profile_counts_missing_and_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    row = profile(df, ["a", "b"]).first()
    assert (row.rows, row.columns, row.missing_values, row.duplicate_rows) == (3, 2, 2, 1)


def test_summaries_on_empty_tables(spark):
    prices = spark.createDataFrame([], "region string, price_cents_per_kwh decimal(10,4)")
    row = fact_summary(prices).first()
    assert (row.records, row.states, row.min_price, row.max_price) == (0, 0, None, None)
    subsidies = spark.createDataFrame([], "annual_subsidy_millions decimal(10,2)")
    row = disclosed_total(subsidies).first()
    assert (row.states, row.total_disclosed) == (0, None)


def test_summary_line_sorts_keys_and_handles_no_groups(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",)], "k string")
    assert summary_line(group_counts(df, "k"), "k", "records", "x: ").first().text == "x: a: 1, b: 2"
    empty = spark.createDataFrame([], "k string")
    assert summary_line(group_counts(empty, "k"), "k", "records", "x: ").first().text == "x: "


def test_duplicate_rows_are_told_apart_by_a_short_digest(spark):
    rows = [("a", "1:b", 0.0), ("a1:", "b", 0.0), ("", None, None), (None, "", None), ("-", None, None), (None, None, None), (None, None, None),
            ("A", "b", 0.0), ("a", "b", 0.0), ("a", "b", -0.0), ("a ", "b", 0.0)]
    got = profile(spark.createDataFrame(rows, "a string, b string, c double"), ["a", "b", "c"])
    assert got.first().duplicate_rows == 2
    plan = got._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and all("hashpartitioning(_row#" in line for line in dealt)
